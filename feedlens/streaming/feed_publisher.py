"""Incremental feed publisher: landed responses in, article event messages out.

Landed responses are read as a file stream, so a restart resumes after the last
processed poll.  Each micro-batch selects its events (topic, recency, newest 200 per
poll, valid url, first occurrence), drops urls published by earlier batches, and
publishes the rest once as UTF-8 JSON messages.

The seen-url set is durable: batch N stores the urls it published as partition
``batch_id=N``.  Batch N checks its urls against partitions below N only, so a retried
batch sees the same history, selects the same events and replaces its own output.  The
check broadcasts the batch's urls after a size check (their number follows the trigger
size: files per trigger x items per response) and streams the seen set past them
without a shuffle; a batch too large to broadcast falls back to a shuffle join.

Messages go to an outbox table (partition ``batch_id=N``) with the event log's
envelope columns, so every event-log job can read it as a log, and also to Kafka when
a bootstrap address is given.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.operators import ingest
from feedlens.schemas import DEFAULT_TOPIC_TERMS, EVENT_TOPIC, FEED_POLL
from feedlens.sources.event_log import publish_kafka, stream_path
from feedlens.sources.sizing import broadcast_if_small
from feedlens.sources.store import write_batch
from feedlens.sources.versions import exists


#: Offsets of batch N start at N * OFFSET_STRIDE, so each log partition's offsets grow
#: from batch to batch without coordination between tasks.
OFFSET_STRIDE = 1 << 32


def as_envelopes(encoded: DataFrame, batch_id: int, topic: str = EVENT_TOPIC,
                 partitions: int = 4) -> DataFrame:
    """Give encoded events the event log's envelope columns.

    Messages are unkeyed; the log partition is a hash of the article id, offsets grow
    per partition (``batch_id * OFFSET_STRIDE`` plus the position in the batch), and the
    record time is the publishing time.  ``article_id`` and ``poll_id`` stay alongside.
    """
    part = F.pmod(F.xxhash64("article_id"), F.lit(partitions)).cast("int")
    placed = encoded.withColumn("partition", part)
    order = Window.partitionBy("partition").orderBy("poll_id", "article_id")
    return placed.select(
        F.lit(None).cast("binary").alias("key"), "value", F.lit(topic).alias("topic"),
        "partition",
        (F.lit(batch_id * OFFSET_STRIDE) + F.row_number().over(order) - 1).cast("long")
        .alias("offset"),
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"),
        "article_id", "poll_id")


def publish_writer(root: str, terms: Sequence[str] = DEFAULT_TOPIC_TERMS,
                   span_seconds: int = ingest.DAY_SECONDS, n: int = 200,
                   kafka_servers: str | None = None, topic: str = EVENT_TOPIC,
                   partitions: int = 4, kafka_options: dict[str, str] | None = None):
    """The ``foreachBatch`` body of the publisher.

    ``kafka_options`` go to the connector as they are, e.g. the security settings.
    """
    def write(polls: DataFrame, batch_id: int) -> None:
        spark = polls.sparkSession
        fresh = ingest.feed_events(polls, terms, span_seconds, n)
        seen_path = f"{root}/seen"
        if exists(spark, seen_path):
            urls = broadcast_if_small(fresh.select(F.col("url").alias("_u")).distinct())
            earlier = (spark.read.parquet(seen_path).where(F.col("batch_id") < batch_id)
                       .join(urls, F.col("url") == F.col("_u"), "left_semi"))
            fresh = fresh.join(earlier.select(F.col("url").alias("_seen")),
                               F.col("url") == F.col("_seen"), "left_anti")
        encoded = ingest.encode_events(fresh).join(
            fresh.select("article_id", "poll_id"), "article_id")
        messages = as_envelopes(encoded, batch_id, topic, partitions)
        write_batch(messages, f"{root}/published", batch_id)
        published = spark.read.parquet(f"{root}/published").where(
            F.col("batch_id") == batch_id)
        write_batch(published.select(F.col("article_id").alias("url")), seen_path, batch_id)
        if kafka_servers:
            publish_kafka(published, kafka_servers, topic, kafka_options)
    return write


def run(spark: SparkSession, polls_path: str, root: str, available_now: bool = False,
        max_files_per_trigger: int | None = None, kafka_servers: str | None = None,
        terms: Sequence[str] = DEFAULT_TOPIC_TERMS, kafka_options: dict[str, str] | None = None):
    """Start the publisher over a landing folder of ``feed_polls`` Parquet files.

    ``root`` holds the checkpoint, the seen-url set and the outbox; keep them together.
    With ``available_now`` the call returns once everything landed so far is published.
    """
    reader = (spark.readStream.schema(FEED_POLL).option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    polls = reader.parquet(stream_path(polls_path))
    writer = (polls.writeStream.foreachBatch(publish_writer(root, terms, kafka_servers=kafka_servers,
                                                            kafka_options=kafka_options))
              .option("checkpointLocation", f"{root}/checkpoint"))
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def read_published(spark: SparkSession, root: str) -> DataFrame:
    """Every message the publisher has written to its outbox."""
    return spark.read.parquet(f"{root}/published")


def outbox_path(root: str) -> str:
    """The outbox folder, readable as an event log (see ``read_log_stream``)."""
    return f"{root}/published"
