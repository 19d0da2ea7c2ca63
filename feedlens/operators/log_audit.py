"""Audits and volume reports over the raw event log.

These jobs watch the producers and the log itself: repeated deliveries, late records,
ingestion gaps, offset continuity, validation outcomes, keyword and topic volumes, and
sketch-based distinct counts for very large logs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.text import topic_pattern
from feedlens.functions.time import HOUR, hour_utc, seconds_between
from feedlens.schemas import DEFAULT_TOPIC_TERMS, MESSAGE_KEY

KEY = list(MESSAGE_KEY)


def duplicate_deliveries(messages: DataFrame) -> DataFrame:
    """Messages delivered more than once with identical key and payload bytes.

    One row per group of copies (NULL keys equal each other): the first copy's
    ``topic, partition, offset`` by smallest ``(timestamp, partition, offset)``, the
    number of copies and the first and last record times.  Partial aggregation folds
    copies inside each task, so even a hot group ships one row per task.
    """
    first = F.min(F.struct("timestamp", "partition", "offset", "topic"))
    groups = (messages.where(F.col("value").isNotNull())
              .groupBy("key", "value")
              .agg(first.alias("first"), F.count(F.lit(1)).alias("copies"),
                   F.max("timestamp").alias("last_time"))
              .where(F.col("copies") >= 2))
    return groups.select(F.col("first.topic").alias("topic"),
                         F.col("first.partition").alias("partition"),
                         F.col("first.offset").alias("offset"), "copies",
                         F.col("first.timestamp").alias("first_time"), "last_time")


def late_messages(messages: DataFrame, threshold_seconds: float = 3600.0,
                  chunk_offsets: int = 1_000_000) -> DataFrame:
    """Messages whose record time is more than ``threshold`` behind their partition.

    ``high_water`` is the largest timestamp among earlier offsets of the same log
    partition.  A log partition can hold a large share of the log, so it is cut into
    chunks of ``chunk_offsets`` offsets: the running maximum is taken inside each chunk
    in parallel and combined with the maximum of all earlier chunks, which comes from a
    small per-chunk table.  The first message of a partition is never late.
    """
    part = ["topic", "partition"]
    rows = messages.select(*KEY, "timestamp").withColumn(
        "_chunk", F.floor(F.col("offset") / F.lit(chunk_offsets)))
    chunk_max = rows.groupBy(*part, "_chunk").agg(F.max("timestamp").alias("_cmax"))
    earlier = Window.partitionBy(*part).orderBy("_chunk").rowsBetween(
        Window.unboundedPreceding, -1)
    prefix = chunk_max.select(*[F.col(c).alias(f"_p_{c}") for c in part],
                              F.col("_chunk").alias("_p_chunk"),
                              F.max("_cmax").over(earlier).alias("_before"))
    within = Window.partitionBy(*part, "_chunk").orderBy("offset").rowsBetween(
        Window.unboundedPreceding, -1)
    running = rows.withColumn("_inside", F.max("timestamp").over(within))
    joined = running.join(prefix, (F.col("topic") == F.col("_p_topic"))
                          & (F.col("partition") == F.col("_p_partition"))
                          & (F.col("_chunk") == F.col("_p_chunk")), "left")
    high = F.greatest(F.col("_inside"), F.col("_before"))
    return (joined.select(*KEY, F.col("timestamp").alias("event_time"),
                          high.alias("high_water"))
            .withColumn("lateness_s", seconds_between(F.col("high_water"), F.col("event_time")))
            .where(F.col("lateness_s") > F.lit(float(threshold_seconds)))
            .select(*KEY, "event_time", "high_water", "lateness_s"))


def hourly_volume_gaps(messages: DataFrame) -> DataFrame:
    """UTC hours between the first and last message hour that hold no message at all.

    The present hours are a small aggregate; the full hour range is generated from its
    bounds and anti-joined, so the work grows with the time span, not the row count.
    """
    present = messages.select(hour_utc(F.col("timestamp")).alias("hour_start")).distinct()
    bounds = present.agg(F.min("hour_start").alias("lo"), F.max("hour_start").alias("hi"))
    every = bounds.where(F.col("lo").isNotNull()).select(F.explode(
        F.sequence("lo", "hi", F.expr(f"INTERVAL {HOUR} SECONDS"))).alias("hour_start"))
    return every.join(present, "hour_start", "left_anti")


def partition_offset_audit(messages: DataFrame) -> DataFrame:
    """Per log partition: row count, offset range, offsets missing inside it, time range."""
    audit = messages.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.count_distinct("offset").alias("_distinct"),
        F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time"))
    return audit.select(
        "topic", "partition", "messages", "min_offset", "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("_distinct")).alias("missing"),
        "first_time", "last_time")


def message_quality_hourly(validated: DataFrame) -> DataFrame:
    """Messages per UTC hour and validation outcome ('valid' or the quarantine reason)."""
    return (validated.groupBy(hour_utc(F.col("event_time")).alias("hour_start"),
                              F.coalesce(F.col("reason"), F.lit("valid")).alias("reason"))
            .agg(F.count(F.lit(1)).alias("messages")))


def keyword_volume_hourly(parsed: DataFrame) -> DataFrame:
    """Social-post messages per UTC hour and tracking keyword, with distinct posts."""
    return (parsed.where(F.col("keyword").isNotNull())
            .groupBy(hour_utc(F.col("event_time")).alias("hour_start"), "keyword")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_distinct("tweet_id").alias("posts")))


def topic_term_hourly(parsed: DataFrame, terms: Sequence[str] = DEFAULT_TOPIC_TERMS
                      ) -> DataFrame:
    """Messages per UTC hour mentioning each topic term in their title or text.

    Title and text are lower-cased once in their own projection; each term is then a
    regex test on those columns, and the terms found are counted.
    """
    lowered = parsed.select(hour_utc(F.col("event_time")).alias("hour_start"),
                            F.lower("title").alias("_t"), F.lower("text").alias("_x"))
    hits = []
    for term in terms:
        pattern = topic_pattern([term])
        found = (F.coalesce(F.col("_t").rlike(pattern), F.lit(False))
                 | F.coalesce(F.col("_x").rlike(pattern), F.lit(False)))
        hits.append(F.when(found, F.lit(term)))
    # The filter stays behind the explode: on the array it would move below the parse and
    # read every payload again for each term.
    return (lowered.select("hour_start", F.explode(F.array(*hits)).alias("term"))
            .where(F.col("term").isNotNull())
            .groupBy("hour_start", "term").agg(F.count(F.lit(1)).alias("messages")))


def trending_terms_hourly(parsed: DataFrame, span: int = 24, factor: float = 2.0,
                          terms: Sequence[str] = DEFAULT_TOPIC_TERMS) -> DataFrame:
    """Hours that mention a topic term more than ``factor`` times its trailing mean.

    The mean covers the ``span`` hours before, silent ones included.  Hours with less than
    that behind them in the log are not judged.  Only the hourly counts, one row per hour
    and term, are ordered by time.
    """
    seconds = F.unix_seconds("hour_start")
    before = Window.partitionBy("term").orderBy(seconds).rangeBetween(-span * HOUR, -1)
    hourly = topic_term_hourly(parsed, terms).withColumn(
        "trailing_mean", F.coalesce(F.sum("messages").over(before), F.lit(0)) / F.lit(float(span)))
    start = parsed.agg(F.unix_seconds(hour_utc(F.min("event_time"))).alias("_start"))
    return (hourly.join(F.broadcast(start), seconds >= F.col("_start") + span * HOUR)
            .where(F.col("messages") > F.lit(float(factor)) * F.col("trailing_mean"))
            .select("hour_start", "term", "messages", "trailing_mean"))


def approx_distinct_articles_hourly(parsed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC hour: exact message count and a HyperLogLog++ estimate of distinct articles.

    The estimate is capped by the message count, which it can never truly exceed.
    """
    with_id = parsed.where(F.col("article_id").isNotNull() & (F.col("article_id") != ""))
    hourly = (with_id.groupBy(hour_utc(F.col("event_time")).alias("hour_start"))
              .agg(F.count(F.lit(1)).alias("messages"),
                   F.approx_count_distinct("article_id", rsd).alias("_est")))
    return hourly.select("hour_start", "messages",
                         F.least(F.col("_est"), F.col("messages")).alias("articles_est"))


def heavy_hitter_sources(parsed: DataFrame, support: float = 0.01) -> DataFrame:
    """Sources carrying at least ``support`` of all messages that name a source.

    Counts come from a two-step hash aggregate: each task folds its rows into one
    counter per source before the shuffle, so the cost is that of a sketch while the
    counts stay exact.  Their total is one row, which every task receives.
    """
    # Messages without a source count as 0 and go here: a filter on the source itself
    # would move below the parse and read every payload again.
    counts = (parsed.groupBy("source").agg(F.count("source").alias("count_est"))
              .where(F.col("count_est") > 0))
    total = counts.agg(F.sum("count_est").alias("_n"))
    return (counts.join(F.broadcast(total), F.col("count_est") >= F.lit(support) * F.col("_n"))
            .select("source", "count_est"))


def quarantine_split(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid messages and quarantined messages (with their reason) as two frames."""
    good = validated.where(F.col("reason").isNull()).drop("reason")
    bad = validated.where(F.col("reason").isNotNull())
    return good, bad
