"""A keyed table holding the latest version of every article seen on the event log.

The table lives under one root folder as numbered versions (``v=00000001`` ...).  A
merge reads the newest complete version, folds in the new messages and writes the next
version; readers always see a complete version.  Beside the rows, each version stores
an offset ledger: the ranges of offsets merged per log partition.  Messages inside them
are skipped, so merging the same messages again leaves the table unchanged, and messages
may arrive in any order and in overlapping pieces: backfills and replays lose nothing.
A retried merge that wrote the same version number rewrites identical content.
The ledger is written after the rows, so a version counts only once both are complete.

Rows: ``article_id, title, source, source_country, published_at, first_time,
last_time, versions`` plus the position of the latest message
(``latest_time, latest_partition, latest_offset``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.sources.sizing import broadcast_if_small
from feedlens.sources.versions import latest_version, version_path, write_version

LATEST_FIELDS = ("title", "source", "source_country", "published_at")
#: Offsets of a log partition that the ledger looks at together.
CHUNK_OFFSETS = 1_000_000
SNAPSHOT_COLUMNS = ("article_id", *LATEST_FIELDS, "first_time", "last_time", "versions")


def _latest_struct(time_col: str, part_col: str, offset_col: str) -> F.Column:
    return F.struct(F.col(time_col).alias("t"), F.col(part_col).alias("p"),
                    F.col(offset_col).alias("o"), *[F.col(c) for c in LATEST_FIELDS])


def fold_messages(parsed: DataFrame) -> DataFrame:
    """Per article: latest values by largest (timestamp, partition, offset), time range
    and number of messages.  Messages without an article id are ignored."""
    keyed = parsed.where(F.col("article_id").isNotNull() & (F.col("article_id") != ""))
    folded = keyed.groupBy("article_id").agg(
        F.max(_latest_struct("event_time", "partition", "offset")).alias("_l"),
        F.min("event_time").alias("first_time"), F.max("event_time").alias("last_time"),
        F.count(F.lit(1)).alias("versions"))
    return _flatten(folded)


def _flatten(folded: DataFrame) -> DataFrame:
    return folded.select("article_id", *[F.col(f"_l.{c}").alias(c) for c in LATEST_FIELDS],
                         "first_time", "last_time", "versions",
                         F.col("_l.t").alias("latest_time"),
                         F.col("_l.p").alias("latest_partition"),
                         F.col("_l.o").alias("latest_offset"))


def combine(old: DataFrame, new: DataFrame) -> DataFrame:
    """Merge two snapshots of disjoint messages: the later latest version wins."""
    both = old.unionByName(new)
    folded = both.groupBy("article_id").agg(
        F.max(_latest_struct("latest_time", "latest_partition", "latest_offset")).alias("_l"),
        F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time"),
        F.sum("versions").cast("long").alias("versions"))
    return _flatten(folded)


def merged_ranges(rows: DataFrame) -> DataFrame:
    """``topic, partition, chunk, low, high``: the unbroken runs of offsets in ``rows``.

    Offsets are looked at in chunks, so a long log partition is no single group.
    """
    offsets = rows.select("topic", "partition", F.expr(f"offset div {CHUNK_OFFSETS}").alias("chunk"),
                          "offset").distinct()
    order = Window.partitionBy("topic", "partition", "chunk").orderBy("offset")
    return (offsets.withColumn("run", F.col("offset") - F.row_number().over(order))
            .groupBy("topic", "partition", "chunk", "run")
            .agg(F.min("offset").alias("low"), F.max("offset").alias("high")).drop("run"))


def joined_ranges(ranges: DataFrame) -> DataFrame:
    """Put ranges of a chunk that follow each other without a gap together."""
    order = Window.partitionBy("topic", "partition", "chunk").orderBy("low")
    starts = F.coalesce((F.col("low") > F.lag("high").over(order) + 1).cast("int"), F.lit(0))
    return (ranges.withColumn("new", starts).withColumn("run", F.sum("new").over(order))
            .groupBy("topic", "partition", "chunk", "run")
            .agg(F.min("low").alias("low"), F.max("high").alias("high")).drop("run"))


def unmerged(parsed: DataFrame, ledger: DataFrame) -> DataFrame:
    """Messages whose offset lies in none of the ledger's ranges.

    A log read in order has one range per chunk, so the ledger is usually small enough
    to be broadcast; its size is checked.
    """
    seen = broadcast_if_small(ledger.withColumnsRenamed({"topic": "_lt", "partition": "_lp"}))
    return parsed.join(seen, (F.col("topic") == F.col("_lt")) & (F.col("partition") == F.col("_lp"))
                       & (F.expr(f"offset div {CHUNK_OFFSETS}") == F.col("chunk"))
                       & F.col("offset").between(F.col("low"), F.col("high")), "left_anti")


def merge(spark: SparkSession, root: str, parsed: DataFrame,
          version: int | None = None) -> int:
    """Upsert parsed messages into the snapshot under ``root``; return the version written.

    ``version`` defaults to one above the newest complete version; a streaming caller
    passes its micro-batch id so that a retried batch rewrites the same version.  When
    every message is already in the ledger, nothing is written and the current version
    is returned.
    """
    current = latest_version(spark, root, "ledger", below=version)
    new_rows = parsed
    old_rows = ledger = None
    if current is not None:
        old_rows = spark.read.parquet(version_path(root, "rows", current))
        ledger = spark.read.parquet(version_path(root, "ledger", current))
        new_rows = unmerged(parsed, ledger)
        if version is None and new_rows.isEmpty():
            return current
    target = version if version is not None else (current or 0) + 1
    folded = fold_messages(new_rows)
    rows = folded if old_rows is None else combine(old_rows, folded)
    batch_ledger = merged_ranges(new_rows)
    if ledger is not None:
        batch_ledger = joined_ranges(ledger.unionByName(batch_ledger))
    write_version(rows, root, "rows", target)
    write_version(batch_ledger, root, "ledger", target)
    return target


def read_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The newest complete version of the snapshot, in the public column layout."""
    current = latest_version(spark, root, "ledger")
    if current is None:
        raise FileNotFoundError(f"no snapshot version under {root}")
    return spark.read.parquet(version_path(root, "rows", current)).select(*SNAPSHOT_COLUMNS)
