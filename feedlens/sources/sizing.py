"""Broadcast only what is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Default row limit for broadcasting a lookup table such as a model or a lexicon.
BROADCAST_ROW_LIMIT = 2_000_000
#: Byte budget for a broadcast lookup table; callers turn it into a row limit from the
#: table's row width.
BROADCAST_BYTES = 256 * 1024 * 1024


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast join when ``df`` has at most ``max_rows`` rows.

    The count is one cheap job over a lookup table.  Past the limit the table is left
    unhinted, so Spark plans a shuffle join (and AQE may still broadcast at run time if
    the real size turns out small).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def spread(df: DataFrame, key: list[str], factor: int = 2) -> DataFrame:
    """Hash-spread ``df`` by ``key`` when it has fewer partitions than the cluster has
    cores (a small file or micro-batch), so per-row work uses every core; inputs that
    already arrive in many splits are returned unchanged, with no shuffle."""
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        parts = df.rdd.getNumPartitions()
    except Exception:
        return df
    if parts < cores:
        return df.repartition(cores * factor, *key)
    return df
