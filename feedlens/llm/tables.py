"""Intermediate tables and partition counts shared by the corpus operators."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.session import new_run_dir
from feedlens.sources.tables import table_path

#: Keys that a join may broadcast at most because many rows hold them.
HOT_KEYS = 100_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and return the table read back.

    This cuts the lineage: a lost executor costs the tasks it ran, never the steps
    before the table, and several later steps can read it without computing it again.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of the folder ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def join_by_frequency(rows: DataFrame, keyed: DataFrame, key: list[str], n: str) -> DataFrame:
    """Join ``rows`` to ``keyed``, where one key may hold a large share of all rows.

    ``keyed`` has each key once, with ``n``, the number of rows that hold it.  The keys
    above a hundred-thousandth of all these rows number below a hundred thousand, so
    they are broadcast and their rows stay where they are; the rest is shuffled.  Both
    tables are read twice and should be stored.
    """
    least = (keyed.agg(F.sum(n)).first()[0] or 0) // HOT_KEYS + 1
    hot = F.broadcast(keyed.filter(F.col(n) >= least))
    others = rows.join(F.broadcast(hot.select(*key)), key, "left_anti")
    return rows.join(hot, key).unionByName(others.join(keyed.filter(F.col(n) < least), key))


def parts_for(rows: int, per_part: int, spark: SparkSession) -> int:
    """Partitions that hold about ``per_part`` rows each, at least one per core."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(rows / per_part))
