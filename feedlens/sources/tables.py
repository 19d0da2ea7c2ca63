"""Readers for the stored tables: one Parquet dataset per table under a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from feedlens.schemas import TABLE_SCHEMAS
from feedlens.sources.sizing import spread


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` under ``data_dir`` (``<data_dir>/<name>.parquet``)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one table with its declared schema.

    The declared schema means no footer inference on the driver and a stable column
    order; column pruning and filter pushdown still reach the Parquet scan.
    """
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_spread(spark: SparkSession, data_dir: str, name: str,
                key: list[str]) -> DataFrame:
    """:func:`read_table`, hash-spread by ``key`` when the table arrives in fewer splits
    than the cluster has cores (see :func:`feedlens.sources.sizing.spread`).

    Used for tables whose rows carry heavy per-row work (JSON payloads, response
    bodies); a table stored in many files is returned as read.
    """
    return spread(read_table(spark, data_dir, name), key)


def read_table_stream(spark: SparkSession, path: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a Parquet table folder (or file) with its declared schema.

    New files that land in the folder become new micro-batches; ``max_files_per_trigger``
    bounds the size of one micro-batch (backpressure).
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
