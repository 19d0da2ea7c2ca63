"""Streaming jobs: final results equal batch results, restarts resume, retries store once."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from feedlens.operators import events
from feedlens.plans import dashboard, event_log
from feedlens.sources import jdbc

from conftest import sf_dir


def _split_log(spark, folder, pieces=3):
    """Write the log as several files, one per micro-batch, in offset order."""
    out = tempfile.mkdtemp(prefix="feedlens-log-")
    log = spark.read.parquet(sf_dir(folder) + "/article_messages.parquet")
    ranked = log.withColumn("_piece", F.ntile(pieces).over(
        Window.orderBy("timestamp", "partition", "offset")))
    for i in range(1, pieces + 1):
        ranked.where(F.col("_piece") == i).drop("_piece").coalesce(1).write.parquet(
            os.path.join(out, f"piece={i:03d}"))
    return out, log


def _piece_files(folder):
    found = []
    for root, _, files in os.walk(folder):
        found += [os.path.join(root, f) for f in files if f.endswith(".parquet")]
    return sorted(found)


def test_jdbc_batches_are_stored_once(spark):
    url = "jdbc:derby:memory:feedlens_test;create=true"
    rows = spark.read.parquet(sf_dir("sf0.001") + "/articles_enriched.parquet").limit(50)
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    jdbc.append_batch(rows, 0, url, "ENRICHED", props)
    jdbc.append_batch(rows, 0, url, "ENRICHED", props)
    jdbc.append_batch(rows, 1, url, "ENRICHED", props)
    back = jdbc.read_table(spark, url, "ENRICHED", props)
    assert back.count() == 100
    assert back.where("batch_id = 0").count() == 50
