"""Spark session defaults and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every feedlens job relies on.  UTC keeps hour and day buckets identical on
#: every cluster; AQE re-plans shuffles at run time and splits skewed join partitions.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "feedlens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the feedlens defaults.

    ``master`` is left to ``spark-submit`` when None.  ``conf`` overrides the defaults,
    e.g. ``{"spark.sql.shuffle.partitions": "2000"}`` on a large cluster.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, stream state and intermediate tables.

    It is read from ``spark.checkpoint.dir``.  Only a local-mode session without that
    setting (tests, a laptop) gets a private temporary folder; on a cluster the setting
    is required, because executors must all see the same path and a machine-local
    folder would be lost with its executor.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if not root:
        existing = spark.sparkContext._jsc.sc().getCheckpointDir()
        if existing.isDefined():
            root = existing.get()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder (HDFS, S3, ...) on a cluster")
        root = tempfile.mkdtemp(prefix="feedlens-checkpoints-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of a job."""
    return os.path.join(checkpoint_root(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")
