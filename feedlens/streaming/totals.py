"""Running totals that each micro-batch adds to.

Layout under one root folder::

    changes/batch_id=N/      totals of micro-batch N alone, stored once
    totals/v=N/              totals of all batches up to N, made every few batches

Readers add the newest whole version and the changes behind it, so a batch costs as much as
its own counts, not as much as the history.  A batch that is retried finds its change stored
and adds nothing.  Old files are removed one version late, so a reader that has just listed
them can finish; only files written since this object was made are ever removed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.sources.store import write_batch
from feedlens.sources.versions import exists, latest_version, remove, version_path, write_version

#: Batches after which all totals are written anew.
MERGE_EVERY = 20


class RunningTotals:
    """Totals kept under ``root``; ``add_up`` merges partial totals of the columns ``schema``."""

    def __init__(self, root: str, schema: str, add_up: Callable[[DataFrame], DataFrame],
                 merge_every: int = MERGE_EVERY):
        self.root, self.schema, self.add_up, self.merge_every = root.rstrip("/"), schema, add_up, merge_every
        self.changes: dict[int, str] = {}
        self.versions: dict[int, str] = {}

    def add(self, counts: DataFrame, batch_id: int) -> None:
        """Add the totals of micro-batch ``batch_id``, unless an earlier attempt did."""
        spark = counts.sparkSession
        known = latest_version(spark, self.root, "totals")
        if known is not None and batch_id <= known:
            return
        if write_batch(counts.coalesce(1), f"{self.root}/changes", batch_id):
            self.changes[batch_id] = f"{self.root}/changes/batch_id={batch_id}"
        if (batch_id + 1) % self.merge_every == 0:
            self._merge(spark, batch_id, known)

    def _merge(self, spark: SparkSession, batch_id: int, before: int | None) -> None:
        self.versions[batch_id] = write_version(self.read(spark).coalesce(1), self.root, "totals", batch_id)
        if before is None:
            return
        # Readers of the version before still need what lies behind it.
        for kept, oldest in ((self.changes, before), (self.versions, before - 1)):
            for n in [n for n in kept if n <= oldest]:
                remove(spark, kept.pop(n))

    def read(self, spark: SparkSession) -> DataFrame:
        """All totals so far."""
        version = latest_version(spark, self.root, "totals")
        parts = spark.createDataFrame([], self.schema)
        if version is not None:
            parts = parts.unionByName(spark.read.schema(self.schema).parquet(version_path(self.root, "totals", version)))
        if exists(spark, f"{self.root}/changes"):
            changes = spark.read.schema(f"{self.schema}, batch_id bigint").parquet(f"{self.root}/changes")
            later = changes.where(F.col("batch_id") > (-1 if version is None else version))
            parts = parts.unionByName(later.drop("batch_id"))
        return self.add_up(parts)
