"""The lasting service and its running totals, with restarts and retried batches."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from feedlens.operators import panels, reports
from feedlens.sources import jdbc
from feedlens.streaming import service
from feedlens.streaming.totals import RunningTotals

from conftest import sf_dir

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def panel(rows, name, *columns):
    return Counter(tuple(r[c] for c in (*columns, "articles")) for r in rows if r.panel == name)


def same(rows, enriched):
    """The panels equal the reports over all stored rows."""
    for name, report, columns in [
            ("volume_per_minute", reports.volume_per_minute, ["time"]),
            ("hourly_sentiment_trend", reports.hourly_sentiment_trend, ["time", "sentiment"]),
            ("sentiment_by_source", reports.sentiment_by_source, ["source", "sentiment"]),
            ("sentiment_overall", reports.sentiment_overall, ["sentiment"]),
            ("top_languages", reports.top_languages, ["detected_lang"]),
            ("top_sources", reports.top_sources, ["source"])]:
        assert panel(rows, name, *columns) == Counter(map(tuple, report(enriched).collect())), name


def test_panels_equal_the_reports(spark):
    enriched = spark.read.parquet(sf_dir("odd") + "/articles_enriched.parquet")
    # Totals of parts add up to those of the whole.
    parts = enriched.randomSplit([1.0, 2.0], seed=1)
    totals = panels.add_up(panels.count_views(parts[0]).unionByName(panels.count_views(parts[1])))
    same(panels.panel_rows(totals).collect(), enriched)
    assert panels.panel_rows(panels.count_views(enriched.limit(0))).count() == 0


def test_totals_stay_right_and_few_files_stay(spark):
    root = tempfile.mkdtemp(prefix="feedlens-totals-")

    def kept():
        return RunningTotals(root, "name string, articles bigint",
                             lambda df: df.groupBy("name").agg(F.sum("articles").alias("articles")), merge_every=3)

    def batch(n):
        return spark.createDataFrame([("all", 1), (f"b{n % 2}", n)], "name string, articles bigint")

    totals = kept()
    assert totals.read(spark).count() == 0
    for n in range(14):
        before = totals.read(spark)
        totals.add(batch(n), n)
        totals.add(batch(n), n)  # a retry
        assert {r.name: r.articles for r in before.collect()}.get("all", 0) in (n, n + 1)
        if n == 7:
            totals = kept()  # a restart
            totals.add(batch(n), n)
    assert {r.name: r.articles for r in totals.read(spark).collect()} == {"all": 14, "b0": 42, "b1": 49}
    stored = [x for x in os.listdir(f"{root}/changes") if x.startswith("batch_id=")]
    # What the object before the restart wrote stays; of the others only the latest.
    assert len([x for x in stored if int(x[9:]) > 7]) <= 5
    assert len([x for x in os.listdir(f"{root}/totals") if int(x[2:]) > 7]) <= 2
