"""Dashboard and enriched-table reports against SQL restatements, plus ordering rules."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedlens.operators import reports
from feedlens.plans import dashboard
from feedlens.schemas import ARTICLES_ENRICHED

from conftest import assert_same_rows, sf_dir

CASES = [
    (dashboard.volume_per_minute, dashboard.VOLUME_PER_MINUTE_SQL),
    (dashboard.hourly_sentiment_trend, dashboard.HOURLY_SENTIMENT_TREND_SQL),
    (dashboard.sentiment_matrix, dashboard.SENTIMENT_MATRIX_SQL),
    (dashboard.sentiment_by_source, dashboard.SENTIMENT_BY_SOURCE_SQL),
    (dashboard.sentiment_overall, dashboard.SENTIMENT_OVERALL_SQL),
    (dashboard.top_languages, dashboard.TOP_LANGUAGES_SQL),
    (dashboard.top_sources, dashboard.TOP_SOURCES_SQL),
    (dashboard.source_language_mix, dashboard.SOURCE_LANGUAGE_MIX_SQL),
    (dashboard.country_sentiment, dashboard.COUNTRY_SENTIMENT_SQL),
    (dashboard.daily_source_volume, dashboard.DAILY_SOURCE_VOLUME_SQL),
    (dashboard.english_sentiment_daily, dashboard.ENGLISH_SENTIMENT_DAILY_SQL),
    (dashboard.unknown_language_rate_daily, dashboard.UNKNOWN_LANGUAGE_RATE_DAILY_SQL),
    (dashboard.enriched_duplicate_rows, dashboard.ENRICHED_DUPLICATE_ROWS_SQL),
    (dashboard.syndicated_titles, dashboard.SYNDICATED_TITLES_SQL),
    (dashboard.syndication_first_source, dashboard.SYNDICATION_FIRST_SOURCE_SQL),
    (dashboard.sentiment_label, dashboard.SENTIMENT_LABEL_SQL),
    (dashboard.coverage_alerts, dashboard.COVERAGE_ALERTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, job, sql, folder):
    assert_same_rows(job(spark, sf_dir(folder)), sql, sf_dir(folder))


def _rows(spark, rows):
    return spark.createDataFrame(rows, ARTICLES_ENRICHED)


T0 = dt.datetime(2026, 3, 2, 12, 0, 0)


def test_breakdowns_sum_to_row_count(spark):
    enriched = spark.read.parquet(sf_dir("odd") + "/articles_enriched.parquet")
    total = enriched.count()
    for df, col in [(reports.sentiment_overall(enriched), "count"),
                    (reports.volume_per_minute(enriched), "articles"),
                    (reports.hourly_sentiment_trend(enriched), "count"),
                    (reports.country_sentiment(enriched), "articles"),
                    (reports.daily_source_volume(enriched), "articles")]:
        assert df.agg(F.sum(col)).first()[0] == total


def test_matrix_leaves_missing_labels_null(spark):
    df = _rows(spark, [("a", "s", "c", "en", "positive", 0.5, T0),
                       ("b", "s", "c", "en", "positive", 0.5, T0 + dt.timedelta(minutes=5)),
                       ("c", "s", "c", "en", "mixed", 0.5, T0 + dt.timedelta(hours=1))])
    rows = reports.sentiment_matrix(df).collect()
    assert [tuple(r) for r in rows] == [
        (T0, None, None, 2), (T0 + dt.timedelta(hours=1), None, None, None)]


def test_sentiment_by_source_orders_null_last(spark):
    df = _rows(spark, [("a", None, "c", "en", "neutral", None, T0),
                       ("a", "b", "c", "en", "neutral", None, T0),
                       ("a", "B", "c", "en", "positive", 0.3, T0),
                       ("a", "b", "c", "en", "positive", 0.3, T0),
                       ("a", "b", "c", "en", "positive", 0.3, T0)])
    rows = [tuple(r) for r in reports.sentiment_by_source(df).collect()]
    assert rows == [("B", "positive", 1), ("b", "positive", 2), ("b", "neutral", 1),
                    (None, "neutral", 1)]


def test_top_k_breaks_ties_by_lower_key(spark):
    rows = []
    for i in range(17):
        rows += [("t", f"s{i:02d}", "c", f"l{i:02d}", "neutral", None, T0)] * (20 - i)
    rows += [("t", "s99", "c", "l99", "neutral", None, T0)] * 5  # ties with l15
    df = _rows(spark, rows)
    langs = reports.top_languages(df).collect()
    assert len(langs) == 15 and langs[-1]["detected_lang"] == "l14"
    tied = reports.top_languages(df, k=16).collect()
    assert tied[-1]["detected_lang"] == "l15"
    null_src = _rows(spark, [("t", None, "c", "en", "neutral", None, T0),
                             ("t", "z", "c", "en", "neutral", None, T0)])
    assert [tuple(r) for r in reports.top_sources(null_src, k=1).collect()] == [("z", 1)]


def test_sentiment_label_thresholds(spark):
    df = _rows(spark, [(None, None, None, "en", "x", v, T0)
                       for v in (0.05, 0.0499, -0.0499, -0.05, None, float("nan"))])
    got = {(None if r[0] is None else ("nan" if r[0] != r[0] else r[0])): r[1]
           for r in reports.sentiment_labels(df).collect()}
    assert got == {0.05: "positive", 0.0499: "neutral", -0.0499: "neutral",
                   -0.05: "negative", None: "neutral", "nan": "neutral"}


def test_syndicated_titles_normalises_white_space(spark):
    df = _rows(spark, [("Big News  today ", "a", None, "en", "neutral", None, T0),
                       ("big news today", "b", None, "en", "neutral", None, T0),
                       ("big news today", "unknown", None, "en", "neutral", None, T0),
                       ("big​news today", "c", None, "en", "neutral", None, T0),
                       ("Untitled", "a", None, "en", "neutral", None, T0),
                       ("untitled", "b", None, "en", "neutral", None, T0)])
    rows = [tuple(r) for r in reports.syndicated_titles(df).collect()]
    assert rows == [("big news today", 2, 3, T0)]
