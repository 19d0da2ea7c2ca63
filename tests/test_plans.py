"""Plan checks: enrichment stays in the JVM and needs no shuffle; results do not
depend on how the input is partitioned."""

from __future__ import annotations

import contextlib
import io

from feedlens.operators import enrich, events, reports
from feedlens.plans import event_log, models

from conftest import sf_dir


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_enrichment_is_one_pass_without_python(spark):
    parsed = events.parsed_messages(spark.read.parquet(sf_dir("sf0.01") +
                                                       "/article_messages.parquet"))
    model = models.fitted_model(spark, sf_dir("sf0.01"))
    lexicon = spark.read.parquet(sf_dir("sf0.01") + "/sentiment_lexicon.parquet")
    plan = _plan(enrich.enrich(parsed, model, lexicon))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Join" not in plan and "Exchange" not in plan


def test_scans_read_only_needed_columns(spark):
    enriched = spark.read.parquet(sf_dir("sf0.01") + "/articles_enriched.parquet")
    plan = _plan(reports.top_sources(enriched))
    assert "ReadSchema: struct<source:string>" in plan


def test_message_reports_do_not_parse_payloads_again_in_filters(spark):
    for job in (event_log.topic_term_hourly, event_log.approx_top_sources):
        filters = [line for line in _plan(job(spark, sf_dir("sf0.01"))).splitlines()
                   if line.startswith("Condition")]
        assert filters and not any("json" in line.lower() for line in filters)


def test_sentiment_does_not_detect_languages_again_in_its_filter(spark):
    filters = [line for line in _plan(models.vader_sentiment(spark, sf_dir("sf0.01"))).splitlines()
               if line.startswith("Condition")]
    assert filters and not any("regexp" in line or "UDF" in line for line in filters)


def test_reports_do_not_depend_on_partitioning(spark):
    enriched = spark.read.parquet(sf_dir("odd") + "/articles_enriched.parquet")
    shuffled = enriched.repartition(13, "title")
    for report in (reports.sentiment_matrix, reports.source_language_mix,
                   reports.syndicated_titles, reports.english_sentiment_daily):
        a, b = report(enriched), report(shuffled)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
