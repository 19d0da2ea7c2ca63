"""Event-log jobs against SQL restatements, plus hand-made edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedlens.operators import events, log_audit
from feedlens.plans import event_log
from feedlens.schemas import ENVELOPE

from conftest import assert_same_rows, sf_dir

CASES = [
    (event_log.envelope_decode, event_log.ENVELOPE_DECODE_SQL),
    (event_log.event_parse, event_log.EVENT_PARSE_SQL),
    (event_log.text_assembly, event_log.TEXT_ASSEMBLY_SQL),
    (event_log.event_schema_drift, event_log.EVENT_SCHEMA_DRIFT_SQL),
    (event_log.published_time_parse, event_log.PUBLISHED_TIME_PARSE_SQL),
    (event_log.publish_to_ingest_lag, event_log.PUBLISH_TO_INGEST_LAG_SQL),
    (event_log.duplicate_delivery_report, event_log.DUPLICATE_DELIVERY_REPORT_SQL),
    (event_log.late_message_report, event_log.LATE_MESSAGE_REPORT_SQL),
    (event_log.hourly_volume_gaps, event_log.HOURLY_VOLUME_GAPS_SQL),
    (event_log.partition_offset_audit, event_log.PARTITION_OFFSET_AUDIT_SQL),
    (event_log.message_validation_quarantine, event_log.MESSAGE_VALIDATION_QUARANTINE_SQL),
    (event_log.message_quality_hourly, event_log.MESSAGE_QUALITY_HOURLY_SQL),
    (event_log.keyword_volume_hourly, event_log.KEYWORD_VOLUME_HOURLY_SQL),
    (event_log.topic_term_hourly, event_log.TOPIC_TERM_HOURLY_SQL),
    (event_log.trending_terms_hourly, event_log.TRENDING_TERMS_HOURLY_SQL),
    (event_log.approx_top_sources, event_log.APPROX_TOP_SOURCES_SQL),
    (event_log.article_snapshot_merge, event_log.ARTICLE_SNAPSHOT_MERGE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_event_log_job_matches_sql(spark, job, sql, folder):
    assert_same_rows(job(spark, sf_dir(folder)), sql, sf_dir(folder))


T0 = dt.datetime(2026, 3, 2, 12, 0, 0)


def _envelopes(spark, payloads, start=T0):
    rows = [(None, None if p is None else p.encode("utf-8"), "articles", 0, i,
             start + dt.timedelta(seconds=i), 0) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, ENVELOPE)


def test_parse_keeps_malformed_rows(spark):
    payloads = ["not json", "", None, '[{"title": "a"}]', '{"title": 42, "extra": 1}',
                '{"Title": "x"}', '{"title": "é中", "text": null}', '{"title": "cut']
    parsed = events.parsed_messages(_envelopes(spark, payloads)).orderBy("offset").collect()
    assert len(parsed) == len(payloads)
    assert [r["title"] for r in parsed] == [None, None, None, None, "42", None, "é中", None]
    assert all(r["event_time"] is not None for r in parsed)


def test_text_assembly_rules(spark):
    payloads = ['{"title": "a"}', '{"title": "a", "text": ""}', '{}',
                '{"text": "b"}', '{"title": " a ", "text": "b"}']
    rows = events.text_assembly(events.parsed_messages(_envelopes(spark, payloads)))
    assert [r[0] for r in rows.orderBy("offset").select("assembled").collect()] == \
        ["a", "a ", "", "b", " a  b"]


def test_validation_reasons(spark):
    # Payloads below are made up for the test.
    payloads = [None, "", "  \n", "not json", "[1, 2]", '{"article_id": 5}',
                '{"article_id": ""}', '{"tweet_id": "7", "Title": 1}',
                '{"article_id": "u", "title": null}', '{"article_id": "u", "title": {"a": 1}}']
    got = [r["reason"] for r in
           events.validate_messages(_envelopes(spark, payloads)).orderBy("offset").collect()]
    assert got == ["null_value", "empty", "empty", "not_json", "not_object", "bad_type",
                   "no_id", None, None, "bad_type"]


def test_published_time_formats(spark):
    df = spark.createDataFrame(
        [("20260301T205300Z",), ("2026-03-01T20:53:00Z",), ("2026-03-01T22:53:00.5+02:00",),
         ("2026-03-01T20:53:00",), (" 20260301T205300Z",), ("",), ("20261301T205300Z",)],
        "published_at string")
    from feedlens.functions.time import parse_feed_time
    got = [r[0] for r in df.select(parse_feed_time(F.col("published_at"))).collect()]
    base = dt.datetime(2026, 3, 1, 20, 53)
    assert got == [base, base, base + dt.timedelta(milliseconds=500), None, None, None, None]


def test_late_messages_use_partition_high_water(spark):
    rows = [(None, b"{}", "articles", 0, 0, T0, 0),
            (None, b"{}", "articles", 0, 1, T0 + dt.timedelta(hours=3), 0),
            (None, b"{}", "articles", 0, 2, T0 + dt.timedelta(hours=1), 0),
            (None, b"{}", "articles", 0, 3, T0 + dt.timedelta(hours=2, minutes=30), 0),
            (None, b"{}", "articles", 1, 0, T0, 0)]
    df = spark.createDataFrame(rows, ENVELOPE)
    for chunk in (1, 2, 1000):
        late = log_audit.late_messages(df, chunk_offsets=chunk).orderBy("offset").collect()
        assert [(r["offset"], r["lateness_s"]) for r in late] == [(2, 7200.0)]


def test_lower_median_is_exact(spark):
    rows = [("a", "20260302T120000Z", T0 + dt.timedelta(seconds=s)) for s in (5, 1, 9, 3)]
    rows += [(None, "20260302T120000Z", T0 + dt.timedelta(seconds=7))]
    df = spark.createDataFrame(rows, "source string, published_at string, event_time timestamp")
    got = {r["source"]: tuple(r)[1:] for r in
           events.publish_to_ingest_lag(df, bucket_seconds=2).collect()}
    assert got == {"a": (4, 1.0, 3.0, 9.0), None: (1, 7.0, 7.0, 7.0)}


def test_gaps_and_duplicates(spark):
    rows = [(None, b"x", "articles", 0, 0, T0, 0),
            (None, b"x", "articles", 1, 5, T0 + dt.timedelta(hours=3), 0),
            (b"k", b"x", "articles", 0, 1, T0 + dt.timedelta(minutes=1), 0)]
    df = spark.createDataFrame(rows, ENVELOPE)
    gaps = [r[0] for r in log_audit.hourly_volume_gaps(df).orderBy("hour_start").collect()]
    assert gaps == [T0 + dt.timedelta(hours=1), T0 + dt.timedelta(hours=2)]
    dups = [tuple(r) for r in log_audit.duplicate_deliveries(df).collect()]
    assert dups == [("articles", 0, 0, 2, T0, T0 + dt.timedelta(hours=3))]


def test_snapshot_merge_in_steps_equals_one_merge(spark, tmp_path):
    from feedlens.operators import snapshot
    parsed = events.parsed_messages(spark.read.parquet(sf_dir("odd") +
                                                       "/article_messages.parquet"))
    halfway = F.col("offset") < 900
    root = str(tmp_path / "snap")
    first = snapshot.merge(spark, root, parsed.where(halfway))
    second = snapshot.merge(spark, root, parsed)
    assert second == first + 1
    assert snapshot.merge(spark, root, parsed) == second
    stepped = snapshot.read_snapshot(spark, root)
    whole = snapshot.fold_messages(parsed).select(*snapshot.SNAPSHOT_COLUMNS)
    assert stepped.exceptAll(whole).count() == 0 and whole.exceptAll(stepped).count() == 0


def test_feed_time_rejects_near_misses(spark):
    from feedlens.functions.time import parse_feed_time
    near = ["2026-03-01T20:53:00+0200", "2026-03-01T20:53:00z", "2026-03-01T20:53:00.1234567Z",
            "2026-03-01 20:53:00Z", "2026-02-30T20:53:00Z", "20260301T2053Z", "20260301t205300Z",
            "2026-3-01T20:53:00Z"]
    df = spark.createDataFrame([(s,) for s in near], "s string")
    assert [r[0] for r in df.select(parse_feed_time(F.col("s"))).collect()] == [None] * len(near)


def test_invalid_utf8_is_not_json_and_decodes_with_replacement(spark):
    # Deliberately corrupted bytes, made up for the test.
    rows = [(None, b'{"article_id": "\xff\xfe"}', "articles", 0, 0, T0, 0)]
    df = spark.createDataFrame(rows, ENVELOPE)
    assert events.validate_messages(df).first()["reason"] == "not_json"
    assert events.decode_envelope(df).first()["json_str"] == '{"article_id": "��"}'


def test_snapshot_takes_messages_in_any_order_and_in_overlapping_pieces(spark, tmp_path):
    from feedlens.operators import snapshot
    parsed = events.parsed_messages(spark.read.parquet(sf_dir("sf0.001") + "/article_messages.parquet"))
    root = str(tmp_path / "snapshot")
    for piece in ("offset >= 40", "offset BETWEEN 10 AND 50", "offset % 2 = 0", "true", "offset < 5"):
        snapshot.merge(spark, root, parsed.where(piece))
    got = snapshot.read_snapshot(spark, root)
    whole = snapshot.fold_messages(parsed).select(*snapshot.SNAPSHOT_COLUMNS)
    assert got.exceptAll(whole).count() == 0 and whole.exceptAll(got).count() == 0
