"""Property tests: generated inputs, checked against brute-force Python versions.

Each property collects a batch of generated examples into one DataFrame, so a few Spark
jobs cover hundreds of cases.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedlens.functions.text import mentions
from feedlens.functions.time import parse_feed_time
from feedlens.operators import sentiment
from feedlens.schemas import DEFAULT_TOPIC_TERMS

from conftest import sf_dir

SETTINGS = settings(max_examples=4, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture,
                                           HealthCheck.too_slow])

text_chars = st.characters(blacklist_categories=("Cs",), max_codepoint=0x2FFFF)


def _python_mentions(text, terms=DEFAULT_TOPIC_TERMS):
    if text is None:
        return False
    low = text.lower()
    for term in terms:
        words = [re.escape(w) for w in term.lower().split()]
        body = "(?:[^\\w]|_)+".join(words)
        if re.search(r"(?:^|[^\w]|_)(?:" + body + r")(?:[^\w]|_|$)", low):
            return True
    return False


pieces = st.sampled_from(["sustainability", "renewable", "energy", "carbon", "emissions",
                          "Renewable", "ENERGY", "un", "x", "1", " ", "  ", "-", "_", "é",
                          "\t", ",", "emission", "s", "ß", "Σ"])


@SETTINGS
@given(st.lists(st.lists(pieces, max_size=8).map("".join), min_size=1, max_size=80))
def test_topic_match_agrees_with_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, t string")
    got = {r["id"]: r["m"] for r in df.select("id", mentions(F.col("t"),
                                                             DEFAULT_TOPIC_TERMS).alias("m"))
           .collect()}
    for i, t in enumerate(texts):
        assert got[i] == _python_mentions(t), t


instants = st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2099, 1, 1))


def _render(moment, style, offset_minutes, digits):
    if style == 0:
        return moment.strftime("%Y%m%dT%H%M%SZ"), moment.replace(microsecond=0)
    frac = ""
    kept = moment.replace(microsecond=0)
    if digits:
        micro = f"{moment.microsecond:06d}"[:digits]
        frac = "." + micro
        kept = kept + dt.timedelta(microseconds=int(micro.ljust(6, "0")))
    if offset_minutes == 0 and style == 1:
        zone = "Z"
    else:
        sign = "+" if offset_minutes >= 0 else "-"
        zone = f"{sign}{abs(offset_minutes) // 60:02d}:{abs(offset_minutes) % 60:02d}"
    local = kept + dt.timedelta(minutes=offset_minutes)
    text = local.strftime("%Y-%m-%dT%H:%M:%S") + frac + zone
    return text, kept


@SETTINGS
@given(st.lists(st.tuples(instants, st.integers(0, 2), st.integers(-14 * 60, 14 * 60),
                          st.integers(0, 6)), min_size=1, max_size=80))
def test_feed_time_parse_agrees_with_python(spark, cases):
    rendered = [_render(m, style, off, digits) for m, style, off, digits in cases]
    rendered += [(" " + rendered[0][0], None), ("", None), (rendered[0][0] + " ", None)]
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(rendered)], "id long, s string")
    got = {r["id"]: r["ts"] for r in
           df.select("id", parse_feed_time(F.col("s")).alias("ts")).collect()}
    for i, (_, expected) in enumerate(rendered):
        assert got[i] == expected, rendered[i]


def _python_score(text, lexicon):
    tokens = re.findall(r"[\w'-]+", (text or "").lower().replace("_", " "))
    valence = {t: v for t, v, k in lexicon if k == "valence"}
    boost = {t: v for t, v, k in lexicon if k == "booster"}
    negs = {t for t, v, k in lexicon if k == "negation"}
    total, hits = 0, 0
    for i, tok in enumerate(tokens):
        if tok not in valence:
            continue
        hits += 1
        v = valence[tok]
        if i >= 1 and tokens[i - 1] in boost:
            v += boost[tokens[i - 1]] * (1 if v > 0 else -1 if v < 0 else 0)
        if any(i - k >= 0 and tokens[i - k] in negs for k in (1, 2, 3)):
            v *= -0.74
        total += round(v * 1_000_000)
    s = total / 1_000_000
    return round(s / math.sqrt(s * s + 15), 4), hits


words = st.sampled_from(["good", "bad", "very", "not", "never", "so", "barely", "great",
                         "awful", "the", "plan", "isn't", "win-win", "GOOD", "Not", "x"])


@SETTINGS
@given(st.lists(st.lists(words, max_size=12).map(" ".join), min_size=1, max_size=60))
def test_lexicon_score_agrees_with_python(spark, texts):
    lexicon_df = spark.read.parquet(sf_dir("sf0.01") + "/sentiment_lexicon.parquet")
    lexicon = [(r["token"], r["valence"], r["kind"]) for r in lexicon_df.collect()]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, text string")
    got = {r["id"]: (r["score"], r["hits"]) for r in
           sentiment.lexicon_scores(df, lexicon_df, ["id"]).collect()}
    for i, t in enumerate(texts):
        exp_score, exp_hits = _python_score(t, lexicon)
        assert got[i][1] == exp_hits, t
        assert abs(got[i][0] - exp_score) <= 1e-4 + 1e-12, (t, got[i], exp_score)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(-50, 50)),
                min_size=1, max_size=120),
       st.integers(1, 7))
def test_kth_smallest_agrees_with_sorting(spark, rows, width):
    from feedlens.operators.events import kth_smallest_per_group
    df = spark.createDataFrame(rows, "g string, v long")
    groups = {}
    for g, v in rows:
        groups.setdefault(g, []).append(v)
    wanted = {g: (len(vs) + 1) // 2 for g, vs in groups.items()}
    k = spark.createDataFrame(list(wanted.items()), "g string, k long")
    got = {r["g"]: r["kth"] for r in kth_smallest_per_group(df, "g", "v", k, width).collect()}
    assert got == {g: sorted(vs)[wanted[g] - 1] for g, vs in groups.items()}


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 10_000)), min_size=1,
                max_size=80, unique_by=lambda x: x),
       st.integers(1, 9))
def test_late_messages_agree_with_running_maximum(spark, cells, chunk):
    from feedlens.operators.log_audit import late_messages
    from feedlens.schemas import ENVELOPE
    base = dt.datetime(2026, 3, 2)
    by_part: dict[int, list] = {}
    rows = []
    for part, minutes in cells:
        offset = len(by_part.setdefault(part, []))
        t = base + dt.timedelta(minutes=minutes)
        by_part[part].append(t)
        rows.append((None, b"{}", "articles", part, offset, t, 0))
    expected = set()
    for part, times in by_part.items():
        high = None
        for offset, t in enumerate(times):
            if high is not None and (high - t).total_seconds() > 3600:
                expected.add((part, offset))
            high = t if high is None else max(high, t)
    df = spark.createDataFrame(rows, ENVELOPE)
    got = {(r["partition"], r["offset"]) for r in
           late_messages(df, chunk_offsets=chunk).collect()}
    assert got == expected


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from([None, b"k1", b"k2"]),
                          st.sampled_from([b"{}", b"x", b'{"a": 1}']),
                          st.integers(0, 2), st.integers(0, 30)),
                min_size=1, max_size=60))
def test_duplicate_deliveries_agree_with_grouping(spark, cells):
    from feedlens.operators.log_audit import duplicate_deliveries
    from feedlens.schemas import ENVELOPE
    base = dt.datetime(2026, 3, 2)
    rows = [(key, value, "articles", part, i, base + dt.timedelta(minutes=m), 0)
            for i, (key, value, part, m) in enumerate(cells)]
    groups: dict = {}
    for row in rows:
        groups.setdefault((row[0], row[1]), []).append(row)
    expected = set()
    for members in groups.values():
        if len(members) >= 2:
            first = min(members, key=lambda r: (r[5], r[3], r[4]))
            expected.add((first[3], first[4], len(members), first[5],
                          max(r[5] for r in members)))
    got = {(r["partition"], r["offset"], r["copies"], r["first_time"], r["last_time"])
           for r in duplicate_deliveries(spark.createDataFrame(rows, ENVELOPE)).collect()}
    assert got == expected


@SETTINGS
@given(st.lists(st.integers(0, 72 * 60), min_size=1, max_size=50))
def test_hour_gaps_agree_with_scanning_hours(spark, minutes):
    from feedlens.operators.log_audit import hourly_volume_gaps
    from feedlens.schemas import ENVELOPE
    base = dt.datetime(2026, 3, 2)
    rows = [(None, b"{}", "articles", 0, i, base + dt.timedelta(minutes=m), 0)
            for i, m in enumerate(minutes)]
    hours = {m // 60 for m in minutes}
    expected = {base + dt.timedelta(hours=h)
                for h in range(min(hours), max(hours) + 1) if h not in hours}
    got = {r["hour_start"] for r in
           hourly_volume_gaps(spark.createDataFrame(rows, ENVELOPE)).collect()}
    assert got == expected


@SETTINGS
@given(st.lists(st.datetimes(min_value=dt.datetime(1900, 1, 1),
                             max_value=dt.datetime(2100, 1, 1)), min_size=1, max_size=60))
def test_utc_formatting_agrees_with_python_in_any_session_zone(spark, moments):
    from feedlens.functions.time import format_utc_seconds
    utc = dt.timezone.utc
    df = spark.createDataFrame([(i, m.replace(tzinfo=utc)) for i, m in enumerate(moments)],
                               "id long, ts timestamp")
    spark.conf.set("spark.sql.session.timeZone", "Australia/Lord_Howe")
    try:
        got = {r["id"]: r["s"] for r in
               df.select("id", format_utc_seconds(F.col("ts")).alias("s")).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for i, m in enumerate(moments):
        assert got[i] == m.strftime("%Y-%m-%dT%H:%M:%SZ"), m
