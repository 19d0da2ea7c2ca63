"""Daily trends and alerts against direct computations with exact fractions."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
import re
from collections import defaultdict
from fractions import Fraction

import pytest

from feedlens.operators import trends
from feedlens.schemas import ARTICLES_ENRICHED

from conftest import sf_dir

DAY0 = dt.datetime(2026, 3, 2)


def article(day, source="s", country="A", title="t", score=None, minute=0):
    return (title, source, country, "en", "neutral", score, DAY0 + dt.timedelta(days=day, minutes=minute))


def direct_trends(rows, k=20):
    first, last = min(r.event_time for r in rows).date(), max(r.event_time for r in rows).date()
    sources = defaultdict(set)
    for r in rows:
        if r.title is not None and r.source not in (None, "unknown"):
            for word in re.findall(r"\w+", r.title.replace("_", " ")):
                sources[r.event_time.date(), word.lower()].add(r.source)
    out = {}
    for n in range(7, (last - first).days + 1):
        day, ranked = first + dt.timedelta(days=n), []
        for (other, word), names in sources.items():
            if other == day:
                base = sum(len(sources.get((day - dt.timedelta(days=j), word), ())) for j in range(1, 8)) / 7
                rise = round((len(names) - base) / math.sqrt(base + 1), 6)
                if rise > 0:
                    ranked.append((-rise, word.encode(), word, len(names), base))
        for rank, (rise, _, word, n_sources, base) in enumerate(sorted(ranked)[:k], 1):
            out[day, rank] = (word, n_sources, pytest.approx(base), pytest.approx(-rise))
    return out


@pytest.mark.parametrize("k", [3, 20])
def test_trending_words_match_a_direct_count(spark, k):
    rng = random.Random(4)
    words = ["Éclair", "solar", "WIND", "o'neill", "日本", "a1", "tax", "snake_case", "é"]
    rows = [article(rng.choice([0, 1, 2, 3, 5, 7, 8, 8, 11]), rng.choice(["a", "b", "c", "d", "unknown", None]),
                    title=rng.choice([None, "", " ".join(rng.sample(words[:8], 3))])) for _ in range(150)]
    made = spark.createDataFrame(rows + rows[:20], ARTICLES_ENRICHED)
    got = {(r.day, r["rank"]): (r.word, r.sources, r.baseline, r.rise)
           for r in trends.trending_topics_daily(made, k).collect()}
    assert got == direct_trends(made.collect(), k) and len(got) > 8


def test_combining_marks_belong_to_words(spark):
    made = spark.createDataFrame([article(0), article(7, title="Café OPENS")], ARTICLES_ENRICHED)
    assert [r.word for r in trends.trending_topics_daily(made).orderBy("rank").collect()] == ["café", "opens"]


def direct_alerts(rows):
    once = {tuple("nan" if x != x else x for x in r): r for r in rows}.values()
    first, last = min(r.event_time for r in rows).date(), max(r.event_time for r in rows).date()
    groups = defaultdict(list)
    for r in once:
        groups[r.source_country, r.event_time.date()].append(r.sentiment_score)
    out = {}
    for country in {c for c, _ in groups}:
        for n in range(7, (last - first).days + 1):
            volumes, means = [], []
            for j in range(8):
                found = groups.get((country, first + dt.timedelta(days=n - j)), [])
                scores = [Fraction(repr(x)) for x in found if x is not None and x == x]
                volumes.append(Fraction(len(found)))
                means.append(sum(scores) / len(scores) if scores else None)
            for measure, (value, *week) in (("volume", volumes), ("sentiment", means)):
                if value is None or None in week:
                    continue
                base = sum(week) / 7
                variance = sum((x - base) ** 2 for x in week) / 6
                if (value - base) ** 2 > 9 * variance:
                    out[first + dt.timedelta(days=n), country, measure] = tuple(
                        pytest.approx(x, abs=1e-9) for x in (float(value), float(base), math.sqrt(variance)))
    return out


def alerts(df):
    return {(r.day, r.source_country, r.measure): (r.value, r.baseline, r.spread) for r in trends.coverage_alerts(df).collect()}


def test_alerts_match_exact_fractions(spark):
    rng = random.Random(9)
    rows = [article(day, country=rng.choice("AB") if rng.random() < 0.9 else None, minute=k,
                    score=rng.choice([None, math.nan, 0.1, 0.1, 0.1, 0.2]))
            for day in (*range(12), 14, 15, 16) for k in range(rng.choice([3, 3, 4, 12]))]
    rows += [article(day, country="even", minute=k, score=0.1) for day in range(17) for k in range(1 + day % 3)]
    rows += [article(day, country="loud", score=0.9 if day == 9 else 0.1) for day in range(17)]
    made = spark.createDataFrame(rows + rows[::3], ARTICLES_ENRICHED)
    expected = direct_alerts(made.collect())
    assert alerts(made) == expected
    assert {x[2] for x in expected} == {"volume", "sentiment"} and ("even", "sentiment") not in {x[1:] for x in expected}
    odd = spark.read.schema(ARTICLES_ENRICHED).parquet(sf_dir("odd") + "/articles_enriched.parquet")
    assert alerts(odd) == direct_alerts(odd.collect())


def test_exactly_three_times_the_spread_is_no_alert(spark):
    # |v - S/7| = 3 * spread in whole numbers.
    week, value = next((w, v) for w in itertools.combinations_with_replacement(range(1, 9), 7) for v in range(60)
                       if len(set(w)) > 1 and 7 * v > sum(w)
                       and 2 * (7 * v - sum(w)) ** 2 == 21 * (7 * sum(x * x for x in w) - sum(w) ** 2))
    for more, found in ((0, False), (1, True)):
        rows = [article(day, minute=k) for day, n in enumerate((*week, value + more)) for k in range(n)]
        assert bool(alerts(spark.createDataFrame(rows, ARTICLES_ENRICHED))) == found


def test_short_and_empty_tables(spark):
    for rows in ([], [article(0)], [article(0), article(6)]):
        made = spark.createDataFrame(rows, ARTICLES_ENRICHED)
        assert trends.coverage_alerts(made).count() == 0 and trends.trending_topics_daily(made).count() == 0
