"""The published sentiment rules, one worked example each; lexicon and texts are made up."""

from __future__ import annotations

import math

import pytest

from feedlens.operators import sentiment

LEXICON = [("good", 2.0, "valence"), ("bad", -2.5, "valence"), ("die", -3.0, "valence"), (":)", 2.2, "valence"),
           (":-(", -1.5, "valence"), ("very", 0.293, "booster"), ("slightly", -0.293, "booster"), ("not", None, "negation"),
           ("never", None, "negation"), ("without", None, "negation")]

#: Text and the sum of valences behind its score.
RULES = {
    None: 0, "": 0, "plain words": 0, "a good day": 2.0, "Sales rose :)": 2.2, "Sales fell :-(": -1.5, "(good), they say.": 2.0,
    "a GOOD day": 2.0 + 0.733, "A GOOD DAY": 2.0, "very good": 2.293, "slightly bad": -2.5 + 0.293,
    "very odd good": 2.0 + 0.293 * 0.95, "very very good": 2.0 + 0.293 + 0.293 * 0.95, "a VERY good day": 2.0 + 0.293 + 0.733,
    "not good": 2.0 * -0.74, "not a good day": 2.0 * -0.74, "not such an odd good": 2.0, "isn't good": 2.0 * -0.74,
    "never so good": 2.0 * 1.25, "never was this good": 2.0 * 1.25, "never good": 2.0 * -0.74, "without doubt good": 2.0,
    "without any good": 2.0 * -0.74, "least good": 2.0 * -0.74, "at least good": 2.0, "a view to die for": 3.0,
    "good but bad": 1.0 - 3.75, "good!": 2.292, "good!!!!!!": 2.0 + 4 * 0.292, "bad!": -2.792, "good?": 2.0, "good??": 2.36,
    "good?????": 2.96, "plain!!!": 0}


def test_each_rule(spark):
    lexicon = spark.createDataFrame(LEXICON, "token string, valence double, kind string")
    texts = spark.createDataFrame([(k, x) for k, x in enumerate(RULES)], "id int, text string")
    got = {r.id: r.score for r in sentiment.vader_scores(texts, lexicon, ["id"]).collect()}
    for k, (text, s) in enumerate(RULES.items()):
        assert got[k] == pytest.approx(s / math.sqrt(s * s + 15), abs=1e-4), text
