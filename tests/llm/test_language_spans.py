"""Language spans: labelling against a search of all paths, and texts made up for the test."""

from __future__ import annotations

import itertools
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedlens.llm import language_spans

PARTS = {"en": "the of and ing tion that wh er", "fr": "le eau que ment oi ç é de",
         "ru": "ов про сть ени на ко", "el": "της και ου ων θε"}


def prose(rng, lang, n):
    parts = PARTS[lang].split()
    return " ".join("".join(rng.choices(parts, k=rng.randrange(1, 4))) for _ in range(n))


def test_labels_are_the_best_path(monkeypatch):
    monkeypatch.setattr(language_spans, "SWITCH", 2.0)
    rng = np.random.default_rng(3)
    sizes = [0, 1, 5, 7, 0, 6, 7, 2, 7, 7, 7, 0]
    bounds = np.concatenate(([0], np.cumsum(sizes)))
    scores = rng.normal(size=(bounds[-1], 3)) * rng.choice([0.3, 3], size=(bounds[-1], 1))

    def worth(path, some):
        return sum(some[t, x] for t, x in enumerate(path)) - 2.0 * sum(a != b for a, b in itertools.pairwise(path))

    labels = language_spans.label(scores, bounds)
    changes = 0
    for low, high in itertools.pairwise(bounds):
        some, got = scores[low:high], labels[low:high].tolist()
        best = max(worth(path, some) for path in itertools.product(range(3), repeat=int(high - low)))
        assert worth(got, some) == pytest.approx(best)
        changes += sum(a != b for a, b in itertools.pairwise(got))
    assert changes > 3


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [(lang, prose(rng, lang, 40)) for lang in PARTS for _ in range(60)] + [(None, "x y"), ("en", None), ("en", "")]
    return language_spans.train(spark.createDataFrame(rows, "lang string, text string"), sample=30)


def test_mixed_texts_get_spans(spark, model):
    rng = random.Random(2)
    text = f"{prose(rng, 'fr', 30)}\n{prose(rng, 'en', 60)} 12 {prose(rng, 'ru', 20)}"
    odd = [None, "", " \n", "12 34 !", "https://", "中文", prose(rng, "el", 1) * 2000, text * 3, "the"]
    docs = spark.createDataFrame([(k // 2, x, "en", 1.0) for k, x in enumerate([text, *odd])],
                                 "doc_id bigint, text string, lang string, score double").coalesce(1)
    got = language_spans.identify(docs, model).collect()
    assert [row.doc_id for row in got] == [k // 2 for k in range(10)]
    assert [x.lang for x in got[0].spans] == ["fr", "en", "ru"]
    assert abs(got[0].spans[1].start - 30) <= 2 and abs(got[0].spans[1].end - 90) <= 2
    assert got[0].lang_pred == "en" and 0 < got[0].score < 0.8
    assert [row.lang_pred for row in got[1:5]] == ["und"] * 4 and got[1].score == 0 and got[1].spans == []
    assert got[5].lang_pred == "en"  # letters of the web address
    assert got[6].lang_pred in PARTS  # a script that no language has
    assert got[7].lang_pred == "el" and len(got[8].spans) == 9


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id bigint, text string, lang string")
    nothing = language_spans.train(docs)
    assert [(x.lang_pred, x.score) for x in language_spans.identify(docs, nothing).collect()] == [("und", 0.0)]
    assert language_spans.identify(docs.limit(0), nothing).count() == 0


def test_held_out_documents(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = language_spans.identify(docs, language_spans.train(docs, ~held_out)).join(
        docs.select("doc_id", "lang"), "doc_id").filter(held_out)
    right, n = found.select(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 100 and right / n > 0.98
