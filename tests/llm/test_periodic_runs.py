"""Periodic runs against a search that tries every period, on texts made up for the test."""

from __future__ import annotations

import random
from hashlib import sha256

import numpy as np
import pytest

from feedlens.llm import periodic_runs


def direct_runs(words):
    """(start, period, length) of every run, by comparing words at every distance."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        same = [words[i] == words[i + q] for i in range(len(words) - q)] + [False]
        start = 0
        for i, equal in enumerate(same):
            if not equal:
                if i - start + q >= max(6, 4 * q) and i > start:
                    found.setdefault((start, i + q), q)
                start = i + 1
    return sorted((a, q, b - a) for (a, b), q in found.items())


def made_texts():
    rng = random.Random(7)
    texts = [None, "", " \n\t", "one", "a a a a a", "a a a a a a", "A a A a A a", "x y x y x y x y",
             "na " * 9000, "a b a b a b a b a b a b", " lead  a\ta\na\x0ba\x0ca\ra\x1ca "]
    for _ in range(150):
        words = [rng.choice("abcdefgh") * rng.randrange(1, 3) for _ in range(rng.randrange(60))]
        for _ in range(rng.randrange(4)):
            root = [rng.choice("abc") for _ in range(rng.randrange(1, 40))]
            size = int(len(root) * rng.uniform(2, 9))
            words += (root * 10)[:size] + [rng.choice("abcxyz") for _ in range(rng.randrange(5))]
        texts.append(" ".join(words))
    return texts + texts[-3:]


@pytest.mark.parametrize("tile", [(64, 4096), (2, 1)])
def test_runs_match_all_periods(monkeypatch, tile):
    monkeypatch.setattr(periodic_runs, "TILE_BOUNDARIES", tile[0])
    monkeypatch.setattr(periodic_runs, "TILE_WORDS", tile[1])
    for text in made_texts():
        words = [hash(x) % 1000 for x in (text or "").encode().split()][:600]
        stitched = {}
        for q, start, end in sorted(periodic_runs.fragments(np.array([-9, *words, -8]), len(words))):
            same = stitched.setdefault(q, [])
            if same and same[-1][1] >= start + q:
                same[-1] = (same[-1][0], max(end, same[-1][1]))
            else:
                same.append((start, end))
        assert sorted((a - 1, q, b - a) for q, same in stitched.items() for a, b in same) == direct_runs(words)


def test_whole_texts(spark):
    texts = made_texts()
    docs = spark.createDataFrame([(k // 2, x, k, "x") for k, x in enumerate(texts)],
                                 "doc_id bigint, text string, row bigint, period string").repartition(3)
    got = sorted(map(tuple, periodic_runs.find_runs(docs).select(
        "doc_id", "n_words", "runs", "collapsed", "collapsed_sha256").collect()), key=repr)
    expected = []
    for k, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = [(0, 1, 9000)] if len(words) == 9000 else direct_runs(words)
        dropped = {i for start, q, size in runs for i in range(start + q, start + size)}
        left = " ".join(x.decode() for i, x in enumerate(words) if i not in dropped)
        expected.append((k // 2, len(words), runs, left, sha256(left.encode()).hexdigest()))
    assert [(a, b, [tuple(x) for x in c], d, e) for a, b, c, d, e in got] == sorted(expected, key=repr)
    only_sums = periodic_runs.find_runs(docs, with_text=False)
    assert sorted(x.collapsed_sha256 for x in only_sums.collect()) == sorted(x[-1] for x in expected)


def test_report_names_the_longest_run(spark):
    docs = spark.createDataFrame([(1, "a b a b a b a b c c c c c c c c"), (2, "plain"), (None, None)],
                                 "doc_id bigint, text string")
    rows = {x.doc_id: x for x in periodic_runs.report(periodic_runs.find_runs(docs, with_text=False)).collect()}
    assert tuple(rows[1])[1:6] == (2, 0, 8, 2, 4000)
    assert rows[1].runs_sha256 == sha256(b"0,8,2\n8,8,1\n").hexdigest()
    assert rows[1].collapsed_sha256 == sha256(b"a b c").hexdigest()
    nothing = sha256(b"").hexdigest()
    assert tuple(rows[2])[1:7] == (0, None, None, None, None, nothing)
    assert tuple(rows[None])[1:] == (0, None, None, None, None, nothing, nothing)


def test_no_documents(spark):
    assert periodic_runs.find_runs(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
