"""Operators on documents against brute-force versions, on rows made up for the tests."""

from __future__ import annotations

import itertools
import math
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feedlens.llm import decontamination, interpolated_lm, line_templates, ngram_join, toxicity
from feedlens.llm.components import components

#: Columns that clash with names the operators use inside.
SCHEMA = "doc_id bigint, text string, node int, line string, cut int, step string, n_chars bigint"


def made(spark, texts):
    """Documents with the ids 0, 1, ... and extra columns."""
    return spark.createDataFrame(
        [(k, text, k, "x", None, "y", len(text or "")) for k, text in enumerate(texts)], SCHEMA)


def prose(seed, n):
    rng = random.Random(seed)
    return [" ".join(f"w{rng.randrange(5000)}" for _ in range(60)) for _ in range(n)]


def test_components_match_union_find(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(45)] + [(100 + k, 101 + k) for k in range(20)]
    parent = {x: x for edge in edges for x in edge}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    linked = {x for a, b in edges if a != b for x in (a, b)}
    got = components(spark.createDataFrame([*edges, (None, 3)], "a bigint, b bigint")).collect()
    assert sorted(map(tuple, got)) == sorted((x, root(x)) for x in linked)
    assert components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_near_duplicates_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "SLICE_MEMBERS", 7)
    rng = random.Random(5)
    texts = prose(1, 12)
    for base in texts[:3]:
        for _ in range(12):
            words = base.split()
            for _ in range(rng.randrange(4)):
                words[rng.randrange(len(words))] = f"new{rng.randrange(999)}"
            texts.append(" ".join(words))
    texts += [texts[0], texts[0], None, "", " \n", "two words", "two words", "odd", "word " * 3000]

    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(text) for text in texts]
    links, parent = Counter(), list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            links[a] += 1
            links[b] += 1
            low, high = sorted((parent[a], parent[b]))
            parent = [low if x == high else x for x in parent]
    docs = made(spark, texts)
    got = {row.doc_id: row for row in ngram_join.near_duplicates(docs).collect()}
    assert {k: (row.class_id, row.n_links) for k, row in got.items()} == {
        k: (parent[k], links[k]) for k in range(len(texts))}
    assert all(row.class_size == parent.count(row.class_id) for row in got.values())
    kept = ngram_join.one_of_each_class(docs)
    assert kept.columns == docs.columns
    assert sorted(row.doc_id for row in kept.collect()) == sorted(set(parent))


def test_near_duplicates_of_nothing_and_of_repeated_rows(spark):
    assert ngram_join.near_duplicates(made(spark, [])).count() == 0
    docs = made(spark, ["one two three four five six"])
    twice = docs.union(docs).union(docs.withColumn("doc_id", F.lit(None).cast("bigint")))
    assert [tuple(row) for row in ngram_join.near_duplicates(twice).collect()] == [(0, 0, 2, 1)] * 2
    assert sorted(str(row.doc_id) for row in ngram_join.one_of_each_class(twice).collect()) == ["0", "None"]


@pytest.mark.parametrize("words", ["one two", "one two three"])
def test_near_duplicates_of_a_few_words_in_all(spark, words):
    docs = made(spark, [words, words.upper()]).coalesce(1)
    for some, links in ((docs.limit(1), 0), (docs, 1)):
        got = ngram_join.near_duplicates(some).select("class_id", "n_links").collect()
        assert [tuple(row) for row in got] == [(0, links)] * (links + 1)


def test_one_of_each_class_of_a_few_words_in_all(spark):
    docs = made(spark, ["one two", "One Two", None]).coalesce(1)
    assert sorted(row.doc_id for row in ngram_join.one_of_each_class(docs).collect()) == [0, 2]


def test_one_of_each_class_of_single_words_among_longer_texts(spark):
    docs = made(spark, [*prose(11, 30), "Thistle.", "thistle.\n\n", "Other.", prose(11, 1)[0]])
    assert sorted(row.doc_id for row in ngram_join.one_of_each_class(docs).collect()) == [*range(31), 32]


def test_recurring_lines_are_cut_and_copies_stay(spark):
    own = prose(2, 40)
    texts = [f"{text}\nPosted by user{k} on 3 May in our forum\nAll rights reserved by us" if k < 20 else text
             for k, text in enumerate(own)]
    texts += [f"{own[30]}\n{own[31]}"] * 15 + [None, "", "\n\n", "All rights reserved by us"]
    docs = made(spark, texts)
    got = line_templates.drop_recurring_lines(docs)
    assert got.columns == [*docs.columns, "dropped_lines"]
    rows = {row.doc_id: row for row in got.collect()}
    assert [rows[k].text for k in range(40)] == own
    assert [rows[k].dropped_lines for k in (0, 19, 20)] == [2, 2, 0]
    assert {rows[k].text for k in range(40, 55)} == {texts[40]}
    assert [rows[k].text for k in range(55, 59)] == [None, "", "\n\n", ""]
    assert line_templates.drop_recurring_lines(made(spark, [])).count() == 0


def test_a_recurring_line_is_cut_whatever_its_words_hash_to(spark):
    rng = random.Random(29)
    notes = [" ".join("".join(rng.choices("abcdefghij", k=10)) for _ in range(4)) for _ in range(60)]
    texts = [f"{' '.join(f'ownwordnumber{rng.randrange(10**9)}' for _ in range(20))}\n{note}"
             for note in notes for _ in range(12)]
    got = line_templates.drop_recurring_lines(made(spark, texts)).collect()
    assert [row.doc_id for row in got if row.dropped_lines != 1] == []


def english(rng, n):
    """Made-up words of the lengths of English ones."""
    return " ".join("".join(rng.choices("etaoinshrdlu", k=rng.choice([2, 3, 3, 4, 5, 7, 8, 10]))) for _ in range(n))


def test_footers_of_several_lines_are_cut_from_short_texts(spark):
    rng = random.Random(31)
    footers = ["\n".join(english(rng, 8) for _ in range(6)) for _ in range(5)]
    own = [english(rng, 36) for _ in range(300)]
    got = line_templates.drop_recurring_lines(made(spark, [f"{t}\n{footers[k % 5]}" for k, t in enumerate(own)]))
    assert {row.doc_id: row.text for row in got.collect()} == dict(enumerate(own))


def test_large_groups_of_copies_neither_hide_a_line_nor_lose_their_text(spark):
    rng = random.Random(37)
    line = "Licensed to the readers of this page"
    own = [english(rng, 80) for _ in range(60)]
    copied = [english(rng, 40) for _ in range(5)]

    def near_copy():
        words = [text.split() for text in copied]
        for _ in range(4):
            rng.choice(words)[rng.randrange(40)] = english(rng, 1)
        return "\n".join(" ".join(w) for w in words)

    near = [near_copy() for _ in range(600)]
    exact = ["\n".join(copied)] * 600
    texts = own + near + exact
    got = line_templates.drop_recurring_lines(made(spark, [f"{text}\n{line}" for text in texts]))
    assert {row.doc_id: row.text for row in got.collect()} == dict(enumerate(texts))


def test_short_lines_with_several_fields_are_cut(spark):
    own = prose(41, 60)
    texts = [f"{text}\nposted by user{k} on {k % 28}\nPage {k} of {k + 9}\n{k}" for k, text in enumerate(own)]
    got = line_templates.drop_recurring_lines(made(spark, texts)).collect()
    assert {row.doc_id: row.text for row in got} == {k: f"{text}\n{k}" for k, text in enumerate(own)}


def test_benchmark_passages_are_found_despite_substitutions(spark):
    items, own = prose(7, 4), prose(8, 6)
    changed = items[1].split()
    changed[5] = changed[20] = changed[33] = "other"
    texts = [own[0], f"{own[1]} {items[0].upper()}, {own[2]}", " ".join(changed), items[2][:len(items[2]) // 2],
             f"{own[3]} {' '.join(items[3].split()[:10])} {own[4]}", None, "", own[5] * 50]
    benchmark = spark.createDataFrame([*enumerate(items), (9, None), (10, "too short to count")],
                                      "item_id bigint, text string")
    docs = made(spark, texts)
    found = decontamination.contaminated(docs, benchmark)
    assert sorted((row.doc_id, row.item_id) for row in found.collect()) == [(1, 0), (2, 1), (3, 2)]
    clean = decontamination.without_contaminated(docs, benchmark)
    assert clean.columns == docs.columns
    assert sorted(row.doc_id for row in clean.collect()) == [0, 4, 5, 6, 7]
    assert decontamination.contaminated(docs, benchmark.limit(0)).count() == 0


def test_short_benchmark_items_are_found_wherever_words_are_substituted(spark):
    # For each length, every choice of as many substitutions as a fifth of the words.
    items, texts, want = [], [], []
    for size in (4, 7, 8, 10, 11, 12, 15, 16, 20):
        words = [f"i{size}w{k}" for k in range(size)]
        places = list(itertools.combinations(range(size), size // 5 if size >= 8 else 0))
        for changed in places[::max(1, len(places) // 300)] + [(3, 7, 11)] * (size == 15):
            want.append((len(texts), len(items)))
            texts.append("before " + " ".join("other" if k in changed else w for k, w in enumerate(words)) + " after")
        items.append(" ".join(words))
    want.append((len(texts), len(items)))
    texts += ["Yes, indeed", "yes indeed it is", "i7w0 i7w1 i7w2 other i7w4 i7w5 i7w6"]
    items.append("yes indeed")
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id bigint, text string")
    found = decontamination.contaminated(made(spark, texts), benchmark).collect()
    assert sorted((row.doc_id, row.item_id) for row in found) == want


def test_toxicity_learns_words_from_document_labels(spark):
    # The offensive words are made up.
    rng, texts, labels = random.Random(4), [], []
    for k in range(400):
        sentences = [" ".join(f"w{rng.randrange(300)}" for _ in range(8)) for _ in range(6)]
        toxic = int(k % 4 == 0)
        if toxic:
            sentences[rng.randrange(6)] += rng.choice([" grobble", " snarkish"])
        texts.append(". ".join(sentences))
        labels.append((k, toxic))
    docs = made(spark, [*texts, None, "", "grobble"])
    table = spark.createDataFrame([*labels, (0, None), (None, 1), (5000, 1)], "doc_id bigint, toxic int")
    model = toxicity.train(docs, table, F.col("doc_id") % 5 != 0)
    rows = {row.doc_id: row for row in toxicity.score(docs, model).collect()}
    assert all((rows[k].score >= 0.5) == (k % 4 == 0) for k in range(0, 400, 5))
    assert all(re.search("grobble|snarkish", rows[k].sentence) for k in range(0, 400, 20))
    assert [rows[k].score for k in (400, 401)] == [0, 0] and rows[400].sentence is None
    kept = toxicity.keep_below(docs, model, 0.5)
    assert kept.columns == docs.columns and kept.filter("doc_id >= 400").count() == 2
    nothing = toxicity.train(docs, table.limit(0))
    assert toxicity.score(docs, nothing).filter("score >= 0.5").count() == 0


def test_toxicity_does_not_come_from_length(spark):
    # The offensive word is made up.
    rng = random.Random(12)

    def text(n, toxic=False):
        cut = [" ".join(f"w{rng.randrange(300)}" for _ in range(8)) for _ in range(n)]
        cut[n // 2] += " grobble" * toxic
        return ". ".join(cut)

    short = [text(6, k % 4 == 0) for k in range(400)]
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(400)], "doc_id bigint, toxic int")
    model = toxicity.train(made(spark, short), labels)
    clean = text(32_000)
    assert len(clean) > 1_000_000
    assert toxicity.keep_below(made(spark, [clean, text(200, True)]), model, 0.5).select("doc_id").collect() == [(0,)]

    long = made(spark, [text(1_700, k % 4 == 0) for k in range(80)])
    assert long.filter(F.length("text") <= 50_000).count() == 0
    learned = toxicity.train(long, labels)
    assert toxicity.keep_below(made(spark, ["grobble", "w1 w2"]), learned, 0.5).select("doc_id").collect() == [(1,)]


def test_toxicity_trains_in_a_few_bytes_for_each_character():
    # The offensive word is made up.
    rng = random.Random(13)
    texts = [" ".join(f"word{rng.randrange(50_000)}" for _ in range(3_000)) + ". grobble" * (k % 4 == 0)
             for k in range(500)]
    batch = pa.RecordBatch.from_pydict(
        {"text": texts, "chars": list(map(len, texts)), "toxic": [int(k % 4 == 0) for k in range(500)]})
    tracemalloc.start()
    model, = toxicity._fit_rows(iter([batch]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.frombuffer(model["weights"][0].as_py(), np.float32).any()
    assert peak < 12 * sum(map(len, texts))


def test_likelihoods_match_counts_and_beat_single_words(spark):
    rng, texts = random.Random(6), []
    for _ in range(120):
        word, words = 0, []
        for _ in range(80):
            word = (3 * word + rng.randrange(3)) % 200
            words.append(f"W{word}")
        texts.append(" ".join(words))
    texts += [None, "", "\t", "never seen before", "É é É"]
    docs = made(spark, texts)
    rows = interpolated_lm.score(docs.union(docs.limit(1)), F.col("doc_id") % 7 != 2).collect()
    assert len(rows) == len(texts)
    lower = str.maketrans({chr(k): chr(k + 32) for k in range(65, 91)})
    tokens = [[*re.findall(r"[^ \t-\r]+", (text or "").translate(lower)), "\n"] for text in texts]
    counts = Counter(word for k, words in enumerate(tokens) if k % 7 != 2 for word in words)
    total = sum(counts.values())
    for row in rows:
        words = tokens[row.doc_id]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(words), sum(word in counts for word in words), total)
        assert row.base_score == pytest.approx(
            sum(math.log10((counts[word] + 1) / (total + len(counts) + 1)) for word in words), rel=1e-6)
    held_out = [row for row in rows if not row.trained_on and row.doc_id < 120]
    assert sum(row.score for row in held_out) > 0.7 * sum(row.base_score for row in held_out)


def test_likelihoods_know_what_follows_rare_words(spark):
    rng = random.Random(13)
    texts = [" ".join(f"w{rng.randrange(400)}" for _ in range(1_000)) for _ in range(400)]
    for k in range(0, 400, 8):  # each of these pairs stands in three of 400,000 places
        for copy in range(1, 4):
            texts[k + copy] += f" rare{k} next{k}"
    kept = " ".join(f"rare{k} next{k}" for k in range(0, 400, 8))
    mixed = " ".join(f"rare{k} next{(k + 8) % 400}" for k in range(0, 400, 8))
    docs = made(spark, [*texts, kept, mixed])
    rows = {row.doc_id: row for row in interpolated_lm.score(docs, F.col("doc_id") < 400).collect()}
    assert rows[400].base_score == pytest.approx(rows[401].base_score)
    assert rows[400].score > rows[401].score + 50 * 3
