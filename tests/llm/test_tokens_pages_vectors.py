"""Token files, packing, page texts and vector search on rows made up for the tests."""

from __future__ import annotations

import os
import random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from feedlens.llm import nearest, packing, page_text, separator_scan, token_files
from feedlens.llm.tables import stored
from feedlens.llm.tokens import DROPPED, KEPT, Encoder
from feedlens.session import new_run_dir

TEXTS = ["Some words, and more.", None, "", "  two  spaces\n\nand\ttabs ", "don't <|endoftext|> É 日本 \x1c odd",
         "word " * 9000, "Some words, and more."]


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded(name, end):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer(name))
    plain.encode_special_tokens = True
    return [[*plain.encode(text or "", add_special_tokens=False).ids, end] for text in TEXTS]


def checksum(ids):
    return crc32(np.array(ids, np.uint32).tobytes())


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(3 * k, text, "x") for k, text in enumerate(TEXTS)],
                                 "doc_id bigint, text string, file string")


def test_words_hold_any_ids():
    rng = np.random.default_rng(2)
    for top in (1, 2, 40, 50_000, 2**32):
        for size in (0, 1, 59, 61, 2000):
            ids = (rng.integers(0, top, size) >> rng.integers(0, 20, size)).astype(np.uint32)
            words, escaped, large = token_files.encode(ids)
            assert (token_files.decode(words, size, escaped, large) == ids).all()


@pytest.mark.parametrize("name, spaces", [("word_bpe_49k.json", DROPPED), ("byte_bpe_50k.json", KEPT)])
def test_ids_do_not_depend_on_how_texts_are_cut(name, spaces):
    from tokenizers import Tokenizer

    parts = [" ", "  ", "\n", "\t", "\u00a0", "\u2003", "\x1c", "\x01", "Word", "it's", "\u0130", "e\u0301", "\u0301", "42",
             ".", ",", "!?", "\u4e2d\u6587", "<|endoftext|>"]
    rng = random.Random(3)  # made-up texts of awkward neighbours
    texts = ["\u0130.", *("".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(4000))]
    plain = Tokenizer.from_file(tokenizer(name))
    plain.encode_special_tokens = True
    got = Encoder(tokenizer(name), spaces, 7).encode(pa.array(texts, pa.large_string()))
    assert [np.frombuffer(ids, np.uint32).tolist() for ids in got] == [
        [*x.ids, 7] for x in plain.encode_batch(texts, add_special_tokens=False)]


def test_words_are_encoded_once_whatever_signs_follow():
    one = Encoder(tokenizer("byte_bpe_50k.json"), KEPT, 7)
    for text in ("so word, word! word?! word", "word; word. 42, word..."):
        one.encode(pa.array([text], pa.large_string()))
    assert sorted(one.pieces.to_pylist()) == sorted(["so", " word", "word", " 42,", ",", "!", "?!", ";", ".", "..."])


def test_token_files_round_trip(spark, documents):
    path = new_run_dir(spark, "token-files")
    token_files.write(documents, path, tokenizer("byte_bpe_50k.json"), 2)
    want = encoded("byte_bpe_50k.json", 2)
    rows = token_files.read(spark, path).orderBy("start").collect()
    assert [row.doc_id for row in rows] == [3 * k for k in range(len(TEXTS))]
    assert [np.frombuffer(row.ids, np.uint32).tolist() for row in rows] == want
    assert [row.start for row in rows] == [sum(map(len, want[:k])) for k in range(len(want))]
    assert [row.ids_crc32 for row in rows] == [checksum(ids) for ids in want]


def test_separator_scan_stitches_blocks(spark):
    rng = random.Random(1)
    rows, want = [], []
    for file in range(3):
        ids = [rng.choice([0, 5, 6, 7]) if file else 5 for _ in range(200)]
        sizes, size = [], 0
        for x in ids:
            size += 1
            if x == 0:
                sizes.append(size)
                size = 0
        want += [(file, n) for n in sizes] + [(file, size)] * bool(size)
        cuts = [0, *sorted(rng.sample(range(200), 12)), 200]
        rows += [(file, k, np.array(ids[a:b], np.uint16).tobytes()) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    rows += [(4, 0, None), (4, 1, b"")]
    blocks = spark.createDataFrame(rows, "file int, block int, ids binary")
    got = separator_scan.count_tokens(blocks, end=0).collect()
    assert sorted((row.file, row.n_tokens) for row in got) == sorted(want)
    assert separator_scan.count_tokens(blocks.limit(0), end=0).count() == 0


def test_flat_files_name_the_documents_that_end_in_a_block(spark, documents, monkeypatch):
    blocks = stored(separator_scan.flat_files(documents, tokenizer("byte_bpe_50k.json"), 50256), "flat")
    counts = {(row.file, row.block, row.place): row.n_tokens
              for row in separator_scan.count_tokens(blocks, 50256).collect()}
    got = {doc: counts[row.file, row.block, place] for row in blocks.collect() for place, doc in enumerate(row.doc_ids)}
    assert got == {3 * k: len(ids) for k, ids in enumerate(encoded("byte_bpe_50k.json", 50256))}


def test_packing_keeps_every_piece_and_fills_sequences(spark, documents):
    placed = packing.pack_documents(documents, tokenizer("word_bpe_49k.json"), capacity=64)
    rows = placed.collect()
    want = encoded("word_bpe_49k.json", 1)
    assert {(row.doc_id, row.start): row.ids_crc32 for row in rows} == {
        (3 * k, low): checksum(ids[low:low + 64]) for k, ids in enumerate(want) for low in range(0, len(ids), 64)}
    assert len({row.sequence_id for row in rows}) == -(-sum(map(len, want)) // 64)
    built = {row.sequence_id: np.frombuffer(row.ids, np.uint32).tolist() for row in packing.packed_sequences(
        documents, placed, tokenizer("word_bpe_49k.json"), capacity=64).collect()}
    for row in rows:
        assert built[row.sequence_id][row.offset:row.offset + row.length] == want[row.doc_id // 3][
            row.start:row.start + row.length]
    assert packing.pack_documents(documents.limit(0), tokenizer("word_bpe_49k.json")).count() == 0


def test_recipes_use_every_length_once():
    rng = np.random.default_rng(3)
    for capacity, most in ((10, 3), (50, 40), (200, 2)):
        counts = rng.integers(0, most, capacity + 1)
        counts[0] = 0
        used = np.zeros_like(counts)
        for parts, times in packing.recipes(counts):
            assert sum(parts) <= capacity
            for length in parts:
                used[length] += times
        assert (used == counts).all()


def test_page_text_is_the_article(spark):
    # The pages are made up.
    def page(k, body):
        return (f'<html><head><title>t</title><style>p{{}}</style></head><body><nav><a href="/">Home</a></nav>'
                f'<div id="top-{k}">Hot offer {k}</div>{body}<div class="comments"><p>First!</p></div>'
                f'<form><p>Search</p></form><footer>&copy; us</footer><script>var a="</p>";</script></body></html>')

    long = "A sentence of the article that goes on for a while. " * 5
    rows = [(k, f"https://a.example/{k}", page(k, f"<article><h1>No {k} &amp; more</h1><p>{long}<b>b</b>old\n x<p>{k}"
                                                 "</article>")) for k in range(6)]
    rows += [(7, None, None), (8, "no url", ""), (9, "https://b.example", "<p>a &lt; b<br>c<!-- gone"), (9, None, "<<p")]
    got = page_text.main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    texts = sorted((row.page_id, row.text) for row in got)
    assert texts[:6] == [(k, f"No {k} & more\n{long}bold x\n{k}") for k in range(6)]
    assert texts[6:] == [(7, ""), (8, ""), (9, "<"), (9, "a < b c")]


@pytest.mark.parametrize("around", ["article", "div"])
def test_page_text_keeps_what_differs_inside_the_article(spark, around):
    # The pages are made up.
    def page(k):
        story = f"Story {k} tells at length what happened on that day. " * 8
        return (f'<body><div class="top">Hot offer {k}</div><{around} class="post"><h1>Title {k}</h1>'
                f'<table><tr><td>Height<td>{k} m</table><section><p>{story}</section><div class="note">Summary {k}</div>'
                f'<div class="fund">Support our work</div></{around}></body>')

    rows = [(k, f"https://a.example/{k}", page(k)) for k in range(6)]
    rows += [(k, f"https://a.example/{k}", page(7)) for k in range(10, 15)]
    got = page_text.main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    for row in got:
        k = min(row.page_id, 7)
        story = ("Story %d tells at length what happened on that day. " % k * 8).strip()
        assert row.text == f"Title {k}\nHeight\n{k} m\n{story}\nSummary {k}"


def test_names_of_page_parts():
    # The pages are made up.
    def text(html):
        return "\n".join(x for _, x, _ in page_text.subtrees(html))

    for around in ('body class="single with-sidebar"', 'main class="has-header"', 'article class="topic-social-security"'):
        assert text(f"<{around}><p>Kept</{around.split()[0]}>") == "Kept"
    assert text('<article>A<ol class="comment-list"><li>no<ul><li>no</ul>no</ol>B<ul><li>C</ul>D</article>') == "A\nB\nC\nD"
    assert text('<article><p>A<p class="advert">no<p>B<p class="ad">no</p>C</article><p>D') == "A\nB\nC\nD"
    assert text('<article class="comment">no</article><article>A</article>') == "A"


def test_nearest_matches_a_full_search(spark, monkeypatch):
    monkeypatch.setattr(nearest, "UNIT_ROWS", 40)
    monkeypatch.setattr(nearest, "PIVOTS", 8)
    rng = np.random.default_rng(4)
    data = rng.normal(size=(300, 6)).round(2)
    data[100:180] = data[3]
    rows = [(k, x.tolist()) for k, x in enumerate(data)]
    odd = [(400, None), (401, [1.0, None]), (402, [float("nan")] * 6), (403, []), (None, [1.0] * 6)]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>")
    vectors = stored(nearest.whole_vectors(table, "vec_id", "embedding"), "vectors")
    got = nearest.top_k(vectors.filter("id % 5 = 0"), vectors, 10).collect()
    whole = np.floor(1024 * data).astype(np.int64)
    want = []
    for query in range(0, 300, 5):
        scores = whole @ whole[query]
        best = sorted((k for k in range(300) if k != query), key=lambda k: (-scores[k], k))[:10]
        want += [(query, rank, k, scores[k]) for rank, k in enumerate(best, 1)]
    assert sorted(map(tuple, got)) == want
    few = vectors.filter("id < 4")
    assert nearest.top_k(few, few, 10).count() == 12
    assert nearest.top_k(few.limit(0), few.limit(0), 10).count() == 0
