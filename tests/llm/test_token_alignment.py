"""Token alignment against a comparison of all token pairs, on texts made up for the test."""

from __future__ import annotations

import os
from collections import Counter
from hashlib import sha256

import pytest

from feedlens.llm import token_alignment

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = os.path.join(FOLDER, "byte_bpe_50k.tiktoken"), os.path.join(FOLDER, "piece_bpe_32k.model")

TEXTS = [None, "", " ", "word", "the the the thinnest threshold", "Señor Müller's  naïve café\n\n\tcosts 12,345 €",
         "日本語のテキスト and 😀 emoji", "a symbol ▁ that stands for a space", "<|endoftext|> is text, </s> too",
         "x" * 3000, "line\r\nline\x00\x1c end ", "the the the thinnest threshold", "  two  spaces   three"]


def spans(tokens):
    """(first byte, end) of every token."""
    at, out = 0, []
    for token in tokens:
        out.append((at, at + len(token)))
        at += len(token)
    return out


@pytest.fixture(scope="module")
def expected():
    import sentencepiece
    from tokenizers import Tokenizer

    a_model = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    # The byte-level alphabet: printable bytes stand for themselves, the others come behind 255.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [k for k in range(256) if k not in shown]
    plain = [chr(k) if k in shown else chr(256 + hidden.index(k)) for k in range(256)]

    def a_bytes(k):
        return bytes(plain.index(c) for c in a_model.id_to_token(k))

    def b_bytes(k):
        piece = b_model.id_to_piece(k)
        return bytes([int(piece[3:5], 16)]) if b_model.is_byte(k) else piece.replace("▁", " ").encode()

    rows, links = [], Counter()
    for text in TEXTS:
        a = a_model.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_model.encode(text) if text else []
        a_parts, b_parts = [a_bytes(k) for k in a], [b_bytes(k) for k in b]
        if not text or b"".join(a_parts) != (" " + text).encode() or b"".join(b_parts) != (" " + text).encode():
            rows.append(([], [], [], ""))
            continue
        a_spans, b_spans = spans(a_parts), spans(b_parts)
        met = [(a[i], b[j]) for i, (low, high) in enumerate(a_spans) for j, (x, y) in enumerate(b_spans)
               if low < y and x < high]
        links.update(met)
        groups, low = [], 0
        for cut in sorted({y for _, y in a_spans} & {y for _, y in b_spans}):
            groups.append("|".join(",".join(str(k) for k, (_, y) in zip(ids, places) if low < y <= cut)
                                   for ids, places in ((a, a_spans), (b, b_spans))))
            low = cut
        rows.append((a, b, met, ";".join(groups)))
    most = Counter()
    for (_, k), n in links.items():
        most[k] = max(most[k], n)
    return [(None if k == 3 else k // 2, len(a), len(b), len(groups.split(";")) if groups else 0, len(met),
             sum(links[x] == most[x[1]] for x in met), sum(links[x] for x in met),
             groups and sha256(groups.encode()).hexdigest(), groups) for k, (a, b, met, groups) in enumerate(rows)]


def test_alignment_matches_all_token_pairs(spark, expected):
    docs = spark.createDataFrame([(None if k == 3 else k // 2, x, 1, "x") for k, x in enumerate(TEXTS)],
                                 "doc_id bigint, text string, block int, pairs string").repartition(4)
    got = token_alignment.align_tokenizers(docs, *FILES, with_groups=True)
    assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "groups"]
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(expected, key=repr)
    assert sum(row[1] == 0 for row in expected) == 3 and any("," in row[-1] for row in expected)


def test_very_long_white_space(spark):
    text = " " * 1_000_000 + "end"
    row, = token_alignment.align_tokenizers(spark.createDataFrame([(1, text)], "doc_id bigint, text string"), *FILES).collect()
    assert row.n_a > 0 and row.n_links >= max(row.n_a, row.n_b)


def test_texts_without_tokens(spark):
    schema = "doc_id bigint, text string"
    assert token_alignment.align_tokenizers(spark.createDataFrame([], schema), *FILES).count() == 0
    row, = token_alignment.align_tokenizers(spark.createDataFrame([(1, None)], schema), *FILES).collect()
    assert tuple(row) == (1, 0, 0, 0, 0, 0, 0, "")
