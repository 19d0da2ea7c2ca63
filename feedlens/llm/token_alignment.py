"""Which tokens of two tokenizers cover the same text.

Token A and token B of a text are linked where their bytes overlap.  Places where both
tokenizers end a token cut the text into groups.  How often two ids are linked in the whole
corpus tells which id of one vocabulary stands for an id of the other.

Texts are aligned in blocks of two megabytes as Arrow columns.  The lists of ids are
flattened beside the number of their document, running sums of token sizes give the byte at
which each token ends, and a full join of both tokenizers on these ends has a row for each
link.  Every block counts its own id pairs; Spark adds the counts up and sends each block the
totals of the pairs it holds.  So neither texts nor links are shuffled by id, where the pairs
of frequent words would meet.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from feedlens.llm.tables import stored
from feedlens.llm.words import steps

#: Text bytes of a block; a longer text is a block of its own.
BLOCK_BYTES = 2 << 20
#: How the byte-level vocabulary splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_NUMBERS = ("doc_id", "n_a", "n_b", "n_groups", "n_links")
_ROW = pa.schema([(k, pa.int64()) for k in ("block", *_NUMBERS)]
                 + [("groups_sha256", pa.string()), ("groups", pa.string()), ("links", pa.binary())]
                 + [(k, pa.list_(pa.int64())) for k in ("pairs", "counts")])


@cache
def byte_tokenizer(path: str):
    """Tokenizer of a ``.tiktoken`` rank file, and the bytes of every id."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}), pa.array(tokens)


def byte_ids(model, text: str) -> np.ndarray:
    """Ids of a text without special tokens."""
    try:
        return model.encode_to_numpy(text)
    except ValueError:  # the library's pattern gives up on hundreds of thousands of spaces in a row
        import regex

        return np.array([k for x in regex.findall(SPLIT, text) for k in model._encode_single_piece(x)], np.uint32)


@cache
def piece_tokenizer(path: str):
    """Tokenizer of a sentencepiece model, and the bytes of every id."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    return model, pa.array([bytes([int(model.id_to_piece(k)[3:5], 16)]) if model.is_byte(k)
                            else model.id_to_piece(k).replace("▁", " ").encode() for k in ids])


def lists(ids: list) -> pa.ListArray:
    """Lists of ids as one Arrow column."""
    bounds = np.concatenate(([0], np.cumsum([len(x) for x in ids]))).astype(np.int32)
    flat = np.concatenate(ids) if ids and isinstance(ids[0], np.ndarray) else np.fromiter(
        chain.from_iterable(ids), np.int32, int(bounds[-1]))
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(flat.astype(np.int32)))


def joined(values: pa.Array, bounds: np.ndarray, separator: str | bytes) -> pa.Array:
    """Strings joined between each two bounds."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), values), separator)


def ends(ids: pa.ListArray, tokens: pa.Array, name: str) -> pa.Table:
    """Byte of the column at which every token ends, and the place of the token."""
    sizes = pc.binary_length(tokens).take(ids.flatten())
    return pa.table({"end": pc.cumulative_sum(sizes.cast(pa.int64())), name: pa.array(np.arange(len(sizes)))})


def align(a: pa.ListArray, a_tokens: pa.Array, b: pa.ListArray, b_tokens: pa.Array) -> pa.Table:
    """Links of two tokenisations of the same texts, in order: places ``a`` and ``b`` of the
    linked tokens, the row ``doc`` of their text, and ``cut`` where both end."""
    found = ends(a, a_tokens, "a").join(ends(b, b_tokens, "b"), "end", join_type="full outer", use_threads=False)
    found = found.take(pa.array(np.argsort(found["end"].to_numpy(), kind="stable"))).combine_chunks()
    cut = pc.and_(pc.is_valid(found["a"]), pc.is_valid(found["b"]))
    # A token that ends later covers all ends before its own.
    a_place, b_place = pc.fill_null_backward(found["a"]), pc.fill_null_backward(found["b"])
    return pa.table({"a": a_place, "b": b_place, "doc": pc.list_parent_indices(a).take(a_place), "cut": cut})


def _blocks(batches: Iterator[pa.RecordBatch], a_file: str, b_file: str, with_groups: bool
            ) -> Iterator[pa.RecordBatch]:
    (a_model, a_tokens), (b_model, b_tokens) = byte_tokenizer(a_file), piece_tokenizer(b_file)
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        for part in steps(batch, size=BLOCK_BYTES):
            texts = part.column("text").to_pylist()
            a = lists([byte_ids(a_model, " " + x) if x else np.zeros(0, np.uint32) for x in texts])
            b = lists(b_model.encode(texts, num_threads=1))
            # Texts that a tokenizer changes have no places to compare.
            spaced = pa.array([b" " + x.encode() if x else b"" for x in texts])
            whole = pc.and_(*(pc.equal(joined(tokens.take(ids.flatten()), ids.offsets.to_numpy(), b""), spaced)
                              for ids, tokens in ((a, a_tokens), (b, b_tokens))))
            a, b = (pc.if_else(whole, ids, pa.scalar([], ids.type)) for ids in (a, b))
            links = align(a, a_tokens, b, b_tokens)
            a_ids, b_ids, doc = a.flatten(), b.flatten(), links["doc"].to_numpy()
            cuts = links.filter(links["cut"])
            a_names, b_names = (joined(ids.cast(pa.string()), np.append(0, cuts[name].to_numpy() + 1), ",")
                                for ids, name in ((a_ids, "a"), (b_ids, "b")))
            n_groups = np.bincount(cuts["doc"].to_numpy(), minlength=len(texts))
            groups = joined(pc.binary_join_element_wise(a_names, b_names, "|"), np.append(0, np.cumsum(n_groups)), ";")
            pairs = pc.bit_wise_or(pc.shift_left(a_ids.take(links["a"]).cast(pa.int64()), 32),
                                   b_ids.take(links["b"]).cast(pa.int64())).combine_chunks().dictionary_encode()
            counts = pa.table({"pair": pairs.indices}).group_by("pair", use_threads=False).aggregate(
                [([], "count_all")]).sort_by("pair")
            n_links = np.bincount(doc, minlength=len(texts))
            places = pairs.indices.to_numpy().astype(np.int32)
            out = {"block": [number] * len(texts), "doc_id": part.column("doc_id"), "n_a": pc.list_value_length(a),
                   "n_b": pc.list_value_length(b), "n_groups": n_groups, "n_links": n_links,
                   "groups_sha256": [x and sha256(x.encode()).hexdigest() for x in groups.to_pylist()],
                   "groups": groups if with_groups else [None] * len(texts),
                   "links": [x.tobytes() for x in np.split(places, np.cumsum(n_links)[:-1])]}
            yield pa.RecordBatch.from_pydict(
                {k: out[k] if k in out else [None] * len(texts) for k in _ROW.names}, _ROW)
            own = {"block": number, "pairs": pairs.dictionary.to_pylist(), "counts": counts["count_all"].to_pylist()}
            yield pa.RecordBatch.from_pylist([own], _ROW)
            number += 1


def aligned_blocks(documents: DataFrame, a_file: str, b_file: str, with_groups: bool = False) -> DataFrame:
    """Aligned texts, written once: a row for each document, and one for each block with the
    id pairs linked in it and their counts.  ``links`` has the place of the pair of each link
    in that list, as 32-bit numbers."""
    return stored(documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        lambda batches: _blocks(batches, a_file, b_file, with_groups), from_arrow_schema(_ROW)),
        "token-alignment")


def id_links(blocks: DataFrame) -> DataFrame:
    """``pair, n_links, best``: links of every pair of ids in all blocks, and whether no other
    A id has more links with the same B id.  A pair is the A id times 2**32 plus the B id."""
    total = blocks.select(F.explode(F.arrays_zip("pairs", "counts")).alias("x")).groupBy(
        F.col("x.pairs").alias("pair")).agg(F.sum("x.counts").alias("n_links"))
    b_id = F.col("pair").bitwiseAND(0xFFFFFFFF)
    # One row for each id of a vocabulary, whatever the size of the corpus.
    most = total.groupBy(b_id.alias("b_id")).agg(F.max("n_links").alias("most"))
    return total.join(F.broadcast(most), b_id == F.col("b_id")).select(
        "pair", "n_links", (F.col("n_links") == F.col("most")).alias("best"))


def _add_links(documents: pa.Table, pairs: pa.Table) -> pa.Table:
    """Add the corpus-wide counts of their links to the documents of one block."""
    order = np.argsort(pairs["place"].to_numpy())
    links = np.frombuffer(b"".join(documents["links"].to_pylist()), np.int32)
    bounds = np.append(0, np.cumsum(documents["n_links"].to_numpy()))
    for name, column in (("n_best", "best"), ("count_sum", "n_links")):
        counts = pairs[column].to_numpy()[order].astype(np.int64)[links]
        documents = documents.append_column(name, pa.array(np.diff(np.append(0, np.cumsum(counts))[bounds])))
    return documents.select([*_NUMBERS, "n_best", "count_sum", "groups_sha256", *documents.column_names[7:-3]])


def align_tokenizers(documents: DataFrame, a_file: str, b_file: str, with_groups: bool = False) -> DataFrame:
    """Alignment of every text under two tokenizers, one row for each row of ``documents``.

    ``a_file`` is a ``.tiktoken`` rank file of a byte-level vocabulary, ``b_file`` a
    sentencepiece model.  Both encode the text behind one space; names of special tokens are
    ordinary text.  Returns ``doc_id``, the numbers ``n_a`` and ``n_b`` of tokens,
    ``n_groups``, ``n_links``, ``n_best`` (links whose B id has no other A id with more links
    in the corpus), ``count_sum`` (corpus-wide links of the id pair, added over the text's
    links), ``groups_sha256`` and, if asked for, ``groups``: ``a1,a2|b1;a3|b2,b3``.  NULL and
    empty texts, and those a tokenizer does not give back byte for byte, have no tokens: zeros
    and ''.  Repeated and NULL ids stay rows of their own.
    """
    aligned = aligned_blocks(documents, a_file, b_file, with_groups)
    blocks, texts = aligned.filter("pairs IS NOT NULL"), aligned.filter("pairs IS NULL")
    asked = blocks.select(F.col("block").alias("home"), F.posexplode("pairs").alias("place", "pair"))
    known = asked.join(id_links(blocks), "pair").select("home", "place", "n_links", "best")
    shown = texts.select("block", *_NUMBERS, "groups_sha256", *["groups"] * with_groups, "links")
    return shown.groupBy("block").cogroup(known.groupBy("home")).applyInArrow(
        _add_links, ", ".join(f"{k} bigint" for k in (*_NUMBERS, "n_best", "count_sum"))
        + ", groups_sha256 string" + ", groups string" * with_groups)
