"""Best-fit packing of token sequences with exact complements.

Packing looks at lengths only, and there are at most as many of them as a sequence has
places.  So Spark counts the pieces of each length, a small plan is made on the counts,
and the pieces then find their places by their rank among those of equal length.

The plan takes the longest waiting length and looks up what fills its gap exactly: one
length, a pair or a triple.  A combination is repeated as often as the counts allow.
Where nothing fits exactly, the longest length that fits goes in and the rest of the gap
is tried again.  Its size does not depend on the number of documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.llm.tables import parts_for, stored
from feedlens.llm.tokens import DROPPED, encoded

CAPACITY = 4096
#: Pieces of one length in a bucket, which is the unit that ranks them.
BUCKET_PIECES = 50_000


def _pair(counts: np.ndarray, total: int) -> tuple[int, ...] | None:
    """Two available lengths of the given sum, as even as possible."""
    half = (total + 1) // 2
    long, short = counts[half:total], counts[total - half:0:-1]
    both = np.flatnonzero((long > 0) & (short > 0))
    if 2 * half == total and len(both) and both[0] == 0 and counts[half] < 2:
        both = both[1:]
    return (half + int(both[0]), total - half - int(both[0])) if len(both) else None


def complement(counts: np.ndarray, gap: int) -> tuple[int, ...] | None:
    """One, two or three available lengths that fill ``gap`` exactly, if there are any."""
    if counts[gap]:
        return (gap,)
    if pair := _pair(counts, gap):
        return pair
    for first in np.flatnonzero(counts[:gap - 1])[::-1]:
        if 3 * first < gap:
            break
        counts[first] -= 1
        pair = _pair(counts, gap - int(first))
        counts[first] += 1
        if pair:
            return (int(first), *pair)
    return None


def recipes(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Fillings of sequences and how often each is used; ``counts[n]`` is the number of
    pieces of length ``n``, and its last entry stands for a full sequence."""
    left, found = counts.astype(np.int64), []
    capacity = len(counts) - 1
    for longest in range(capacity, 0, -1):
        while left[longest]:
            parts, gap = [longest], capacity - longest
            left[longest] -= 1
            while gap:
                fitting = complement(left, gap)
                if fitting is None:
                    smaller = np.flatnonzero(left[:gap])
                    if not len(smaller):
                        break
                    fitting = (int(smaller[-1]),)
                for length in fitting:
                    left[length] -= 1
                    parts.append(length)
                gap -= sum(fitting)
            need = Counter(parts)
            more = min(left[length] // n for length, n in need.items())
            for length, n in need.items():
                left[length] -= more * n
            found.append((tuple(parts), 1 + int(more)))
    return found


def _places(found: list[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """Rows of length, first rank, first sequence and offset, sorted by the first two."""
    taken: Counter = Counter()
    rows, sequence = [], 0
    for parts, times in found:
        offset = 0
        for length in parts:
            rows.append((length, taken[length], sequence, offset))
            taken[length] += times
            offset += length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def _place_rows(batches: Iterator[pa.RecordBatch], places: np.ndarray) -> Iterator[pa.RecordBatch]:
    base = np.int64(1) << np.int64(44)
    keys = places[:, 0] * base + places[:, 1]
    for batch in batches:
        length = batch.column("length").to_numpy()
        rank = batch.column("rank").to_numpy()
        at = np.searchsorted(keys, length * base + rank, side="right") - 1
        names = [name for name in batch.schema.names if name != "rank"]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(name) for name in names),
             pa.array(places[at, 2] + rank - places[at, 1]), pa.array(places[at, 3])],
            [*names, "sequence_id", "offset"])


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset`` of each row.

    ``pieces`` is a stored table with ``length`` (1 to ``capacity``) and columns that
    order its rows; rows that are equal in every column take any of their places.  The
    pieces of a sequence lie without gaps from offset 0.  An empty table stays empty.
    """
    spark = pieces.sparkSession
    sizes = pieces.groupBy("length").agg(F.count("*").alias("n")).collect()
    counts = np.zeros(capacity + 1, np.int64)
    for row in sizes:
        counts[row["length"]] = row["n"]
    places = spark.sparkContext.broadcast(_places(recipes(counts)))

    # A length may belong to most pieces, so they are ranked in buckets.
    buckets = parts_for(int(counts.sum()), BUCKET_PIECES, spark)
    dealt = pieces.withColumn("bucket", F.pmod(F.xxhash64(*pieces.columns), F.lit(buckets)))
    before = dealt.groupBy("length", "bucket").agg(F.count("*").alias("n")).select(
        "length", "bucket", (F.sum("n").over(Window.partitionBy("length").orderBy("bucket"))
                             - F.col("n")).alias("before"))
    order = Window.partitionBy("length", "bucket").orderBy(*(c for c in pieces.columns if c != "length"))
    ranked = dealt.withColumn("place", F.row_number().over(order) - 1).join(before, ["length", "bucket"])
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.select(*pieces.columns, (F.col("before") + F.col("place")).alias("rank")).mapInArrow(
        lambda batches: _place_rows(batches, places.value),
        f"{fields}, sequence_id bigint, offset bigint")


def _piece_rows(batches: Iterator[pa.RecordBatch], tokenizer: str, end: int, capacity: int,
                with_ids: bool) -> Iterator[pa.RecordBatch]:
    for part, texts in encoded(batches, tokenizer, DROPPED, end):
        rows, number, start, length, check, kept = [], [], [], [], [], []
        for row, ids in enumerate(texts):
            for low in range(0, len(ids), 4 * capacity):
                piece = ids[low:low + 4 * capacity]
                rows.append(row)
                number.append(low // (4 * capacity))
                start.append(low // 4)
                length.append(len(piece) // 4)
                check.append(crc32(piece))
                kept.append(piece)
        columns = {"doc_id": part.column("doc_id").take(pa.array(rows, pa.int64())),
                   "piece": pa.array(number, pa.int32()), "start": pa.array(start, pa.int64()),
                   "length": pa.array(length, pa.int64()), "ids_crc32": pa.array(check, pa.int64())}
        yield pa.RecordBatch.from_pydict(
            columns | ({"ids": pa.array(kept, pa.binary())} if with_ids else {}))


def token_pieces(documents: DataFrame, tokenizer: str, end: int = 1, capacity: int = CAPACITY,
                 with_ids: bool = False) -> DataFrame:
    """Documents as token pieces of at most ``capacity`` ids, the last one with the end id.

    One row per piece: ``doc_id, piece, start, length, ids_crc32`` and, if asked for,
    ``ids`` (little-endian unsigned 32-bit).  A NULL or empty text is the end id alone.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        lambda batches: _piece_rows(batches, tokenizer, end, capacity, with_ids),
        f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint"
        + ", ids binary" * with_ids)


def pack_documents(documents: DataFrame, tokenizer: str, end: int = 1,
                   capacity: int = CAPACITY) -> DataFrame:
    """Tokenise the documents and place every piece: the spans of a packed training set."""
    return pack(stored(token_pieces(documents, tokenizer, end, capacity), "pieces"), capacity)


def packed_sequences(documents: DataFrame, placed: DataFrame, tokenizer: str, end: int = 1,
                     capacity: int = CAPACITY) -> DataFrame:
    """``sequence_id, ids``: the packed sequences themselves, from their placed pieces."""
    pieces = token_pieces(documents, tokenizer, end, capacity, with_ids=True)
    parts = pieces.select("doc_id", "piece", "ids").join(
        placed.select("doc_id", "piece", "sequence_id", "offset"), ["doc_id", "piece"])
    joined = F.expr("aggregate(transform(array_sort(collect_list(struct(offset, ids))), p -> p.ids), "
                    "CAST('' AS BINARY), (all, ids) -> concat(all, ids))")
    return parts.groupBy("sequence_id").agg(joined.alias("ids"))
