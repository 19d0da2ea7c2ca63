"""Token-id files in Simple-8b coding.

A 64-bit word holds a selector in its top 4 bits and as many ids of equal width below it
as fit into the other 60: sixty of one bit down to one of sixty.  Ids that need more than
20 bits would waste most of a word, so they are escaped: the stream keeps a 0 and the
block lists the position and value of each.

A file is a Parquet table of blocks.  Each block is a few thousand ids of whole
documents with the offset of its first id in the file, the ids and sizes of its documents
and the words.  Words decode without looking at each other, so a block is decoded in a
few array operations, and Parquet makes the files readable from any store that Spark
reads, with retried tasks committed only once.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.llm.tokens import KEPT, encoded

#: Width in bits and number of ids for each selector, widest last.
WIDTHS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20])
PLACES = 60 // WIDTHS
#: Ids after which a block ends with the document it is in.
BLOCK_IDS = 65_536


def encode(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code 32-bit ids as 64-bit words; also positions and values of the escaped ones.

    From every position the word takes the most ids that its widest one allows.
    """
    values = ids.astype(np.uint64)
    escaped = np.flatnonzero(values >> np.uint64(20))
    large = values[escaped]
    values[escaped] = 0
    size = len(values)
    if not size:
        return np.zeros(0, np.uint64), escaped, large
    # The narrowest selector that serves each position: its first ids, or those up to the
    # end, all fit its width.  Widths are tried from the widest on and better ones win.
    need = np.searchsorted(np.int64(1) << WIDTHS, values.astype(np.int64), side="right").astype(np.uint8)
    choice = np.full(size, len(WIDTHS) - 1, np.uint8)
    for k in range(len(WIDTHS) - 2, -1, -1):
        too_wide = np.zeros(size + PLACES[k], np.int32)
        np.cumsum(need[:-1] > k, out=too_wide[1:size], dtype=np.int32)
        too_wide[size:] = too_wide[size - 1] + (need[-1] > k)
        choice[too_wide[PLACES[k]:] == too_wide[:size]] = k
    # Where each word leads to is followed eight words at a time, then filled in between.
    after = [np.minimum(np.arange(size + 1) + np.append(PLACES[choice], 0), size)]
    for _ in range(3):
        after.append(after[-1][after[-1]])
    eighth, starts, at = after.pop().tolist(), [], 0
    while at < size:
        starts.append(at)
        at = eighth[at]
    starts = np.array(starts)
    for jump in reversed(after):
        starts = np.stack([starts, jump[starts]], 1).ravel()
    starts = starts[starts < size]
    selector = choice[starts]
    words = selector.astype(np.uint64) << np.uint64(60)
    padded = np.concatenate((values, np.zeros(60, np.uint64)))
    for k in np.unique(selector):
        some = np.flatnonzero(selector == k)
        for place in range(PLACES[k]):
            words[some] |= padded[starts[some] + place] << np.uint64(place * WIDTHS[k])
    return words, escaped, large


def decode(words: np.ndarray, size: int, escaped: np.ndarray, large: np.ndarray) -> np.ndarray:
    """The ``size`` ids of a block, unsigned 32-bit."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    counts = PLACES[selector]
    starts = np.cumsum(counts) - counts
    ids = np.zeros(int(counts.sum()), np.uint32)
    for k in np.unique(selector):
        some = np.flatnonzero(selector == k)
        mask = np.uint64((1 << int(WIDTHS[k])) - 1)
        for place in range(PLACES[k]):
            ids[starts[some] + place] = (words[some] >> np.uint64(place * WIDTHS[k])) & mask
    ids = ids[:size]
    ids[escaped] = large
    return ids


_BLOCK = ("file int, block int, start bigint, doc_ids array<bigint>, sizes array<bigint>, n_ids bigint, "
          "words binary, escaped array<bigint>, large array<bigint>")


def _block(file: int, number: int, start: int, docs: list[tuple[int, bytes]]) -> dict[str, list]:
    ids = np.frombuffer(b"".join(x for _, x in docs), np.uint32)
    words, escaped, large = encode(ids)
    return {"file": [file], "block": [number], "start": [start], "doc_ids": [[i for i, _ in docs]],
            "sizes": [[len(x) // 4 for _, x in docs]], "n_ids": [len(ids)], "words": [words.tobytes()],
            "escaped": [escaped.tolist()], "large": [large.tolist()]}


def _write_rows(batches: Iterator[pa.RecordBatch], tokenizer: str, end: int, schema: pa.Schema
                ) -> Iterator[pa.RecordBatch]:
    file, number, start, waiting, size = TaskContext.get().partitionId(), 0, 0, [], 0
    for part, texts in encoded(batches, tokenizer, KEPT, end):
        for doc, ids in zip(part.column("doc_id").to_pylist(), texts):
            waiting.append((doc, ids))
            size += len(ids) // 4
            if size >= BLOCK_IDS:
                yield pa.RecordBatch.from_pydict(_block(file, number, start, waiting), schema)
                number, start, waiting, size = number + 1, start + size, [], 0
    if waiting:
        yield pa.RecordBatch.from_pydict(_block(file, number, start, waiting), schema)


def write(documents: DataFrame, path: str, tokenizer: str, end: int) -> None:
    """Tokenise the documents and write their ids to a new folder, in order of ``doc_id``.

    Every text is followed by the id ``end``; a NULL or empty text is that id alone.
    Documents with equal or NULL ids stay next to each other, NULL first, ordered by text.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    schema = to_arrow_schema(_parse_datatype_string(_BLOCK))
    documents.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange(
        "doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(
        lambda batches: _write_rows(batches, tokenizer, end, schema), _BLOCK).write.option(
        "compression", "zstd").parquet(path)


def _read_rows(batches: Iterator[pa.RecordBatch], with_ids: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = decode(np.frombuffer(row["words"], np.uint64), row["n_ids"],
                         np.array(row["escaped"], np.int64), np.array(row["large"], np.uint32))
            bounds = np.concatenate(([0], np.cumsum(row["sizes"])))
            texts = [ids[low:high].tobytes() for low, high in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_pydict(
                {"doc_id": pa.array(row["doc_ids"], pa.int64()),
                 "start": pa.array(bounds[:-1] + row["start"] + row["before"], pa.int64()),
                 "n_tokens": pa.array(row["sizes"], pa.int64()),
                 "ids_crc32": pa.array([crc32(x) for x in texts], pa.int64())}
                | ({"ids": pa.array(texts, pa.binary())} if with_ids else {}))


def read(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """The documents of a folder of token files.

    ``doc_id, start, n_tokens, ids_crc32`` and, unless switched off, ``ids`` (little-endian
    unsigned 32-bit).  ``start`` counts the ids of all documents before this one.
    """
    blocks = spark.read.schema(_BLOCK).parquet(path)
    # Files are as many as the tasks that wrote them, so their sizes are a small table.
    files = blocks.groupBy("file").agg(F.sum("n_ids").alias("n")).select("file", (
        F.sum("n").over(Window.orderBy("file")) - F.col("n")).alias("before"))
    return blocks.join(F.broadcast(files), "file").mapInArrow(
        lambda batches: _read_rows(batches, with_ids),
        "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint" + ", ids binary" * with_ids)
