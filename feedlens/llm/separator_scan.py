"""Token counts of documents in flat token files that have no index.

Such a file is one long run of ids in which an end-of-document id follows every
document.  It is read in blocks that begin and end anywhere.  Each block is searched for
the end id in one array operation; a prefix scan over the small summaries of the blocks
then carries the length of an unfinished document to the block that ends it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.llm.tables import stored
from feedlens.llm.tokens import KEPT, encoded

#: Ids of a block of a flat file.
BLOCK_IDS = 1 << 20


def _scan_rows(batches: Iterator[pa.RecordBatch], end: int, width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, lengths, tails = [], [], []
        for payload in batch.column("ids").to_pylist():
            ids = np.frombuffer(payload or b"", np.uint16 if width == 2 else np.uint32)
            ends = np.flatnonzero(ids == end)
            sizes.append(len(ids))
            lengths.append(np.diff(ends, prepend=-1))
            tails.append(len(ids) - (int(ends[-1]) + 1 if len(ends) else 0))
        yield pa.RecordBatch.from_arrays(
            [batch.column("file"), batch.column("block"), pa.array(lengths, pa.list_(pa.int64())),
             pa.array(tails, pa.int64())], ["file", "block", "lengths", "tail"])


def count_tokens(blocks: DataFrame, end: int, width: int = 2) -> DataFrame:
    """Tokens of each document, its end id included: ``file, block, place, n_tokens``.

    ``blocks`` has ``file``, ``block`` (its order in the file) and ``ids``, little-endian
    unsigned integers of ``width`` (2 or 4) bytes; blocks must not cut an integer.  The
    document is the ``place``-th one (from 0) that ends in ``block``.  Ids behind the last
    end id of a file belong to a document without an end: it is returned with a NULL
    ``place``.  NULL and empty blocks hold nothing.
    """
    kind = {name: blocks.schema[name].dataType.simpleString() for name in ("file", "block")}
    scanned = stored(blocks.select("file", "block", "ids").mapInArrow(
        lambda batches: _scan_rows(batches, end, width),
        f"file {kind['file']}, block {kind['block']}, lengths array<bigint>, tail bigint"), "scanned-blocks")

    # A block with an end starts a new run; the tails since then are what its first
    # document has behind it.
    order = Window.partitionBy("file").orderBy("block")
    summary = scanned.select("file", "block", "tail", (F.size("lengths") > 0).cast("int").alias("ends"))
    runs = summary.withColumn("run", F.sum("ends").over(order))
    behind = runs.withColumn("sum", F.sum("tail").over(Window.partitionBy("file", "run").orderBy("block")))
    carried = behind.select("file", "block", F.coalesce(F.lag("sum").over(order), F.lit(0)).alias("carried"),
                            "sum", F.lead("block").over(order).isNull().alias("last"))
    found = scanned.join(carried, ["file", "block"])
    ended = found.select("file", "block", "carried", F.posexplode("lengths").alias("place", "n")).select(
        "file", "block", "place", F.expr("n + if(place = 0, carried, 0)").alias("n_tokens"))
    open_end = carried.filter("last AND sum > 0").select(
        "file", "block", F.lit(None).cast("int").alias("place"), F.col("sum").alias("n_tokens"))
    return ended.unionByName(open_end)


def _flat_rows(batches: Iterator[pa.RecordBatch], tokenizer: str, end: int, width: int
               ) -> Iterator[pa.RecordBatch]:
    """Cut the stream of a task into blocks of equal size, wherever documents end."""
    file, number, waiting, docs = TaskContext.get().partitionId(), 0, bytearray(), []

    def block(payload: bytearray, ended: list[int]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([file], pa.int32()), pa.array([number], pa.int32()), pa.array([bytes(payload)], pa.binary()),
             pa.array([ended], pa.list_(pa.int64()))], ["file", "block", "ids", "doc_ids"])

    size = BLOCK_IDS * width
    for part, texts in encoded(batches, tokenizer, KEPT, end):
        for doc, ids in zip(part.column("doc_id").to_pylist(), texts):
            if width == 2:
                ids = np.frombuffer(ids, np.uint32).astype(np.uint16).tobytes()
            waiting += ids
            while len(waiting) > size:
                yield block(waiting[:size], docs)
                del waiting[:size]
                number, docs = number + 1, []
            docs.append(doc)
    if waiting:
        yield block(waiting, docs)


def flat_files(documents: DataFrame, tokenizer: str, end: int, width: int = 2) -> DataFrame:
    """Documents as flat token files in blocks: ``file, block, ids, doc_ids``.

    ``doc_ids`` lists the documents that end in a block, as a check on a scan; the scan
    itself does not read it.  ``width`` 2 needs ids below 65,536.
    """
    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        lambda batches: _flat_rows(batches, tokenizer, end, width),
        "file int, block int, ids binary, doc_ids array<bigint>")
