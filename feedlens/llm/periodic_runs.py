"""Stretches of a text in which a few words repeat over and over.

A run is a stretch of words with smallest period ``q``: words ``q`` apart are equal.  It
counts from four periods and six words on and reaches as far as the period holds.

Texts are searched in one pass for each octave of periods, ``d`` to ``2d - 1``:

* A run of an octave covers a multiple ``b`` of ``d`` behind which ``q + 2d`` words have the
  period.  So the ``2d`` words from ``b`` on stand again at ``b + q``, and hashes of all
  windows of ``2d`` words find ``q``.  If two periods of an octave fit at one ``b``, both are
  multiples of a shorter one and belong to a lower octave.
* The text is cut into overlapping tiles whose size follows the octave.  Each is solved
  alone: beside its outermost boundaries, the Z-function, which tells how far the text
  agrees with itself ``q`` words later, gives the exact ends.
* Spark shuffles these fragments by document and period and stitches those that overlap by
  a period or more, as only fragments of one run do.

The texts themselves are not shuffled, apart from those that have fragments.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.llm.tables import stored
from feedlens.llm.words import mix, steps

#: A run has so many periods and so many words at least.
PERIODS, WORDS = 4, 6
#: Boundaries of a tile, and its least number of words.
TILE_BOUNDARIES, TILE_WORDS = 64, 4096

_FRAGMENTS = "array<struct<period: bigint, start: bigint, end: bigint>>"


def word_ids(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A number for every word of a column, equal for equal words only, and the row of each."""
    split = pc.ascii_split_whitespace(text)
    words = split.flatten()
    full = pc.not_equal(words, "")  # white space at the ends of a text leaves empty words
    rows = pc.list_parent_indices(split).filter(full)
    return words.filter(full).dictionary_encode().indices.to_numpy(), rows.to_numpy()


def z_value(words: np.ndarray, at: int, later: int, most: int) -> int:
    """How many words from ``at`` on equal those from ``later`` on, up to ``most``."""
    b = words[later:later + most]
    differs = words[at:at + len(b)] != b
    return int(differs.argmax()) if differs.any() else len(b)


def repeats(root: np.ndarray) -> bool:
    """Whether the words are a shorter stretch several times over."""
    shorter = np.arange(1, len(root) // 2 + 1)
    return any((root[q:] == root[:-q]).all() for q in shorter[len(root) % shorter == 0].tolist())


def fragments(words: np.ndarray, longest: int) -> Iterator[tuple[int, int, int]]:
    """Smallest period, start and end of the part of every run that each tile sees.

    ``longest`` bounds the length of a run.
    """
    back = words[::-1]
    size = len(words)
    hashes = mix(words.astype(np.uint64) + np.uint64(1))
    d = 1
    while PERIODS * d <= longest:
        # From windows of d words to those of 2d.
        hashes = mix(hashes[:-d] * np.uint64(0x9E3779B97F4A7C15) + hashes[d:])
        grid = np.concatenate((hashes, np.arange(-len(hashes) % d, dtype=np.uint64))).reshape(-1, d)
        boundary, more = np.nonzero(grid[1:] == grid[:-1, :1])
        alone = np.bincount(boundary, minlength=1)[boundary] == 1
        boundary, period = boundary[alone], more[alone] + d
        # Neighbouring boundaries of a tile with the same period lie in one run.
        tile = boundary // max(TILE_BOUNDARIES, TILE_WORDS // d)
        new = np.flatnonzero((np.diff(boundary, prepend=-2) != 1) | (np.diff(period, prepend=0) != 0)
                             | (np.diff(tile, prepend=-1) != 0))
        last = np.append(new[1:], len(boundary)) - 1
        for first, final in zip(new.tolist() if len(boundary) else [], last.tolist()):
            q, low, high = int(period[first]), int(boundary[first]) * d, int(boundary[final]) * d
            if repeats(words[low:low + q]):
                continue
            # A tile sees 8 * d words to either side, enough to tell a run and to overlap the next.
            start = low - z_value(back, size - low - q, size - low, 8 * d)
            end = high + q + z_value(words, high, high + q, 8 * d)
            if end - start >= max(WORDS, PERIODS * q):
                yield q, start, end
        d *= 2


def _search(batches: Iterator[pa.RecordBatch], with_text: bool) -> Iterator[pa.RecordBatch]:
    """For each text its fragments and, if it has any, the text; else its plain words."""
    for batch in batches:
        for part in steps(batch):
            ids, rows = word_ids(part.column("text"))
            counts = np.bincount(rows, minlength=part.num_rows)
            # A word of its own before every text keeps runs from crossing over.
            starts = np.cumsum(counts) - counts + np.arange(1, part.num_rows + 1)
            words = np.empty(len(ids) + part.num_rows, np.int64)
            words[starts - 1] = -2 - np.arange(part.num_rows)
            words[np.arange(len(ids)) + rows + 1] = ids
            found: list[list] = [[] for _ in range(part.num_rows)]
            for period, low, high in fragments(words, int(counts.max(initial=0))):
                row = int(np.searchsorted(starts, low, side="right")) - 1
                found[row].append({"period": period, "start": low - int(starts[row]), "end": high - int(starts[row])})
            texts, digests = [], []
            for text, some in zip(part.column("text").to_pylist(), found):
                plain = text if some else b" ".join(text.encode().split()).decode()
                texts.append(plain if some or with_text else None)
                digests.append(None if some else sha256(plain.encode()).hexdigest())
            yield pa.RecordBatch.from_pydict({
                "row": part.column("row"), "doc_id": part.column("doc_id"), "n_words": pa.array(counts, pa.int64()),
                "fragments": pa.array(found, pa.list_(pa.struct(
                    [("period", pa.int64()), ("start", pa.int64()), ("end", pa.int64())]))),
                "text": pa.array(texts, pa.string()), "sha256": pa.array(digests, pa.string())})


def _collapse(batches: Iterator[pa.RecordBatch], with_text: bool) -> Iterator[pa.RecordBatch]:
    """Drop the repetitions of all runs from the texts that have any."""
    for batch in batches:
        texts, digests = batch.column("text").to_pylist(), batch.column("sha256").to_pylist()
        runs = batch.column("runs").to_pylist()
        for k, digest in enumerate(digests):
            if digest is None:
                words = texts[k].encode().split()
                kept = np.ones(len(words), bool)
                for run in runs[k]:
                    kept[run["start"] + run["period"]:run["start"] + run["length"]] = False
                texts[k] = b" ".join(words[i] for i in np.flatnonzero(kept).tolist()).decode()
                digests[k] = sha256(texts[k].encode()).hexdigest()
        out = {"doc_id": batch.column("doc_id"), "n_words": batch.column("n_words"), "runs": batch.column("runs"),
               "collapsed_sha256": pa.array(digests, pa.string())}
        yield pa.RecordBatch.from_pydict(out | ({"collapsed": pa.array(texts, pa.string())} if with_text else {}))


def stitch(found: DataFrame) -> DataFrame:
    """Whole runs ``row, start, period, length`` from the fragments
    ``row, period, start, end`` of all tiles."""
    before = Window.partitionBy("row", "period").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy("row", "period").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, 0)
    apart = F.coalesce(F.max("end").over(before) < F.col("start") + F.col("period"), F.lit(True))
    return found.withColumn("apart", apart.cast("int")).withColumn("run", F.sum("apart").over(upto)).groupBy(
        "row", "period", "run").agg(F.min("start").alias("start"), F.max("end").alias("end")).select(
        "row", "start", "period", (F.col("end") - F.col("start")).alias("length"))


def find_runs(documents: DataFrame, with_text: bool = True) -> DataFrame:
    """Runs of every text, and the text without their repetitions.

    Returns ``doc_id, n_words, runs, collapsed_sha256`` and, unless switched off,
    ``collapsed``, one row for each row of ``documents``, repeated ids included.  ``runs``
    holds ``start`` (word number from 0), ``period`` and ``length``, by start, then period.
    ``collapsed`` joins by one space the words that no run has behind its first period.
    A NULL or empty text has no words and no runs.  Words end at ASCII white space.
    """
    numbered = documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint"), "text")
    searched = stored(numbered.mapInArrow(
        lambda batches: _search(batches, with_text),
        f"row bigint, doc_id bigint, n_words bigint, fragments {_FRAGMENTS}, text string, sha256 string"), "run-fragments")
    runs = stitch(searched.select("row", F.explode("fragments").alias("f")).select("row", "f.*"))
    by_text = runs.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "period", "length"))).alias("runs"))
    none = F.array().cast("array<struct<start: bigint, period: bigint, length: bigint>>")
    joined = searched.drop("fragments").join(by_text, "row", "left").withColumn("runs", F.coalesce("runs", none))
    return joined.drop("row").mapInArrow(
        lambda batches: _collapse(batches, with_text),
        "doc_id bigint, n_words bigint, runs array<struct<start: bigint, period: bigint, length: bigint>>, "
        "collapsed_sha256 string" + ", collapsed string" * with_text)


def report(found: DataFrame) -> DataFrame:
    """Number of runs of each text, its longest one and checksums of all, from ``find_runs``.

    Of equally long runs the first counts, then the one with the shorter period.
    """
    longest = F.array_max(F.transform("runs", lambda x: F.struct(
        x["length"].alias("length"), (-x["start"]).alias("before"), (-x["period"]).alias("shorter"))))
    lines = F.transform("runs", lambda x: F.concat_ws(",", x["start"], x["length"], x["period"]))
    listed = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise("")
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), (-F.col("longest.before")).alias("start"),
        "longest.length", (-F.col("longest.shorter")).alias("period"),
        F.floor(1000 * F.col("longest.length") / -F.col("longest.shorter")).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), "collapsed_sha256")
