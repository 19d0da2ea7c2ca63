"""Near-duplicate join on word n-grams: MinHash candidates, Bayesian pruning, exact check.

Two texts are linked when the Jaccard similarity of their sets of five-word shingles
reaches the threshold.  The steps:

1. Equal texts collapse into one representative, so copies cost nothing later.
2. Every representative gets 96 MinHash values; four neighbouring values form one band
   key, and texts that share a key are candidates.
3. Inside a bucket, signatures are compared 16 values at a time, and a pair is dropped
   as soon as the posterior probability that its similarity reaches the threshold falls
   below the tolerance.  What survives forms loose clusters.
4. Inside a cluster every surviving pair is checked exactly on the shingles.  Only link
   counts and one edge per text leave the task, never the pairs.
5. Connected components of the exact links are the classes.

Buckets and clusters of any size are cut into slices, and each pair of slices is a unit
of its own, so no group has to fit into one task.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.components import components
from feedlens.llm.tables import parts_for, stored
from feedlens.llm.words import hash_words, mix, steps
from feedlens.sources.sizing import broadcast_if_small

WORDS = 5
THRESHOLD = 0.8
VALUES = 96
BAND = 4
STEP = 16
#: Posterior probability below which a pair is dropped.
TOLERANCE = 1e-6
#: Members of a bucket in one slice, and shingles of a cluster in one slice.
SLICE_MEMBERS = 1_000
SLICE_SHINGLES = 1_000_000
#: Cluster members, of about 250 bytes each, that may be broadcast to find their texts.
CLUSTER_ROWS = 200_000


def _shingles(column: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each row, sorted, and where each row begins.

    A text of fewer than ``n`` words has one shingle, all its words; one without words
    has none.
    """
    words = hash_words(column)
    bounds = np.searchsorted(words.rows, np.arange(words.n_rows + 1))
    joined = np.zeros(len(words.hashes), np.uint64)
    for k in range(min(n, len(joined))):
        joined = joined * np.uint64(0x9E3779B97F4A7C15)
        joined[:len(joined) - k] += words.hashes[k:]
    joined = mix(joined)
    parts = []
    for low, high in zip(bounds[:-1], bounds[1:]):
        if high - low >= n:
            parts.append(np.unique(joined[low:high - n + 1]))
        elif high > low:
            whole = np.uint64(high - low)
            for word in words.hashes[low:high]:
                whole = mix(np.array([whole ^ word], np.uint64))[0]
            parts.append(np.array([whole], np.uint64))
        else:
            parts.append(np.zeros(0, np.uint64))
    return (np.concatenate(parts) if parts else np.zeros(0, np.uint64),
            np.concatenate(([0], np.cumsum([len(p) for p in parts], dtype=np.int64))))


@functools.cache
def _permutations() -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(17)
    return (rng.integers(0, 2**31, VALUES, np.uint32) * np.uint32(2) + np.uint32(1),
            rng.integers(0, 2**32, VALUES, np.uint32))


def _signatures(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    """``(node, copy, size, signature)``: 16 bits of each MinHash value, in order."""
    times, plus = _permutations()
    for batch in batches:
        for part in steps(batch):
            found, bounds = _shingles(part.column("text"), n)
            sizes = np.diff(bounds)
            full = np.flatnonzero(sizes)
            out = np.zeros((part.num_rows, VALUES), np.uint16)
            if len(full):
                low = found.astype(np.uint32)
                for k in range(VALUES):
                    out[full, k] = np.minimum.reduceat(low * times[k] + plus[k], bounds[full])
            yield pa.RecordBatch.from_arrays(
                [part.column("node"), part.column("copy"), pa.array(sizes.astype(np.int64)),
                 pa.array([row.tobytes() for row in out], pa.binary())],
                ["node", "copy", "size", "signature"])


@functools.cache
def least_matches(threshold: float, tolerance: float) -> tuple[int, ...]:
    """For each number of compared values, the fewest matches at which the similarity
    still reaches the threshold with at least the tolerated posterior probability
    (uniform prior)."""
    grid = (np.arange(20_000) + 0.5) / 20_000
    needed = []
    for compared in range(STEP, VALUES + 1, STEP):
        for matches in range(compared + 1):
            weight = np.exp(matches * np.log(grid) + (compared - matches) * np.log1p(-grid))
            if weight[grid >= threshold].sum() >= tolerance * weight.sum():
                needed.append(matches)
                break
    return tuple(needed)


def surviving_pairs(left: np.ndarray, right: np.ndarray, threshold: float,
                    tolerance: float = TOLERANCE) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the signature pairs that the incremental comparison keeps."""
    needed = least_matches(threshold, tolerance)
    kept_a, kept_b = [], []
    for start in range(0, len(left), 256):
        block = left[start:start + 256]
        matches = np.zeros((len(block), len(right)), np.int16)
        for k in range(STEP):
            matches += block[:, k, None] == right[None, :, k]
        a, b = np.nonzero(matches >= needed[0])
        count = matches[a, b]
        for step, least in enumerate(needed[1:], 1):
            at = slice(step * STEP, (step + 1) * STEP)
            for low in range(0, len(a), 100_000):
                some = slice(low, low + 100_000)
                count[some] += (block[a[some], at] == right[b[some], at]).sum(1, dtype=np.int16)
            alive = count >= least
            a, b, count = a[alive], b[alive], count[alive]
        kept_a.append(a + start)
        kept_b.append(b)
    return np.concatenate(kept_a), np.concatenate(kept_b)


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Least member number of the component of each of ``n`` members."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _matrix(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.uint16).reshape(len(column), VALUES)


def _unit_pairs(unit: pd.DataFrame, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Surviving pairs of a unit: within its one slice, or between its two."""
    signatures = _matrix(unit["signature"])
    first = np.flatnonzero(unit["slice"].to_numpy() == unit["slice_a"].iloc[0])
    if unit["slice_a"].iloc[0] == unit["slice_b"].iloc[0]:
        a, b = surviving_pairs(signatures, signatures, threshold)
        return a[a < b], b[a < b]
    second = np.flatnonzero(unit["slice"].to_numpy() == unit["slice_b"].iloc[0])
    if not len(first) or not len(second):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    a, b = surviving_pairs(signatures[first], signatures[second], threshold)
    return first[a], second[b]


def _units(members: DataFrame, slices: str) -> DataFrame:
    """Repeat each member of ``group`` for every pair of slices that holds its own.

    A group of one slice stays one unit; one of ``s`` slices becomes ``s * (s + 1) / 2``.
    """
    return (members.withColumn("slices", F.expr(slices))
            .withColumn("slice", F.expr("CAST(pmod(xxhash64(node, 7), slices) AS INT)"))
            .withColumn("other", F.explode(F.expr("sequence(0, CAST(slices AS INT) - 1)")))
            .withColumn("slice_a", F.least("slice", "other"))
            .withColumn("slice_b", F.greatest("slice", "other")).drop("other", "slices"))


def _binned(units: DataFrame, bins: int) -> DataFrame:
    """Deal whole units to ``bins`` tasks' worth of groups, as one Python call for each
    of many small units would cost more than its work."""
    return units.withColumn("bin", F.expr(
        f"pmod(xxhash64(group, slice_a, slice_b), {bins})")).groupBy("bin")


def _loose_edges(frame: pd.DataFrame, threshold: float) -> pd.DataFrame:
    edges = []
    for _, unit in frame.groupby(["group", "slice_a", "slice_b"], sort=False):
        a, b = _unit_pairs(unit, threshold)
        if len(a):
            nodes, root = unit["node"].to_numpy(), _roots(len(unit), a, b)
            moved = np.flatnonzero(root != np.arange(len(root)))
            edges.append(np.stack([nodes[moved], nodes[root[moved]]], 1))
    found = np.concatenate(edges) if edges else np.zeros((0, 2), np.int64)
    return pd.DataFrame({"a": found[:, 0], "b": found[:, 1]}, dtype="int64")


def _common(shingles: np.ndarray, bounds: np.ndarray, a: np.ndarray, b: np.ndarray
            ) -> np.ndarray:
    """Number of shingles that each pair of rows has in common."""
    if len(a) <= 4 * (len(bounds) - 1):
        return np.array([len(np.intersect1d(shingles[bounds[i]:bounds[i + 1]],
                                            shingles[bounds[j]:bounds[j + 1]],
                                            assume_unique=True)) for i, j in zip(a, b)], np.int64)
    # Many pairs of few texts: one matrix product over the shingles that recur.
    n = len(bounds) - 1
    rows = np.repeat(np.arange(n), np.diff(bounds))
    _, column, counts = np.unique(shingles, return_inverse=True, return_counts=True)
    number = np.cumsum(counts > 1) - 1
    kept = counts[column] > 1
    rows, column = rows[kept], number[column[kept]]
    order = np.argsort(column, kind="stable")
    rows, column = rows[order], column[order]
    shared = np.zeros((n, n), np.float32)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, 2048):
        part = slice(*np.searchsorted(column, [low, low + 2048]))
        has = np.zeros((n, 2048), np.float32)
        has[rows[part], column[part] - low] = 1
        shared += has @ has.T
    return shared[a, b].astype(np.int64)


def _exact_links(frame: pd.DataFrame, n: int, threshold: float) -> pd.DataFrame:
    out = []
    for _, unit in frame.groupby(["group", "slice_a", "slice_b"], sort=False):
        a, b = _unit_pairs(unit, threshold)
        if not len(a):
            continue
        shingles, bounds = _shingles(pa.array(unit["text"], pa.large_string()), n)
        sizes = np.diff(bounds)
        shared = _common(shingles, bounds, a, b)
        near = shared >= threshold * (sizes[a] + sizes[b] - shared) - 1e-9
        a, b = a[near], b[near]
        copies, nodes = unit["copies"].to_numpy(), unit["node"].to_numpy()
        links = (np.bincount(a, copies[b], len(unit)) + np.bincount(b, copies[a], len(unit)))
        root = _roots(len(unit), a, b)
        linked = np.flatnonzero(links)
        out.append(pd.DataFrame({"a": nodes[linked], "b": nodes[root[linked]],
                                 "links": links[linked].astype(np.int64)}))
    return pd.concat(out) if out else pd.DataFrame({"a": [], "b": [], "links": []}, dtype="int64")


def near_duplicates(documents: DataFrame, threshold: float = THRESHOLD,
                    words: int = WORDS) -> DataFrame:
    """One row per document: ``doc_id, class_id, class_size, n_links``.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.  ``class_id``
    is the least ``doc_id`` of the class and ``n_links`` the number of other documents at
    the threshold or above, copies included.  NULL and blank texts have no shingles:
    each is a class of its own without links.  Repeated rows count as copies of each
    other.  Rows with a NULL ``doc_id`` are left out, as nothing could refer to them.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("bigint").alias("node"),
                             F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
                             ).filter("node IS NOT NULL")
    signed = stored(texts.withColumn("copy", F.md5("text")).mapInArrow(
        lambda batches: _signatures(batches, words),
        "node bigint, copy string, size bigint, signature binary"), "signatures")
    distinct = stored(signed.filter("size > 0").groupBy("copy").agg(
        F.min("node").alias("node"), F.count("*").alias("copies"), F.first("size").alias("size"),
        F.first("signature").alias("signature")), "distinct-texts")

    # Buckets with the same members say the same, so one of them is enough.
    keys = distinct.select("node", F.explode(F.expr(
        f"transform(sequence(0, {VALUES // BAND - 1}), k -> "
        f"xxhash64(k, substring(signature, {2 * BAND} * k + 1, {2 * BAND})))")).alias("group"))
    buckets = (keys.groupBy("group")
               .agg(F.count("*").alias("members"), F.bit_xor(F.xxhash64("node")).alias("mark"))
               .filter("members > 1").groupBy("members", "mark").agg(F.min("group").alias("group")))
    members = stored(keys.join(buckets.select("group", "members"), "group"), "bucket-members")
    slices = f"ceil(members / {SLICE_MEMBERS})"
    rows = members.agg(F.sum(F.expr(slices))).first()[0] or 0
    loose = _binned(_units(members.join(distinct.select("node", "signature"), "node"), slices),
                    parts_for(rows, 20_000, spark)).applyInPandas(
        lambda frame: _loose_edges(frame, threshold), "a bigint, b bigint")
    clusters = components(loose).withColumnsRenamed({"id": "node", "component": "group"})

    sized = distinct.select("node", "copies", "size", "signature").join(clusters, "node")
    slices = F.ceil(F.greatest(F.count("*") / SLICE_MEMBERS, F.sum("size") / SLICE_SHINGLES))
    cuts = stored(sized.groupBy("group").agg(slices.alias("cuts"), F.sum("size").alias("all")), "clusters")
    work = cuts.agg(F.sum(F.col("cuts") * F.col("all"))).first()[0] or 0
    sized = broadcast_if_small(stored(sized.drop("size").join(cuts.drop("all"), "group"),
                                      "cluster-members"), CLUSTER_ROWS)
    links = stored(_binned(_units(texts.join(sized, "node").dropDuplicates(["node"]), "cuts"),
                           parts_for(work, SLICE_SHINGLES, spark)).applyInPandas(
        lambda frame: _exact_links(frame, words, threshold),
        "a bigint, b bigint, links bigint"), "links")

    counted = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    named = stored(distinct.select("copy", "node", "copies")
                   .join(components(links).withColumnRenamed("id", "node"), "node", "left")
                   .join(counted, "node", "left")
                   .select("copy", "copies", F.coalesce("component", "node").alias("class_id"),
                           (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")),
                   "classes")
    sizes = named.groupBy("class_id").agg(F.sum("copies").alias("class_size"))
    named = named.join(sizes, "class_id").select("copy", "class_id", "class_size", "n_links")
    found = signed.filter("size > 0").select(F.col("node").alias("doc_id"), "copy").join(named, "copy")
    alone = signed.filter("size = 0").select(
        F.col("node").alias("doc_id"), F.col("node").alias("class_id"),
        F.lit(1).cast("bigint").alias("class_size"), F.lit(0).cast("bigint").alias("n_links"))
    return found.drop("copy").unionByName(alone)


def one_of_each_class(documents: DataFrame, threshold: float = THRESHOLD,
                      words: int = WORDS) -> DataFrame:
    """The documents without near copies: of every class the one with the least id.

    Documents without words belong to no class and stay, and so do rows with a NULL id.
    Of repeated rows with one id, one stays.
    """
    classes = near_duplicates(documents, threshold, words)
    dropped = classes.filter("doc_id != class_id").select("doc_id").distinct()
    repeated = classes.filter("doc_id = class_id AND class_size > 1").groupBy("doc_id").agg(
        F.count("*").alias("n")).filter("n > 1").select("doc_id")
    kept = documents.join(dropped, "doc_id", "left_anti")
    again = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.join(repeated, "doc_id", "left_anti").unionByName(again.select(*kept.columns)) \
        .select(*documents.columns)
