"""Exact top-k search by inner product with a Voronoi join.

A few pivots split the vectors into cells.  For each cell only its size and its radius,
the largest distance to its pivot, are kept: with them, ``q·p + |q| * radius`` bounds
what any vector of the cell can score.  Every query first searches the cell that
promises most; its k-th best score there is a bar that other cells have to reach, and the
query is sent on to those that can.  Large cells are cut into slices, and so are the
queries, so that no unit outgrows a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.llm.tables import stored

#: Pivots, chosen by a hash of the id among the vectors to search.
PIVOTS = 64
#: Vectors and queries in one unit.
UNIT_ROWS = 20_000
#: Largest integer up to which sums of products are exact in floating point.
EXACT = 2.0**53


def _whole_rows(batches: Iterator[pa.RecordBatch], scale: float, size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, vectors = [], []
        for key, values in zip(batch.column("id").to_pylist(), batch.column("vector").to_pylist()):
            if key is None or not values or None in values:
                continue
            vector = np.zeros(size)
            vector[:len(values)] = np.floor(np.array(values, np.float64) * scale)
            if np.isfinite(vector).all():
                ids.append(key)
                vectors.append(vector.tobytes())
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(vectors, pa.binary())],
                                         ["id", "vector"])


def whole_vectors(vectors: DataFrame, key: str, column: str, scale: float = 1024) -> DataFrame:
    """``id, vector``: each component ``x`` becomes ``floor(scale * x)``.

    Rows without an id and vectors that are NULL, empty or hold a NULL or non-finite
    component are left out.  Shorter vectors are filled up with zeros.
    """
    size = vectors.agg(F.max(F.size(column))).first()[0] or 1
    return vectors.select(F.col(key).cast("bigint").alias("id"), F.col(column).alias("vector")).mapInArrow(
        lambda batches: _whole_rows(batches, scale, max(size, 1)), "id bigint, vector binary")


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack([np.frombuffer(x, np.float64) for x in column])


def _assign(frames: Iterator[pd.DataFrame], pivots: np.ndarray) -> Iterator[pd.DataFrame]:
    """Nearest pivot of each vector and the distance to it."""
    for frame in frames:
        if len(frame):
            data = _matrix(frame["vector"])
            cell = ((pivots**2).sum(1) - 2 * data @ pivots.T).argmin(1)
            yield frame.assign(cell=cell, distance=np.sqrt(((data - pivots[cell]) ** 2).sum(1)))


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    largest = np.sqrt((a**2).sum(1).max() * (b**2).sum(1).max())
    if largest < EXACT:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def _search_unit(queries: pd.DataFrame, data: pd.DataFrame, k: int) -> pd.DataFrame:
    """The best ``k`` of a unit for each of its queries, if they reach the query's bar."""
    found = []
    if len(queries) and len(data):
        vectors, ids = _matrix(data["vector"]), data["id"].to_numpy()
        for low in range(0, len(queries), 500):
            part = queries.iloc[low:low + 500]
            scores = _products(_matrix(part["vector"]), vectors)
            for row, key, bar in zip(scores, part["id"], part["bar"]):
                near = np.flatnonzero((row >= bar) & (ids != key))
                if len(near) > k:
                    least = np.partition(row[near], len(near) - k)[len(near) - k]
                    near = near[row[near] >= least]
                near = near[np.lexsort((ids[near], -row[near]))[:k]]
                found.append(np.stack([np.full(len(near), key), ids[near], row[near]], 1))
    rows = np.concatenate(found) if found else np.zeros((0, 3), np.int64)
    return pd.DataFrame(rows, columns=["query_id", "id", "score"])


def _search(routed: DataFrame, cells: DataFrame, sizes: dict[int, int], groups: int, k: int) -> DataFrame:
    """Search each query in the cells it was sent to; ``routed`` has ``cell`` and ``bar``."""
    slices = F.element_at(F.create_map(*(F.lit(x) for c, n in sizes.items() for x in (c, -(-n // UNIT_ROWS)))),
                          F.col("cell").cast("int"))
    unit = ["cell", "slice", "part"]
    data = cells.select("cell", "id", "vector", F.pmod(F.xxhash64("id"), slices).alias("slice"),
                        F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("part"))
    asked = routed.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int")).withColumn(
        "slice", F.explode(F.sequence(F.lit(0).cast("bigint"), (slices - 1).cast("bigint"))))
    return asked.groupBy(*unit).cogroup(data.groupBy(*unit)).applyInPandas(
        lambda a, b: _search_unit(a, b, k), "query_id bigint, id bigint, score bigint")


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 10) -> DataFrame:
    """``query_id, rank, id, score``: the ``k`` vectors of highest inner product.

    Both tables have ``id`` and ``vector`` as made by :func:`whole_vectors`; a vector is
    no candidate for the query with its own id.  Ties go to the smaller id.  Queries get
    fewer rows where there are fewer candidates.
    """
    spark = vectors.sparkSession
    queries = stored(queries, "queries")
    chosen = vectors.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).toPandas()
    if not len(chosen):
        return spark.createDataFrame([], "query_id bigint, rank int, id bigint, score bigint")
    pivots = np.unique(_matrix(chosen["vector"]), axis=0)
    cells = stored(vectors.mapInPandas(lambda frames: _assign(frames, pivots),
                                       "id bigint, vector binary, cell int, distance double"), "cells")
    summary = {row["cell"]: row for row in cells.groupBy("cell").agg(
        F.count("*").alias("n"), F.max("distance").alias("radius")).collect()}
    used = np.array(sorted(summary))
    sizes = {int(c): summary[c]["n"] for c in used}
    radius = np.array([summary[c]["radius"] for c in used])
    enough = np.array([summary[c]["n"] > k for c in used])
    centres = pivots[used]

    def first_cell(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                promise = _matrix(frame["vector"]) @ centres.T + np.where(enough, 0, -np.inf if enough.any() else 0)
                yield frame.assign(cell=used[promise.argmax(1)], bar=np.iinfo(np.int64).min)

    def other_cells(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                asked = _matrix(frame["vector"])
                most = asked @ centres.T + np.sqrt((asked**2).sum(1))[:, None] * radius
                # A little slack makes up for rounding in the bound.
                row, cell = np.nonzero((most * (1 + 1e-9 * np.sign(most)) + 1 >= frame["bar"].to_numpy()[:, None])
                                       & (used[None] != frame["cell"].to_numpy()[:, None]))
                yield frame.iloc[row].assign(cell=used[cell])

    groups = max(1, -(-queries.count() // UNIT_ROWS))
    routed = "id bigint, vector binary, cell int, bar bigint"
    first = stored(queries.mapInPandas(first_cell, routed), "first-cells")
    near = stored(_best(_search(first, cells, sizes, groups, k), k), "first-matches")
    bars = near.filter(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("reached"))
    further = first.join(bars, "id", "left").select(
        "id", "vector", "cell", F.coalesce("reached", "bar").alias("bar")).mapInPandas(other_cells, routed)
    found = _search(further, cells, sizes, groups, k).unionByName(near.drop("rank"))
    return _best(found, k).select("query_id", "rank", "id", "score")
