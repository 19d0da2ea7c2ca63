"""Connected components of an edge table, with joins and aggregations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.tables import stored


def _towards_least(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Link neighbours of every node to the least node among them and itself.

    ``both_ways`` looks at all neighbours and moves the larger ones; otherwise only
    smaller neighbours count, and they and the node itself are moved.
    """
    around = edges.select("a", "b")
    if both_ways:
        around = around.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = around.groupBy("a").agg(F.min("b").alias("least"))
    least = least.select("a", F.least("a", "least").alias("least"))
    moved = around.join(least, "a")
    if both_ways:
        moved = moved.filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            least.select("a", F.col("least").alias("b")))
    return moved.filter("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every node of the edges ``(a, b)``; ``component`` is its
    least id.

    Each round moves edges towards the least known node until every component is a
    star; the number of rounds grows with the logarithm of the longest path.  Edges
    with a NULL end and loops are ignored; no edge gives an empty table.
    """
    now = stored(edges.select("a", "b").dropna().filter("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    mark = seen = None
    while mark is None or mark != seen and mark[0]:
        seen = mark
        if seen is not None:
            now = stored(_towards_least(_towards_least(now, True), False), "edges")
        mark = now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
    return now.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        now.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
