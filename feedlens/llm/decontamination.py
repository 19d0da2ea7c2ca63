"""Benchmark decontamination with spaced seeds.

A document is contaminated when some stretch of twenty words of a benchmark item (or the
whole item, if shorter) stands in it with four words out of five equal.  Substituted words
cut such a stretch into runs of equal words.  Four equal words in a row always remain, or
in items of a few lengths three words, a gap and another one.  So both texts are hashed in
these two patterns at every word, and wherever hashes meet they are laid side by side.

Everything runs as DataFrame expressions, joins and aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.tables import stored
from feedlens.sources.sizing import broadcast_if_small

#: Words in a row that a seed covers, and the places of the seed with a gap.
SPAN = 4
GAPPED = (0, 1, 2, 4)
#: Lengths of items that substitutions can cut into runs of three words at most.
GAPPED_SIZES = (10, 11, 15)
#: Items of fewer words have to agree in all of them.
LEAST_CHANGED = 8
#: Stretch that is compared around a hit, and the share of its words that has to agree.
STRETCH = 20
LEAST_SHARE = 0.8


def _words(column: str) -> Column:
    return F.expr(rf"filter(split(lower({column}), '[^\\p{{L}}\\p{{N}}]+'), w -> w != '')")


def _seeds(patterns: list[tuple[int, ...]]) -> Column:
    """Hashes of ``words``: with ``n`` patterns, entry ``k`` begins at word ``k div n``.

    Texts shorter than a seed have one hash of all their words, which only equal texts share.
    """
    hashes = ", ".join(f"xxhash64({k}, {', '.join(f'get(words, i + {place})' for place in places)})"
                       for k, places in enumerate(patterns))
    starts = f"sequence(0, size(words) - {SPAN})"
    every = (f"transform({starts}, i -> {hashes})" if len(patterns) == 1
             else f"flatten(transform({starts}, i -> array({hashes})))")
    return F.expr(f"CASE WHEN size(words) >= {SPAN} THEN {every} "
                  "WHEN size(words) > 0 THEN array(xxhash64(-1, words)) ELSE array() END")


def contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, word_no, words, agreeing``: the best overlap of each pair.

    ``words`` is the length of the compared stretch, ``agreeing`` how many of its words
    are equal, ``word_no`` where the item would begin in the document (negative if its
    beginning is missing).  Items of fewer than 8 words match word for word, those of fewer
    than 4 only a document that says nothing else.  NULL and empty texts match nothing.
    Repeated rows give one row.
    """
    items = benchmark.select("item_id", _words("text").alias("words")).filter(F.size("words") > 0)
    patterns = [tuple(range(SPAN))]
    if not items.filter(F.size("words").isin(*GAPPED_SIZES)).isEmpty():
        patterns.append(GAPPED)
    n = len(patterns)
    item_seeds = stored(items.select("item_id", F.size("words").alias("size"), F.posexplode(_seeds(patterns)).alias(
        "k", "seed")).filter((F.col("k") % n == 0) | F.col("size").isin(*GAPPED_SIZES)).select(
        "item_id", "seed", F.expr(f"k div {n}").alias("item_word")), "benchmark-seeds")
    texts = documents.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("print"),
                             _words("text").alias("words"))
    seeds = texts.select("id", "print", F.posexplode(_seeds(patterns)).alias("k", "seed"))
    hits = stored(seeds.join(broadcast_if_small(item_seeds), "seed").select(
        "id", "print", "item_id", F.expr(f"k div {n} - item_word").alias("shift")).distinct(), "seed-hits")

    beside = (texts.withColumnRenamed("words", "text_words")
              .join(broadcast_if_small(hits), ["id", "print"])
              .join(broadcast_if_small(items), "item_id"))
    agree = F.expr("transform(words, (w, j) -> if(shift + j >= 0 AND "
                   "get(text_words, CAST(shift + j AS INT)) <=> w, 1, 0))")
    stretch = F.expr(f"least(size(words), {STRETCH})")
    best = F.expr("array_max(transform(sequence(1, size(agree) - stretch + 1), "
                  "s -> aggregate(slice(agree, s, stretch), 0, (n, x) -> n + x)))")
    least = F.expr(f"if(stretch < {LEAST_CHANGED}, stretch, {LEAST_SHARE} * stretch)")
    return (beside.select("id", "item_id", "shift", agree.alias("agree"), stretch.alias("stretch"))
            .select("id", "item_id", "shift", "stretch", best.alias("agreeing"))
            .filter(F.col("agreeing") >= least)
            .groupBy("id", "item_id").agg(F.max(F.struct("agreeing", "stretch", "shift")).alias("best"))
            .select(F.col("id").alias("doc_id"), "item_id", F.col("best.shift").cast("bigint").alias("word_no"),
                    F.col("best.stretch").alias("words"), F.col("best.agreeing").alias("agreeing")))


def without_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no passage of the benchmark, with all their columns."""
    found = contaminated(documents, benchmark).select("doc_id").distinct()
    return documents.join(broadcast_if_small(stored(found, "contaminated")), "doc_id", "left_anti").select(
        *documents.columns)
