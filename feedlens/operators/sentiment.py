"""English sentiment from a valence lexicon, as Spark joins and aggregates.

The lexicon is a table ``(token, valence, kind)`` with kinds ``valence`` (a word's
score on a -4..4 scale), ``booster`` (a signed increment for the next word) and
``negation``.  It has a fixed, small size, so it is broadcast after a size check.

Lexicon score (the stored compound score):

- tokens are maximal runs of letters, digits, apostrophes and hyphens, lower-cased;
- each token that is a ``valence`` entry contributes ``v``; if the token just before
  it is a booster ``b``, ``v`` becomes ``v + b * sign(v)``; then, if any of the three
  tokens before it is a negation, ``v`` is multiplied by -0.74;
- the sum ``s`` over the text is normalised as ``s / sqrt(s^2 + 15)`` and rounded to
  four places; no match, blank text and NULL give 0.0.

A small lexicon becomes part of the query: every row looks its own words up, with no join
and no shuffle.  For a larger one the words are exploded, joined with the lexicon and summed
per text.  Sums are integer micro-units, so they do not depend on the order of the words.

The full published method (Hutto and Gilbert, ICWSM 2014) adds capitalisation,
exclamation and contrastive "but" rules to the same walk; :func:`vader_scores` applies
them with the constants of that paper.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Sequence
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.labels import sentiment_label
from feedlens.sources.sizing import broadcast_if_small

#: Multiplier applied to a valence word negated within the three preceding tokens.
NEGATION_SCALAR = -0.74
#: Normalisation constant of the compound score.
ALPHA = 15.0
#: Published rule constants of the valence-aware method: capitalised emphasis,
#: booster decay by distance (1, 2, 3 words back), exclamation and question emphasis,
#: and the weights of the clauses before and after "but".
CAPS_INCREMENT = 0.733
BOOSTER_DECAY = (1.0, 0.95, 0.9)
EXCLAMATION_INCREMENT = 0.292
EXCLAMATION_MAX = 4
QUESTION_INCREMENT = 0.18
QUESTION_MAX_SMALL = 3
QUESTION_LARGE = 0.96
BUT_BEFORE = 0.5
BUT_AFTER = 1.5

#: What "never so" and "never this" multiply by.
NEVER_SO = 1.25
#: Valence of phrases that count instead of the lexicon words in them, as published.
PHRASES = {"the shit": 3.0, "the bomb": 3.0, "bad ass": 1.5, "yeah right": -2.0, "kiss of death": -1.5,
           "to die for": 3.0, "beating heart": 3.1, "broken heart": -2.9}
#: ASCII punctuation at either end of a word.
_AROUND = r"^\p{Punct}+|\p{Punct}+$"

TOKEN_PATTERN = r"[\p{L}\p{N}'-]+"
SCALE = 1_000_000
#: Entries up to which a lexicon is looked up inside each row; a larger one is joined.
LITERAL_ENTRIES = 10_000


def tokens(text: Column) -> Column:
    """Lower-cased tokens: maximal runs of letters, digits, apostrophes and hyphens."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(f"({TOKEN_PATTERN})"), 1)


def _lexicon_parts(lexicon: DataFrame, max_rows: int):
    small = broadcast_if_small(lexicon.select("token", "valence", "kind"), max_rows)
    valence = small.where(F.col("kind") == "valence").select(
        F.col("token").alias("_tok"), F.col("valence").alias("_val"))
    boosters = small.where(F.col("kind") == "booster").select(
        F.col("token").alias("_btok"), F.col("valence").alias("_boost"))
    negations = small.where(F.col("kind") == "negation").select(
        F.col("token").alias("_ntok"))
    return valence, boosters, negations


def _exploded(texts: DataFrame, key: Sequence[str], text_col: str) -> DataFrame:
    staged = texts.select(*key, tokens(F.col(text_col)).alias("_t"))
    return staged.select(*key, "_t", F.posexplode("_t").alias("_i", "_tok"))


def _before(k: int) -> Column:
    return F.when(F.col("_i") >= F.lit(k), F.get(F.col("_t"), F.col("_i") - F.lit(k)))


def _negated(negations: DataFrame, hits: DataFrame, key: Sequence[str]) -> DataFrame:
    """Hits with ``_neg`` true when one of the three preceding tokens is a negation."""
    out = hits
    for k in (1, 2, 3):
        out = (out.join(negations.withColumnRenamed("_ntok", f"_n{k}"),
                        F.col(f"_p{k}") == F.col(f"_n{k}"), "left"))
    neg = F.lit(False)
    for k in (1, 2, 3):
        neg = neg | F.col(f"_n{k}").isNotNull()
    return out.withColumn("_neg", neg).drop("_n1", "_n2", "_n3")


def lexicon_sums(texts: DataFrame, lexicon: DataFrame, key: Sequence[str],
                 text_col: str = "text", max_lexicon_rows: int = 1_000_000) -> DataFrame:
    """``key, _s, _h``: summed adjusted valence in micro-units and valence hits, for the
    texts with at least one hit."""
    key = list(key)
    valence, boosters, negations = _lexicon_parts(lexicon, max_lexicon_rows)
    exploded = _exploded(texts, key, text_col)
    hits = (exploded.join(valence, "_tok")
            .select(*key, "_i", "_val", *[_before(k).alias(f"_p{k}") for k in (1, 2, 3)]))
    boosted = hits.join(boosters, F.col("_p1") == F.col("_btok"), "left")
    v = F.col("_val") + F.coalesce(F.col("_boost"), F.lit(0.0)) * F.signum(F.col("_val"))
    adjusted = _negated(negations, boosted, key).select(
        *key, F.round(F.when(F.col("_neg"), v * F.lit(NEGATION_SCALAR)).otherwise(v)
                      * F.lit(SCALE)).cast("long").alias("_v"))
    return adjusted.groupBy(*key).agg(F.sum("_v").alias("_s"), F.count(F.lit(1)).alias("_h"))


def literal_entries(lexicon: DataFrame, most: int = LITERAL_ENTRIES) -> dict[str, dict[str, float]] | None:
    """The lexicon as ``{kind: {token: valence}}``, or None if it has over ``most`` entries."""
    rows = lexicon.select("kind", "token", "valence").limit(most + 1).collect()
    if len(rows) > most:
        return None
    kinds = {"valence": {}, "booster": {}, "negation": {}}
    for kind, token, valence in rows:
        if kind in kinds and token is not None:
            kinds[kind][token] = 0.0 if valence is None else float(valence)
    return kinds


def one_of(token: Column, tokens_: Iterable[str]) -> Column:
    """True where ``token`` is one of ``tokens_``; a NULL token is none."""
    return F.coalesce(token.isin(list(tokens_)), F.lit(False))


def valence_of(token: Column, entries: dict[str, float]) -> Column:
    """Valence of ``token`` in a small lexicon held in the query itself, NULL if absent."""
    if not entries:
        return F.lit(None).cast("double")
    table = F.map_from_arrays(F.array(*map(F.lit, entries)), F.array(*map(F.lit, entries.values())))
    # The set test spares most words the search through the map.
    return F.when(one_of(token, entries), F.try_element_at(table, token))


def with_lexicon_sums(texts: DataFrame, lexicon: DataFrame, key: Sequence[str], text_col: str = "text",
                      most_literal: int = LITERAL_ENTRIES) -> DataFrame:
    """Add ``_s`` and ``_h`` of :func:`lexicon_sums` to every row (0 without a hit).

    A small lexicon becomes part of the query, so each row is scored where it is: no
    explode, no join and no shuffle.  A larger one is joined.
    """
    entries = literal_entries(lexicon, most_literal)
    if entries is None:
        sums = lexicon_sums(texts, lexicon, key, text_col)
        return texts.join(sums, list(key), "left").fillna(0, ["_s", "_h"])

    def adjusted(word: Column, i: Column) -> Column:
        before = [F.get(F.col("_t"), i - F.lit(k)) for k in (1, 2, 3)]
        v = valence_of(word, entries["valence"])
        v = v + F.coalesce(valence_of(before[0], entries["booster"]), F.lit(0.0)) * F.signum(v)
        negated = functools.reduce(or_, [one_of(x, entries["negation"]) for x in before])
        return F.round(F.when(negated, v * F.lit(NEGATION_SCALAR)).otherwise(v) * F.lit(SCALE)).cast("long")

    found = F.transform("_t", lambda word, i: F.when(one_of(word, entries["valence"]), adjusted(word, i)))
    staged = texts.withColumn("_t", tokens(F.col(text_col))).withColumn("_v", F.filter(found, lambda v: v.isNotNull()))
    return staged.withColumn("_s", F.aggregate("_v", F.lit(0).cast("long"), lambda a, b: a + b)).withColumn(
        "_h", F.size("_v").cast("long")).drop("_t", "_v")


def score_from_sums(sums: Column) -> Column:
    """The rounded compound score from a micro-unit sum (NULL sum means no hit: 0.0)."""
    return compound(F.coalesce(sums, F.lit(0)) / F.lit(float(SCALE)))


def lexicon_scores(texts: DataFrame, lexicon: DataFrame, key: Sequence[str],
                   text_col: str = "text") -> DataFrame:
    """``key, score, hits`` for every row of ``texts``."""
    scored = with_lexicon_sums(texts.select(*key, text_col), lexicon, key, text_col)
    return scored.select(*key, score_from_sums(F.col("_s")).alias("score"), F.col("_h").cast("int").alias("hits"))


def compound(s: Column, alpha: float = ALPHA) -> Column:
    """``round(s / sqrt(s^2 + alpha), 4)``, half away from zero; 0 stays 0."""
    return F.round(s / F.sqrt(s * s + F.lit(alpha)), 4)


def english_only(scored: DataFrame, lang_col: str, score_col: str = "score",
                 out_score: str = "sentiment_score", out_label: str = "sentiment") -> DataFrame:
    """Keep the score only where ``lang_col`` is exactly 'en'; otherwise NULL.

    The label follows the kept score; a NULL score is 'neutral' and never becomes 0.
    """
    kept = F.when(F.col(lang_col) == F.lit("en"), F.col(score_col))
    return (scored.withColumn(out_score, kept.cast("double"))
            .withColumn(out_label, sentiment_label(F.col(out_score))))


def words_and_emoticons(text: Column) -> Column:
    """Words between white space without punctuation around them; what would keep two
    characters or fewer, such as ``:)``, stays whole."""
    return F.transform(F.filter(F.split(F.coalesce(text, F.lit("")), r"\s+"), lambda w: w != ""), lambda w: F.when(
        F.length(F.regexp_replace(w, _AROUND, "")) > 2, F.regexp_replace(w, _AROUND, "")).otherwise(w))


def _shouted(word: Column) -> Column:
    return (word == F.upper(word)) & (word != F.lower(word))


def _strengthened(valence: Column, more: Column) -> Column:
    """``valence`` moved away from 0 by ``more``.

    The valence is computed once, however many rules went into it, because the lambda
    takes it as a value; naming it twice would double its work with every rule.
    """
    return F.get(F.transform(F.array(valence), lambda v: v + more * F.signum(v)), F.lit(0))


def vader_scores(texts: DataFrame, lexicon: DataFrame, key: Sequence[str], text_col: str = "text",
                 phrases: dict[str, float] | None = None) -> DataFrame:
    """``key, score, hits`` by the published valence-aware rules, in one pass over the texts.

    Words and emoticons of the lexicon count with their valence, or with that of the longest
    of ``phrases`` around them.  Capitals in mixed text add weight; up to three words before,
    boosters add theirs with distance and negations turn the sign, except that "never so" and
    "never this" strengthen and "without doubt" changes nothing.  "least" turns the sign
    unless it follows "at" or "very".  What comes before "but" counts half, what comes behind
    one and a half times.  Exclamation and question marks add emphasis to the sum.

    The lexicon becomes part of the query, so it may have ``LITERAL_ENTRIES`` entries at most.
    """
    entries = literal_entries(lexicon)
    if entries is None:
        raise ValueError(f"the lexicon has over {LITERAL_ENTRIES} entries")
    known, phrases = entries["valence"], PHRASES if phrases is None else phrases
    staged = texts.select(*key, F.col(text_col).alias("_text"), words_and_emoticons(F.col(text_col)).alias("_w"))
    staged = staged.withColumn("_l", F.transform("_w", F.lower)).withColumn(
        "_caps", F.size(F.filter("_w", _shouted)))
    staged = staged.withColumn("_mixed", (F.col("_caps") > 0) & (F.col("_caps") < F.size("_w"))).withColumn(
        "_but", F.array_position("_l", "but") - 1)

    def is_negation(word: Column) -> Column:
        return one_of(word, entries["negation"]) | F.coalesce(word.contains("n't"), F.lit(False))

    def value(word: Column, i: Column) -> Column:
        def at(k: int) -> Column:
            return F.get(F.col("_l"), i + F.lit(k))

        def caps(k: int) -> Column:
            return F.when(F.col("_mixed") & _shouted(F.get(F.col("_w"), i + F.lit(k))), CAPS_INCREMENT).otherwise(0.0)

        spans = [(low, low + size) for size in (3, 2) for low in range(1 - size, 1)]
        around = [valence_of(F.concat_ws(" ", *[at(k) for k in range(low, high)]), phrases) for low, high in spans]
        v = _strengthened(F.coalesce(*around, valence_of(word, known)), caps(0))
        for k, decay in zip((1, 2, 3), BOOSTER_DECAY):
            booster = valence_of(at(-k), entries["booster"])
            v = _strengthened(v, F.coalesce((booster + caps(-k) * F.signum(booster)) * decay, F.lit(0.0)))
            between = [at(-j) for j in range(1, k)]
            follows = [functools.reduce(or_, [one_of(x, some) for x in between], F.lit(False))
                       for some in (("so", "this"), ("doubt",))]
            turned = (F.when(one_of(at(-k), ["never"]) & follows[0], NEVER_SO)
                      .when(one_of(at(-k), ["without"]) & follows[1], 1.0)
                      .when(is_negation(at(-k)), NEGATION_SCALAR).otherwise(1.0))
            v = v * F.when(one_of(at(-k), known), 1.0).otherwise(turned)
        least = one_of(at(-1), ["least"]) & ~one_of(at(-2), ["at", "very"])
        v = v * F.when(least, NEGATION_SCALAR).otherwise(1.0)
        side = F.when((F.col("_but") < 0) | (i == F.col("_but")), 1.0).when(i < F.col("_but"), BUT_BEFORE).otherwise(BUT_AFTER)
        return F.round(v * side * F.lit(SCALE)).cast("long")

    found = F.transform("_l", lambda word, i: F.when(
        one_of(word, known) & ~one_of(word, entries["booster"]), value(word, i)))
    summed = staged.withColumn("_v", F.filter(found, lambda v: v.isNotNull())).withColumn(
        "_s", F.aggregate("_v", F.lit(0).cast("long"), lambda x, y: x + y) / F.lit(float(SCALE)))

    def marks(sign: str) -> Column:
        text = F.coalesce(F.col("_text"), F.lit(""))
        return F.length(text) - F.length(F.replace(text, F.lit(sign), F.lit("")))

    ask = (F.when(marks("?") <= 1, 0.0).when(marks("?") <= QUESTION_MAX_SMALL, marks("?") * QUESTION_INCREMENT)
           .otherwise(QUESTION_LARGE))
    emphasis = F.least(marks("!"), F.lit(EXCLAMATION_MAX)) * EXCLAMATION_INCREMENT + ask
    return summed.select(*key, compound(F.col("_s") + emphasis * F.signum("_s")).alias("score"),
                         F.size("_v").alias("hits"))
