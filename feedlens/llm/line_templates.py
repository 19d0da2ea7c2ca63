"""Removal of boilerplate lines with a log-template tree.

A line is parsed through a tree of fixed depth: first by its number of tokens, then by
its leading tokens, where tokens with digits count as variable fields.  Inside a leaf,
token positions that take ever new values are generalised too, which gives the line's
template ("posted by <*> on <*>").  Templates that recur across many documents are
boilerplate, and all their lines are dropped.

Copies of a document repeat its lines without making them boilerplate.  Texts are
therefore weighed before their lines are counted: a text whose words occur together in
n texts counts for 1/n, so a group of copies or near copies counts for about one text,
however large it is.  A text counts as a copy only if about two thirds of it recur, so a
footer lowers the weight of no text that has a third of its own.  Removing copies is left
to the near-duplicate join, so that no text is lost here.

Everything runs as DataFrame expressions and aggregations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.tables import join_by_frequency, stored
from feedlens.sources.sizing import broadcast_if_small

#: Leading tokens that the tree looks at.
DEPTH = 3
#: Texts in which a template has to recur; each variable word asks for as many again.
LEAST_TEXTS = 5
#: Share of the tokens that a template has to keep constant.
LEAST_CONSTANT = 0.5
#: Share of the tokens that may be variable words.  Tokens with digits don't count here:
#: dates, times and page numbers vary in most boilerplate.
MOST_VARIABLE = 0.3
#: Length from which a word names the text it stands in.
LONG_WORD = 7
#: Characters for each of them, up to which the others needn't be looked at.
CHARS_PER_LONG_WORD = 60
#: Pairs of such words, those of least hash, that a text is compared by.
MARKS = 24
#: Weight of a text without copies.  Whole numbers give the same sums in any order.
UNIT = 1_000_000_000

#: Every stretch of white space inside a line becomes one space before lines are parsed.
_SPACED = r"regexp_replace(text, '[ \\t\\r]{2,}|[\\t\\r]', ' ')"
_MASKED = "transform({tokens}, t -> if(t rlike '[0-9]', '<*>', lower(t)))"


def copy_weights(texts: DataFrame) -> DataFrame:
    """``(print, weight)`` of the texts that have near copies; all others weigh ``UNIT``.

    Each text keeps a few pairs of neighbouring long words.  The number of texts that
    share a pair is looked up for all of them, and the value a third of the way up tells
    how many copies the text has.  Texts with few long words are compared by all words.
    """
    long = texts.select("print", "text", F.expr(
        f"regexp_extract_all(text, '[^ \\\\n]{{{LONG_WORD},}}', 0)").alias("long"))
    named = long.select("print", F.expr(
        f"if({CHARS_PER_LONG_WORD} * size(long) >= length(text), long, "
        "filter(split(replace(text, '\n', ' '), ' '), w -> w != ''))").alias("names"))
    pairs = named.select("print", F.expr(
        "slice(sort_array(array_distinct(zip_with(names, slice(names, 2, size(names)), (a, b) -> xxhash64(a, b)))), "
        f"1, {MARKS})").alias("marks"))
    # The outer forms of explode keep Spark from computing the whole array again in a filter.
    marks = stored(pairs.select("print", F.size("marks").alias("size"), F.explode_outer("marks").alias("mark"))
                   .filter("mark IS NOT NULL").distinct(), "text-marks")
    shared = stored(marks.groupBy("mark").agg(F.count("*").alias("n")).filter("n > 1"), "shared-marks")
    found = join_by_frequency(marks, shared, ["mark"], "n").groupBy("print", "size").agg(
        F.sort_array(F.collect_list("n")).alias("found"))
    # Pairs that no other text has come first.
    copies = found.select("print", F.expr("get(found, size div 3 - (size - size(found)))").alias("copies"))
    return copies.filter("copies > 1").select("print", F.expr(f"({UNIT} + copies - 1) div copies").alias("weight"))


def recurring_lines(texts: DataFrame, least_texts: int = LEAST_TEXTS) -> DataFrame:
    """``(id, print, line_no)`` of every line whose template recurs.

    ``texts`` has ``id``, ``print`` (a hash of the text) and ``text``.
    """
    weights = broadcast_if_small(stored(copy_weights(texts), "copy-weights"))

    def weighed(rows: DataFrame) -> DataFrame:
        return rows.join(weights, "print", "left").withColumn("weight", F.coalesce("weight", F.lit(UNIT)))

    lines = texts.select("id", "print", F.posexplode_outer(
        F.expr(f"split({_SPACED}, '\\n')")).alias("line_no", "line"))
    lines = lines.withColumn("line", F.trim("line")).filter("line != ''")
    # The leaf needs the leading tokens only; the others are looked at in likely lines.
    leading = _MASKED.format(tokens=f"split(substring_index(line, ' ', {DEPTH}), ' ')")
    parsed = lines.withColumn(
        "leaf", F.expr(f"xxhash64(length(line) - length(replace(line, ' ', '')), {leading})"))
    leaves = weighed(parsed.select("print", "leaf").distinct()).groupBy("leaf").agg(
        F.sum("weight").alias("texts")).filter(F.col("texts") >= least_texts * UNIT).select("leaf")
    likely = stored(parsed.join(broadcast_if_small(stored(leaves, "leaves")), "leaf")
                    .withColumn("tokens", F.expr(_MASKED.format(tokens="split(line, ' ')")))
                    .withColumn("line", F.xxhash64("tokens")), "likely-lines")

    # Positions of a leaf where a token recurs are constant, the others variable fields.
    held = likely.groupBy("leaf", "line", "print").agg(F.count("*").alias("n"), F.first("tokens").alias("tokens"))
    distinct = stored(weighed(held).groupBy("leaf", "line").agg(
        F.sum("weight").alias("texts"), F.sum("n").alias("n"), F.first("tokens").alias("tokens")), "distinct-lines")
    votes = stored(
        distinct.select("leaf", "texts", F.posexplode("tokens").alias("place", "token"))
        .groupBy("leaf", "place", "token").agg(F.sum("texts").alias("texts"), F.count("*").alias("lines"))
        .withColumn("constant", (F.col("texts") >= least_texts * UNIT) & (F.col("token") != "<*>")), "line-tokens")
    # Most tokens are the usual one of their place, so only the others are looked up.
    usual = stored(
        votes.groupBy("leaf", "place").agg(
            F.max(F.when(F.col("constant"), F.struct("texts", "token"))).alias("top"), F.sum("lines").alias("lines"))
        .groupBy("leaf").agg(F.sort_array(F.collect_list(F.struct("place", "top.token"))).alias("usual"),
                             F.max("lines").alias("lines")), "usual-tokens")
    others = join_by_frequency(distinct.drop("texts"), usual, ["leaf"], "lines").select(
        "leaf", "line", "n", F.size("tokens").alias("size"), F.explode_outer(F.expr(
            "filter(zip_with(tokens, usual, (t, u) -> struct(u.place, t AS token, t <=> u.token AS usual)), "
            "x -> NOT x.usual)")).alias("other")).select("*", "other.place", "other.token")
    constant = votes.filter("constant").select("leaf", "place", "token", F.lit(1).alias("kept"))
    templates = stored(
        others.join(constant, ["leaf", "place", "token"], "left")
        .groupBy("leaf", "line", "n").agg(
            F.first("size").alias("size"),
            (F.first("size") - F.count("place") + F.count("kept")).alias("constant"),
            F.count(F.when(F.col("kept").isNull() & (F.col("token") != "<*>"), 1)).alias("fields"),
            F.sum(F.when(F.col("place").isNull(), 0).when(F.col("kept") == 1, F.xxhash64("place", "token"))
                  .otherwise(F.xxhash64("place")).cast("decimal(38,0)")).alias("template"))
        .filter((F.col("constant") >= LEAST_CONSTANT * F.col("size"))
                & (F.col("fields") <= MOST_VARIABLE * F.col("size"))), "templates")
    key = ["leaf", "template", "fields"]
    spots = likely.select("id", "print", "line_no", "leaf", "line")
    carriers = join_by_frequency(spots.select("print", "leaf", "line"), templates.select("line", "n", *key),
                                 ["leaf", "line"], "n").select("print", *key).distinct()
    recurring = weighed(carriers).groupBy(*key).agg(F.sum("weight").alias("texts")).filter(
        F.col("texts") >= least_texts * UNIT * (1 + F.col("fields"))).select(*key)
    cut = stored(templates.join(recurring, key).select("leaf", "line", "n"), "recurring-lines")
    return join_by_frequency(spots, cut, ["leaf", "line"], "n").select("id", "print", "line_no")


def drop_recurring_lines(documents: DataFrame, least_texts: int = LEAST_TEXTS) -> DataFrame:
    """``documents`` with all its columns and rows, recurring lines cut from ``text``,
    and ``dropped_lines``, the number of lines cut.

    A document that only has such lines keeps its row with an empty text.  NULL texts
    stay NULL, blank lines are never cut, and repeated rows are treated alike.
    """
    rows = documents.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"),
                            F.xxhash64("text").alias("print"))
    texts = documents.filter("text IS NOT NULL").select(
        F.col("doc_id").alias("id"), F.xxhash64("text").alias("print"), "text")
    cut = recurring_lines(texts, least_texts).groupBy("id", "print").agg(
        F.collect_set("line_no").alias("cut"))
    cut = cut.withColumnsRenamed({"id": "cut_id", "print": "cut_print"})
    joined = rows.join(cut, F.col("id").eqNullSafe(F.col("cut_id")) & (F.col("print") == F.col("cut_print")), "left")
    text = F.expr("if(cut IS NULL, row.text, array_join(filter(split(row.text, '\\n'), "
                  "(x, i) -> NOT array_contains(cut, i)), '\\n'))")
    kept = [F.col(f"row.`{name}`") if name != "text" else text.alias("text")
            for name in documents.columns if name != "dropped_lines"]
    return joined.select(*kept, F.coalesce(F.size("cut"), F.lit(0)).cast("bigint").alias("dropped_lines"))
