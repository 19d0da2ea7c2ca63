"""Trends and alerts: what a day has that the week before it had not.

Days are UTC days of ``event_time``.  The first seven calendar days of a table only serve as
history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.time import day_utc

HISTORY_DAYS = 7
#: Letters, combining marks and decimal digits of any script make up words.
WORD_PATTERN = r"([\p{L}\p{M}\p{Nd}]+)"
#: Days as numbers, so that a window can reach back over days without rows.
DAY_NUMBER = F.unix_date


def title_words(title: Column) -> Column:
    """Distinct lower-cased words of a title."""
    return F.array_distinct(F.transform(F.regexp_extract_all(title, F.lit(WORD_PATTERN), 1), F.lower))


def _after_history(enriched: DataFrame) -> Column:
    first = enriched.agg(F.min(day_utc(F.col("event_time"))).alias("first"))
    return F.col("day") >= F.date_add(first.scalar(), HISTORY_DAYS)


def trending_topics_daily(enriched: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` headline words of each day that the most outlets took up anew.

    ``sources`` counts the named outlets with the word in a headline of the day, ``baseline``
    is their mean over the seven days before, silent days included, and ``rise`` is
    ``(sources - baseline) / sqrt(baseline + 1)``.  Only words with a rise above 0 count;
    ties go to the lower word.  Each task keeps its own ``k`` best words of a day before they
    meet, so no task sees all words of one.
    """
    named = enriched.where(F.col("source").isNotNull() & (F.col("source") != "unknown"))
    words = named.select(day_utc(F.col("event_time")).alias("day"), "source",
                         F.explode(title_words(F.col("title"))).alias("word"))
    daily = words.groupBy("day", "word").agg(F.count_distinct("source").alias("sources"))
    week = Window.partitionBy("word").orderBy(DAY_NUMBER("day")).rangeBetween(-HISTORY_DAYS, -1)
    baseline = F.coalesce(F.sum("sources").over(week), F.lit(0)) / F.lit(float(HISTORY_DAYS))
    rise = F.round((F.col("sources") - F.col("baseline")) / F.sqrt(F.col("baseline") + 1), 6)
    risen = daily.withColumn("baseline", baseline).withColumn("rise", rise).where(
        (F.col("rise") > 0) & _after_history(enriched))
    best = Window.partitionBy("day").orderBy(F.col("rise").desc(), "word")
    return risen.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "day", "rank", "word", "sources", "baseline", "rise")


#: Mean scores are compared as whole numbers of this unit.
SCORE_UNITS = 10 ** 15
#: How far truncated means can move the comparison, for a limit of 1.
SLACK = 300.0


def _whole(value: Column) -> Column:
    return value.cast("decimal(38,0)")


def coverage_alerts(enriched: DataFrame) -> DataFrame:
    """Days on which a country's volume or mean sentiment leaves the range of the week before.

    Rows equal in every column count once, as a retried append leaves them.  A day without
    rows has volume 0 and no sentiment; sentiment is judged only if the day and all seven
    before it have one.  ``baseline`` and ``spread`` are mean and sample standard deviation of
    those seven days, and an alert differs from the mean by more than three times the spread.

    Whether it does is decided in whole numbers: with the sum S and the sum of squares Q of
    the seven values, ``|v - S/7| > 3 * spread`` is ``2 * (7v - S)^2 > 21 * (7Q - S^2)``.
    Volumes are whole; means of scores are truncated to units of 10^-15, which can blur the
    limit a little but never a spread of 0.
    """
    scores = F.when(~F.isnan("sentiment_score"), F.col("sentiment_score")).try_cast("decimal(20,18)")
    daily = (enriched.distinct().groupBy("source_country", day_utc(F.col("event_time")).alias("day"))
             .agg(F.count(F.lit(1)).alias("n"), F.sum(scores).alias("s"), F.count(scores).alias("c")))
    # Eighteen decimals as a whole number, over the count, leaves fifteen.
    mean = F.expr("cast(s * 1000000000000000000BD as decimal(38,0)) div cast(c * 1000 as decimal(38,0))")
    daily = daily.select("source_country", "day", "n", F.when(F.col("c") > 0, mean).alias("mean"))
    # A day matters if it or one of the seven before it has rows.
    last = enriched.agg(F.max(day_utc(F.col("event_time"))).alias("last")).scalar()
    active = daily.select("source_country", F.explode(F.sequence(
        F.col("day"), F.least(F.date_add("day", HISTORY_DAYS), last))).alias("day"))
    filled = daily.unionByName(active.distinct(), allowMissingColumns=True).groupBy("source_country", "day").agg(
        F.coalesce(F.max("n"), F.lit(0)).alias("volume"), F.max("mean").alias("sentiment"))
    measured = filled.select("source_country", "day", F.explode(F.create_map(
        F.lit("volume"), _whole(F.col("volume")), F.lit("sentiment"), _whole(F.col("sentiment")))).alias("measure", "v"))
    week = Window.partitionBy("source_country", "measure").orderBy(DAY_NUMBER("day")).rangeBetween(-HISTORY_DAYS, -1)
    history = measured.select(
        "*", _whole(F.coalesce(F.sum("v").over(week), F.lit(0))).alias("total"),
        _whole(F.coalesce(F.sum(_whole(F.col("v") * F.col("v"))).over(week), F.lit(0))).alias("squares"),
        F.count("v").over(week).alias("days"))
    is_volume = F.col("measure") == "volume"
    off = _whole(7 * F.col("v") - F.col("total"))
    variation = _whole(7 * F.col("squares")) - _whole(F.col("total") * F.col("total"))
    judged = history.select("*", _whole(2 * _whole(off * off)).alias("_off"), _whole(variation).alias("_var"))
    limit = _whole(21 * F.col("_var"))
    slack = F.when(is_volume, 0.0).otherwise(F.lit(SLACK) * F.sqrt(limit.cast("double")))
    unit = F.when(is_volume, 1.0).otherwise(float(SCORE_UNITS))
    return judged.where(_after_history(enriched) & (is_volume | (F.col("days") == HISTORY_DAYS))
                        & ((F.col("_off") - limit).cast("double") > slack)).select(
        "day", "source_country", "measure", (F.col("v").cast("double") / unit).alias("value"),
        (F.col("total").cast("double") / 7 / unit).alias("baseline"),
        (F.sqrt(F.col("_var").cast("double") / 42) / unit).alias("spread"))
