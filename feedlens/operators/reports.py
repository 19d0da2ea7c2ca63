"""Reports over the stored enriched-article table.

These are the dashboard panels (volume per minute, hourly sentiment trend and its
matrix, sentiment by source, overall sentiment, top languages, top sources) and the
health and breakdown reports built on the same table.  All are exact counts over the
whole table: there is no time filter, repeated rows count, and NULL keys form their own
groups.  Each aggregation is a two-step hash aggregate (partial per task, final after
the shuffle), so a hot key such as ``en`` or ``neutral`` never piles up raw rows in one
task; only the tiny aggregated result is sorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.labels import sentiment_label
from feedlens.functions.text import normalise_title
from feedlens.functions.time import day_utc, hour_utc, minute_utc, seconds_between
from feedlens.schemas import SENTIMENT_LABELS


def volume_per_minute(enriched: DataFrame) -> DataFrame:
    """Stored articles per UTC minute of ``event_time``; empty minutes are absent."""
    return (enriched.groupBy(minute_utc(F.col("event_time")).alias("time"))
            .agg(F.count(F.lit(1)).alias("articles"))
            .orderBy("time"))


def hourly_sentiment_trend(enriched: DataFrame) -> DataFrame:
    """Stored articles per UTC hour and sentiment label, oldest first."""
    return (enriched.groupBy(hour_utc(F.col("event_time")).alias("time"), "sentiment")
            .agg(F.count(F.lit(1)).alias("count"))
            .orderBy("time", F.col("sentiment").asc_nulls_last()))


def sentiment_matrix(enriched: DataFrame, labels=SENTIMENT_LABELS,
                     fill: int | None = None) -> DataFrame:
    """One row per UTC hour, one count column per label.

    A label absent from an hour leaves its cell NULL (or ``fill`` when given).  The
    pivot is written as conditional sums, which is what a pivot with known values
    plans to, and which also runs on a stream.
    """
    cells = []
    for label in labels:
        count = F.sum(F.when(F.col("sentiment") == F.lit(label), F.lit(1)))
        if fill is not None:
            count = F.coalesce(count, F.lit(fill))
        cells.append(count.cast("bigint").alias(label))
    return (enriched.groupBy(hour_utc(F.col("event_time")).alias("time"))
            .agg(*cells)
            .orderBy("time"))


def sentiment_by_source(enriched: DataFrame,
                        names=("Source", "Sentiment", "Articles")) -> DataFrame:
    """Stored articles per source and label, with report column names.

    Sorted by source (binary order, NULL last), then count descending, then label.
    """
    source, sentiment, articles = names
    counts = (enriched.groupBy("source", "sentiment")
              .agg(F.count(F.lit(1)).alias("count")))
    return (counts
            .orderBy(F.col("source").asc_nulls_last(), F.col("count").desc(),
                     F.col("sentiment").asc_nulls_last())
            .withColumnsRenamed({"source": source, "sentiment": sentiment,
                                 "count": articles}))


def sentiment_overall(enriched: DataFrame) -> DataFrame:
    """Stored articles per sentiment label, largest first."""
    return (enriched.groupBy("sentiment").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("count").desc(), F.col("sentiment").asc_nulls_last()))


def top_k(enriched: DataFrame, key: str, k: int, key_alias: str | None = None,
          count_alias: str = "count") -> DataFrame:
    """The ``k`` keys with the most rows; ties go to the lower key, NULL last.

    ``orderBy(...).limit(k)`` plans as a single TakeOrderedAndProject over the
    aggregated keys, so only k rows per task reach the final merge.
    """
    counts = enriched.groupBy(key).agg(F.count(F.lit(1)).alias(count_alias))
    ranked = counts.orderBy(F.col(count_alias).desc(), F.col(key).asc_nulls_last()).limit(k)
    if key_alias and key_alias != key:
        ranked = ranked.withColumnRenamed(key, key_alias)
    return ranked


def top_languages(enriched: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` detected languages with the most stored articles."""
    return top_k(enriched, "detected_lang", k)


def top_sources(enriched: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` sources with the most stored articles, as treemap label and value."""
    return top_k(enriched, "source", k, key_alias="label", count_alias="value")


def source_language_mix(enriched: DataFrame) -> DataFrame:
    """Language breakdown per source with each language's share of the source total."""
    counts = (enriched.groupBy("source", "detected_lang")
              .agg(F.count(F.lit(1)).alias("articles")))
    per_source = Window.partitionBy("source")
    return counts.withColumn(
        "share", F.col("articles") / F.sum("articles").over(per_source))


def country_sentiment(enriched: DataFrame) -> DataFrame:
    """Stored articles per source country and sentiment label."""
    return (enriched.groupBy("source_country", "sentiment")
            .agg(F.count(F.lit(1)).alias("articles")))


def daily_source_volume(enriched: DataFrame) -> DataFrame:
    """Stored articles per UTC day and source."""
    return (enriched.groupBy(day_utc(F.col("event_time")).alias("day"), "source")
            .agg(F.count(F.lit(1)).alias("articles")))


def english_sentiment_daily(enriched: DataFrame) -> DataFrame:
    """Daily sentiment of scored rows, kept apart from unscored rows labelled neutral.

    The mean is summed in integer micro-units (scores carry four decimals), so it is the
    same whatever order the rows are added in.  NaN is no score.
    """
    score = F.when(~F.isnan("sentiment_score"), F.col("sentiment_score"))
    scored = score.isNotNull()

    def scored_with(label: str):
        return F.count_if(scored & (F.col("sentiment") == F.lit(label)))

    return (enriched.groupBy(day_utc(F.col("event_time")).alias("day"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(scored).alias("scored"),
                 scored_with("positive").alias("positive"),
                 scored_with("negative").alias("negative"),
                 scored_with("neutral").alias("neutral"),
                 F.sum(F.round(score * F.lit(1_000_000)).cast("long"))
                 .alias("_micro"))
            .withColumn("mean_score", F.when(
                F.col("scored") > 0, F.col("_micro") / (F.col("scored") * F.lit(1_000_000.0))))
            .drop("_micro"))


def unknown_language_rate_daily(enriched: DataFrame) -> DataFrame:
    """Daily share of stored rows whose language is 'unknown'."""
    all_null = (F.col("title").isNull() & F.col("source").isNull()
                & F.col("source_country").isNull())
    daily = (enriched.groupBy(day_utc(F.col("event_time")).alias("day"))
             .agg(F.count(F.lit(1)).alias("rows"),
                  F.count_if(F.col("detected_lang") == F.lit("unknown")).alias("unknown"),
                  F.count_if(all_null).alias("null_fields")))
    return daily.withColumn("unknown_share", F.col("unknown") / F.col("rows"))


def enriched_duplicate_rows(enriched: DataFrame) -> DataFrame:
    """Groups of two or more identical stored rows (NULL equal to NULL)."""
    cols = ["title", "source", "source_country", "detected_lang", "sentiment",
            "sentiment_score", "event_time"]
    return (enriched.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def syndicated_titles(enriched: DataFrame, min_sources: int = 2) -> DataFrame:
    """Normalised headlines carried by at least ``min_sources`` distinct named sources."""
    named = F.col("source").isNotNull() & (F.col("source") != F.lit("unknown"))
    keyed = (enriched.select(normalise_title(F.col("title")).alias("title_norm"),
                             "source", "event_time")
             .where(F.col("title_norm").isNotNull()
                    & ~F.col("title_norm").isin("", "untitled")))
    return (keyed.groupBy("title_norm")
            .agg(F.count_distinct(F.when(named, F.col("source"))).alias("sources"),
                 F.count(F.lit(1)).alias("rows"),
                 F.min("event_time").alias("first_time"))
            .where(F.col("sources") >= min_sources))


def syndication_first_source(enriched: DataFrame) -> DataFrame:
    """For every headline of several named sources, who carried it first, and by how many
    seconds each other source followed.

    A source's time is its earliest one; at equal times the lower name is first.  Rows
    without a time or a named source are left out.
    """
    carried = (enriched.where((F.col("source") != F.lit("unknown")) & F.col("event_time").isNotNull())
               .select(normalise_title(F.col("title")).alias("title_norm"), "source", "event_time")
               .where(~F.col("title_norm").isin("", "untitled"))
               .groupBy("title_norm", "source").agg(F.min("event_time").alias("source_time")))
    first = (carried.groupBy("title_norm").agg(F.min(F.struct("source_time", "source")).alias("_first"))
             .select("title_norm", F.col("_first.source").alias("first_source"),
                     F.col("_first.source_time").alias("first_time")))
    return (carried.join(first, "title_norm").where(F.col("source") != F.col("first_source"))
            .select("title_norm", "source", "first_source", "first_time", "source_time",
                    seconds_between(F.col("source_time"), F.col("first_time")).alias("lag_s")))


def approx_distinct_sources_daily(enriched: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: exact row count and a HyperLogLog++ estimate of distinct sources.

    The sketch has a fixed size per group, so the estimate costs the same whether a day
    holds a thousand rows or a billion; ``rsd`` is its relative standard deviation.
    """
    return (enriched.groupBy(day_utc(F.col("event_time")).alias("day"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.approx_count_distinct("source", rsd).alias("sources_est")))


def sentiment_labels(enriched: DataFrame) -> DataFrame:
    """Each distinct stored score (NULL included) with the label it maps to."""
    return (enriched.select("sentiment_score").distinct()
            .withColumn("label", sentiment_label(F.col("sentiment_score"))))
