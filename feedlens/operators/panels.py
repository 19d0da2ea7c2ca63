"""Dashboard panels from running totals instead of stored rows.

The six panels need three small views of the articles: by minute and label, by source and
label, and by language.  Totals of different articles add up, so a stream only has to count
what is new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.time import hour_utc, minute_utc

#: Columns of a total; those that a view does not use are NULL.
TOTAL_KEY = ["view", "time", "source", "detected_lang", "sentiment"]
TOTALS_SCHEMA = ("view string, time timestamp, source string, detected_lang string, sentiment string, "
                 "articles bigint")
#: Columns of each view.
VIEWS = {"time": ["time", "sentiment"], "source": ["source", "sentiment"], "language": ["detected_lang"]}


def count_views(enriched: DataFrame) -> DataFrame:
    """Totals of all views over enriched articles, counted in one pass."""
    key = TOTAL_KEY[1:]
    rows = enriched.select(minute_utc(F.col("event_time")).alias("time"), *key[1:])
    # A bit of the grouping number is set where a column is left out.
    named = F.create_map(*[F.lit(x) for name, used in VIEWS.items() for x in (
        sum(1 << (len(key) - 1 - k) for k, column in enumerate(key) if column not in used), name)])
    counted = rows.groupingSets([[F.col(c) for c in used] for used in VIEWS.values()], *key).agg(
        F.count(F.lit(1)).alias("articles"), F.grouping_id(*key).cast("int").alias("_set"))
    return counted.select(named[F.col("_set")].alias("view"), *key, "articles")


def add_up(totals: DataFrame) -> DataFrame:
    """One total for each key, from any number of partial ones."""
    return totals.groupBy(*TOTAL_KEY).agg(F.sum("articles").alias("articles"))


def panel_rows(totals: DataFrame, languages: int = 15, sources: int = 20) -> DataFrame:
    """All six panels in one table: ``panel, time, source, detected_lang, sentiment, articles``.

    A panel's unused columns are NULL.  ``top_languages`` and ``top_sources`` hold the values
    with the most articles; ties go to the lower one, NULL last.
    """
    by_time, by_source, by_language = (totals.where(F.col("view") == name) for name in VIEWS)

    def panel(name: str, rows: DataFrame, *key, top: int | None = None) -> DataFrame:
        counted = rows.groupBy(*key).agg(F.sum("articles").alias("articles"))
        if top is not None:
            counted = counted.orderBy(F.desc("articles"), *[F.asc_nulls_last(c) for c in key]).limit(top)
        kinds = {"time": "timestamp"}
        return counted.select(F.lit(name).alias("panel"), *[
            F.col(c) if c in counted.columns else F.lit(None).cast(kinds.get(c, "string")).alias(c)
            for c in TOTAL_KEY[1:]], "articles")

    shown = [panel("volume_per_minute", by_time, "time"),
             panel("hourly_sentiment_trend", by_time, hour_utc(F.col("time")).alias("time"), "sentiment"),
             panel("sentiment_by_source", by_source, "source", "sentiment"),
             panel("sentiment_overall", by_time, "sentiment"),
             panel("top_languages", by_language, "detected_lang", top=languages),
             panel("top_sources", by_source, "source", top=sources)]
    out = shown[0]
    for more in shown[1:]:
        out = out.unionByName(more)
    return out
