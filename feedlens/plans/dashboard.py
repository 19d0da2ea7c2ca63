"""Named report jobs over the stored enriched-article table.

Each job takes ``(spark, data_dir)``, reads ``articles_enriched`` from ``data_dir`` and
returns the report as a DataFrame.  Beside each job sits a SQL statement (DuckDB
dialect, over a view named ``articles_enriched``) that states the same result
independently; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlens.operators import reports, trends
from feedlens.sources.tables import read_table


def _enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "articles_enriched")


def volume_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored articles per minute of event time, all time."""
    return reports.volume_per_minute(_enriched(spark, data_dir))


VOLUME_PER_MINUTE_SQL = """
SELECT date_trunc('minute', event_time) AS time, count(*) AS articles
FROM articles_enriched GROUP BY 1 ORDER BY 1
"""


def hourly_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored articles per hour and sentiment label."""
    return reports.hourly_sentiment_trend(_enriched(spark, data_dir))


HOURLY_SENTIMENT_TREND_SQL = """
SELECT date_trunc('hour', event_time) AS time, sentiment, count(*) AS count
FROM articles_enriched GROUP BY 1, 2 ORDER BY 1, 2
"""


def sentiment_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per hour with a count column per sentiment label (NULL when none)."""
    return reports.sentiment_matrix(_enriched(spark, data_dir))


SENTIMENT_MATRIX_SQL = """
SELECT date_trunc('hour', event_time) AS time,
       CAST(nullif(count_if(sentiment = 'negative'), 0) AS BIGINT) AS negative,
       CAST(nullif(count_if(sentiment = 'neutral'), 0) AS BIGINT) AS neutral,
       CAST(nullif(count_if(sentiment = 'positive'), 0) AS BIGINT) AS positive
FROM articles_enriched GROUP BY 1 ORDER BY 1
"""


def sentiment_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored articles per source and label, as Source / Sentiment / Articles."""
    return reports.sentiment_by_source(_enriched(spark, data_dir))


SENTIMENT_BY_SOURCE_SQL = """
SELECT source AS "Source", sentiment AS "Sentiment", count(*) AS "Articles"
FROM articles_enriched GROUP BY 1, 2
ORDER BY 1 COLLATE "binary" ASC NULLS LAST, 3 DESC, 2 ASC NULLS LAST
"""


def sentiment_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored articles per sentiment label, largest first."""
    return reports.sentiment_overall(_enriched(spark, data_dir))


SENTIMENT_OVERALL_SQL = """
SELECT sentiment, count(*) AS count FROM articles_enriched GROUP BY 1
ORDER BY 2 DESC, 1 ASC NULLS LAST
"""


def top_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 detected languages with the most stored articles."""
    return reports.top_languages(_enriched(spark, data_dir))


TOP_LANGUAGES_SQL = """
SELECT detected_lang, count(*) AS count FROM articles_enriched GROUP BY 1
ORDER BY 2 DESC, 1 COLLATE "binary" ASC NULLS LAST LIMIT 15
"""


def top_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 sources with the most stored articles, as label and value."""
    return reports.top_sources(_enriched(spark, data_dir))


TOP_SOURCES_SQL = """
SELECT source AS label, count(*) AS value FROM articles_enriched GROUP BY 1
ORDER BY 2 DESC, 1 COLLATE "binary" ASC NULLS LAST LIMIT 20
"""


def source_language_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language breakdown of each source with shares of the source total."""
    return reports.source_language_mix(_enriched(spark, data_dir))


SOURCE_LANGUAGE_MIX_SQL = """
SELECT source, detected_lang, count(*) AS articles,
       count(*) / sum(count(*)) OVER (PARTITION BY source) AS share
FROM articles_enriched GROUP BY 1, 2
"""


def country_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored articles per source country and sentiment label."""
    return reports.country_sentiment(_enriched(spark, data_dir))


COUNTRY_SENTIMENT_SQL = """
SELECT source_country, sentiment, count(*) AS articles FROM articles_enriched GROUP BY 1, 2
"""


def daily_source_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored articles per UTC day and source."""
    return reports.daily_source_volume(_enriched(spark, data_dir))


DAILY_SOURCE_VOLUME_SQL = """
SELECT CAST(date_trunc('day', event_time AT TIME ZONE 'UTC') AS DATE) AS day, source,
       count(*) AS articles
FROM articles_enriched GROUP BY 1, 2
"""


def english_sentiment_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sentiment of scored English rows, apart from unscored neutral rows."""
    return reports.english_sentiment_daily(_enriched(spark, data_dir))


ENGLISH_SENTIMENT_DAILY_SQL = """
SELECT CAST(date_trunc('day', event_time AT TIME ZONE 'UTC') AS DATE) AS day,
       count(*) AS rows,
       CAST(count_if(sentiment_score IS NOT NULL) AS BIGINT) AS scored,
       CAST(count_if(sentiment_score IS NOT NULL AND sentiment = 'positive') AS BIGINT) AS positive,
       CAST(count_if(sentiment_score IS NOT NULL AND sentiment = 'negative') AS BIGINT) AS negative,
       CAST(count_if(sentiment_score IS NOT NULL AND sentiment = 'neutral') AS BIGINT) AS neutral,
       CAST(sum(CAST(round(sentiment_score * 1000000) AS BIGINT)) AS DOUBLE)
         / (nullif(count_if(sentiment_score IS NOT NULL), 0) * 1000000.0) AS mean_score
FROM articles_enriched GROUP BY 1
"""


def unknown_language_rate_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily share of stored rows whose language could not be identified."""
    return reports.unknown_language_rate_daily(_enriched(spark, data_dir))


UNKNOWN_LANGUAGE_RATE_DAILY_SQL = """
SELECT CAST(date_trunc('day', event_time AT TIME ZONE 'UTC') AS DATE) AS day,
       count(*) AS rows,
       CAST(count_if(detected_lang = 'unknown') AS BIGINT) AS unknown,
       CAST(count_if(title IS NULL AND source IS NULL AND source_country IS NULL) AS BIGINT)
           AS null_fields,
       count_if(detected_lang = 'unknown') / count(*) AS unknown_share
FROM articles_enriched GROUP BY 1
"""


def enriched_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows stored more than once, with their number of copies."""
    return reports.enriched_duplicate_rows(_enriched(spark, data_dir))


ENRICHED_DUPLICATE_ROWS_SQL = """
SELECT title, source, source_country, detected_lang, sentiment, sentiment_score, event_time,
       count(*) AS copies
FROM articles_enriched GROUP BY ALL HAVING count(*) >= 2
"""


def syndicated_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headlines carried by two or more named sources."""
    return reports.syndicated_titles(_enriched(spark, data_dir))


SYNDICATED_TITLES_SQL = r"""
WITH t AS (
  SELECT lower(trim(regexp_replace(title,
           '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+',
           ' ', 'g'))) AS title_norm, source, event_time
  FROM articles_enriched WHERE title IS NOT NULL
)
SELECT title_norm,
       count(DISTINCT CASE WHEN source <> 'unknown' THEN source END) AS sources,
       count(*) AS rows, min(event_time) AS first_time
FROM t WHERE title_norm NOT IN ('', 'untitled')
GROUP BY 1 HAVING count(DISTINCT CASE WHEN source <> 'unknown' THEN source END) >= 2
"""


def syndication_first_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which source carried each shared headline first, and the lag of the others."""
    return reports.syndication_first_source(_enriched(spark, data_dir))


SYNDICATION_FIRST_SOURCE_SQL = r"""
WITH t AS (
  SELECT lower(trim(regexp_replace(title,
           '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+',
           ' ', 'g'))) AS title_norm, source, event_time
  FROM articles_enriched WHERE title IS NOT NULL
), carried AS (
  SELECT title_norm, source, min(event_time) AS source_time
  FROM t WHERE title_norm NOT IN ('', 'untitled') AND source <> 'unknown' AND event_time IS NOT NULL
  GROUP BY 1, 2
), ranked AS (
  SELECT *, first_value(source) OVER w AS first_source, first_value(source_time) OVER w AS first_time
  FROM carried WINDOW w AS (PARTITION BY title_norm ORDER BY source_time, source)
)
SELECT title_norm, source, first_source, first_time, source_time,
       (epoch_us(source_time) - epoch_us(first_time)) / 1e6 AS lag_s
FROM ranked WHERE source <> first_source
"""


def approx_distinct_sources_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the row count and an estimate of distinct publishing sources."""
    return reports.approx_distinct_sources_daily(_enriched(spark, data_dir))


def sentiment_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct stored score with the label the thresholds give it."""
    return reports.sentiment_labels(_enriched(spark, data_dir))


SENTIMENT_LABEL_SQL = """
SELECT DISTINCT sentiment_score,
       CASE WHEN sentiment_score IS NULL OR isnan(sentiment_score) THEN 'neutral'
            WHEN sentiment_score >= 0.05 THEN 'positive'
            WHEN sentiment_score <= -0.05 THEN 'negative'
            ELSE 'neutral' END AS label
FROM articles_enriched
"""


def trending_topics_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 headline words of each day that far more outlets use than in the week before."""
    return trends.trending_topics_daily(_enriched(spark, data_dir))


def coverage_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a country's news volume or sentiment leaves the range of the week before."""
    return trends.coverage_alerts(_enriched(spark, data_dir))


# Every country and calendar day, and sums over the seven days before; volumes are exact
# whole numbers, sentiment is compared as floating point, apart from rounding error.
COVERAGE_ALERTS_SQL = """
WITH rows_once AS (SELECT DISTINCT * FROM articles_enriched),
bounds AS (SELECT min(event_time)::DATE AS lo, max(event_time)::DATE AS hi FROM articles_enriched),
days AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS day FROM bounds),
grid AS (SELECT day, source_country FROM days, (SELECT DISTINCT source_country FROM rows_once)),
daily AS (
  SELECT g.day, g.source_country, count(r.event_time) AS volume,
         avg(r.sentiment_score) FILTER (NOT isnan(r.sentiment_score)) AS sentiment
  FROM grid g LEFT JOIN rows_once r
    ON r.event_time::DATE = g.day AND r.source_country IS NOT DISTINCT FROM g.source_country
  GROUP BY ALL
), measures AS (
  SELECT day, source_country, 'volume' AS measure, volume::DOUBLE AS value FROM daily
  UNION ALL SELECT day, source_country, 'sentiment', sentiment FROM daily
), compared AS (
  SELECT *, avg(value) OVER week AS baseline, stddev_samp(value) OVER week AS spread, count(value) OVER week AS n
  FROM measures
  WINDOW week AS (PARTITION BY source_country, measure ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT day, source_country, measure, value, baseline, spread FROM compared, bounds
WHERE day >= lo + 7 AND n = 7 AND value IS NOT NULL AND abs(value - baseline) > 3 * spread + 1e-12
"""
