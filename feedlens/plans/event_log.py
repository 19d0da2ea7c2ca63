"""Named jobs over the article event log (``article_messages``).

Each job takes ``(spark, data_dir)`` and returns a DataFrame.  The SQL constants restate
the results in DuckDB over a view named ``article_messages``; the tests compare them.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators import events, log_audit, snapshot
from feedlens.session import new_run_dir
from feedlens.sources.tables import read_spread


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_spread(spark, data_dir, "article_messages", ["topic", "partition", "offset"])


def _parsed(spark: SparkSession, data_dir: str, fields=None) -> DataFrame:
    messages = _messages(spark, data_dir)
    return events.parsed_messages(messages) if fields is None else \
        events.parsed_messages(messages, fields)


# The event parse restated in SQL: one row per message, 13 string fields by exact key.
PARSED_MESSAGES_CTE = """
WITH decoded AS (
  SELECT topic, "partition", "offset", decode(value) AS json_str, "timestamp" AS event_time
  FROM article_messages
), objects AS (
  SELECT *, CASE WHEN json_valid(json_str) AND json_type(json_str::JSON) = 'OBJECT'
                 THEN json_str::JSON END AS j
  FROM decoded
), parsed AS (
  SELECT topic, "partition", "offset",
         j->>'article_id' AS article_id, j->>'tweet_id' AS tweet_id, j->>'theme' AS theme,
         j->>'source_country' AS source_country, j->>'keyword' AS keyword,
         j->>'title' AS title, j->>'text' AS text, j->>'url' AS url,
         j->>'created_at' AS created_at, j->>'published_at' AS published_at,
         j->>'lang' AS lang, j->>'source' AS source, j->>'provider' AS provider, event_time
  FROM objects
)
"""


def envelope_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payload text and event time of every message."""
    return events.decode_envelope(_messages(spark, data_dir))


ENVELOPE_DECODE_SQL = """
SELECT topic, "partition", "offset", decode(value) AS json_str, "timestamp" AS event_time
FROM article_messages
"""


def event_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message parsed against the 13-field event schema."""
    return _parsed(spark, data_dir)


EVENT_PARSE_SQL = PARSED_MESSAGES_CTE + "SELECT * FROM parsed"


def event_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payload fields that each producer sends, with their JSON types and since when."""
    return events.schema_drift(_messages(spark, data_dir))


EVENT_SCHEMA_DRIFT_SQL = PARSED_MESSAGES_CTE + """
, fields AS (
  SELECT j->>'provider' AS provider, event_time, j, unnest(json_keys(j)) AS field FROM objects WHERE j IS NOT NULL
)
SELECT provider, field,
       CASE json_type(j, '$."' || field || '"')
         WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object'
         WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type,
       count(*) AS messages, min(event_time) AS first_time, max(event_time) AS last_time,
       field IN ('article_id', 'tweet_id', 'theme', 'source_country', 'keyword', 'title', 'text', 'url',
                 'created_at', 'published_at', 'lang', 'source', 'provider') AS declared
FROM fields GROUP BY ALL
"""


def text_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title and text of every message joined by one space."""
    return events.text_assembly(_parsed(spark, data_dir, ("title", "text")))


TEXT_ASSEMBLY_SQL = PARSED_MESSAGES_CTE + """
SELECT topic, "partition", "offset", concat_ws(' ', title, text) AS assembled FROM parsed
"""


def published_time_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published_at text of every event that has one, parsed to a timestamp."""
    return events.published_time_parse(_parsed(spark, data_dir, ("published_at",)))


# Feed date parse restated: compact form, or ISO-8601 split into its parts.
PUBLISHED_TS_EXPR = r"""
CASE
  WHEN regexp_full_match(published_at, '[0-9]{8}T[0-9]{6}Z')
    THEN try_strptime(published_at, '%Y%m%dT%H%M%SZ')::TIMESTAMP AT TIME ZONE 'UTC'
  WHEN regexp_full_match(published_at,
         '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})')
    THEN (try_strptime(substr(published_at, 1, 19), '%Y-%m-%dT%H:%M:%S')::TIMESTAMP
          + to_microseconds(CAST(rpad(coalesce(regexp_extract(published_at, '\.([0-9]{1,6})', 1), ''), 6, '0') AS BIGINT))
          - CASE WHEN published_at LIKE '%Z' THEN INTERVAL 0 MINUTE
                 ELSE to_minutes(CAST((CASE WHEN regexp_extract(published_at, '([+-])[0-9]{2}:[0-9]{2}$', 1) = '-' THEN -1 ELSE 1 END)
                      * (CAST(regexp_extract(published_at, '([0-9]{2}):[0-9]{2}$', 1) AS INTEGER) * 60
                         + CAST(regexp_extract(published_at, '([0-9]{2})$', 1) AS INTEGER)) AS BIGINT)) END
         ) AT TIME ZONE 'UTC'
END
"""



def feed_time_sql(column: str) -> str:
    """The feed date parse of ``column``, in SQL."""
    return PUBLISHED_TS_EXPR.replace("published_at", column)


PUBLISHED_TIME_PARSE_SQL = PARSED_MESSAGES_CTE + f"""
SELECT topic, "partition", "offset", published_at, {PUBLISHED_TS_EXPR} AS published_ts
FROM parsed WHERE published_at IS NOT NULL
"""


def publish_to_ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source: min, lower median and max of the publish-to-log lag in seconds."""
    return events.publish_to_ingest_lag(_parsed(spark, data_dir, ("published_at", "source")))


PUBLISH_TO_INGEST_LAG_SQL = PARSED_MESSAGES_CTE + f"""
, lags AS (
  SELECT source, (epoch_us(event_time) - epoch_us({PUBLISHED_TS_EXPR})) / 1e6 AS lag
  FROM parsed WHERE published_at IS NOT NULL AND ({PUBLISHED_TS_EXPR}) IS NOT NULL
), ranked AS (
  SELECT source, lag, row_number() OVER (PARTITION BY source ORDER BY lag) AS rn,
         count(*) OVER (PARTITION BY source) AS n
  FROM lags
)
SELECT source, max(n) AS messages, min(lag) AS lag_min_s,
       max(CASE WHEN rn = ceil(n / 2.0) THEN lag END) AS lag_p50_s, max(lag) AS lag_max_s
FROM ranked GROUP BY source
"""


def duplicate_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages delivered more than once with identical key and payload."""
    return log_audit.duplicate_deliveries(_messages(spark, data_dir))


DUPLICATE_DELIVERY_REPORT_SQL = """
WITH m AS (
  SELECT topic, "partition", "offset", "timestamp",
         row_number() OVER (PARTITION BY key, value ORDER BY "timestamp", "partition", "offset") AS rn,
         count(*) OVER (PARTITION BY key, value) AS copies,
         min("timestamp") OVER (PARTITION BY key, value) AS first_time,
         max("timestamp") OVER (PARTITION BY key, value) AS last_time
  FROM article_messages WHERE value IS NOT NULL
)
SELECT topic, "partition", "offset", copies, first_time, last_time
FROM m WHERE rn = 1 AND copies >= 2
"""


def late_message_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages more than an hour behind what their log partition had delivered."""
    return log_audit.late_messages(_messages(spark, data_dir))


LATE_MESSAGE_REPORT_SQL = """
WITH m AS (
  SELECT topic, "partition", "offset", "timestamp" AS event_time,
         max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_water
  FROM article_messages
)
SELECT topic, "partition", "offset", event_time, high_water,
       (epoch_us(high_water) - epoch_us(event_time)) / 1e6 AS lateness_s
FROM m WHERE epoch_us(high_water) - epoch_us(event_time) > CAST(3600 AS BIGINT) * 1000000
"""


def hourly_volume_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours inside the log's time range that hold no message."""
    return log_audit.hourly_volume_gaps(_messages(spark, data_dir))


HOURLY_VOLUME_GAPS_SQL = """
WITH h AS (SELECT DISTINCT date_trunc('hour', "timestamp") AS hour_start FROM article_messages),
b AS (SELECT min(hour_start) AS lo, max(hour_start) AS hi FROM h),
g AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour_start FROM b)
SELECT hour_start FROM g WHERE hour_start NOT IN (SELECT hour_start FROM h)
"""


def partition_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log partition: offsets range, missing offsets and time range."""
    return log_audit.partition_offset_audit(_messages(spark, data_dir))


PARTITION_OFFSET_AUDIT_SQL = """
SELECT topic, "partition", count(*) AS messages, min("offset") AS min_offset,
       max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing,
       min("timestamp") AS first_time, max("timestamp") AS last_time
FROM article_messages GROUP BY 1, 2
"""


def message_validation_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every message, write valid messages onward and quarantined ones (with
    their reason) to a separate table, and return every message's outcome read back
    from the two tables (reason NULL for valid messages)."""
    root = new_run_dir(spark, "validation")
    write_validated(spark, data_dir, f"{root}/valid", f"{root}/quarantine")
    valid = spark.read.parquet(f"{root}/valid").select(
        "topic", "partition", "offset", F.lit(None).cast("string").alias("reason"))
    held = spark.read.parquet(f"{root}/quarantine").select(
        "topic", "partition", "offset", "reason")
    return valid.unionByName(held)


def write_validated(spark: SparkSession, data_dir: str, valid_path: str,
                    quarantine_path: str) -> None:
    """Validate the log and write valid messages and quarantined ones (with reason) apart."""
    messages = _messages(spark, data_dir)
    # Both outputs come from one validation pass: the checked rows are kept until both
    # tables are written.
    checked = events.with_validation(messages).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        good, bad = log_audit.quarantine_split(checked)
        good.write.mode("overwrite").parquet(valid_path)
        bad.write.mode("overwrite").parquet(quarantine_path)
    finally:
        checked.unpersist()


_FIELD_NAMES = ("article_id", "tweet_id", "theme", "source_country", "keyword", "title",
                "text", "url", "created_at", "published_at", "lang", "source", "provider")
_BAD_TYPE = " OR ".join(
    f"coalesce(json_type(json_str::JSON, '$.{f}') NOT IN ('VARCHAR', 'NULL'), false)"
    for f in _FIELD_NAMES)

VALIDATION_CTE = rf"""
WITH decoded AS (
  SELECT topic, "partition", "offset", "timestamp", value, decode(value) AS json_str
  FROM article_messages
), checked AS (
  SELECT topic, "partition", "offset", "timestamp",
    CASE
      WHEN value IS NULL THEN 'null_value'
      WHEN octet_length(value) = 0 OR regexp_full_match(json_str,
           '[\t\n\x0B\f\r \x{{85}}\x{{A0}}\x{{1680}}\x{{2000}}-\x{{200A}}\x{{2028}}\x{{2029}}\x{{202F}}\x{{205F}}\x{{3000}}]*')
        THEN 'empty'
      WHEN NOT json_valid(json_str) THEN 'not_json'
      WHEN json_type(json_str::JSON) <> 'OBJECT' THEN 'not_object'
      WHEN {_BAD_TYPE} THEN 'bad_type'
      WHEN NOT (coalesce(json_type(json_str::JSON, '$.article_id') = 'VARCHAR'
                         AND json_str::JSON->>'article_id' <> '', false)
                OR coalesce(json_type(json_str::JSON, '$.tweet_id') = 'VARCHAR'
                         AND json_str::JSON->>'tweet_id' <> '', false))
        THEN 'no_id'
    END AS reason
  FROM decoded
)
"""

MESSAGE_VALIDATION_QUARANTINE_SQL = VALIDATION_CTE + """
SELECT topic, "partition", "offset", reason FROM checked
"""


def message_quality_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per hour and validation outcome."""
    return log_audit.message_quality_hourly(events.validate_messages(_messages(spark, data_dir)))


MESSAGE_QUALITY_HOURLY_SQL = VALIDATION_CTE + """
SELECT date_trunc('hour', "timestamp") AS hour_start, coalesce(reason, 'valid') AS reason,
       count(*) AS messages
FROM checked GROUP BY 1, 2
"""


def keyword_volume_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Social-post messages and distinct posts per hour and tracking keyword."""
    return log_audit.keyword_volume_hourly(
        _parsed(spark, data_dir, ("keyword", "tweet_id")))


KEYWORD_VOLUME_HOURLY_SQL = PARSED_MESSAGES_CTE + """
SELECT date_trunc('hour', event_time) AS hour_start, keyword, count(*) AS messages,
       count(DISTINCT tweet_id) AS posts
FROM parsed WHERE keyword IS NOT NULL GROUP BY 1, 2
"""


def topic_term_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per hour mentioning each topic term in title or text."""
    return log_audit.topic_term_hourly(_parsed(spark, data_dir, ("title", "text")))


def _term_sql(term_regex: str) -> str:
    pattern = f"(^|[^\\p{{L}}\\p{{N}}])({term_regex})([^\\p{{L}}\\p{{N}}]|$)"
    return (f"coalesce(regexp_matches(lower(title), '{pattern}'), false) OR "
            f"coalesce(regexp_matches(lower(text), '{pattern}'), false)")


TOPIC_TERM_HOURLY_SQL = PARSED_MESSAGES_CTE + f"""
, terms AS (
  SELECT date_trunc('hour', event_time) AS hour_start, 'sustainability' AS term
  FROM parsed WHERE {_term_sql('sustainability')}
  UNION ALL
  SELECT date_trunc('hour', event_time), 'renewable energy'
  FROM parsed WHERE {_term_sql('renewable[^\\p{L}\\p{N}]+energy')}
  UNION ALL
  SELECT date_trunc('hour', event_time), 'carbon emissions'
  FROM parsed WHERE {_term_sql('carbon[^\\p{L}\\p{N}]+emissions')}
)
SELECT hour_start, term, count(*) AS messages FROM terms GROUP BY 1, 2
"""


def trending_terms_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours in which a topic term is mentioned far more often than in the day before."""
    return log_audit.trending_terms_hourly(_parsed(spark, data_dir, ("title", "text")))


TRENDING_TERMS_HOURLY_SQL = f"""
WITH hourly AS ({TOPIC_TERM_HOURLY_SQL}), judged AS (
  SELECT h.hour_start, h.term, h.messages, (
           SELECT coalesce(sum(b.messages), 0) / 24.0 FROM hourly b
           WHERE b.term = h.term AND b.hour_start < h.hour_start
             AND b.hour_start >= h.hour_start - INTERVAL 24 HOUR)::DOUBLE AS trailing_mean
  FROM hourly h
  WHERE h.hour_start >= (SELECT date_trunc('hour', min("timestamp")) FROM article_messages) + INTERVAL 24 HOUR
)
SELECT * FROM judged WHERE messages > 2 * trailing_mean
"""


def approx_distinct_articles_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per hour and an estimate of distinct articles among them."""
    return log_audit.approx_distinct_articles_hourly(_parsed(spark, data_dir, ("article_id",)))


def approx_top_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sources carrying at least 1% of the messages that name a source."""
    return log_audit.heavy_hitter_sources(_parsed(spark, data_dir, ("source",)))


APPROX_TOP_SOURCES_SQL = PARSED_MESSAGES_CTE + """
, c AS (SELECT source, count(*) AS count_est FROM parsed WHERE source IS NOT NULL GROUP BY 1)
SELECT source, count_est FROM c WHERE count_est >= 0.01 * (SELECT sum(count_est) FROM c)
"""


def article_snapshot_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest version of every article, kept in a keyed table by idempotent merges.

    The whole log is merged into a fresh snapshot, then merged again: the second merge
    finds every offset in the ledger and leaves the rows unchanged.
    """
    root = new_run_dir(spark, "article_snapshot")
    parsed = _parsed(spark, data_dir)
    snapshot.merge(spark, root, parsed)
    snapshot.merge(spark, root, parsed)
    return snapshot.read_snapshot(spark, root)


ARTICLE_SNAPSHOT_MERGE_SQL = PARSED_MESSAGES_CTE + """
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY article_id
                               ORDER BY event_time DESC, "partition" DESC, "offset" DESC) AS rn,
         min(event_time) OVER (PARTITION BY article_id) AS first_time,
         max(event_time) OVER (PARTITION BY article_id) AS last_time,
         count(*) OVER (PARTITION BY article_id) AS versions
  FROM parsed WHERE article_id IS NOT NULL AND article_id <> ''
)
SELECT article_id, title, source, source_country, published_at, first_time, last_time, versions
FROM ranked WHERE rn = 1
"""
