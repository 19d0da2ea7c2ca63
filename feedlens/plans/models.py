"""Named jobs for the two text models and the batch re-enrichment of the event log.

Each job takes ``(spark, data_dir)``.  The lexicon score has an exact SQL restatement
(DuckDB, views ``article_messages`` and ``sentiment_lexicon``); the language model's
output is open, so it is checked on held-out accuracy instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.labels import sentiment_label
from feedlens.operators import enrich, events, language, reports, sentiment
from feedlens.plans.event_log import PARSED_MESSAGES_CTE
from feedlens.schemas import MESSAGE_KEY
from feedlens.session import new_run_dir
from feedlens.sources.store import write_by_day
from feedlens.sources.tables import read_spread, read_table, table_path

KEY = list(MESSAGE_KEY)


_SAVED_MODELS: dict[tuple, str] = {}


def _table_version(spark: SparkSession, path: str) -> int:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getFileStatus(hpath).getModificationTime())


def fitted_model(spark: SparkSession, data_dir: str) -> language.LanguageModel:
    """Fit the language model on all labelled samples and save it under a run folder.

    Saving cuts the lineage: every job that applies the model reads a small file
    instead of re-running the fit.  Within one application a model fitted on the
    same sample table (same path, same modification time) is reused.
    """
    samples_path = table_path(data_dir, "lang_samples")
    key = (spark.sparkContext.applicationId, samples_path,
           _table_version(spark, samples_path))
    if key not in _SAVED_MODELS:
        model = language.fit(read_table(spark, data_dir, "lang_samples"))
        path = new_run_dir(spark, "language_model")
        model.save(path)
        _SAVED_MODELS[key] = path
    return language.LanguageModel.load(spark, _SAVED_MODELS[key])


def language_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted model as ``lang, gram, weight``: the log-likelihood of every gram of
    the samples in each language."""
    return language.gram_weights(read_table(spark, data_dir, "lang_samples"), fitted_model(spark, data_dir))


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_spread(spark, data_dir, "article_messages", KEY)


def _texts(spark: SparkSession, data_dir: str, fields=("title", "text")) -> DataFrame:
    parsed = events.parsed_messages(_messages(spark, data_dir), fields)
    return events.with_text(parsed, "assembled")


def _tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message with its assembled text and detected language."""
    parsed = events.parsed_messages(read_table(spark, data_dir, "article_messages"))
    return enrich.tag_language(parsed, fitted_model(spark, data_dir))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detected language of every message's title + text, or 'unknown'."""
    return _tagged(spark, data_dir).select(*KEY, "detected_lang")


def language_id_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per label: held-out samples, correct predictions and accuracy."""
    return language.held_out_accuracy(read_table(spark, data_dir, "lang_samples"))


def language_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out labelled samples counted per (label, predicted code), to show which
    languages the model mixes up."""
    predictions = language.held_out_predictions(read_table(spark, data_dir, "lang_samples"))
    return language.confusion(predictions)


def lexicon_sentiment_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicon compound score and number of valence hits of every message's text."""
    lexicon = read_table(spark, data_dir, "sentiment_lexicon")
    return sentiment.lexicon_scores(_texts(spark, data_dir), lexicon, KEY,
                                    text_col="assembled")


# The lexicon score restated in SQL, with the same integer micro-unit sums.
LEXICON_SCORES_CTE = PARSED_MESSAGES_CTE + r"""
, texts AS (
  SELECT topic, "partition", "offset", lang, concat_ws(' ', title, text) AS t FROM parsed
), toks AS (
  SELECT topic, "partition", "offset",
         regexp_extract_all(lower(coalesce(t, '')), '[\p{L}\p{N}''-]+') AS arr FROM texts
), exploded AS (
  SELECT topic, "partition", "offset", arr, unnest(range(len(arr))) AS i, unnest(arr) AS tok
  FROM toks
), negations AS (SELECT token FROM sentiment_lexicon WHERE kind = 'negation'),
hits AS (
  SELECT e.topic, e."partition", e."offset", e.i, e.arr, v.valence AS val
  FROM exploded e JOIN sentiment_lexicon v ON v.kind = 'valence' AND v.token = e.tok
), adjusted AS (
  SELECT h.topic, h."partition", h."offset",
         CAST(round((h.val + coalesce(b.valence, 0) * sign(h.val))
               * CASE WHEN (h.i >= 1 AND h.arr[h.i] IN (SELECT token FROM negations))
                        OR (h.i >= 2 AND h.arr[h.i - 1] IN (SELECT token FROM negations))
                        OR (h.i >= 3 AND h.arr[h.i - 2] IN (SELECT token FROM negations))
                      THEN -0.74 ELSE 1 END * 1000000) AS BIGINT) AS v
  FROM hits h LEFT JOIN sentiment_lexicon b
    ON b.kind = 'booster' AND h.i >= 1 AND b.token = h.arr[h.i]
), sums AS (
  SELECT topic, "partition", "offset", sum(v) / 1e6 AS s, count(*) AS h
  FROM adjusted GROUP BY 1, 2, 3
), scores AS (
  SELECT x.topic, x."partition", x."offset", x.lang,
         round(coalesce(s, 0) / sqrt(coalesce(s, 0) * coalesce(s, 0) + 15), 4) AS score,
         CAST(coalesce(h, 0) AS INTEGER) AS hits
  FROM texts x LEFT JOIN sums USING (topic, "partition", "offset")
)
"""

LEXICON_SENTIMENT_SCORE_SQL = LEXICON_SCORES_CTE + """
SELECT topic, "partition", "offset", score, hits FROM scores
"""


def english_only_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score only messages whose payload declares English; others get NULL, 'neutral'.

    Only the declared-English texts go through the scorer; the rest are joined back
    with a NULL score.
    """
    texts = _texts(spark, data_dir, ("title", "text", "lang"))
    english = texts.where(F.col("lang") == F.lit("en"))
    lexicon = read_table(spark, data_dir, "sentiment_lexicon")
    scores = sentiment.lexicon_scores(english, lexicon, KEY, text_col="assembled").select(
        *KEY, F.col("score").alias("sentiment_score"))
    out = texts.select(*KEY, "lang").join(scores, KEY, "left")
    return out.select(*KEY, "lang", "sentiment_score",
                      sentiment_label(F.col("sentiment_score")).alias("sentiment"))


ENGLISH_ONLY_SENTIMENT_SQL = LEXICON_SCORES_CTE + """
SELECT topic, "partition", "offset", lang,
       CASE WHEN lang = 'en' THEN score END AS sentiment_score,
       CASE WHEN lang = 'en' AND score >= 0.05 THEN 'positive'
            WHEN lang = 'en' AND score <= -0.05 THEN 'negative'
            ELSE 'neutral' END AS sentiment
FROM scores
"""


def vader_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valence-aware compound score of every message detected as English.

    The detected languages are stored before the filter reads them.  Spark moves a filter
    below the steps that made its column and repeats them there once for each mention, so
    every text would be parsed and cut into grams many times over.
    """
    path = new_run_dir(spark, "detected_languages")
    _tagged(spark, data_dir).select(*KEY, enrich.TEXT, "detected_lang").write.parquet(path)
    english = spark.read.parquet(path).where(F.col("detected_lang") == F.lit("en"))
    lexicon = read_table(spark, data_dir, "sentiment_lexicon")
    scored = sentiment.vader_scores(english, lexicon, KEY, text_col=enrich.TEXT)
    return scored.select(*KEY, F.col("score").alias("sentiment_score"), "hits",
                         sentiment_label(F.col("score")).alias("sentiment"))


def enriched_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message of the log enriched in batch, in the stored layout."""
    parsed = events.parsed_messages(read_table(spark, data_dir, "article_messages"))
    return enrich.enrich(parsed, fitted_model(spark, data_dir),
                         read_table(spark, data_dir, "sentiment_lexicon"))


def enriched_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-enrich the whole log in batch and rewrite the store by event day.

    Only the days present in the input are overwritten; a rerun over the same log
    replaces the same days with the same rows.  Returns the store as read back.
    """
    enriched = enriched_messages(spark, data_dir)
    store = new_run_dir(spark, "enriched_store")
    write_by_day(enriched, store)
    return spark.read.parquet(store).select(*enrich.STORE_COLUMNS, "event_day")


def enriched_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly sentiment trend of the event log, enriched in the same job.

    End to end: decode and parse every message, identify its language, score English
    sentiment, and count messages per UTC hour and label.
    """
    return reports.hourly_sentiment_trend(enriched_messages(spark, data_dir))
