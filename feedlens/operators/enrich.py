"""Enrichment of parsed event-log messages: language, then English-only sentiment.

Adds ``detected_lang``, ``sentiment_score`` and ``sentiment`` to every message.  The
language model and the lexicon both work on one row at a time, so a message is enriched in
the task that reads it.  Nothing is kept in memory between jobs, so every run sees the
messages that the log holds at that time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.labels import sentiment_label
from feedlens.functions.text import assemble_text
from feedlens.operators.language import LanguageModel, identify
from feedlens.operators.sentiment import score_from_sums, with_lexicon_sums
from feedlens.schemas import MESSAGE_KEY

STORE_COLUMNS = ("topic", "partition", "offset", "title", "source", "source_country",
                 "detected_lang", "sentiment", "sentiment_score", "event_time")
TEXT = "_text"


def tag_language(parsed: DataFrame, model: LanguageModel, key: Sequence[str] = MESSAGE_KEY) -> DataFrame:
    """The stored fields of every message, its assembled text and ``detected_lang``."""
    texts = parsed.select(*key, "title", "source", "source_country", "event_time",
                          assemble_text(F.col("title"), F.col("text")).alias(TEXT))
    return identify(texts, model, text_col=TEXT)


def enrich(parsed: DataFrame, model: LanguageModel, lexicon: DataFrame,
           key: Sequence[str] = MESSAGE_KEY) -> DataFrame:
    """Enriched rows in the stored layout (``STORE_COLUMNS``), one per input message.

    ``detected_lang`` is the model's code for title + ' ' + text, or 'unknown' without
    a letter; ``sentiment_score`` is the rounded lexicon score for English texts and
    NULL otherwise; ``sentiment`` follows the inclusive 0.05 thresholds, neutral for NULL.
    """
    key = list(key)
    out = with_lexicon_sums(tag_language(parsed, model, key), lexicon, key, text_col=TEXT)
    score = F.when(F.col("detected_lang") == F.lit("en"), score_from_sums(F.col("_s")))
    return out.withColumn("sentiment_score", score).withColumn(
        "sentiment", sentiment_label(F.col("sentiment_score"))).select(*STORE_COLUMNS)
