"""Record shapes used across the package, and the constants of the article event."""

from __future__ import annotations

from pyspark.sql import types as T

#: Constant fields that the feed producer writes into every article event.
ARTICLE_THEME = "sustainability_energy_climate"
ARTICLE_PROVIDER = "gdelt_doc_api"

#: Default topic of the feed search: one word and two phrases.
DEFAULT_TOPIC_TERMS = ("sustainability", "renewable energy", "carbon emissions")

#: The event-log topic name.
EVENT_TOPIC = "articles"

#: The three sentiment labels, in report column order.
SENTIMENT_LABELS = ("negative", "neutral", "positive")

#: One landed response of the article-search feed.
FEED_POLL = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

#: Keys read from each article of a feed response, in output order.
FEED_ITEM_FIELDS = ("url", "title", "description", "sourceCommonName", "domain",
                    "sourceCountry", "seendate")

#: Fields of the 8-field article event, in publishing order.
ARTICLE_EVENT_FIELDS = ("article_id", "theme", "source", "source_country", "title", "url",
                        "published_at", "provider")

#: The event-log envelope, as a Kafka source delivers it.
ENVELOPE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

#: Columns that identify one delivered message.
MESSAGE_KEY = ("topic", "partition", "offset")

#: The 13 payload fields the enrichment job reads from a message, in schema order.
EVENT_FIELDS = ("article_id", "tweet_id", "theme", "source_country", "keyword", "title",
                "text", "url", "created_at", "published_at", "lang", "source", "provider")

#: The stored enriched-article table behind the dashboard.
ARTICLES_ENRICHED = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("source_country", T.StringType()),
    T.StructField("detected_lang", T.StringType()),
    T.StructField("sentiment", T.StringType()),
    T.StructField("sentiment_score", T.DoubleType()),
    T.StructField("event_time", T.TimestampType()),
])

ENRICHED_COLUMNS = tuple(f.name for f in ARTICLES_ENRICHED.fields)

SENTIMENT_LEXICON = T.StructType([
    T.StructField("token", T.StringType()),
    T.StructField("valence", T.DoubleType()),
    T.StructField("kind", T.StringType()),
])

LANG_SAMPLES = T.StructType([
    T.StructField("sample_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
])

TABLE_SCHEMAS = {
    "feed_polls": FEED_POLL,
    "article_messages": ENVELOPE,
    "articles_enriched": ARTICLES_ENRICHED,
    "sentiment_lexicon": SENTIMENT_LEXICON,
    "lang_samples": LANG_SAMPLES,
}
