"""Event-log decoding: envelope to payload text, payload to event fields, text to enrich.

The event log holds one row per delivered message, identified by
``(topic, partition, offset)``.  Every operator here keeps every message, including
malformed payloads and repeated deliveries, so downstream counts add up to the log.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.json import (decode_utf8, exact_text, parse_exact, parse_payload, parse_strict,
                                     string_fields)
from feedlens.functions.text import assemble_text, is_blank
from feedlens.functions.time import parse_feed_time
from feedlens.schemas import EVENT_FIELDS, MESSAGE_KEY

KEY = list(MESSAGE_KEY)


def decode_envelope(messages: DataFrame) -> DataFrame:
    """``(topic, partition, offset, json_str, event_time)`` for every message.

    ``json_str`` is the payload decoded as UTF-8; ``event_time`` is the record timestamp.
    """
    return messages.select(*KEY, decode_utf8(F.col("value")).alias("json_str"),
                           F.col("timestamp").alias("event_time"))


def parse_events(decoded: DataFrame, fields: Sequence[str] = EVENT_FIELDS) -> DataFrame:
    """Flatten each payload into the event fields, keeping the key and ``event_time``."""
    return (decoded.select(*KEY, parse_payload(F.col("json_str"), fields).alias("e"),
                           "event_time")
            .select(*KEY, *[exact_text(F.col(f"e.{f}")).alias(f) for f in fields], "event_time"))


def parsed_messages(messages: DataFrame, fields: Sequence[str] = EVENT_FIELDS) -> DataFrame:
    """Envelope straight to parsed event fields."""
    return parse_events(decode_envelope(messages), fields)


def with_text(parsed: DataFrame, name: str = "assembled") -> DataFrame:
    """Add the text that language and sentiment are computed on: title + ' ' + text."""
    return parsed.withColumn(name, assemble_text(F.col("title"), F.col("text")))


def text_assembly(parsed: DataFrame) -> DataFrame:
    """``(topic, partition, offset, assembled)`` for every message."""
    return with_text(parsed).select(*KEY, "assembled")


def published_time_parse(parsed: DataFrame) -> DataFrame:
    """Parse ``published_at`` of every event that has one; unparseable text gives NULL."""
    return (parsed.where(F.col("published_at").isNotNull())
            .select(*KEY, "published_at",
                    parse_feed_time(F.col("published_at")).alias("published_ts")))


def kth_smallest_per_group(values: DataFrame, group: str, value: str, k: DataFrame,
                           bucket_width: int) -> DataFrame:
    """Exact k-th smallest ``value`` per group without gathering a group in one task.

    ``k`` holds ``(group, k)``.  Values are counted per coarse bucket (partial
    aggregation absorbs hot groups), the bucket holding the k-th value is found on the
    small bucket table with a running sum, and only the rows of that one bucket are
    ranked.  Returns ``(group, kth)``; a NULL group is a group like any other.
    """
    bucketed = values.select(F.col(group).alias("_g"), F.col(value).alias("_v"),
                             F.floor(F.col(value) / F.lit(bucket_width)).alias("_b"))
    # Within the chosen bucket only distinct values are ranked: equal values fold in
    # the partial aggregate, so a hot group's bucket never lines up row by row.
    buckets = bucketed.groupBy("_g", "_b").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy("_g").orderBy("_b").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    targets = k.select(F.col(group).alias("_tg"), F.col("k").alias("_k"))
    located = (buckets.withColumn("_cum", F.sum("_n").over(running))
               .join(targets, F.col("_g").eqNullSafe(F.col("_tg")))
               .where((F.col("_cum") - F.col("_n") < F.col("_k"))
                      & (F.col("_k") <= F.col("_cum")))
               .select(F.col("_g").alias("_lg"), F.col("_b").alias("_lb"),
                       (F.col("_k") - F.col("_cum") + F.col("_n")).alias("_r")))
    inside = (bucketed.join(located, F.col("_g").eqNullSafe(F.col("_lg"))
                            & (F.col("_b") == F.col("_lb")))
              .groupBy("_g", "_v", "_r").agg(F.count(F.lit(1)).alias("_c")))
    upto = Window.partitionBy("_g").orderBy("_v").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ranked = inside.withColumn("_cv", F.sum("_c").over(upto))
    return ranked.where((F.col("_cv") - F.col("_c") < F.col("_r"))
                        & (F.col("_r") <= F.col("_cv"))).select(
        F.col("_g").alias(group), F.col("_v").alias("kth"))


def publish_to_ingest_lag(parsed: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """Per source: messages, and min / lower-median / max of ingest minus publish time.

    The lower median is the ceil(n/2)-th smallest lag, computed exactly.
    """
    lags = (parsed.select("source", "published_at", "event_time")
            .withColumn("published_ts", parse_feed_time(F.col("published_at")))
            .where(F.col("published_ts").isNotNull())
            .select("source",
                    (F.unix_micros("event_time") - F.unix_micros("published_ts")).alias("lag_us")))
    stats = lags.groupBy("source").agg(F.count(F.lit(1)).alias("messages"),
                                       F.min("lag_us").alias("lo"), F.max("lag_us").alias("hi"))
    lower_median = stats.select("source", F.ceil(F.col("messages") / 2).cast("long").alias("k"))
    median = kth_smallest_per_group(lags, "source", "lag_us", lower_median,
                                    bucket_seconds * 1_000_000)
    median = median.select(F.col("source").alias("_ms"), "kth")
    joined = stats.join(median, F.col("source").eqNullSafe(F.col("_ms")), "left")
    to_s = 1_000_000.0
    return joined.select("source", "messages",
                         (F.col("lo") / to_s).alias("lag_min_s"),
                         (F.col("kth") / to_s).alias("lag_p50_s"),
                         (F.col("hi") / to_s).alias("lag_max_s"))


def _json_kind(value) -> F.Column:
    return F.schema_of_variant(value)


def with_validation(messages: DataFrame) -> DataFrame:
    """The full envelopes with a ``reason`` column added (see :func:`validate_messages`);
    one pass, no join, so valid messages can be written onward as they arrived."""
    reason = validate_messages(messages, keep_envelope=True)
    return reason.drop("event_time", "json_str")


def validate_messages(messages: DataFrame, keep_envelope: bool = False) -> DataFrame:
    """Check every message and give the first failed check as ``reason``.

    Checks, in order: ``null_value`` (no payload), ``empty`` (zero bytes or white space
    only), ``not_json`` (not valid UTF-8 JSON), ``not_object`` (JSON but not an object),
    ``bad_type`` (a known field holding neither a string nor null), ``no_id`` (neither
    ``article_id`` nor ``tweet_id`` is a non-empty string).  Valid messages have a NULL
    reason.  Returns the envelope key, ``event_time``, ``json_str`` and ``reason``.
    """
    text = decode_utf8(F.col("value"))
    envelope = [c for c in messages.columns if c not in KEY] if keep_envelope else ["value"]
    raw = messages.select(*KEY, *envelope, F.col("timestamp").alias("event_time"),
                          text.alias("json_str"),
                          F.col("value").cast("string").alias("_raw"))
    variant = parse_strict(F.col("json_str"))
    typed = raw.select("*", variant.alias("_v"))

    def field(name):
        return F.try_variant_get(F.col("_v"), f"$.{name}", "variant")

    bad_field = F.lit(False)
    for name in EVENT_FIELDS:
        kind = _json_kind(field(name))
        bad_field = bad_field | F.coalesce(~kind.isin("STRING", "VOID"), F.lit(False))

    def non_empty_string(name):
        kind = _json_kind(field(name))
        return F.coalesce((kind == F.lit("STRING"))
                          & (F.try_variant_get(F.col("_v"), f"$.{name}", "string")
                             != F.lit("")), F.lit(False))

    reason = (F.when(F.col("value").isNull(), F.lit("null_value"))
              .when((F.length("value") == 0) | is_blank(F.col("json_str")), F.lit("empty"))
              .when(~F.is_valid_utf8(F.col("_raw")) | F.col("_v").isNull(), F.lit("not_json"))
              .when(~_json_kind(F.col("_v")).startswith("OBJECT"), F.lit("not_object"))
              .when(bad_field, F.lit("bad_type"))
              .when(~(non_empty_string("article_id") | non_empty_string("tweet_id")),
                    F.lit("no_id")))
    extra = [c for c in envelope] if keep_envelope else []
    return typed.select(*KEY, *extra, "event_time", "json_str", reason.alias("reason"))


#: JSON type by the first word of the type that Spark gives a parsed value.
_JSON_TYPES = {"STRING": "string", "BOOLEAN": "boolean", "OBJECT": "object", "ARRAY": "array", "VOID": "null"}


def schema_drift(messages: DataFrame) -> DataFrame:
    """Which fields each producer sends, in which JSON type, how often and since when.

    One row per provider, top-level key and type of its value, declared fields or not, over
    the payloads that are one JSON object.  Each payload is parsed once; tasks count their own
    groups before these meet.
    """
    objects = decode_envelope(messages).select(
        "json_str", "event_time", F.try_variant_get(parse_strict(F.col("json_str")), "$", "map<string, variant>").alias("o"))
    provider = F.try_element_at("o", F.lit("provider"))
    # Only a provider that is no string needs its text from the payload.
    exact = exact_text(parse_exact(F.col("json_str"), string_fields(["provider"]))["provider"])
    name = F.when(_json_kind(provider) == "STRING", F.try_variant_get(provider, "$", "string")).when(
        provider.isNotNull(), exact)
    fields = objects.select(name.alias("provider"), "event_time", F.explode("o").alias("field", "value"))
    kind = F.regexp_extract(_json_kind(F.col("value")), "^([A-Z]+)", 1)
    types = F.create_map(*[F.lit(x) for pair in _JSON_TYPES.items() for x in pair])
    return fields.groupBy("provider", "field", F.coalesce(F.try_element_at(types, kind), F.lit("number")).alias("json_type")
                          ).agg(F.count(F.lit(1)).alias("messages"), F.min("event_time").alias("first_time"),
                                F.max("event_time").alias("last_time")).withColumn(
        "declared", F.col("field").isin(*EVENT_FIELDS))
