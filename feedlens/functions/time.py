"""Time expressions that do not depend on the session time zone.

Buckets are computed from epoch microseconds, so an hour or a day is the same UTC bucket
whatever ``spark.sql.session.timeZone`` says, and it matches the epoch alignment of
Structured Streaming's ``window``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 3600
DAY = 86400

#: Compact feed date, e.g. 20260307T184224Z.
COMPACT_UTC_PATTERN = r"^[0-9]{8}T[0-9]{6}Z$"
COMPACT_UTC_FORMAT = "yyyyMMdd'T'HHmmssX"
#: ISO-8601 with an optional fraction of 1 to 6 digits and a Z or +hh:mm / -hh:mm offset.
ISO_OFFSET_PATTERN = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
                      r"(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})$")
ISO_OFFSET_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"


def floor_utc(ts: Column, seconds: int) -> Column:
    """Truncate a timestamp to a multiple of ``seconds`` since the epoch (UTC aligned)."""
    step = seconds * MICROS_PER_SECOND
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def minute_utc(ts: Column) -> Column:
    return floor_utc(ts, MINUTE)


def hour_utc(ts: Column) -> Column:
    return floor_utc(ts, HOUR)


def day_utc(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    days = F.floor(F.unix_micros(ts) / F.lit(DAY * MICROS_PER_SECOND)).cast("int")
    return F.date_from_unix_date(days)


def parse_feed_time(text: Column) -> Column:
    """Parse a feed or event date string to a timestamp, or NULL.

    Accepted: ``YYYYMMDDThhmmssZ`` and ISO-8601 ``YYYY-MM-DDThh:mm:ss[.f{1,6}]`` with
    ``Z`` or a ``+hh:mm``/``-hh:mm`` offset.  Anything else (empty, padded, no zone)
    gives NULL; the regex guard keeps the lenient parser from accepting near misses.
    """
    compact = F.when(text.rlike(COMPACT_UTC_PATTERN),
                     F.try_to_timestamp(text, F.lit(COMPACT_UTC_FORMAT)))
    iso = F.when(text.rlike(ISO_OFFSET_PATTERN),
                 F.try_to_timestamp(text, F.lit(ISO_OFFSET_FORMAT)))
    return F.coalesce(compact, iso)


def format_utc_seconds(ts: Column) -> Column:
    """Render a timestamp as ``YYYY-MM-DDThh:mm:ssZ`` in UTC, seconds truncated.

    Built from epoch arithmetic, so neither the session zone nor its daylight-saving
    changes can shift the text.
    """
    secs = F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_SECOND))
    day = F.date_from_unix_date(F.floor(secs / F.lit(DAY)).cast("int")).cast("string")
    of_day = F.pmod(secs, F.lit(DAY))

    def two(v):
        return F.lpad(v.cast("string"), 2, "0")

    return F.concat(day, F.lit("T"), two(F.floor(of_day / F.lit(HOUR))), F.lit(":"),
                    two(F.floor(F.pmod(of_day, F.lit(HOUR)) / F.lit(MINUTE))), F.lit(":"),
                    two(F.pmod(of_day, F.lit(MINUTE))), F.lit("Z"))


def within_before(t: Column, ref: Column, seconds: int) -> Column:
    """``ref - seconds <= t <= ref`` on the time line (epoch microseconds).

    Interval arithmetic on timestamps counts days in the session zone, so a span that
    crosses a daylight-saving change would lose or gain an hour; this does not.
    """
    t_us, ref_us = F.unix_micros(t), F.unix_micros(ref)
    return (t_us >= ref_us - F.lit(seconds * MICROS_PER_SECOND)) & (t_us <= ref_us)


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in fractional seconds."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS_PER_SECOND))
