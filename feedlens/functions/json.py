"""Message payload decode, parse and encode."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.schemas import EVENT_FIELDS


def decode_utf8(value: Column) -> Column:
    """Binary payload to text; invalid UTF-8 sequences become U+FFFD, nothing is trimmed."""
    return F.make_valid_utf8(value.cast("string"))


#: Stands before a number that is written as a string; private use, so no text has it.
NUMBER_MARK = "\uf1d0"
#: A number outside strings, and all that stands before it since the last one.  Possessive
#: repetition keeps Java from recursing on long strings.
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_NUMBER = rf'\G((?:[^"0-9-]++|{_STRING})*+)(-?[0-9][0-9.eE+-]*+)'


def parse_strict(text: Column) -> Column:
    """The one JSON value that ``text`` holds, as a variant; NULL if it isn't exactly one.

    Spark's parsers stop behind the first value and ignore what follows.  So the value is
    parsed as the first of two array elements, of which the second is a hash of the text: more
    text, a second value, single quotes and NaN all fail.
    """
    end = F.xxhash64(text)
    both = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), end.cast("string"), F.lit("]"))),
                             "$", "array<variant>")
    whole = (F.size(both) == 2) & (F.try_variant_get(F.get(both, F.lit(1)), "$", "bigint") == end)
    return F.when(whole, F.get(both, F.lit(0)))


def parse_exact(text: Column, schema: T.StructType) -> Column:
    """``from_json`` for string fields that keep numbers as they are written.

    Spark would turn 1.50 into 1.5 and 1e3 into 1000.0, also inside objects and arrays.
    Numbers are therefore parsed as marked strings; :func:`exact_text` takes the marks off.
    """
    quoted = F.regexp_replace(text, _NUMBER, f'$1"{NUMBER_MARK}$2"')
    return F.from_json(F.when(text.rlike(r"[:,\[]\s*-?[0-9]"), quoted).otherwise(text), schema)


def exact_text(value: Column) -> Column:
    """A field of :func:`parse_exact`: a string as it is, another JSON value as its text."""
    plain = F.regexp_replace(F.regexp_replace(value, f'"{NUMBER_MARK}([^"]*+)"', "$1"), f"^{NUMBER_MARK}", "")
    return F.when(value.contains(NUMBER_MARK), plain).otherwise(value)


def string_fields(names: Sequence[str]) -> T.StructType:
    """A schema of string fields."""
    return T.StructType([T.StructField(name, T.StringType()) for name in names])


def parse_payload(json_str: Column, fields: Sequence[str] = EVENT_FIELDS) -> Column:
    """Parse a payload against string fields read by exact, case-sensitive key.

    A missing key or JSON null gives NULL, a string is kept as is, any other JSON value
    gives its JSON text (see :func:`exact_text`, which the caller applies).  NULL, empty,
    unparseable and non-object payloads give fields that are all NULL; the row itself is
    always kept.  Declaring only the ``fields`` a job needs keeps the parser from
    materialising the others.
    """
    return F.when(parse_strict(json_str).isNotNull(), parse_exact(json_str, string_fields(fields)))


def encode_json_utf8(*cols: str) -> Column:
    """One JSON object of the named string columns, as UTF-8 bytes.

    Non-ASCII characters are written as themselves; quotes, backslashes and control
    characters are escaped, so parsing the bytes gives back every value exactly.
    """
    return F.encode(F.to_json(F.struct(*[F.col(c) for c in cols])), "UTF-8")
