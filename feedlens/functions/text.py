"""Text expressions: assembly, blank and letter tests, topic matching, title keys."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A letter or digit in any script.
ALNUM_CLASS = r"\p{L}\p{N}"
#: Unicode white space (Java's \s under UNICODE_CHARACTER_CLASS); zero-width
#: characters are not white space.
BLANK_PATTERN = r"(?U)^\s*$"
WHITESPACE_RUN = r"(?U)\s+"


def assemble_text(title: Column, text: Column) -> Column:
    """Title and body text joined by one space; NULLs are skipped, '' is not.

    ``('a', NULL) -> 'a'``, ``('a', '') -> 'a '``, ``(NULL, NULL) -> ''``.
    """
    return F.concat_ws(" ", title, text)


def is_blank(text: Column) -> Column:
    """True for NULL, '' and text made only of Unicode white space."""
    return text.isNull() | text.rlike(BLANK_PATTERN)


def has_letter(text: Column) -> Column:
    """True when the text holds at least one letter of any script (NULL is false)."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def _term_regex(term: str) -> str:
    words = [w for w in re.split(r"[^\w]+|_", term.lower()) if w]
    if not words:
        raise ValueError(f"topic term without words: {term!r}")
    return f"[^{ALNUM_CLASS}]+".join(re.escape(w) for w in words)


def topic_pattern(terms: Iterable[str]) -> str:
    """One regex that finds any term as whole words in lower-cased text.

    A term's words must appear in order, separated by one or more characters that are
    neither letters nor digits, and bounded by the text ends or a non-alphanumeric.
    The pattern uses no look-around, so it means the same in Java and RE2.
    """
    body = "|".join(_term_regex(t) for t in terms)
    return f"(^|[^{ALNUM_CLASS}])({body})([^{ALNUM_CLASS}]|$)"


def mentions(text: Column, terms: Iterable[str]) -> Column:
    """True when the (case-folded) text mentions any of the terms; NULL text is false."""
    return F.coalesce(F.lower(text).rlike(topic_pattern(terms)), F.lit(False))


def normalise_title(title: Column) -> Column:
    """White-space runs become one space, the ends are trimmed, letters lower-cased."""
    return F.lower(F.trim(F.regexp_replace(title, WHITESPACE_RUN, " ")))


def empty_to_null(value: Column) -> Column:
    """'' becomes NULL; white space and every other value stay as they are."""
    return F.nullif(value, F.lit(""))


def first_present(*values: Column, default: str | None = None) -> Column:
    """The first value that is neither NULL nor '', else ``default``."""
    parts = [empty_to_null(v) for v in values]
    if default is not None:
        parts.append(F.lit(default))
    return F.coalesce(*parts)
