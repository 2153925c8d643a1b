"""String helpers for normalizing and displaying HTTP attributes."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    length,
    lit,
    make_valid_utf8,
    nullif,
    substring,
    substring_index,
    translate,
    when,
)

from hitmill.model import NOT_DEFINED

LABEL_LENGTH = 13


def fill_not_defined(text: Column | str) -> Column:
    """Replace nulls with ``Not Defined``. Empty strings are preserved as a distinct value."""
    return coalesce(text, lit(NOT_DEFINED))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only, following HTTP token comparison rules."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def trim_blanks(text: Column | str) -> Column:
    """Trim leading and trailing spaces and tabs."""
    return btrim(text, lit(" \t"))


def first_item(text: Column | str, separator: str) -> Column:
    """Return the trimmed text before the first separator, or null if it is empty."""
    return nullif(trim_blanks(substring_index(text, separator, 1)), lit(""))


def media_type(content_type: Column) -> Column:
    """A Content-Type without parameters, padding and case: ``Text/HTML; q=1`` is ``text/html``."""
    normalized = when(
        content_type != NOT_DEFINED, ascii_lower(first_item(content_type, ";"))
    )
    return fill_not_defined(normalized)


def decode_utf8(payload: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return make_valid_utf8(payload.cast("string"))


def short_label(key: Column) -> Column:
    """Truncate a key for use as a bar chart label. Different keys may produce the same label."""
    truncated = concat(substring(key, 1, LABEL_LENGTH), lit("..."))
    return when(length(key) > LABEL_LENGTH, truncated).otherwise(key)
