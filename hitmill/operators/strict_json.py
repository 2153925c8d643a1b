"""Fast, strict JSON parsing: each payload must be exactly one object, and its members keep their JSON types.

Decoding dominates the cost of every job that reads a topic. Nearly all messages are machine-generated,
so they are compact, have a predictable member order and contain no escapes. A regex fast path parses
those more than twice as fast as strict ``from_json``, which is only used as a fallback.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from functools import lru_cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    format_string,
    get,
    lit,
    regexp_replace,
    repeat,
    replace,
    size,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from hitmill.functions.text import decode_utf8

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}

# Capture the opening quote too, to distinguish an empty string from a missing member.
_PLAIN_STRING_PATTERN = r'("[ !#-\[\]-~]*+)"'
_INTEGER_PATTERN = r"-?(?:0|[1-9]\d{0,17})"

# Match the next string or number value along with everything before it, including member names.
_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
_NEXT_SCALAR_PATTERN = (
    rf'\G((?:[^"\d-]++|"{_STRING_BODY_PATTERN}"(?=\s*+:))*+)'
    rf'(?:"({_STRING_BODY_PATTERN})"|(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?!\s*+:))'
)


class JsonValue(NamedTuple):
    """A JSON value as text, with strings encoded as ``<mark><mark>content`` and numbers as ``<mark>token<mark>``.

    The parser never interprets numbers, which preserves their notation and magnitude, and a type mismatch
    in one value does not affect the others. Every method returns null for a missing value or a JSON null.
    """

    marked: Column
    mark: Column

    def string(self) -> Column:
        """Return the string content, or null if this is not a string."""
        return when(
            self.marked.startswith(repeat(self.mark, 2)),
            replace(self.marked, self.mark),
        )

    def number(self) -> Column:
        """Return the original numeric token, or null if this is not a number."""
        is_number = self.marked.startswith(self.mark) & ~self.marked.startswith(
            repeat(self.mark, 2)
        )
        return when(is_number, replace(self.marked, self.mark))

    def text(self) -> Column:
        """Return the content of a string, or the JSON text of any other type."""
        quote = lit('"')
        json_text = replace(self.marked, repeat(self.mark, 2))
        json_text = replace(
            replace(json_text, concat(quote, self.mark)), concat(self.mark, quote)
        )
        return coalesce(self.string(), self.number(), json_text)

    def member(self, name: str) -> JsonValue:
        """Return the member ``name``, whose value is null if this is not an object."""
        is_object = self.marked.startswith("{")
        return JsonValue(
            F.from_json(when(is_object, self.marked), f"`{name}` string")[name],
            self.mark,
        )


class MemberParser(NamedTuple):
    """Fast-path and fallback parsers for one object member. Both must produce the same value.

    Attributes:
        pattern: fast-path regex for the value's typical format, with one capturing group.
        from_text: converts the captured group, which is empty if the member is missing.
        from_json: converts the ``JsonValue`` produced by the fallback parser.
    """

    pattern: str
    from_text: Callable[[Column], Column]
    from_json: Callable[[JsonValue], Column]


def _strip_opening_quote(text: Column) -> Column:
    return when(text != "", substr(text, lit(2)))


def _make_numeric_parser(pattern: str, sql_type: str) -> MemberParser:
    return MemberParser(
        f"(?:null|({pattern}))",
        lambda text: when(text != "", text.try_cast(sql_type)),
        lambda value: value.number().try_cast(sql_type),
    )


# A type mismatch yields null, except with ANY_AS_TEXT, which returns the value's JSON text.
ANY_AS_TEXT = MemberParser(_PLAIN_STRING_PATTERN, _strip_opening_quote, JsonValue.text)
STRING = MemberParser(_PLAIN_STRING_PATTERN, _strip_opening_quote, JsonValue.string)
INT = _make_numeric_parser(_INTEGER_PATTERN, "int")
BIGINT = _make_numeric_parser(_INTEGER_PATTERN, "bigint")
NUMBER = _make_numeric_parser(
    rf"{_INTEGER_PATTERN}\.\d{{1,20}}(?:E-?\d{{1,2}})?", "double"
)


def _extract_fast_path_parts(
    payload: Column, parsers: Mapping[str, MemberParser]
) -> Column:
    """Return an array of each member's text followed by ``}``, or of empty strings if the fast path does not match."""
    members_pattern = "".join(
        rf'(?:"{re.escape(name)}":{parser.pattern}(?:,(?=")|(?=\}})))?'
        for name, parser in parsers.items()
    )
    replacement = "\n".join(f"${group + 1}" for group in range(len(parsers) + 1))
    return split(
        regexp_replace(
            payload.cast("string"),
            rf"\A(?:\{{{members_pattern}(\}})\z|(?s:.*))",
            replacement,
        ),
        "\n",
    )


def _parse_full_json(payload: Column, parsers: Mapping[str, MemberParser]) -> Column:
    """Parse an arbitrary payload into a struct, or return null unless it is exactly one JSON object.

    ``from_json`` stops after the first value, so it accepts ``{} junk``. To reject trailing content, the payload
    is wrapped in an envelope ending in the payload's hash, which the parser only reaches if nothing follows
    the value. The hash also serves as the ``JsonValue`` marker, since a payload will not contain its own hash.
    """
    payload_hash = xxhash64(payload)
    marker = format_string("<%d>", payload_hash)
    marked_json = regexp_replace(
        decode_utf8(payload),
        _NEXT_SCALAR_PATTERN,
        format_string('$1"%s$3%s$2"', marker, marker),
    )
    envelope = concat(
        lit('{"items":['),
        marked_json,
        format_string('],"mark":"%s","seal":%d}', marker, payload_hash),
    )
    fields = ", ".join(f"`{name}` string" for name in parsers)
    schema = f"items array<struct<{fields}>>, mark string, seal bigint, damaged string"

    def unwrap_envelope(parsed: Column) -> Column:
        item = get(parsed["items"], 0)
        is_valid_envelope = parsed["damaged"].isNull() & (
            parsed["seal"] == payload_hash
        )
        values = [
            parser.from_json(JsonValue(item[name], parsed["mark"])).alias(name)
            for name, parser in parsers.items()
        ]
        return when(
            is_valid_envelope & (size(parsed["items"]) == 1) & item.isNotNull(),
            struct(*values),
        )

    return get(
        transform(
            array(F.from_json(envelope, schema, _STRICT_JSON_OPTIONS)), unwrap_envelope
        ),
        0,
    )


@lru_cache(maxsize=16)
def _build_parse_exprs(
    member_items: tuple[tuple[str, MemberParser], ...],
) -> tuple[Column, Column, Column]:
    """Build the expressions for ``with_parsed_payload``. Cached because building them takes many JVM calls."""
    parsers = dict(member_items)
    payload = col("payload")
    parts = col("_parts")
    is_fast_path = get(parts, len(parsers)) == "}"
    values = [
        parser.from_text(get(parts, i)).alias(name)
        for i, (name, parser) in enumerate(member_items)
    ]
    parsed = when(is_fast_path, struct(*values)).otherwise(col("_unusual"))
    return (
        _extract_fast_path_parts(payload, parsers),
        when(~is_fast_path, _parse_full_json(payload, parsers)),
        parsed,
    )


def with_parsed_payload(
    messages: DataFrame, output_col: str, parsers: Mapping[str, MemberParser]
) -> DataFrame:
    """Parse ``payload`` into the struct column ``output_col``, with ``parsers`` in the expected member order.

    The struct is null unless the payload is exactly one JSON object. For duplicate keys, the last value is used.
    """
    fast_path_parts, fallback, parsed = _build_parse_exprs(tuple(parsers.items()))
    return (
        messages.withColumn("_parts", fast_path_parts)
        .withColumn("_unusual", fallback)
        # The generator stops predicate pushdown from duplicating the parsing in every filter on a member.
        .withColumn(output_col, explode(array(parsed)))
        .drop("_parts", "_unusual")
    )
