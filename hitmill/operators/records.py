"""Row-level request transformations: HTTP capture, message encoding and decoding, and cleaning.

These are projections, so they work on both batch and streaming DataFrames; only
``with_browser_family_via_lookup`` is batch-only. Columns that a step does not use pass through it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    parse_json,
    replace,
    struct,
    to_json,
    when,
)

from hitmill.functions.agents import Classifier
from hitmill.functions.headers import first_header, leading_integer
from hitmill.functions.text import fill_not_defined, decode_utf8
from hitmill.model import LENGTH_FIELD, REQUEST_COLUMNS, REQUEST_FIELDS, TEXT_FIELDS
from hitmill.operators import strict_json
from hitmill.session import materialize_as_table

VERDICT_OK = "ok"

_TEXT_MEMBERS = dict.fromkeys(TEXT_FIELDS, strict_json.ANY_AS_TEXT)
_MAX_CONTENT_LENGTH = 2**31 - 1

# Control characters whose \u escape contains a letter, which Spark writes in upper case.
_HEX_LETTER_ESCAPE_CODES = (0x0B, 0x0E, 0x0F, *range(0x1A, 0x20))


def capture(raw_requests: DataFrame) -> DataFrame:
    """Extract the five recorded fields from raw requests. ``source_ip`` is always the socket peer."""
    length_header = first_header("headers", "Content-Length")
    return raw_requests.withColumn("stated_length", length_header).select(
        "request_id",
        "received_at",
        "http_version",
        first_header("headers", "User-Agent").alias("user_agent"),
        col("remote_addr").alias("source_ip"),
        first_header("headers", "Content-Type").alias("content_type"),
        leading_integer(col("stated_length")).alias("content_length"),
    )


def _lowercase_unicode_escapes(json: Column) -> Column:
    # Temporarily replace escaped backslashes with raw line feeds, which compact JSON never contains,
    # so that every remaining backslash starts a real escape sequence.
    text = replace(json, lit("\\\\"), lit("\n"))
    for code in _HEX_LETTER_ESCAPE_CODES:
        text = replace(text, lit(f"\\u{code:04X}"), lit(f"\\u{code:04x}"))
    text = replace(text, lit("\n"), lit("\\\\"))
    return when(json.contains("\\u00"), text).otherwise(json)


def encode_requests(requests: DataFrame) -> DataFrame:
    """Replace the five request fields with a JSON ``payload`` in the web server's format.

    Null text fields are omitted; a null length is written as JSON null.
    """
    length = coalesce(col("content_length").cast("variant"), parse_json(lit("null")))
    text_cols = [col(column).alias(field) for field, column in TEXT_FIELDS.items()]
    json = to_json(
        struct(*text_cols, length.alias(LENGTH_FIELD)), {"ignoreNullFields": "true"}
    )
    encoded = requests.withColumn("payload", json).drop(*REQUEST_COLUMNS)
    return encoded.withColumn("payload", _lowercase_unicode_escapes(col("payload")))


def describe_payloads(messages: DataFrame) -> DataFrame:
    """Replace ``payload`` with its decoded text and size in bytes, for inspection."""
    payload = col("payload")
    size = octet_length(payload).cast("bigint")
    described = messages.withColumns(
        {"payload_text": decode_utf8(payload), "payload_bytes": size}
    )
    return described.drop("payload")


def decode_requests(messages: DataFrame) -> DataFrame:
    """Replace ``payload`` with the five request fields parsed from it.

    No rows are dropped. A payload that is not a single, complete JSON object yields five nulls,
    and a length that is not a 32-bit integer literal yields a null length.
    """
    return (
        strict_json.with_parsed_payload(
            messages, "record", {**_TEXT_MEMBERS, LENGTH_FIELD: strict_json.INT}
        )
        .withColumns(
            {column: col("record")[field] for field, column in REQUEST_FIELDS.items()}
        )
        .drop("record", "payload")
    )


def _parse_length_or_sentinel(value: strict_json.JsonValue) -> Column:
    return when(
        value.marked.isNotNull(), coalesce(strict_json.BIGINT.from_json(value), lit(-1))
    )


def with_validation_verdict(messages: DataFrame) -> DataFrame:
    """Validate each message and add ``verdict``: ``ok``, or the reason metrics would fall back to defaults.

    The reasons, in the order checked, are ``empty``, ``malformed``, ``bad_length`` and
    ``missing_field``. User agent, content type and content length are optional.
    """
    payload = col("payload")
    record = col("record")
    verdict = (
        when(payload.isNull() | ~payload.cast("string").rlike(r"[^ \t\n\r]"), "empty")
        .when(record.isNull(), "malformed")
        .when(~record[LENGTH_FIELD].between(0, _MAX_CONTENT_LENGTH), "bad_length")
        .when(
            record["httpVersion"].isNull() | record["sourceIp"].isNull(),
            "missing_field",
        )
        .otherwise(VERDICT_OK)
    )
    length_type = strict_json.BIGINT._replace(from_json=_parse_length_or_sentinel)
    parsed = strict_json.with_parsed_payload(
        messages, "record", {**_TEXT_MEMBERS, LENGTH_FIELD: length_type}
    )
    return parsed.withColumn("verdict", verdict).drop("record")


def fill_defaults(requests: DataFrame) -> DataFrame:
    """Fill null text fields with ``Not Defined`` and a null length with 0, skipping absent columns."""
    defaults = {column: fill_not_defined(column) for column in TEXT_FIELDS.values()}
    defaults["content_length"] = coalesce("content_length", lit(0))
    return requests.withColumns(
        {c: value for c, value in defaults.items() if c in requests.columns}
    )


def with_browser_family(requests: DataFrame, classify: Classifier) -> DataFrame:
    """Add ``browser_family`` by classifying ``user_agent``."""
    # Wrapping the classifier in explode() stops Spark from re-evaluating it in each downstream filter or join.
    return requests.withColumn(
        "browser_family", explode(array(classify(col("user_agent"))))
    )


def with_browser_family_via_lookup(
    requests: DataFrame, classify: Classifier
) -> DataFrame:
    """Add ``browser_family`` through a lookup table, as a batch-only alternative to ``with_browser_family``.

    Each distinct user agent is classified once, so the number of rules has little effect on cost.
    The lookup is materialized before the join so that Spark can broadcast it if it is small, or
    otherwise split the partitions skewed by common agents.
    """
    join_key = fill_not_defined("user_agent")
    family_lookup = with_browser_family(
        requests.select(join_key.alias("user_agent")).distinct(), classify
    )
    family_lookup = materialize_as_table(family_lookup).toDF("_agent", "browser_family")
    return (
        requests.drop("browser_family")
        .join(family_lookup, join_key == col("_agent"))
        .drop("_agent")
    )


def clean_requests(requests: DataFrame, classify: Classifier) -> DataFrame:
    """Prepare requests for metric aggregation by adding the browser family and filling in defaults."""
    return fill_defaults(with_browser_family(requests, classify))


def drop_null_source_ips(requests: DataFrame) -> DataFrame:
    """Drop requests with a null ``source_ip``."""
    return requests.filter(col("source_ip").isNotNull())
