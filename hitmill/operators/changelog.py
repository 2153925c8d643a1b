"""Encode and decode the metric changelog, which stores totals as tagged JSON messages.

A message has one of four schemas: a count or an average, each with or without a window::

    {"userAgent":"curl","count":3,"data_type":"userAgent-count-window-running"}
    {"window":{"start":"...Z","end":"...Z"},"average":12.5,"data_type":"contentLength-average-window-8h"}

Values are cumulative, so the latest message of a *series* (tag, key and window) holds its current value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    concat_ws,
    lit,
    regexp_extract,
    struct,
    substring_index,
    to_json,
    when,
    zeroifnull,
)

from hitmill.functions.measures import values_at_max
from hitmill.functions.tags import parse_metric_tag
from hitmill.model import (
    AVERAGE,
    COUNT,
    METRIC_COLUMNS,
    RUNNING,
    SERIES_COLUMNS,
    STANDARD_METRICS,
    MetricSpec,
)
from hitmill.operators import strict_json
from hitmill.operators.metrics import as_running_totals
from hitmill.session import materialize

_WRITE_OPTIONS = {
    "ignoreNullFields": "true",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'",
}
_UTC_TIME = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z"


def metric_value() -> Column:
    """Coalesce a metric row's count and average into ``metric_value``."""
    return coalesce(col("request_count").cast("double"), "average").alias(
        "metric_value"
    )


def message_key() -> Column:
    """Build the message key that routes all updates for a metric and key to one partition, preserving order."""
    return concat_ws("/", "data_type", "metric_key")


def sort_for_publishing(metrics: DataFrame) -> DataFrame:
    """Sort metric rows so each key's latest window is published last, since consumers keep the last message.

    Each key has only one row per window, so hot keys cannot skew a partition.
    """
    return metrics.repartition("data_type", "metric_key").sortWithinPartitions(
        "window_start"
    )


def encode_metrics(
    metrics: DataFrame, spec: MetricSpec = STANDARD_METRICS
) -> DataFrame:
    """Add the JSON ``payload`` and its ``message_key`` to each metric row."""
    data_type = col("data_type")
    keys = [
        when(data_type.startswith(f"{field}-"), col("metric_key")).alias(field)
        for field in spec.counted
    ]
    bounds = struct(col("window_start").alias("start"), col("window_end").alias("end"))
    message = struct(
        *keys,
        when(col("window_start").isNotNull(), bounds).alias("window"),
        col("request_count").alias(COUNT),
        col("average").alias(AVERAGE),
        data_type,
    )
    return metrics.withColumns(
        {
            "payload": to_json(message, _WRITE_OPTIONS),
            "message_key": message_key(),
        }
    )


def _window_bounds(start: Column, end: Column) -> Column:
    return struct(
        start.try_cast("timestamp").alias("start"),
        end.try_cast("timestamp").alias("end"),
    )


def _bounds_from_text(text: Column) -> Column:
    return when(
        text != "",
        _window_bounds(substring_index(text, '"', 1), substring_index(text, '"', -1)),
    )


def _bounds_from_json(window: strict_json.JsonValue) -> Column:
    raw_bounds = (window.member(name).string() for name in ("start", "end"))
    return _window_bounds(
        *(regexp_extract(text, rf"\A{_UTC_TIME}\z", 0) for text in raw_bounds)
    )


_WINDOW = strict_json.MemberParser(
    rf'\{{"start":"({_UTC_TIME}","end":"{_UTC_TIME})"\}}',
    _bounds_from_text,
    _bounds_from_json,
)


def decode_metrics(
    messages: DataFrame, spec: MetricSpec = STANDARD_METRICS
) -> DataFrame:
    """Parse message payloads, add the metric columns and drop invalid messages.

    A valid message is a single JSON object with a tag from ``spec`` and all fields required by that
    tag's schema, correctly typed. Extra fields are ignored.
    """
    field_parsers = {
        **dict.fromkeys(spec.counted, strict_json.STRING),
        "window": _WINDOW,
        COUNT: strict_json.BIGINT,
        AVERAGE: strict_json.NUMBER,
        "data_type": strict_json.ANY_AS_TEXT,
    }
    message = col("message")
    data_type = message["data_type"]
    start = message["window"]["start"]
    end = message["window"]["end"]
    is_count = data_type.contains(f"-{COUNT}-")
    is_windowed = ~data_type.endswith(f"-{RUNNING}")
    keys = [
        when(data_type.startswith(f"{field}-"), message[field])
        for field in spec.counted
    ]
    key = coalesce(*keys, lit(None).cast("string"))

    has_count = key.isNotNull() & message[COUNT].isNotNull()
    has_value = when(is_count, has_count).otherwise(message[AVERAGE].isNotNull())
    is_window_valid = ~is_windowed | (start.isNotNull() & end.isNotNull())
    columns = {
        "data_type": data_type,
        "metric_key": key,
        "window_start": when(is_windowed, start),
        "window_end": when(is_windowed, end),
        "request_count": when(is_count, message[COUNT]),
        "average": when(~is_count, message[AVERAGE]),
    }
    return (
        strict_json.with_parsed_payload(messages, "message", field_parsers)
        .filter(data_type.isin(spec.data_types) & has_value & is_window_valid)
        .withColumns(columns)
        .drop("message")
    )


def latest_messages(
    decoded: DataFrame, keys: Sequence[str] = SERIES_COLUMNS
) -> DataFrame:
    """Return the highest-offset message per ``keys``, with ``last_offset`` and ``message_count``."""
    value_columns = [
        column for column in decoded.columns if column not in (*keys, "msg_offset")
    ]
    return decoded.groupBy(*keys).agg(
        *values_at_max("msg_offset", *value_columns),
        F.max("msg_offset").alias("last_offset"),
        F.count("*").alias("message_count"),
    )


def current_metrics(
    messages: DataFrame, spec: MetricSpec = STANDARD_METRICS
) -> DataFrame:
    """Compact a changelog into a metric table with the last published value of each series."""
    return latest_messages(decode_metrics(messages, spec)).select(*METRIC_COLUMNS)


def restore_totals(
    messages: DataFrame,
    spec: MetricSpec = STANDARD_METRICS,
    weight_field: str = "httpVersion",
) -> DataFrame:
    """Restore the latest running totals from a changelog, each with its ``restored_offset``.

    Average messages carry no request count, so the summed counts of ``weight_field`` are used instead.
    """
    latest = latest_messages(decode_metrics(messages, spec.only(horizons=[RUNNING])))
    latest = materialize(
        latest.select(
            "data_type", "metric_key", "request_count", "average", "last_offset"
        )
    )
    latest = latest.withColumn("field_name", parse_metric_tag()["field_name"])
    count = col("request_count").cast("decimal(19, 0)")
    total_requests = (
        latest.filter(col("field_name") == weight_field)
        .agg(zeroifnull(F.sum(count)))
        .scalar()
    )
    totals = latest.select(
        "field_name",
        "metric_key",
        coalesce(count, total_requests).alias("request_count"),
        (zeroifnull("average") * total_requests).alias("value_sum"),
        col("last_offset").alias("restored_offset"),
    )
    return as_running_totals(totals)


def resolve_series_conflicts(decoded: DataFrame) -> DataFrame:
    """Select one message per series from a changelog whose series span multiple partitions.

    Each partition's last message is a candidate. The latest ``record_time`` wins, with ties broken by
    highest value, then lowest partition ID. A series is ``order_dependent`` if its candidates' values
    differ, since the value a consumer shows then depends on read order.
    """
    candidates = latest_messages(decoded, ["partition_id", *SERIES_COLUMNS])
    candidates = candidates.withColumnRenamed("last_offset", "msg_offset")
    sort_key = struct(
        "record_time", "request_count", "average", bitwise_not("partition_id")
    )
    conflict_checks = (
        F.min(column) < F.max(column) for column in ("request_count", "average")
    )
    return candidates.groupBy(*SERIES_COLUMNS).agg(
        *values_at_max(
            sort_key,
            "window_end",
            "request_count",
            "average",
            "partition_id",
            "msg_offset",
        ),
        F.count("*").alias("candidate_count"),
        coalesce(*conflict_checks).alias("order_dependent"),
        *values_at_max(sort_key, "record_time", "payload"),
    )
