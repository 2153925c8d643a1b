"""Watermark helpers that close windows by record time, including times before the Unix epoch.

Spark's watermark starts at 1970, so even the first batch would drop older records, such as those with Kafka's
-1 ms "no timestamp" sentinel. Streams therefore define their watermark on ``event_time``, which is the record
time shifted forward by 2,000 years. The shift is visible in query progress reports, but never in results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, timestamp_micros

from hitmill.functions.clock import shift
from hitmill.model import DAY

_TWO_THOUSAND_YEARS = 5 * 146_097 * DAY
_NEVER_CLOSES_MICROS = 2**62


def with_watermark(requests: DataFrame, lateness: str) -> DataFrame:
    """Add the shifted ``event_time`` column, with a watermark delay of ``lateness``."""
    shifted = requests.withColumn(
        "event_time", shift("record_time", _TWO_THOUSAND_YEARS)
    )
    return shifted.withWatermark("event_time", lateness)


def with_closing_time(df: DataFrame) -> DataFrame:
    """Replace ``event_time`` with ``closes_at``, derived from ``window_end``. Unbounded windows never close.

    When ``closes_at`` is a grouping key, Spark drops a group's late rows and evicts its state once the
    watermark reaches that time. ``window()`` does the same, but only for a single window duration.
    """
    closes_at = coalesce(
        shift("window_end", _TWO_THOUSAND_YEARS),
        timestamp_micros(lit(_NEVER_CLOSES_MICROS)),
    )
    watermarked = closes_at.alias(
        "closes_at", metadata=df.schema["event_time"].metadata
    )
    return df.select("*", watermarked).drop("event_time")


def aggregate_by_window(
    requests: DataFrame, lateness: str, key: str, window: Column, *agg_exprs: Column
) -> DataFrame:
    """Aggregate by ``key`` and a record-time ``window()``, with bounds in ``window_start`` and ``window_end``."""
    windowed = with_watermark(requests, lateness).withColumn("bounds", window)
    with_bounds = windowed.withColumns(
        {"window_start": col("bounds.start"), "window_end": col("bounds.end")}
    )
    grouped = with_closing_time(with_bounds).groupBy(
        key, "window_start", "window_end", "closes_at"
    )
    return grouped.agg(*agg_exprs).drop("closes_at")
