"""Reports on metric changelog history: increments, daily snapshots, rollup mismatches and health."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    greatest,
    lead,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from hitmill.functions.clock import utc_day
from hitmill.functions.tags import parse_metric_tag
from hitmill.model import SECOND, SERIES_COLUMNS, STANDARD_METRICS
from hitmill.operators.changelog import decode_metrics, latest_messages, metric_value
from hitmill.operators.ordered import (
    with_quantile_block,
    with_preceding_max,
    with_lag,
    with_time_gaps,
)
from hitmill.session import materialize


def increments(messages: DataFrame) -> DataFrame:
    """Compute each count message's increment over the previous message in its series.

    ``change_kind`` is ``first``, ``rise``, ``repeat``, or ``reset`` if the total decreased. A reset
    counter restarts from 0, so its increment is the full total.
    """
    counts = decode_metrics(with_quantile_block(messages, "msg_offset")).filter(
        col("metric_key").isNotNull()
    )
    total = col("request_count")
    previous = col("previous")
    change_kind = (
        when(previous.isNull(), "first")
        .when(total > previous, "rise")
        .when(total == previous, "repeat")
        .otherwise("reset")
    )
    return with_lag(counts, SERIES_COLUMNS, ["msg_offset"], total, [["block"]]).select(
        "msg_offset",
        *SERIES_COLUMNS,
        "request_count",
        change_kind.alias("change_kind"),
        when(total >= previous, total - previous).otherwise(total).alias("added_count"),
    )


def running_totals_by_day(messages: DataFrame) -> DataFrame:
    """Return end-of-day snapshots of the running metrics for each day on which any metric was published."""
    # Windowed messages only contribute dates to the calendar, so collapse them into one null-keyed row per day.
    is_running = col("window_start").isNull()
    dated_metrics = decode_metrics(messages).select(
        when(is_running, col("data_type")).alias("data_type"),
        when(is_running, col("metric_key")).alias("metric_key"),
        utc_day("record_time").alias("day"),
        "msg_offset",
        metric_value(),
    )
    daily_latest = materialize(
        latest_messages(dated_metrics, ["data_type", "metric_key", "day"])
    )

    series_window = Window.partitionBy("data_type", "metric_key").orderBy("day")
    validity_intervals = daily_latest.filter(col("data_type").isNotNull()).select(
        "data_type",
        "metric_key",
        "day",
        lead("day").over(series_window).alias("next_day"),
        F.max(struct("last_offset", "metric_value"))
        .over(series_window)
        .alias("winner"),
    )
    effective_days = F.filter(
        "calendar",
        lambda day: (day >= col("day")) & coalesce(day < col("next_day"), lit(True)),
    )
    return validity_intervals.withColumn(
        "calendar", daily_latest.agg(collect_set("day")).scalar()
    ).select(
        explode(effective_days).alias("snapshot_day"),
        "data_type",
        "metric_key",
        "winner.metric_value",
        "winner.last_offset",
    )


def find_rollup_mismatches(messages: DataFrame) -> DataFrame:
    """Find keys and days whose counts differ between horizons, e.g. because late requests were dropped."""
    counts = decode_metrics(messages).filter(
        col("metric_key").isNotNull() & col("window_start").isNotNull()
    )
    horizon_counts = {
        f"total_{horizon}": when(
            col("horizon") == horizon, col("request_count")
        ).otherwise(0)
        for horizon in STANDARD_METRICS.windowed_horizons
    }
    return (
        latest_messages(counts)
        .withColumns(parse_metric_tag())
        .groupBy(
            "field_name", "metric_key", utc_day("window_start").alias("request_day")
        )
        .agg(*(F.sum(expr).alias(name) for name, expr in horizon_counts.items()))
        .filter(least(*horizon_counts) != greatest(*horizon_counts))
    )


def health(messages: DataFrame) -> DataFrame:
    """Report each metric's message and series counts, stale-window updates, last publish time and longest gap."""
    decoded = decode_metrics(with_quantile_block(messages, "msg_offset"))
    decoded = materialize(
        decoded.select(*SERIES_COLUMNS, "block", "msg_offset", "record_time")
    )
    volume_stats = (
        decoded.groupBy(*SERIES_COLUMNS)
        .count()
        .groupBy("data_type")
        .agg(F.sum("count").alias("message_count"), count("*").alias("series_count"))
    )
    windowed = decoded.filter(col("window_start").isNotNull())
    stale_counts = (
        with_preceding_max(
            windowed, ["data_type"], "msg_offset", "window_start", "newest_start"
        )
        .groupBy("data_type")
        .agg(count_if(col("window_start") < col("newest_start")).alias("stale_count"))
    )
    timing_stats = (
        with_time_gaps(decoded, ["data_type"], "record_time")
        .groupBy("data_type")
        .agg(F.max("record_time").alias("last_published"), F.max("gap").alias("gap"))
    )
    # Gaps are measured between distinct timestamps, so use 0 when multiple messages all share one timestamp.
    max_gap_seconds = when(col("message_count") > 1, zeroifnull("gap") / SECOND)
    return (
        volume_stats.join(stale_counts, "data_type", "left")
        .join(timing_stats, "data_type")
        .withColumns(
            {
                "stale_count": zeroifnull("stale_count"),
                "longest_silence_seconds": max_gap_seconds,
            }
        )
        .drop("gap")
    )
