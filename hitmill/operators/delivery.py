"""Delivery quality of the request topic: late messages, duplicate deliveries and relay outages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    lit,
    sha2,
    struct,
    unhex,
    zeroifnull,
)

from hitmill.functions.clock import (
    elapsed_micros,
    explode_horizon_windows,
    shift,
    utc_day,
    window_end,
    window_start,
)
from hitmill.functions.tags import parse_metric_tag
from hitmill.model import HALF_HOUR, MINUTE, SECOND, STANDARD_METRICS, horizon_width
from hitmill.operators.ordered import (
    TIME_BLOCK,
    with_quantile_block,
    with_preceding_max,
    with_lag,
)
from hitmill.operators.partitions import with_arrival_order
from hitmill.session import materialize_as_table

DELAY_SECONDS = (0, 5, 60, 600, 3600, 86400)


def lateness_profile(
    messages: DataFrame, delays: Sequence[int] = DELAY_SECONDS
) -> DataFrame:
    """Count the messages that would be late or dropped for each horizon and watermark delay in seconds.

    Models the worst case, in which the watermark advances after every message in arrival order.
    """
    horizons = STANDARD_METRICS.windowed_horizons
    arrivals = with_quantile_block(
        with_arrival_order(messages.drop("payload")).select("arrival", "record_time"),
        "arrival",
    )
    watermarked = with_preceding_max(
        arrivals, [], "arrival", "record_time", "high_mark"
    )
    window_lateness = {
        h: elapsed_micros(window_end("record_time", horizon_width(h)), "high_mark")
        for h in horizons
    }
    watermarked = watermarked.withColumns(
        {"lateness": elapsed_micros("record_time", "high_mark"), **window_lateness}
    )

    def lateness_stats(horizon: str, delay: int) -> Column:
        return struct(
            lit(horizon).alias("horizon"),
            lit(delay).alias("delay_seconds"),
            count("*").alias("message_count"),
            count_if(col("lateness") > delay * SECOND).alias("late_count"),
            count_if(col(horizon) >= delay * SECOND).alias("dropped_count"),
        )

    stats = array(
        *(lateness_stats(horizon, delay) for horizon in horizons for delay in delays)
    )
    return watermarked.agg(stats.alias("outcomes")).select(inline("outcomes"))


def window_losses(messages: DataFrame, published_counts: DataFrame) -> DataFrame:
    """Reconcile one field's published counts with the messages received, per horizon and window."""
    window_keys = ["horizon", "window_start"]
    received_counts = (
        messages.groupBy(window_start("record_time", HALF_HOUR).alias("half_hour"))
        .agg(count("*").alias("arrived"))
        .select(
            "arrived", explode_horizon_windows("half_hour", STANDARD_METRICS.horizons)
        )
    )
    published_total = zeroifnull(F.sum("request_count"))
    return (
        received_counts.unionByName(
            published_counts.withColumns(parse_metric_tag()), allowMissingColumns=True
        )
        .groupBy(*window_keys)
        .agg(
            published_total.alias("counted_requests"),
            (F.sum("arrived") - published_total).alias("dropped_requests"),
        )
    )


def resends(messages: DataFrame, max_gap: int = 3 * SECOND) -> DataFrame:
    """Find messages that repeat a byte-identical payload within ``max_gap``, with the previous offset.

    Only the SHA-256 of each payload is shuffled. Duplicates are split into blocks by time, and by
    offset when timestamps are equal, so neither a common payload nor a retry storm causes skew.
    For multi-partition topics, ties are broken by partition first and both partition IDs are returned.
    """
    partition_cols = [column for column in messages.columns if column == "partition_id"]
    # Filter null times explicitly: Spark infers this for only some branches below, which prevents scan reuse.
    non_null_messages = with_quantile_block(messages, "msg_offset").filter(
        isnotnull("payload") & isnotnull("record_time")
    )
    digests = non_null_messages.withColumn("digest", unhex(sha2("payload", 256)))
    digests = digests.drop("payload").distinct() if partition_cols else digests
    order_by = ["record_time", *partition_cols, "msg_offset"]
    block_levels = [
        ["record_time", *partition_cols, "block"],
        [window_start("record_time", TIME_BLOCK)],
    ]
    gap = elapsed_micros("previous.record_time", "record_time")
    return (
        with_lag(digests, ["digest"], order_by, struct(*order_by), block_levels)
        .filter(gap <= max_gap)
        .select(
            "msg_offset",
            "record_time",
            col("previous.msg_offset").alias("previous_offset"),
            (gap / SECOND).alias("gap_seconds"),
            *partition_cols,
            *(
                col(f"previous.{column}").alias("previous_partition")
                for column in partition_cols
            ),
        )
    )


def find_message_gaps(
    messages: DataFrame,
    gap_threshold: int = 10 * MINUTE,
    context_width: int = 5 * MINUTE,
) -> DataFrame:
    """Find gaps longer than ``gap_threshold`` and count the messages within ``context_width`` of each end.

    Such a gap cannot fit in a time slot of width ``gap_threshold``, so only each slot's first and
    last timestamps are needed.
    """
    record_time = col("record_time")
    gap_start = col("silence_start")
    gap_end = col("silence_end")
    slot_bounds = messages.groupBy(
        window_start(record_time, gap_threshold).alias("slot")
    ).agg(
        F.min(record_time).alias("silence_end"), F.max(record_time).alias("last_time")
    )
    # The context interval on each side of a gap overlaps two time buckets of the same width.
    context_bounds = (
        shift(gap_start, -context_width),
        gap_start,
        gap_end,
        shift(gap_end, context_width),
    )
    gap_buckets = materialize_as_table(
        with_lag(slot_bounds, [], ["slot"], col("last_time"), [[utc_day("slot")]])
        .select(col("previous").alias("silence_start"), gap_end)
        .filter(elapsed_micros(gap_start, gap_end) > gap_threshold)
        .withColumn(
            "cell",
            explode(
                array_distinct(
                    array(
                        *(
                            window_start(bound, context_width)
                            for bound in context_bounds
                        )
                    )
                )
            ),
        )
    )

    def count_in_context(distance: Column) -> Column:
        return count_if((distance >= 0) & (distance < context_width))

    return (
        messages.select(
            record_time, window_start(record_time, context_width).alias("cell")
        )
        .join(gap_buckets, "cell")
        .groupBy(
            gap_start,
            gap_end,
            (elapsed_micros(gap_start, gap_end) / SECOND).alias("silence_seconds"),
        )
        .agg(
            count_in_context(elapsed_micros(record_time, gap_start)).alias(
                "requests_before"
            ),
            count_in_context(elapsed_micros(gap_end, record_time)).alias(
                "requests_after"
            ),
        )
    )
