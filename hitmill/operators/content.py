"""Reports on request body media types and sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    greatest,
    lit,
    log2,
    shiftright,
    try_divide,
    when,
)

from hitmill.functions.clock import explode_horizon_windows, utc_day, window_start
from hitmill.functions.measures import request_count, sum_columns, total_length
from hitmill.functions.text import media_type
from hitmill.model import HALF_HOUR, HOUR, RUNNING, STANDARD_METRICS
from hitmill.operators.ordered import with_preceding_sum
from hitmill.session import materialize

PERCENTILES = (50, 90, 99)

# Lengths fit in 31 bits, so there are at most 2^15 blocks of at most 2^16 distinct lengths.
_LENGTH_BLOCK_BITS = 16


def filter_requests_with_body(requests: DataFrame) -> DataFrame:
    """Keep requests with a positive content length."""
    return requests.filter(col("content_length") > 0)


def media_type_counts(requests: DataFrame, width: int = 8 * HOUR) -> DataFrame:
    """Requests, body bytes and distinct Content-Type spellings per media type and window."""
    return (
        requests.groupBy(
            "content_type", window_start("record_time", width).alias("window_start")
        )
        .agg(request_count(), total_length())
        .groupBy(media_type(col("content_type")).alias("media_type"), "window_start")
        .agg(
            *sum_columns("request_count", "total_length"),
            count("content_type").alias("spelling_count"),
        )
    )


def length_averages(requests: DataFrame) -> DataFrame:
    """Compute the published average content length and the average for requests with a body, per window.

    The published average treats a missing length as 0, so requests without a body lower it.
    """
    length = col("content_length").cast("double")
    half_hour_totals = requests.groupBy(
        window_start("record_time", HALF_HOUR).alias("half_hour")
    ).agg(
        request_count(),
        F.sum(length).alias("length_sum"),
        count_if(length > 0).alias("body_count"),
        F.sum(when(length > 0, length)).alias("body_sum"),
    )
    default_running_row = requests.sparkSession.range(1, numPartitions=1).select(
        lit(RUNNING).alias("horizon"),
        lit(0).alias("request_count"),
        lit(0).alias("body_count"),
    )
    return (
        half_hour_totals.select(
            "*", explode_horizon_windows("half_hour", STANDARD_METRICS.horizons)
        )
        .unionByName(default_running_row, allowMissingColumns=True)
        .groupBy("horizon", "window_start")
        .agg(*sum_columns("request_count", "length_sum", "body_count", "body_sum"))
        .select(
            "horizon",
            "window_start",
            "request_count",
            coalesce(try_divide("length_sum", "request_count"), lit(0.0)).alias(
                "average"
            ),
            "body_count",
            try_divide("body_sum", "body_count").alias("body_average"),
        )
    )


def length_percentiles(requests: DataFrame) -> DataFrame:
    """Compute exact nearest-rank percentiles of body size per media type.

    Uses cumulative counts over distinct lengths, so no single task holds all lengths for a media type.
    """
    length = col("content_length")
    length_counts = materialize(
        filter_requests_with_body(requests)
        .groupBy(media_type(col("content_type")).alias("media_type"), length)
        .agg(request_count())
        .withColumn("block", shiftright(length, _LENGTH_BLOCK_BITS))
    )
    body_counts = length_counts.groupBy("media_type").agg(
        F.sum("request_count").alias("body_count")
    )
    scaled_cumulative_count = (col("shorter") + col("request_count")) * 100
    percentiles = [
        F.min(
            when(scaled_cumulative_count >= col("body_count") * percent, length)
        ).alias(f"p{percent}")
        for percent in PERCENTILES
    ]
    return (
        with_preceding_sum(
            length_counts, ["media_type"], length, "request_count", "shorter"
        )
        .join(body_counts, "media_type")
        .groupBy("media_type", "body_count")
        .agg(*percentiles, F.max(length).alias("max_length"))
    )


def length_histogram(requests: DataFrame) -> DataFrame:
    """Count daily requests and bytes in power-of-two size buckets, with the cumulative share of requests."""
    length = greatest(col("content_length"), lit(0))
    # Add 0.5 so that floating-point error in log2 cannot put an exact power of two in the wrong bucket.
    bucket = (
        when(length > 0, F.pow(lit(2), floor(log2(length + 0.5))))
        .otherwise(0)
        .cast("bigint")
    )
    day_window = Window.partitionBy("request_day")
    cumulative_count = F.sum("request_count").over(day_window.orderBy("bucket_floor"))
    return (
        requests.groupBy(
            utc_day("record_time").alias("request_day"), bucket.alias("bucket_floor")
        )
        .agg(request_count(), F.sum(length).alias("total_length"))
        .withColumn(
            "cumulative_share",
            cumulative_count / F.sum("request_count").over(day_window),
        )
    )
