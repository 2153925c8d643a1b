"""Source IP behaviour over time: activity, retention, sessions, concurrency, request rates and periodicity.

The data can be skewed: one IP, such as a proxy, may send a third of all requests. No step here sorts all of
an IP's requests in one task; they are either pre-aggregated or sorted within short time buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_add,
    datediff,
    explode,
    lag,
    lead,
    least,
    lit,
    sequence,
    stack,
    when,
)

from hitmill.functions.clock import elapsed_micros, shift, utc_day, window_start
from hitmill.functions.measures import (
    earliest_peak,
    request_count,
    sum_columns,
    total_length,
)
from hitmill.functions.text import fill_not_defined
from hitmill.model import HALF_HOUR, MINUTE, SECOND
from hitmill.operators.ordered import with_time_gaps
from hitmill.operators.records import drop_null_source_ips

_DAYS_PER_WEEK = 7


def _get_active_days(requests: DataFrame) -> DataFrame:
    return (
        drop_null_source_ips(requests)
        .select("source_ip", utc_day("record_time").alias("day"))
        .distinct()
    )


def compute_daily_activity(requests: DataFrame) -> DataFrame:
    """Count exact daily and weekly active source IPs, and those that are new or retained from the previous day."""
    source_window = Window.partitionBy("source_ip").orderBy("day")
    days_since = col("days_since")
    age = col("age")
    # Each active day adds its IP to the weekly count only until the next active day, to avoid double counting.
    days_covered = least(
        datediff(lead("day").over(source_window), "day"), lit(_DAYS_PER_WEEK)
    )
    return (
        _get_active_days(requests)
        .select(
            "day",
            datediff("day", lag("day").over(source_window)).alias("days_since"),
            days_covered.alias("days_covered"),
        )
        .withColumn("age", explode(sequence(lit(0), col("days_covered") - 1)))
        .groupBy(date_add("day", age).alias("request_day"))
        .agg(
            count_if(age == 0).alias("active_sources"),
            count_if((age == 0) & days_since.isNull()).alias("new_sources"),
            count_if((age == 0) & (days_since == 1)).alias("retained_sources"),
            F.count("*").alias("weekly_sources"),
        )
        .filter(col("active_sources") > 0)
    )


def compute_retention_cohorts(requests: DataFrame) -> DataFrame:
    """Compute N-day retention for cohorts of source IPs first seen on the same day."""
    cohort_size = F.max("active_sources").over(Window.partitionBy("cohort_day"))
    return (
        _get_active_days(requests)
        .withColumn("cohort_day", F.min("day").over(Window.partitionBy("source_ip")))
        .groupBy("cohort_day", datediff("day", "cohort_day").alias("day_offset"))
        .agg(F.count("*").alias("active_sources"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", col("active_sources") / col("cohort_size"))
    )


def sessions(requests: DataFrame, idle_timeout: int = HALF_HOUR) -> DataFrame:
    """Sessionize requests by source IP and user agent, splitting on gaps longer than ``idle_timeout``.

    Such a gap cannot occur within a time bucket of that width, so whole buckets are merged instead of requests.
    """
    visitor_keys = ["source_ip", "user_agent"]
    visitor_window = Window.partitionBy(*visitor_keys).orderBy("slot")
    is_new_session = (
        elapsed_micros(lag("last_time").over(visitor_window), "first_time")
        > idle_timeout
    )
    return (
        drop_null_source_ips(requests)
        .withColumn("user_agent", fill_not_defined("user_agent"))
        .groupBy(*visitor_keys, window_start("record_time", idle_timeout).alias("slot"))
        .agg(
            F.min("record_time").alias("first_time"),
            F.max("record_time").alias("last_time"),
            request_count(),
            total_length(),
        )
        .withColumn("follows_pause", is_new_session)
        .withColumn("session", count_if("follows_pause").over(visitor_window))
        .groupBy(*visitor_keys, "session")
        .agg(
            F.min("first_time").alias("session_start"),
            F.max("last_time").alias("session_end"),
            *sum_columns("request_count", "total_length"),
        )
        .drop("session")
    )


def _compute_concurrency_deltas(requests: DataFrame, presence_ttl: int) -> DataFrame:
    """Compute the change in active source IPs per timestamp, starting from 0 in each time bucket.

    Buckets (``cell``) are ``presence_ttl`` wide. Within a bucket, an IP is therefore active from the start until
    its last request in the previous bucket expires, and again from its first request in the current bucket.
    """
    record_time = col("record_time")
    null_ts = lit(None).cast("timestamp")
    bucket_start = col("cell")
    arrival_ts = col("arrives")
    expiry_ts = col("leaves")
    arrival_and_expiry = stack(
        lit(2), record_time, null_ts, null_ts, shift(record_time, presence_ttl)
    )
    buckets = (
        drop_null_source_ips(requests)
        .select("source_ip", arrival_and_expiry.alias("arrives", "leaves"))
        .groupBy(
            "source_ip",
            window_start(coalesce(arrival_ts, expiry_ts), presence_ttl).alias("cell"),
        )
        .agg(F.min(arrival_ts).alias("arrives"), F.max(expiry_ts).alias("leaves"))
    )
    has_gap = coalesce(expiry_ts < arrival_ts, lit(True))
    deltas = stack(
        lit(3),
        *(when(expiry_ts.isNotNull(), bucket_start), lit(1)),
        *(when(has_gap, expiry_ts), lit(-1)),
        *(when(has_gap, arrival_ts), lit(1)),
    )
    return (
        buckets.select(deltas.alias("instant", "change"))
        .filter(col("instant").isNotNull())
        .groupBy("instant")
        .agg(*sum_columns("change"))
    )


def compute_peak_concurrency(
    requests: DataFrame, presence_ttl: int = 5 * MINUTE, window_width: int = HALF_HOUR
) -> DataFrame:
    """Compute peak concurrent source IPs per window, where an IP stays active for ``presence_ttl`` after a request."""
    if window_width % presence_ttl or presence_ttl % SECOND:
        raise ValueError("presence must be whole seconds and divide the window width")
    # Compute the running sum in two stages: within each second, then across the seconds of each bucket.
    per_second_window = Window.partitionBy("second").orderBy("instant")
    per_second_stats = (
        _compute_concurrency_deltas(requests, presence_ttl)
        .withColumn("second", window_start("instant", SECOND))
        .withColumn("rise", F.sum("change").over(per_second_window))
        .groupBy("second")
        .agg(*sum_columns("change"), *earliest_peak("rise", "instant"))
    )
    bucket_window = Window.partitionBy(
        "window_start", window_start("second", presence_ttl)
    ).orderBy("second")
    return (
        per_second_stats.withColumn(
            "window_start", window_start("second", window_width)
        )
        .repartition("window_start")
        .withColumn(
            "present", F.sum("change").over(bucket_window) - col("change") + col("rise")
        )
        .groupBy("window_start")
        .agg(*earliest_peak("present", "instant"))
        .filter(col("present") > 0)
        .toDF("window_start", "peak_sources", "peak_time")
    )


def compute_peak_rates(requests: DataFrame, span: int = MINUTE) -> DataFrame:
    """Compute each source IP's peak request count in a sliding window of ``span``, and when it was first reached.

    Time is split into buckets of width ``span``. The count at any point is the previous bucket's total, minus
    requests that have since expired, plus new arrivals, so each IP and bucket is summed independently.
    """
    record_time = col("record_time")
    count = col("count")
    zero = lit(0).cast("bigint")
    arrival_and_expiry = stack(
        lit(2), record_time, count, zero, shift(record_time, span), zero, count
    )
    running_window = Window.partitionBy("source_ip", "cell").orderBy("instant")
    bucket_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sliding_count = F.sum("expired").over(bucket_window) + F.sum(
        col("arrived") - col("expired")
    ).over(running_window)
    return (
        drop_null_source_ips(requests)
        .groupBy("source_ip", record_time)
        .count()
        .select("source_ip", arrival_and_expiry.alias("instant", "arrived", "expired"))
        .withColumn("cell", window_start("instant", span))
        .withColumn("in_span", sliding_count)
        .filter(col("arrived") > 0)
        .groupBy("source_ip")
        .agg(F.sum("arrived"), *earliest_peak("in_span", "instant"))
        .toDF("source_ip", "request_count", "peak_requests", "peak_time")
    )


def detect_periodic_sources(
    requests: DataFrame, min_gaps: int = 10, min_regular_percent: int = 70
) -> DataFrame:
    """Find source IPs whose gaps between requests are mostly within 10% of their median gap.

    An IP's distinct gaps sum to at most the archive's duration, so their number is bounded by the square root
    of twice that duration in microseconds: 8 million for a year, regardless of traffic volume.
    """
    gap = col("gap")
    frequency = col("count")
    gap_count = col("gap_count")
    median = col("median")
    source_window = Window.partitionBy("source_ip")
    is_upper_half = 2 * F.sum(frequency).over(source_window.orderBy(gap)) >= gap_count
    is_regular = 10 * F.abs(gap - median) <= median
    return (
        with_time_gaps(drop_null_source_ips(requests), ["source_ip"], "record_time")
        .filter(gap.isNotNull())
        .groupBy("source_ip", gap)
        .count()
        .withColumn("gap_count", F.sum(frequency).over(source_window))
        .filter(gap_count >= min_gaps)
        .withColumn("is_upper_half", is_upper_half)
        .withColumn(
            "median", F.min(when(col("is_upper_half"), gap)).over(source_window)
        )
        .groupBy("source_ip", gap_count, (median / SECOND).alias("period_seconds"))
        .agg(F.sum(when(is_regular, frequency)).alias("regular_count"))
        .filter(100 * col("regular_count") >= min_regular_percent * gap_count)
    )
