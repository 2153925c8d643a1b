"""Approximate aggregations using mergeable sketches and sampling, for when exact results are too expensive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    least,
    lit,
    row_number,
    xxhash64,
)

from hitmill.functions.agents import Classifier
from hitmill.functions.clock import explode_horizon_windows, utc_day, window_start
from hitmill.functions.measures import request_count, sum_columns
from hitmill.model import HALF_HOUR, STANDARD_METRICS
from hitmill.operators.content import PERCENTILES, filter_requests_with_body
from hitmill.operators.groups import top_n_per_group
from hitmill.operators.records import (
    drop_null_source_ips,
    with_browser_family_via_lookup,
)
from hitmill.session import materialize

SOURCE_SKETCH_SCHEMA = "half_hour timestamp, request_count bigint, sketch binary"

# HyperLogLog with 2^14 registers: at most 16 KB and a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# A KLL sketch with this k has a rank error of about 0.15%.
_KLL_K = 2048


def _half_hour_start() -> Column:
    return window_start("record_time", HALF_HOUR).alias("half_hour")


def _explode_horizons(half_hourly_df: DataFrame) -> DataFrame:
    return half_hourly_df.select(
        "*", explode_horizon_windows("half_hour", STANDARD_METRICS.horizons)
    )


def _address_sketch() -> Column:
    # Hash first because the sketch ignores empty strings, which count as a distinct source IP here.
    return hll_sketch_agg(xxhash64("source_ip"), _HLL_LG_CONFIG_K).alias("sketch")


def source_sketches(requests: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of source IPs per half hour. The IPs cannot be read back from a sketch."""
    return (
        drop_null_source_ips(requests)
        .groupBy(_half_hour_start())
        .agg(request_count(), _address_sketch())
    )


def estimate_distinct_sources(sketches: DataFrame) -> DataFrame:
    """Estimate distinct source IPs per horizon and window by merging the output of ``source_sketches``."""
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return (
        _explode_horizons(sketches)
        .groupBy("horizon", "window_start")
        .agg(*sum_columns("request_count"), estimate.alias("source_estimate"))
    )


def estimate_length_quantiles(requests: DataFrame) -> DataFrame:
    """Estimate the median and tail percentiles of body size per horizon and window."""
    half_hourly_sketches = (
        filter_requests_with_body(requests)
        .groupBy(_half_hour_start())
        .agg(
            count("*").alias("body_count"),
            kll_sketch_agg_bigint("content_length", _KLL_K).alias("sketch"),
        )
    )
    quantiles = [
        kll_sketch_get_quantile_bigint("sketch", lit(percentile / 100))
        .cast("double")
        .alias(f"p{percentile}")
        for percentile in PERCENTILES
    ]
    return (
        _explode_horizons(half_hourly_sketches)
        .groupBy("horizon", "window_start")
        .agg(
            *sum_columns("body_count"),
            kll_merge_agg_bigint("sketch", _KLL_K).alias("sketch"),
        )
        .select("horizon", "window_start", "body_count", *quantiles)
    )


def estimate_daily_overlap(requests: DataFrame) -> DataFrame:
    """Estimate the size of the union and intersection of source IPs for each pair of days.

    Only one sketch per day is compared, so this step scales with the number of days, not with traffic volume.
    """
    daily_sketches = materialize(
        drop_null_source_ips(requests)
        .groupBy(utc_day("record_time").alias("day"))
        .agg(_address_sketch())
        .withColumn("size", hll_sketch_estimate("sketch"))
    )
    first_size = col("first_size")
    second_size = col("second_size")
    union_size = col("union_estimate")
    raw_union = hll_sketch_estimate(hll_union("first_sketch", "second_sketch"))
    return (
        daily_sketches.toDF("first_day", "first_sketch", "first_size")
        .withColumn(
            "second_day", explode(daily_sketches.agg(collect_list("day")).scalar())
        )
        .filter(col("first_day") < col("second_day"))
        .join(
            daily_sketches.toDF("second_day", "second_sketch", "second_size"),
            "second_day",
        )
        .withColumn(
            "union_estimate",
            least(
                greatest(raw_union, first_size, second_size), first_size + second_size
            ),
        )
        .select(
            "first_day",
            "second_day",
            union_size,
            (first_size + second_size - union_size).alias("shared_estimate"),
        )
    )


def stratified_sample(
    requests: DataFrame, classifier: Classifier, per_stratum: int = 20, seed: int = 0
) -> DataFrame:
    """Sample up to ``per_stratum`` requests per day and browser family, weighted to represent the full stratum.

    The requests with the lowest hashes are selected, so the sample is deterministic and independent of row order.
    """
    stratum_keys = ["request_day", "browser_family"]
    population = (
        with_browser_family_via_lookup(requests, classifier)
        .select(
            utc_day("record_time").alias("request_day"), "browser_family", "log_seq"
        )
        .distinct()
    )
    sample = top_n_per_group(
        population,
        stratum_keys,
        [xxhash64("log_seq", lit(seed)), "log_seq"],
        per_stratum,
    )
    stratum_size = col("request_count")
    return sample.join(
        population.groupBy(*stratum_keys).agg(request_count()), stratum_keys
    ).select(
        *stratum_keys,
        row_number()
        .over(Window.partitionBy(*stratum_keys).orderBy("log_seq"))
        .alias("sample_no"),
        "log_seq",
        (stratum_size / least(stratum_size, lit(per_stratum))).alias("sample_weight"),
    )
