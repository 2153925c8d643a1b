"""Forecast one week of half-hourly request counts per browser family.

The forecast is a family's daily profile multiplied by a weekday factor. With only a few weeks of
bursty counts, both estimates are noisy, so each is shrunk according to its own variance: the
profile towards its neighbouring half hours, and the weekday factor towards 1.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    explode,
    get,
    greatest,
    lit,
    map_from_entries,
    pmod,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from hitmill.functions.agents import Classifier
from hitmill.functions.clock import (
    HALF_HOURS_PER_DAY,
    day_start,
    window_index_in_day,
    shift,
    utc_day,
)
from hitmill.model import HALF_HOUR
from hitmill.operators.traffic import aggregate_by_family_half_hour
from hitmill.session import materialize

DAYS_PER_WEEK = 7

# Triangular smoothing kernel, keyed by offset in half hours.
_SMOOTHING_WEIGHTS = {-2: 1 / 9, -1: 2 / 9, 0: 3 / 9, 1: 2 / 9, 2: 1 / 9}
# Prior standard deviation of the weekday effect, as a fraction of the daily mean.
_WEEKDAY_STDDEV = 0.15


def _daily_profile(training: DataFrame, num_days: int) -> DataFrame:
    """Estimate the baseline count (``usual``) per family and ``time_of_day``. Missing days count as 0."""
    count = col("request_count").cast("double")
    moments = struct(
        (F.sum(count) / num_days).alias("mean"),
        (F.sum(count * count) / num_days).alias("square"),
    )

    def get_moment(name: str, offset: int = 0) -> Column:
        time_of_day = pmod(col("time_of_day") + offset, lit(HALF_HOURS_PER_DAY))
        return zeroifnull(try_element_at("moments", time_of_day)[name])

    mean, smoothed = col("mean"), col("smooth")
    sampling_var = (get_moment("square") - mean * mean) / max(num_days - 1, 1)
    data_weight = greatest(
        1 - try_divide(greatest(sampling_var, lit(0)), (mean - smoothed) ** 2), lit(0)
    )
    return (
        training.groupBy(
            "browser_family",
            window_index_in_day("window_start", HALF_HOUR).alias("time_of_day"),
        )
        .agg(moments.alias("moments"))
        .groupBy("browser_family")
        .agg(
            map_from_entries(collect_list(struct("time_of_day", "moments"))).alias(
                "moments"
            )
        )
        .withColumn(
            "time_of_day", explode(sequence(lit(0), lit(HALF_HOURS_PER_DAY - 1)))
        )
        .withColumn("mean", get_moment("mean"))
        .withColumn(
            "smooth",
            sum(
                get_moment("mean", offset) * weight
                for offset, weight in _SMOOTHING_WEIGHTS.items()
            ),
        )
        .select(
            "browser_family",
            "time_of_day",
            (smoothed + data_weight * (mean - smoothed)).alias("usual"),
        )
    )


def _weekday_factors(training: DataFrame, days: list[date]) -> DataFrame:
    """Estimate the seven weekday ``factors`` for each family, starting with Monday."""
    total, weekday = col("total"), F.weekday("day")
    mean = F.sum(total) / len(days)
    relative_variance = greatest(
        F.sum(total * total) / len(days) / (mean * mean) - 1, 1 / mean
    )

    def estimate_factor(weekday_index: int) -> Column:
        num_days = sum(day.weekday() == weekday_index for day in days)
        if not num_days:
            return lit(1.0)
        observed_factor = (
            F.sum(when(weekday == weekday_index, total).otherwise(0)) / num_days / mean
        )
        data_weight = _WEEKDAY_STDDEV**2 / (
            _WEEKDAY_STDDEV**2 + relative_variance / num_days
        )
        return 1 + data_weight * (observed_factor - 1)

    return (
        training.groupBy("browser_family", "day")
        .agg(F.sum("request_count").cast("double").alias("total"))
        .groupBy("browser_family")
        .agg(array(*map(estimate_factor, range(DAYS_PER_WEEK))).alias("factors"))
    )


def forecast_week(counts: DataFrame, days: list[date], start_date: date) -> DataFrame:
    """Compute ``forecast_count`` for the week from ``start_date``, using half-hourly counts on earlier ``days``."""
    training = counts.withColumn("day", utc_day("window_start")).filter(
        col("day") < start_date
    )
    days = [day for day in days if day < start_date]
    forecast_days = [start_date + timedelta(offset) for offset in range(DAYS_PER_WEEK)]
    return (
        _daily_profile(training, len(days))
        .join(_weekday_factors(training, days), "browser_family")
        .withColumn("day", explode(lit(forecast_days)))
        .select(
            "browser_family",
            shift(
                day_start("day"), col("time_of_day").cast("bigint") * HALF_HOUR
            ).alias("window_start"),
            (col("usual") * get("factors", F.weekday("day"))).alias("forecast_count"),
        )
    )


def backtest_last_week(requests: DataFrame, classify: Classifier) -> DataFrame:
    """Return forecast and actual counts for the archive's last seven days, training on the earlier days."""
    counts = materialize(aggregate_by_family_half_hour(requests, classify))
    days = counts.agg(collect_set(utc_day("window_start"))).first()[0]
    start_date = max(days, default=date.today()) - timedelta(DAYS_PER_WEEK - 1)
    return (
        forecast_week(counts, days, start_date)
        .join(counts, ["browser_family", "window_start"], "left")
        .select(
            "browser_family",
            "window_start",
            zeroifnull("request_count").alias("actual_count"),
            "forecast_count",
        )
    )
