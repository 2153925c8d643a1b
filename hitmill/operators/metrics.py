"""Running and windowed counts by key and averages for any ``MetricSpec``.

Metrics are stored as *totals*: ``request_count`` and ``value_sum`` per ``field_name``, ``metric_key``,
``horizon`` and window. Totals are additive across inputs, so an average is never a mean of means.
Every step partially aggregates before its shuffle, which limits skew from hot keys.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from hitmill.functions.agents import Classifier
from hitmill.functions.clock import explode_horizon_windows, window_end, window_start
from hitmill.functions.measures import request_count, sum_columns
from hitmill.functions.tags import metric_tag
from hitmill.functions.text import fill_not_defined
from hitmill.model import (
    AVERAGE,
    COUNT,
    RUNNING,
    STANDARD_METRICS,
    MetricSpec,
    horizon_width,
)

TOTAL_KEYS = ("field_name", "metric_key", "horizon", "window_start", "window_end")


def _window_columns(horizon: str) -> list[Column]:
    width = horizon_width(horizon)
    if width is None:
        return []
    return [
        window_start("record_time", width).alias("window_start"),
        window_end("record_time", width).alias("window_end"),
    ]


def count_requests_by(requests: DataFrame, column: str, horizon: str) -> DataFrame:
    """Count requests per value of ``column`` and non-empty window."""
    return requests.groupBy(column, *_window_columns(horizon)).agg(request_count())


def count_by_family(
    requests: DataFrame, classify: Classifier, horizon: str
) -> DataFrame:
    """Count requests per browser family and window, pre-aggregating so each user agent is classified once."""
    counts = count_requests_by(requests, "user_agent", horizon)
    window_cols = counts.columns[1:-1]
    # The collected list is bounded: one entry per window, regardless of the agent's request volume.
    agent_counts = counts.groupBy("user_agent").agg(
        collect_list(struct(*window_cols, "request_count")).alias("counts")
    )
    classified = agent_counts.select(
        classify(col("user_agent")).alias("browser_family"), "counts"
    )
    return (
        classified.select("*", inline("counts"))
        .groupBy("browser_family", *window_cols)
        .agg(*sum_columns("request_count"))
    )


def compute_average_metric(requests: DataFrame, column: str, horizon: str) -> DataFrame:
    """Average ``column`` per non-empty window, treating nulls as 0. The running average of empty input is 0."""
    average = coalesce(avg(coalesce(column, lit(0))), lit(0.0))
    return requests.groupBy(*_window_columns(horizon)).agg(average.alias("average"))


def unpivot_metric_fields(
    requests: DataFrame, spec: MetricSpec, *passthrough_cols: str
) -> DataFrame:
    """Unpivot to one row per request and field, holding the key to count or the value to average."""

    def field_struct(field: str, key: Column, value: Column) -> Column:
        return struct(
            lit(field).alias("field_name"),
            key.cast("string").alias("metric_key"),
            value.cast("double").alias("value"),
        )

    count_structs = [
        field_struct(field, fill_not_defined(col(column).cast("string")), lit(0))
        for field, column in spec.counted.items()
    ]
    average_structs = [
        field_struct(field, lit(None), coalesce(column, lit(0)))
        for field, column in spec.averaged.items()
    ]
    return requests.select(
        "record_time",
        *passthrough_cols,
        inline(array(*count_structs, *average_structs)),
    )


def total_agg_exprs() -> list[Column]:
    """Return the expressions that aggregate the output of ``unpivot_metric_fields`` into totals."""
    return [request_count(), F.sum("value").alias("value_sum")]


def aggregate_by_slice(
    requests: DataFrame,
    spec: MetricSpec,
    width: int,
    classify: Classifier | None = None,
) -> DataFrame:
    """Compute partial totals per field, key and ``slice_start``. A width of 0 puts all rows in one slice.

    If ``classify`` is given, ``browser_family`` is not required. Requests are aggregated by user agent
    before classification, which is much cheaper but leaves several rows per family for the caller to sum.
    """
    key = col("metric_key")
    if classify:
        requests = requests.withColumn("browser_family", col("user_agent"))
        family_fields = [
            field
            for field, column in spec.counted.items()
            if column == "browser_family"
        ]
        is_agent = col("field_name").isin(family_fields)
        # A Python UDF runs on every row regardless of the outer condition, so null out non-agent keys.
        key = when(is_agent, classify(when(is_agent, key))).otherwise(key)
    slice_start = window_start("record_time", width) if width else lit(None)
    return (
        unpivot_metric_fields(requests, spec)
        .groupBy("field_name", "metric_key", slice_start.alias("slice_start"))
        .agg(*total_agg_exprs())
        .withColumn("metric_key", key)
    )


def as_running_totals(totals: DataFrame) -> DataFrame:
    """Assign totals per field and key to the running horizon, with null window bounds."""
    null_timestamp = lit(None).cast("timestamp")
    return totals.withColumns(
        {
            "horizon": lit(RUNNING),
            "window_start": null_timestamp,
            "window_end": null_timestamp,
        }
    )


def create_zero_averages(
    spark: SparkSession, spec: MetricSpec = STANDARD_METRICS
) -> DataFrame:
    """Create a zero running total per averaged field. It averages to 0 and adds no weight to other totals."""
    fields = lit(list(spec.averaged) if RUNNING in spec.horizons else []).cast(
        "array<string>"
    )
    zero_totals = spark.range(1, numPartitions=1).select(
        explode(fields).alias("field_name"),
        lit(None).cast("string").alias("metric_key"),
        lit(0).alias("request_count"),
        lit(0.0).alias("value_sum"),
    )
    return as_running_totals(zero_totals)


def compute_metric_totals(
    requests: DataFrame,
    spec: MetricSpec = STANDARD_METRICS,
    classify: Classifier | None = None,
) -> DataFrame:
    """Compute the totals of all metrics in a single scan of the requests.

    Requests are pre-aggregated into time slices whose width is the GCD of the horizon widths, so only
    the partial totals are replicated to each horizon. A running average always has a row, even for
    empty input.
    """
    slice_totals = aggregate_by_slice(
        requests, spec, math.gcd(*map(horizon_width, spec.windowed_horizons)), classify
    )
    partial_totals = slice_totals.select(
        "*", explode_horizon_windows("slice_start", spec.horizons)
    )
    partial_totals = partial_totals.unionByName(
        create_zero_averages(requests.sparkSession, spec), allowMissingColumns=True
    )
    return partial_totals.groupBy(*TOTAL_KEYS).agg(
        *sum_columns("request_count", "value_sum")
    )


def with_data_type_and_average(totals: DataFrame) -> DataFrame:
    """Add ``data_type`` and, for averaged fields, ``average`` to the totals."""
    is_average = col("metric_key").isNull()
    mean = coalesce(try_divide("value_sum", "request_count"), lit(0.0))
    measure = when(is_average, AVERAGE).otherwise(COUNT)
    return totals.withColumns(
        {
            "data_type": metric_tag("field_name", measure, "horizon"),
            "average": when(is_average, mean),
        }
    )


def totals_to_metrics(totals: DataFrame) -> DataFrame:
    """Convert totals to the published schema, where each row has either a key and count or an average."""
    return with_data_type_and_average(totals).select(
        "data_type",
        "metric_key",
        "window_start",
        "window_end",
        when(col("metric_key").isNotNull(), col("request_count")).alias(
            "request_count"
        ),
        "average",
    )


def metric_suite(
    requests: DataFrame,
    spec: MetricSpec = STANDARD_METRICS,
    classify: Classifier | None = None,
) -> DataFrame:
    """Compute all metrics as one DataFrame. ``classify`` is required if requests lack ``browser_family``."""
    return totals_to_metrics(compute_metric_totals(requests, spec, classify))
