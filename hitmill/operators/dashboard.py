"""Build dashboard data from decoded metric messages.

A dashboard shows the running metrics and the latest window of a selected horizon. It is built from a
*snapshot*, which holds one message per metric and key. There are two deduplication strategies:

* ``fold_by_arrival``: keep the last message to arrive, regardless of its window. This matches a naive
  consumer, where a late update to an older window overwrites the key's current value.
* ``fold_by_window``: keep the last message in the key's latest window, which is the true current value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    broadcast,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from hitmill.functions.clock import utc_text
from hitmill.functions.measures import values_at_max
from hitmill.functions.tags import parse_metric_tag
from hitmill.functions.text import short_label
from hitmill.model import METRIC_COLUMNS, RUNNING, STANDARD_METRICS
from hitmill.operators.changelog import metric_value
from hitmill.operators.groups import top_n_per_group
from hitmill.session import materialize

VIEW_HORIZONS = tuple(STANDARD_METRICS.windowed_horizons)
DEFAULT_VIEW = "30m"
AVERAGES_TITLE = "Averages"
DASHBOARD_SCHEMA = "data_type string, metric_key string, metric_value double, label string, title string"


def filter_by_horizons(decoded: DataFrame, horizons: Sequence[str]) -> DataFrame:
    """Keep messages for the given dashboard horizons and the running horizon."""
    for horizon in horizons:
        if horizon not in VIEW_HORIZONS:
            raise ValueError(
                f"a dashboard shows one of {', '.join(VIEW_HORIZONS)}, not {horizon!r}"
            )
    view_spec = STANDARD_METRICS.only(horizons=[RUNNING, *horizons])
    return decoded.filter(col("data_type").isin(view_spec.data_types))


def as_snapshot(decoded: DataFrame) -> DataFrame:
    """Convert each message to the snapshot schema without deduplicating."""
    source_columns = {"last_offset": "msg_offset", "greatest_offset": "msg_offset"}
    source_columns |= {"greatest_start": "window_start", "greatest_end": "window_end"}
    return decoded.select(
        *METRIC_COLUMNS,
        *(col(source).alias(name) for name, source in source_columns.items()),
    )


def merge_snapshots(snapshots: DataFrame, per_window: bool = False) -> DataFrame:
    """Merge partial snapshots into one. The result does not depend on how messages were split among them."""
    sort_key = (
        struct("window_start", "last_offset") if per_window else col("last_offset")
    )
    return snapshots.groupBy("data_type", "metric_key").agg(
        *values_at_max(
            sort_key,
            "window_start",
            "window_end",
            "request_count",
            "average",
            "last_offset",
        ),
        *(
            F.max(name).alias(name)
            for name in ("greatest_offset", "greatest_start", "greatest_end")
        ),
    )


def fold_by_arrival(decoded: DataFrame) -> DataFrame:
    """Build a snapshot from the highest-offset message for each metric and key."""
    return merge_snapshots(as_snapshot(decoded))


def fold_by_window(decoded: DataFrame) -> DataFrame:
    """Build a snapshot from the latest window for each metric and key, breaking ties by highest offset."""
    return merge_snapshots(as_snapshot(decoded), per_window=True)


def latest_windows(snapshot: DataFrame) -> DataFrame:
    """Return the maximum window start and end seen per horizon; both are null for the running horizon."""
    return snapshot.groupBy(parse_metric_tag()["horizon"].alias("horizon")).agg(
        F.max("greatest_start").alias("latest_start"),
        F.max("greatest_end").alias("latest_end"),
    )


def _join_latest_window(snapshot: DataFrame) -> DataFrame:
    # Safe to broadcast: decoding accepts only known tags, so there are just a few horizons, one row each.
    joined = snapshot.withColumns(parse_metric_tag()).join(
        broadcast(latest_windows(snapshot)), "horizon"
    )
    return joined.withColumn(
        "is_current", col("window_start").eqNullSafe(col("latest_start"))
    )


def filter_current_rows(snapshot: DataFrame) -> DataFrame:
    """Keep a snapshot's running metrics and the rows in the latest window of each horizon."""
    return _join_latest_window(snapshot).filter("is_current").select(*snapshot.columns)


def drop_empty_averages(snapshot: DataFrame) -> DataFrame:
    """Drop averages that are zero or negative, keeping all counts."""
    return snapshot.filter(col("average").isNull() | (col("average") > 0))


def bars(snapshot: DataFrame, stale_averages: bool = True) -> DataFrame:
    """Return one row per chart bar, with its value, label and panel title.

    With ``stale_averages``, an average is shown even if it belongs to an older window. The snapshot
    is read twice, so it should be materialized or cached.
    """
    is_average = col("metric_key").isNull()
    period = concat(
        lit("("), utc_text("latest_start"), lit(" - "), utc_text("latest_end"), lit(")")
    )
    label = when(is_average, concat_ws(" ", "field_name", "horizon"))
    title = when(is_average, AVERAGES_TITLE)
    return (
        drop_empty_averages(_join_latest_window(snapshot))
        .filter(col("is_current") | (is_average & lit(stale_averages)))
        .select(
            "data_type",
            "metric_key",
            metric_value(),
            label.otherwise(short_label(col("metric_key"))).alias("label"),
            title.otherwise(
                concat_ws(" ", "field_name", "measure", "horizon", period)
            ).alias("title"),
        )
    )


def build_dashboards(
    decoded: DataFrame,
    horizons: Sequence[str] = VIEW_HORIZONS,
    per_window: bool = False,
) -> DataFrame:
    """Build chart bars for multiple dashboards, keyed by ``view_horizon``, in one pass over the changelog.

    By default, each key uses its last message. With ``per_window``, it uses its latest window instead.
    """
    build_snapshot = fold_by_window if per_window else fold_by_arrival
    snapshot = materialize(build_snapshot(filter_by_horizons(decoded, horizons)))
    horizon = parse_metric_tag()["horizon"]
    view_horizons = when(horizon == RUNNING, lit(list(horizons))).otherwise(
        array(horizon)
    )
    return bars(snapshot, stale_averages=not per_window).select(
        explode(view_horizons).alias("view_horizon"), "*"
    )


def dashboard(
    decoded: DataFrame, horizon: str = DEFAULT_VIEW, per_window: bool = False
) -> DataFrame:
    """Build chart bars for a single dashboard."""
    return build_dashboards(decoded, [horizon], per_window).drop("view_horizon")


def current_window_metrics(decoded: DataFrame) -> DataFrame:
    """Return the current metric values for each horizon's latest window.

    ``overwritten`` flags values that a naive consumer would replace with a late update to an older window.
    """
    snapshot = materialize(
        fold_by_window(decoded.filter(col("window_start").isNotNull()))
    )
    return drop_empty_averages(filter_current_rows(snapshot)).select(
        "data_type",
        "metric_key",
        "window_start",
        "window_end",
        metric_value(),
        (col("greatest_offset") > col("last_offset")).alias("overwritten"),
    )


def top_keys(decoded: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` keys per count panel, aggregating any remaining keys into one null-keyed bar."""
    snapshot = materialize(fold_by_window(decoded))
    counts = filter_current_rows(snapshot).filter(col("metric_key").isNotNull())
    # Each published count can use all 64 bits, so sum them as decimals to avoid overflow.
    total = F.sum(col("request_count").cast("decimal(19, 0)"))
    panel_totals = counts.groupBy("data_type").agg(
        total.alias("total"), count("*").alias("keys")
    )

    bar = struct(
        "bar_rank",
        "metric_key",
        "request_count",
        lit(1).cast("bigint").alias("key_count"),
    )
    top_bars = (
        top_n_per_group(
            counts,
            ["data_type"],
            [desc("request_count"), "metric_key"],
            limit,
            "bar_rank",
        )
        .groupBy("data_type")
        .agg(collect_list(bar).alias("leaders"), total.alias("leaders_total"))
    )
    remainder_bar = struct(
        lit(limit + 1).alias("bar_rank"),
        lit(None).cast("string").alias("metric_key"),
        (col("total") - col("leaders_total")).try_cast("bigint").alias("request_count"),
        (col("keys") - limit).alias("key_count"),
    )
    share = try_divide("request_count", col("total").cast("double"))
    return (
        top_bars.join(panel_totals, "data_type")
        .select("data_type", inline(array_append("leaders", remainder_bar)), "total")
        .filter(col("key_count") > 0)
        .withColumn("request_share", share)
        .drop("total")
    )
