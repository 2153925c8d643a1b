"""Queries that build dashboards from the metric changelog, and their intermediate steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from hitmill.functions.text import short_label
from hitmill.jobs.capture import RequestLog
from hitmill.jobs.chain import MetricsPipeline
from hitmill.model import METRIC_COLUMNS
from hitmill.operators import dashboard
from hitmill.operators.changelog import decode_metrics
from hitmill.plans.workspace import Workspace
from hitmill.session import materialize
from hitmill.streaming.serving import dashboard_table, follow_dashboard


def _read_decoded_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_metrics(Workspace(spark, data_dir).read("metric_messages"))


def dashboard_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the changelog from the beginning and return the bars of all three dashboards."""
    return dashboard.build_dashboards(_read_decoded_metrics(spark, data_dir))


def dashboard_30m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running metrics and the latest 30-minute window, unaffected by late updates to older windows."""
    return dashboard.dashboard(
        _read_decoded_metrics(spark, data_dir), "30m", per_window=True
    )


def dashboard_8h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running metrics and the latest 8-hour window, unaffected by late updates to older windows."""
    return dashboard.dashboard(
        _read_decoded_metrics(spark, data_dir), "8h", per_window=True
    )


def dashboard_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running metrics and the latest 24-hour window, unaffected by late updates to older windows."""
    return dashboard.dashboard(
        _read_decoded_metrics(spark, data_dir), "24h", per_window=True
    )


def dashboard_follow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the default dashboard table from the changelog stream, and read it back."""
    workspace = Workspace(spark, data_dir)
    table = dashboard_table(spark, workspace.output("dashboard"))
    workspace.play(
        "metric_messages",
        lambda messages_df, settings: follow_dashboard(messages_df, table, settings),
        3,
    )
    return table.read()


def requests_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end: raw requests, request messages, metric changelog and 24-hour dashboard."""
    workspace = Workspace(spark, data_dir)
    pipeline = MetricsPipeline(
        workspace.topic("requests"),
        workspace.topic("changelog"),
        workspace.rules(),
        workspace.settings("raw_requests"),
    )
    request_log = RequestLog(spark, workspace.output("request_log"))
    return pipeline.requests_to_dashboard(
        workspace.read("raw_requests"), request_log, "24h"
    )


def dashboard_current_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metrics in each horizon's latest window, flagging values that late updates would overwrite."""
    return dashboard.current_window_metrics(_read_decoded_metrics(spark, data_dir))


def dashboard_top_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten keys of each count panel, plus one row aggregating the remaining keys."""
    return dashboard.top_keys(_read_decoded_metrics(spark, data_dir))


def horizon_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the metric messages to the horizons used by the default dashboard."""
    filtered_df = dashboard.filter_by_horizons(
        _read_decoded_metrics(spark, data_dir), [dashboard.DEFAULT_VIEW]
    )
    return filtered_df.select("msg_offset", *METRIC_COLUMNS)


def changelog_compact_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the latest message per metric and key regardless of window, as a last-write-wins consumer would."""
    return dashboard.fold_by_arrival(_read_decoded_metrics(spark, data_dir)).select(
        *METRIC_COLUMNS, "last_offset"
    )


def latest_window_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bounds of the latest window for each windowed horizon."""
    return dashboard.latest_windows(
        dashboard.fold_by_arrival(_read_decoded_metrics(spark, data_dir))
    ).dropna()


def latest_window_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest message per metric and key, if it is a running metric or in its horizon's latest window."""
    snapshot_df = materialize(
        dashboard.fold_by_arrival(_read_decoded_metrics(spark, data_dir))
    )
    return dashboard.filter_current_rows(snapshot_df).select(*METRIC_COLUMNS)


def positive_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last published average for each horizon, if it is positive."""
    snapshot_df = dashboard.fold_by_arrival(
        _read_decoded_metrics(spark, data_dir).filter(col("metric_key").isNull())
    )
    return dashboard.drop_empty_averages(snapshot_df).select(
        "data_type", "window_start", "average"
    )


def key_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct metric key with its truncated bar label."""
    keys_df = (
        _read_decoded_metrics(spark, data_dir).select("metric_key").dropna().distinct()
    )
    return keys_df.withColumn("label", short_label(col("metric_key")))


def series_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title and bar count of every panel in each dashboard."""
    return (
        dashboard_replay(spark, data_dir)
        .groupBy("view_horizon", "title")
        .agg(count("*").alias("bar_count"))
    )
