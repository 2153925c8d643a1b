"""Metric changelog queries: decoding, compaction and history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from hitmill.functions.tags import parse_metric_tag
from hitmill.jobs.changelog import compact_changelog
from hitmill.model import METRIC_COLUMNS
from hitmill.operators import changelog_history
from hitmill.operators.changelog import decode_metrics
from hitmill.plans.workspace import Workspace
from hitmill.streaming.serving import maintain_snapshot, snapshot_table


def _read_metric_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return Workspace(spark, data_dir).read("metric_messages")


def metric_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode valid metric messages of all four payload schemas into one typed DataFrame."""
    tag_columns = [column.alias(name) for name, column in parse_metric_tag().items()]
    return decode_metrics(_read_metric_messages(spark, data_dir)).select(
        "msg_offset", "data_type", *tag_columns, *METRIC_COLUMNS[1:]
    )


def metric_tag_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each metric tag in the changelog with its parsed components and message count."""
    decoded_df = decode_metrics(_read_metric_messages(spark, data_dir))
    return (
        decoded_df.groupBy("data_type")
        .agg(count("*").alias("message_count"))
        .withColumns(parse_metric_tag())
    )


def window_bounds_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changelog messages per window, with the window bounds parsed as timestamps."""
    windowed_df = metric_decode(spark, data_dir).filter(col("window_start").isNotNull())
    return windowed_df.groupBy("horizon", "window_start", "window_end").agg(
        count("*").alias("message_count")
    )


def changelog_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a compacted changelog with only the latest message per series, and return those series."""
    workspace = Workspace(spark, data_dir)
    return compact_changelog(
        workspace.read("metric_messages"), workspace.topic("compacted")
    )


def snapshot_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the changelog into a snapshot of each key's value in its latest window, restarting mid-stream."""
    workspace = Workspace(spark, data_dir)
    table = snapshot_table(spark, workspace.output("snapshot"))
    workspace.play(
        "metric_messages",
        lambda messages_df, settings: maintain_snapshot(messages_df, table, settings),
        2,
        1,
    )
    return table.read()


def changelog_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert published counts to increments, detecting repeated values and counter resets."""
    return changelog_history.increments(_read_metric_messages(spark, data_dir))


def running_totals_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the value of every running metric as of the end of each day."""
    return changelog_history.running_totals_by_day(
        _read_metric_messages(spark, data_dir)
    )


def changelog_rollup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the keys and days whose 30-minute, 8-hour and 24-hour counts do not reconcile."""
    return changelog_history.find_rollup_mismatches(
        _read_metric_messages(spark, data_dir)
    )


def changelog_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume, series count, stale updates, freshness and the longest publishing gap per metric."""
    return changelog_history.health(_read_metric_messages(spark, data_dir))
