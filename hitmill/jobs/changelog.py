"""Metric changelog maintenance: backfill, repair, compaction and rekeying."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, coalesce, col, lit, struct, zeroifnull

from hitmill.functions.agents import Classifier
from hitmill.functions.measures import values_at_max
from hitmill.model import METRIC_COLUMNS, SERIES_COLUMNS, STANDARD_METRICS, MetricSpec
from hitmill.operators.changelog import (
    current_metrics,
    decode_metrics,
    encode_metrics,
    sort_for_publishing,
    latest_messages,
    message_key,
    metric_value,
    resolve_series_conflicts,
)
from hitmill.operators.metrics import metric_suite
from hitmill.session import materialize, materialize_as_table
from hitmill.sources.topics import Topic


def publish_backfill(
    requests: DataFrame,
    classifier: Classifier,
    changelog: Topic,
    spec: MetricSpec = STANDARD_METRICS,
) -> None:
    """Compute metrics from ``requests`` and publish one message per series."""
    changelog.publish(
        encode_metrics(
            sort_for_publishing(metric_suite(requests, spec, classifier)), spec
        )
    )


def _within_time_range(
    start_col: str, end_col: str, since: datetime | None, until: datetime | None
) -> Column:
    return coalesce(col(start_col) >= since, lit(True)) & coalesce(
        col(end_col) <= until, lit(True)
    )


def _find_newer_windows(corrections: DataFrame, published_df: DataFrame) -> DataFrame:
    """Return the latest published window for each corrected key, if it is newer than all of that key's corrections."""
    combined_df = corrections.withColumn("corrected", lit(True)).unionByName(
        published_df.withColumn("corrected", lit(False))
    )
    latest_exprs = values_at_max(
        struct("window_start", "corrected"), *METRIC_COLUMNS[2:], "corrected"
    )
    latest_df = combined_df.groupBy("data_type", "metric_key").agg(
        *latest_exprs, bool_or("corrected").alias("touched")
    )
    return latest_df.filter(col("touched") & ~col("corrected")).select(*METRIC_COLUMNS)


def repair_windows(
    requests: DataFrame,
    classifier: Classifier,
    changelog: Topic,
    spec: MetricSpec = STANDARD_METRICS,
    since: datetime | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Publish and return corrected totals for windows that dropped late-arriving requests.

    The streaming job drops requests that arrive after their window closes. This recomputes windows that fall
    entirely between ``since`` and ``until`` and publishes only changed values, so a rerun publishes nothing.
    A window is skipped if any count is below the published count, since it has partially expired from ``requests``.
    The latest window for each corrected key is published last so that dashboards continue to show it.
    """
    windowed_spec = spec.only(horizons=spec.windowed_horizons)
    window_cols = ["window_start", "window_end"]
    series_key = struct(*SERIES_COLUMNS, "window_end").alias("series")
    in_range = _within_time_range(*window_cols, since, until)
    published_df = materialize_as_table(
        current_metrics(changelog.read(), windowed_spec)
    )
    published_values = published_df.filter(in_range).select(
        series_key,
        metric_value().alias("published_value"),
        col("request_count").alias("published_count"),
    )
    recomputed_df = metric_suite(
        requests.filter(_within_time_range("record_time", "record_time", since, until)),
        windowed_spec,
        classifier,
    )
    differences = materialize_as_table(
        recomputed_df.filter(in_range)
        .select(
            series_key, "request_count", "average", metric_value().alias("true_value")
        )
        .join(published_values, "series", "full")
        .filter(~col("true_value").eqNullSafe(col("published_value")))
        .select(
            "series.*",
            "request_count",
            "average",
            "true_value",
            "published_value",
            "published_count",
        )
    )
    expiring_windows = (
        differences.filter(zeroifnull("request_count") < col("published_count"))
        .select(*window_cols)
        .distinct()
    )
    corrections = differences.join(
        materialize_as_table(expiring_windows), window_cols, "left_anti"
    )
    corrected_df = corrections.select(*METRIC_COLUMNS)
    changelog.publish(
        encode_metrics(
            sort_for_publishing(
                corrected_df.union(_find_newer_windows(corrected_df, published_df))
            ),
            windowed_spec,
        )
    )
    return corrections.select(*SERIES_COLUMNS, "published_value", "true_value")


def compact_changelog(
    messages: DataFrame, target_topic: Topic, spec: MetricSpec = STANDARD_METRICS
) -> DataFrame:
    """Copy the latest valid message for each series, unchanged, to ``target_topic``.

    Returns each series with its values and the number of messages compacted into it.
    """
    latest_df = materialize(latest_messages(decode_metrics(messages, spec)))
    target_topic.publish(latest_df.withColumnRenamed("last_offset", "msg_offset"))
    return latest_df.select(*METRIC_COLUMNS, "last_offset", "message_count")


def rekey_changelog(
    messages: DataFrame,
    target_topic: Topic,
    batch_name: str,
    spec: MetricSpec = STANDARD_METRICS,
) -> DataFrame:
    """Copy the messages selected by ``resolve_series_conflicts`` from an unkeyed changelog to a keyed topic.

    Payloads are unchanged, and publishing is idempotent per ``batch_name``.
    """
    resolved_df = materialize(resolve_series_conflicts(decode_metrics(messages, spec)))
    target_topic.publish(
        sort_for_publishing(resolved_df).select(
            message_key().alias("message_key"), "record_time", "payload"
        ),
        batch_name,
    )
    return resolved_df.drop("record_time", "payload")
