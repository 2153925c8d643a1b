"""Batch queries that compute individual metrics or the full suite, and store, merge and publish them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from hitmill.jobs.changelog import publish_backfill
from hitmill.jobs.metric_store import MetricStore, backfill, metric_table
from hitmill.model import RUNNING, SERIES_COLUMNS, STANDARD_METRICS, MetricSpec
from hitmill.operators import metrics
from hitmill.operators.changelog import decode_metrics, metric_value
from hitmill.operators.records import decode_requests, fill_defaults
from hitmill.plans.workspace import Workspace


def metric_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all 20 metrics from the stored request messages in a single scan."""
    workspace = Workspace(spark, data_dir)
    return metrics.metric_suite(
        decode_requests(workspace.read("ingress_messages")), classify=workspace.rules()
    )


def metric_suite_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all 20 metrics from the full archive into one table, and read it back."""
    workspace = Workspace(spark, data_dir)
    table = metric_table(spark, workspace.output("metrics"))
    backfill(workspace.read("request_log"), workspace.rules(), table)
    return table.read().drop("horizon")


def metric_store_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the archive's metrics, merge in the request topic, and return each row with its merge action."""
    workspace = Workspace(spark, data_dir)
    store = MetricStore(spark, workspace.output("store"), workspace.rules())
    store.rebuild(workspace.read("request_log"))
    store.merge(decode_requests(workspace.read("ingress_messages")), "ingress")
    return store.read()


def custom_metric_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a custom metric suite with a derived field and horizons whose windows do not nest."""
    spec = MetricSpec(
        counted={"httpVersion": "http_version", "sourceIp": "source_ip"},
        averaged={"contentLength": "content_length", "agentLength": "agent_length"},
        horizons=(RUNNING, "45m", "2h", "7d"),
    )
    archive_df = Workspace(spark, data_dir).read("request_log")
    return metrics.metric_suite(
        archive_df.withColumn("agent_length", length("user_agent")), spec
    )


def metric_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archive's running and daily metrics, and return each message with its decoded series and value."""
    workspace = Workspace(spark, data_dir)
    changelog = workspace.topic("changelog")
    spec = STANDARD_METRICS.only(horizons=[RUNNING, "24h"])
    publish_backfill(workspace.read("request_log"), workspace.rules(), changelog, spec)
    message_column = col("payload").cast("string").alias("message")
    return decode_metrics(changelog.read()).select(
        *SERIES_COLUMNS, metric_value(), message_column
    )


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return fill_defaults(
        decode_requests(Workspace(spark, data_dir).read("ingress_messages"))
    )


def _count_by_family(spark: SparkSession, data_dir: str, horizon: str) -> DataFrame:
    return metrics.count_by_family(
        _read_requests(spark, data_dir), Workspace(spark, data_dir).rules(), horizon
    )


def user_agent_count_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count request messages per browser family over all time."""
    return _count_by_family(spark, data_dir, RUNNING)


def user_agent_count_30m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count request messages per browser family in each 30-minute window."""
    return _count_by_family(spark, data_dir, "30m")


def user_agent_count_8h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count request messages per browser family in each 8-hour window."""
    return _count_by_family(spark, data_dir, "8h")


def user_agent_count_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count request messages per browser family for each UTC day."""
    return _count_by_family(spark, data_dir, "24h")


def http_version_count_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count request messages per HTTP version over all time."""
    return metrics.count_requests_by(
        _read_requests(spark, data_dir), "http_version", RUNNING
    )


def http_version_count_30m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count request messages per HTTP version in each 30-minute window."""
    return metrics.count_requests_by(
        _read_requests(spark, data_dir), "http_version", "30m"
    )


def http_version_count_8h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count request messages per HTTP version in each 8-hour window."""
    return metrics.count_requests_by(
        _read_requests(spark, data_dir), "http_version", "8h"
    )


def http_version_count_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count request messages per HTTP version for each UTC day."""
    return metrics.count_requests_by(
        _read_requests(spark, data_dir), "http_version", "24h"
    )


def source_ip_count_30m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count request messages per source IP in each 30-minute window."""
    return metrics.count_requests_by(
        _read_requests(spark, data_dir), "source_ip", "30m"
    )


def source_ip_count_8h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count request messages per source IP in each 8-hour window."""
    return metrics.count_requests_by(_read_requests(spark, data_dir), "source_ip", "8h")


def source_ip_count_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count request messages per source IP for each UTC day."""
    return metrics.count_requests_by(
        _read_requests(spark, data_dir), "source_ip", "24h"
    )


def content_type_count_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count request messages per raw content type over all time."""
    return metrics.count_requests_by(
        _read_requests(spark, data_dir), "content_type", RUNNING
    )


def content_type_count_30m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count request messages per raw content type in each 30-minute window."""
    return metrics.count_requests_by(
        _read_requests(spark, data_dir), "content_type", "30m"
    )


def content_type_count_8h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count request messages per raw content type in each 8-hour window."""
    return metrics.count_requests_by(
        _read_requests(spark, data_dir), "content_type", "8h"
    )


def content_type_count_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count request messages per raw content type for each UTC day."""
    return metrics.count_requests_by(
        _read_requests(spark, data_dir), "content_type", "24h"
    )


def content_length_avg_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average Content-Length of request messages over all time."""
    return metrics.compute_average_metric(
        _read_requests(spark, data_dir), "content_length", RUNNING
    )


def content_length_avg_30m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average Content-Length of request messages in each 30-minute window."""
    return metrics.compute_average_metric(
        _read_requests(spark, data_dir), "content_length", "30m"
    )


def content_length_avg_8h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average Content-Length of request messages in each 8-hour window."""
    return metrics.compute_average_metric(
        _read_requests(spark, data_dir), "content_length", "8h"
    )


def content_length_avg_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average Content-Length of request messages for each UTC day."""
    return metrics.compute_average_metric(
        _read_requests(spark, data_dir), "content_length", "24h"
    )
