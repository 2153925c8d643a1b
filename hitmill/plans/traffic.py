"""Traffic time series and request body statistics from the archived request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hitmill.operators import content, traffic
from hitmill.sources.dataset import Dataset


def media_type_count_8h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate request counts and body bytes by normalized media type and 8-hour window."""
    return content.media_type_counts(Dataset(spark, data_dir).read("request_log"))


def content_length_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the published average content length with the average over requests that have a body."""
    return content.length_averages(Dataset(spark, data_dir).read("request_log"))


def content_length_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact body size percentiles per media type. These are robust to a few very large uploads."""
    return content.length_percentiles(Dataset(spark, data_dir).read("request_log"))


def content_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily body size histogram with power-of-two buckets to show what a size limit would reject."""
    return content.length_histogram(Dataset(spark, data_dir).read("request_log"))


def traffic_series_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a zero-filled 30-minute time series with running totals per browser family, for charting."""
    dataset = Dataset(spark, data_dir)
    return traffic.build_zero_filled_series(
        dataset.read("request_log"), dataset.rules()
    )


def trailing_24h_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 24-hour requests, distinct IPs and average length per browser family, every 30 minutes."""
    dataset = Dataset(spark, data_dir)
    return traffic.compute_sliding_window_counts(
        dataset.read("request_log"), dataset.rules()
    )


def top_sources_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten source IPs by request count, overall and per window."""
    return traffic.find_top_sources(Dataset(spark, data_dir).read("request_log"))


def key_movers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five keys per dimension with the largest absolute day-over-day change in request count."""
    dataset = Dataset(spark, data_dir)
    return traffic.find_top_daily_changes(dataset.read("request_log"), dataset.rules())


def traffic_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cube requests, distinct IPs and average length by day, browser family, HTTP version and media type."""
    dataset = Dataset(spark, data_dir)
    return traffic.cube(dataset.read("request_log"), dataset.rules())


def weekly_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate load by weekday and hour, including peak requests per minute and per second."""
    return traffic.compute_weekly_profile(Dataset(spark, data_dir).read("request_log"))


def traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect 30-minute windows with a traffic spike or drop, and report the top source IP of each."""
    return traffic.detect_spikes(Dataset(spark, data_dir).read("request_log"))
