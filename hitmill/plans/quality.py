"""Data quality queries for recorded fields and message delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hitmill.operators import delivery, quality
from hitmill.sources.dataset import Dataset


def field_completeness_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, suspect and distinct values per field and day."""
    return quality.compute_field_completeness(
        Dataset(spark, data_dir).read("request_log")
    )


def header_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile request header frequency and size to help decide which additional headers to record."""
    return quality.compute_header_statistics(
        Dataset(spark, data_dir).read("raw_requests")
    )


def ingress_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests that each watermark delay would drop in the worst case."""
    return delivery.lateness_profile(Dataset(spark, data_dir).read("ingress_messages"))


def suspected_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find possible duplicates sent by the relay. Messages have no ID, so the metrics do not deduplicate them."""
    return delivery.resends(Dataset(spark, data_dir).read("ingress_messages"))


def ingress_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect relay outages as gaps in the request stream and measure the burst after each."""
    return delivery.find_message_gaps(Dataset(spark, data_dir).read("ingress_messages"))
