"""Queries on source IPs: their behaviour, their networks and the links between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hitmill.operators import graph, networks, visitors
from hitmill.sources.dataset import Dataset


def active_sources_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily and weekly active source IPs, and those that are new or retained from the previous day."""
    return visitors.compute_daily_activity(Dataset(spark, data_dir).read("request_log"))


def source_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute N-day retention for cohorts of source IPs first seen on the same day."""
    return visitors.compute_retention_cohorts(
        Dataset(spark, data_dir).read("request_log")
    )


def source_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize archived requests by source IP and user agent, with a 30-minute idle timeout."""
    return visitors.sessions(Dataset(spark, data_dir).read("request_log"))


def concurrent_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent source IPs per half hour."""
    return visitors.compute_peak_concurrency(
        Dataset(spark, data_dir).read("request_log")
    )


def source_peak_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each source IP's peak request count in any 60-second window, to help set rate limits."""
    return visitors.compute_peak_rates(Dataset(spark, data_dir).read("request_log"))


def periodic_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source IPs that send requests at regular intervals, such as monitors and pollers."""
    return visitors.detect_periodic_sources(
        Dataset(spark, data_dir).read("request_log")
    )


def subnet_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by IPv4 and IPv6 subnet."""
    return networks.aggregate_by_subnet(Dataset(spark, data_dir).read("request_log"))


def network_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute traffic to network operators by longest prefix match on CIDR blocks."""
    dataset = Dataset(spark, data_dir)
    return networks.aggregate_by_cidr_block(
        dataset.read("request_log"), dataset.read("network_blocks")
    )


def heavy_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most specific IPv4 prefixes with at least 1% of traffic each, including distributed floods."""
    return networks.find_heavy_hitter_prefixes(
        Dataset(spark, data_dir).read("request_log")
    )


def forwarded_client_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per client behind each proxy IP, which the per-IP metric treats as a single source."""
    return networks.count_forwarded_clients(
        Dataset(spark, data_dir).read("raw_requests")
    )


def linked_source_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of source IPs linked, directly or transitively, by rare user agents."""
    return graph.find_linked_groups(Dataset(spark, data_dir).read("request_log"))


def automation_score_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate automation labels from labelled to unlabelled source IPs through shared user agents."""
    dataset = Dataset(spark, data_dir)
    return graph.propagate_labels(
        dataset.read("request_log"), dataset.read("source_labels")
    )
