"""Machine learning queries over the archived request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hitmill.learning.automation import score_automation
from hitmill.learning.families import predict_families
from hitmill.learning.forecast import backtest_last_week
from hitmill.learning.outliers import evaluate_injected_anomalies, rank_daily_anomalies
from hitmill.learning.rule_mining import propose_rules
from hitmill.learning.segments import segment_addresses
from hitmill.sources.dataset import Dataset


def automated_source_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each source IP is to be automated, using a model trained on labeled sources."""
    dataset = Dataset(spark, data_dir)
    return score_automation(
        dataset.read("request_log"), dataset.read("source_labels"), dataset.rules()
    )


def source_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster source IPs into five behavioural segments."""
    return segment_addresses(Dataset(spark, data_dir).read("request_log"))


def traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the last archived week from earlier weeks, with actuals, per browser family and 30-minute window."""
    dataset = Dataset(spark, data_dir)
    return backtest_last_week(dataset.read("request_log"), dataset.rules())


def browser_family_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each user agent's browser family, using a model trained on the agents that match a rule."""
    dataset = Dataset(spark, data_dir)
    return predict_families(dataset.read("request_log"), dataset.rules())


def unusual_source_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all (source IP, day) pairs by deviation from the IP's own history and from its peers."""
    dataset = Dataset(spark, data_dir)
    return rank_daily_anomalies(dataset.read("request_log"), dataset.rules())


def anomaly_drill_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the daily anomaly ranking detects each injected anomaly, and why."""
    dataset = Dataset(spark, data_dir)
    return evaluate_injected_anomalies(
        dataset.read("request_log"), dataset.read("drill_requests"), dataset.rules()
    )


def agent_rule_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group user agents classified as ``Other`` into templates and propose rules for them."""
    dataset = Dataset(spark, data_dir)
    return propose_rules(dataset.read("request_log"), dataset.rules())
