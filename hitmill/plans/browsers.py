"""Queries for analysing browser usage in the archive and maintaining the browser classification rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hitmill.functions.agent_parsers import (
    Parser,
    make_parser_classifier,
    make_product_parser,
)
from hitmill.operators import browsers
from hitmill.operators.records import with_browser_family
from hitmill.sources.dataset import Dataset


def browser_family_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user agent with its browser family, the rule that classified it and its traffic."""
    dataset = Dataset(spark, data_dir)
    return browsers.build_family_lookup(dataset.read("request_log"), dataset.rules())


def browser_family_plugin(
    spark: SparkSession, data_dir: str, parser: Parser | None = None
) -> DataFrame:
    """Return each user agent's request count and browser family, classified by a Python parser instead of the rules."""
    agent_counts = browsers.agent_counts(Dataset(spark, data_dir).read("request_log"))
    classified = with_browser_family(
        agent_counts, make_parser_classifier(parser or make_product_parser())
    )
    return classified.select("user_agent", "browser_family", "request_count")


def browser_rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much traffic each proposed rule matches and classifies, to find unused and shadowed rules."""
    dataset = Dataset(spark, data_dir)
    return browsers.rule_coverage(
        dataset.read("request_log"), dataset.read("trial_agent_rules")
    )


def browser_rules_upgrade_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the proposed rules would reclassify archived traffic across browser families."""
    dataset = Dataset(spark, data_dir)
    return browsers.compare_classifiers(
        dataset.read("request_log"), dataset.rules(), dataset.rules("trial_agent_rules")
    )


def browser_version_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily traffic by major version for the main browsers."""
    dataset = Dataset(spark, data_dir)
    return browsers.version_adoption(dataset.read("request_log"), dataset.rules())


def http_version_share_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily HTTP version share per browser family, and the source IPs that use only one version."""
    dataset = Dataset(spark, data_dir)
    return browsers.http_version_share(dataset.read("request_log"), dataset.rules())
