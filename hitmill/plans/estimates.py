"""Approximate aggregations and sampling over the request archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hitmill.operators import sketches
from hitmill.plans.workspace import Workspace
from hitmill.sources.dataset import Dataset
from hitmill.sources.tables import Table


def approx_distinct_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one sketch per 30-minute window, and use the sketches to estimate distinct source IPs for every window."""
    workspace = Workspace(spark, data_dir)
    sketch_table = Table(
        spark, workspace.output("source_sketches"), sketches.SOURCE_SKETCH_SCHEMA
    )
    sketch_table.append(sketches.source_sketches(workspace.read("request_log")))
    return sketches.estimate_distinct_sources(sketch_table.read())


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of content length for every window."""
    return sketches.estimate_length_quantiles(
        Dataset(spark, data_dir).read("request_log")
    )


def approx_source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the overlap in source IPs for each pair of days."""
    return sketches.estimate_daily_overlap(Dataset(spark, data_dir).read("request_log"))


def request_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a weighted, stratified sample of up to 20 requests per day and browser family, preserving rare families."""
    dataset = Dataset(spark, data_dir)
    return sketches.stratified_sample(dataset.read("request_log"), dataset.rules())
