"""Persisted metrics: full backfills from the archive and incremental merges."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from hitmill.functions.agents import Classifier
from hitmill.functions.clock import utc_day
from hitmill.functions.measures import sum_columns
from hitmill.functions.tags import parse_metric_tag
from hitmill.model import RUNNING, SERIES_COLUMNS, STANDARD_METRICS, MetricSpec
from hitmill.operators.metrics import (
    TOTAL_KEYS,
    metric_suite,
    compute_metric_totals,
    with_data_type_and_average,
)
from hitmill.session import materialize
from hitmill.sources.tables import PartitionedTable, Table

_METRIC_SCHEMA = (
    "data_type string, metric_key string, window_start timestamp, window_end timestamp, "
    "request_count bigint, average double, horizon string"
)
_STORE_SCHEMA = (
    "field_name string, metric_key string, horizon string, window_start timestamp, window_end timestamp, "
    "request_count bigint, value_sum double, first_merge int, last_merge int, period string"
)


def metric_table(spark: SparkSession, path: str) -> Table:
    """Return the table of final metrics, partitioned by horizon."""
    return Table(spark, path, _METRIC_SCHEMA, "horizon")


def backfill(
    requests: DataFrame,
    classify: Classifier,
    table: Table,
    spec: MetricSpec = STANDARD_METRICS,
) -> None:
    """Overwrite a ``metric_table`` with all metrics computed from the requests."""
    table.replace(
        metric_suite(requests, spec, classify).withColumns(parse_metric_tag())
    )


class MetricStore:
    """Incremental metric totals that accept arbitrarily late requests without reprocessing history.

    Totals are partitioned by window start date. A merge rewrites only the affected date partitions
    and the running totals.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        classify: Classifier,
        spec: MetricSpec = STANDARD_METRICS,
    ):
        self._table = PartitionedTable(spark, path, _STORE_SCHEMA, "period")
        self._classify = classify
        self._spec = spec

    def rebuild(self, requests: DataFrame) -> None:
        """Overwrite the store with totals computed from the given requests."""
        self._table.replace(self._totals(requests, 0).hint("rebalance", "period"))

    def merge(self, requests: DataFrame, batch_name: str) -> bool:
        """Merge a batch of requests into the totals. Return False if ``batch_name`` was already merged."""
        commits = self._table.current_commits()
        if any(commit.name.split(".", 1)[-1] == batch_name for commit in commits):
            return False
        batch_totals = materialize(self._totals(requests, len(commits)))
        affected_periods = [
            row.period for row in batch_totals.select("period").distinct().collect()
        ]
        merged = (
            self._table.read()
            .filter(col("period").isin(affected_periods))
            .unionByName(batch_totals)
            .groupBy(*TOTAL_KEYS, "period")
            .agg(
                *sum_columns("request_count", "value_sum"),
                F.min("first_merge").alias("first_merge"),
                F.max("last_merge").alias("last_merge"),
            )
        )
        # The UUID prefix avoids a commit name collision if the same batch was merged before a rebuild.
        return self._table.replace_partitions(
            merged.hint("rebalance", "period"), f"{uuid.uuid4().hex}.{batch_name}"
        )

    def read(self) -> DataFrame:
        """Return the metrics of every series and whether the last merge kept, updated or inserted it."""
        latest_merge_id = len(self._table.current_commits()) - 1
        action = (
            when(col("last_merge") < latest_merge_id, "kept")
            .when(col("first_merge") < latest_merge_id, "updated")
            .otherwise("inserted")
        )
        totals = with_data_type_and_average(self._table.read())
        return totals.select(
            *SERIES_COLUMNS, "request_count", "average", action.alias("merge_action")
        )

    def _totals(self, requests: DataFrame, merge_id: int) -> DataFrame:
        period = coalesce(utc_day("window_start").cast("string"), lit(RUNNING))
        return (
            compute_metric_totals(requests, self._spec, self._classify)
            .filter(col("request_count") > 0)
            .withColumns(
                {
                    "first_merge": lit(merge_id),
                    "last_merge": lit(merge_id),
                    "period": period,
                }
            )
        )
