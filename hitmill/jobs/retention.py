"""Archive retention: expired requests are anonymized and rolled up into totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_micros, unix_date

from hitmill.functions.agents import Classifier
from hitmill.functions.clock import explode_horizon_windows, utc_day
from hitmill.functions.measures import sum_columns
from hitmill.jobs.archive import archive_table, deduplicate_requests
from hitmill.model import DAY, HALF_HOUR, SERIES_COLUMNS, STANDARD_METRICS
from hitmill.operators.metrics import (
    TOTAL_KEYS,
    aggregate_by_slice,
    with_data_type_and_average,
)
from hitmill.sources.tables import Table

_SLICE_KEYS = ("field_name", "metric_key", "slice_start")
_TOTALS_SCHEMA = (
    "field_name string, metric_key string, slice_start timestamp, request_count bigint, value_sum double, "
    "request_day date"
)


def _count_rows_per_day(df: DataFrame) -> dict[int, int]:
    """Return the row count per ``request_day``, keyed by days since the epoch."""
    counts = df.groupBy(unix_date("request_day")).count().collect()
    return {day: count for day, count in counts if day is not None}


class RetainedArchive:
    """Stores recent requests in ``requests`` and half-hourly rollups of older days in ``expired``."""

    def __init__(self, spark: SparkSession, path: str, classify: Classifier):
        self.requests = archive_table(spark, f"{path}/requests")
        self.expired = Table(spark, f"{path}/expired", _TOTALS_SCHEMA, "request_day")
        self._classify = classify

    def retain(self, request_log: DataFrame, days: int = 14) -> None:
        """Deduplicate the log, retain its last ``days`` UTC days and roll up earlier days into totals.

        On subsequent runs, pass the union of ``requests`` and the new requests. A day that has been
        rolled up is closed: it is neither aggregated again nor retained. The caller is responsible for
        deleting the source log and the versions of ``requests`` written by earlier runs.
        """
        if days < 1:
            raise ValueError("the retention period must be at least a day")
        dated_requests = request_log.withColumn("request_day", utc_day("record_time"))
        daily_counts = _count_rows_per_day(dated_requests)
        closed_days = self._closed_days()
        last_day = max(daily_counts, default=0)
        cutoff_day = min(
            (day for day in daily_counts if day > last_day - days), default=0
        )
        open_days = daily_counts.keys() - closed_days
        expired_count = sum(daily_counts[day] for day in open_days if day < cutoff_day)
        retained_count = sum(
            daily_counts[day] for day in open_days if day >= cutoff_day
        )

        # Compare the stored column with a literal to allow predicate pushdown.
        is_retained = col("record_time") >= timestamp_micros(lit(cutoff_day * DAY))
        requests = self._of_open_days(dated_requests, closed_days)
        expiring = deduplicate_requests(requests.filter(~is_retained), expired_count)
        anonymized = expiring.withColumn("source_ip", lit(None).cast("string"))
        totals = self._slices(anonymized).withColumn(
            "request_day", utc_day("slice_start")
        )
        # Commit the totals first. Until the requests are overwritten, readers filter out the newly closed days.
        self.expired.append(totals.hint("rebalance", "request_day"))
        self.requests.replace(
            deduplicate_requests(requests.filter(is_retained), retained_count)
        )

    def metrics(self) -> DataFrame:
        """Return all 20 metrics, each with its ``request_count`` and the ``expired_count`` included in it."""
        expired = self.expired.read().withColumn("expired_count", col("request_count"))
        totals = (
            self._slices(self._of_open_days(self.requests.read(), self._closed_days()))
            .withColumn("expired_count", lit(0))
            .unionByName(expired.drop("request_day"))
            .select(
                "*", explode_horizon_windows("slice_start", STANDARD_METRICS.horizons)
            )
            .groupBy(*TOTAL_KEYS)
            .agg(*sum_columns("request_count", "value_sum", "expired_count"))
        )
        return with_data_type_and_average(totals).select(
            *SERIES_COLUMNS, "request_count", "expired_count", "average"
        )

    def _closed_days(self) -> set[int]:
        return set(_count_rows_per_day(self.expired.read()))

    def _of_open_days(self, requests: DataFrame, closed_days: set[int]) -> DataFrame:
        day = unix_date("request_day")
        return requests.filter(day.isNotNull() & ~day.isin(closed_days))

    def _slices(self, requests: DataFrame) -> DataFrame:
        partial_totals = aggregate_by_slice(
            requests, STANDARD_METRICS, HALF_HOUR, self._classify
        )
        return partial_totals.groupBy(*_SLICE_KEYS).agg(
            *sum_columns("request_count", "value_sum")
        )
