"""Alerts on the request stream. Each fires as soon as its condition is met and is updated while it holds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, zeroifnull

from hitmill.functions.agents import Classifier
from hitmill.functions.clock import window_index_in_day, utc_day
from hitmill.functions.measures import request_count, total_length, values_at_max
from hitmill.model import HALF_HOUR
from hitmill.operators.records import drop_null_source_ips, with_browser_family
from hitmill.sources.tables import Table, UpsertTable
from hitmill.streaming.runtime import NO_DATA_BATCHES_CONF, StreamJob, StreamSettings
from hitmill.streaming.watermarks import aggregate_by_window

_BURST_SCHEMA = "source_ip string, window_start timestamp, window_end timestamp, request_count bigint, total_length bigint"
_SURGE_SCHEMA = "browser_family string, window_start timestamp, request_count bigint, usual_count double"
_BASELINE_SCHEMA = "browser_family string, time_of_day int, archived_count bigint, archived_days bigint"

# Tracking the row count for progress reports costs RocksDB an extra key lookup on every write or delete.
_TRACK_STATE_ROWS_CONF = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"


def _alert_table(
    spark: SparkSession, path: str, schema: str, key_columns: Sequence[str]
) -> UpsertTable:
    def get_latest_alerts(alerts: DataFrame) -> DataFrame:
        value_columns = [
            column for column in alerts.columns if column not in key_columns
        ]
        return alerts.groupBy(*key_columns).agg(
            *values_at_max("request_count", *value_columns)
        )

    return UpsertTable(spark, path, schema, get_latest_alerts)


def burst_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the output table for ``alert_on_bursts``, keyed by source IP and window."""
    return _alert_table(spark, path, _BURST_SCHEMA, ["source_ip", "window_start"])


def alert_on_bursts(
    requests: DataFrame,
    alerts: UpsertTable,
    settings: StreamSettings,
    least_requests: int = 30,
    window_duration: str = "5 minutes",
    slide_duration: str = "1 minute",
    evict_on_stop: bool = False,
) -> StreamJob:
    """Alert on every sliding window in which a source IP sends at least ``least_requests`` requests.

    Overlapping windows can outnumber the requests, so state maintenance is minimized: windows closed by the last
    batch are evicted in the next run's first batch, and progress reports do not track ``numRowsTotal`` for on-disk
    state. With ``evict_on_stop``, a job not in follow mode runs one extra batch to evict them before it stops.
    """
    window = F.window("record_time", window_duration, slide_duration)
    measures = (request_count(), total_length())
    totals = aggregate_by_window(
        drop_null_source_ips(requests),
        settings.lateness,
        "source_ip",
        window,
        *measures,
    )
    bursts = totals.filter(col("request_count") >= least_requests)
    state_conf = {
        NO_DATA_BATCHES_CONF: evict_on_stop and not settings.follow,
        _TRACK_STATE_ROWS_CONF: False,
    }
    return StreamJob(settings, state_conf).start(
        "bursts", bursts, "update", alerts.upsert
    )


def surge_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the output table for ``alert_on_surges``, keyed by browser family and 30-minute window."""
    return _alert_table(spark, path, _SURGE_SCHEMA, ["browser_family", "window_start"])


def _compute_baseline(archive: DataFrame, classify: Classifier) -> DataFrame:
    agent_counts = archive.groupBy(
        "user_agent", window_index_in_day("record_time", HALF_HOUR).alias("time_of_day")
    ).count()
    return (
        with_browser_family(agent_counts, classify)
        .groupBy("browser_family", "time_of_day")
        .agg(F.sum("count").alias("archived_count"))
        .withColumn(
            "archived_days",
            archive.agg(count_distinct(utc_day("record_time"))).scalar(),
        )
    )


def alert_on_surges(
    requests: DataFrame,
    archive: DataFrame,
    classify: Classifier,
    alerts: UpsertTable,
    settings: StreamSettings,
    least_requests: int = 10,
    factor: int = 3,
) -> StreamJob:
    """Alert when a browser family's 30-minute request count exceeds ``factor`` times its baseline.

    The baseline is the archived mean for that time of day. The archive is read once, when the job first starts.
    """
    baseline = Table(
        archive.sparkSession, f"{settings.checkpoint}/baseline", _BASELINE_SCHEMA
    )
    baseline.replace(_compute_baseline(archive, classify), "archive")
    count = col("request_count")
    archived_count = col("archived_count")
    archived_days = col("archived_days")
    window = F.window("record_time", "30 minutes")
    surges = (
        aggregate_by_window(
            with_browser_family(requests, classify),
            settings.lateness,
            "browser_family",
            window,
            request_count(),
        )
        .filter(count >= least_requests)
        .withColumn("time_of_day", window_index_in_day("window_start", HALF_HOUR))
        .join(baseline.read(), ["browser_family", "time_of_day"], "left")
        .filter(
            archived_count.isNull() | (count * archived_days > factor * archived_count)
        )
        .select(
            "browser_family",
            "window_start",
            count,
            zeroifnull(archived_count / archived_days).alias("usual_count"),
        )
    )
    return StreamJob(settings).start("surges", surges, "update", alerts.upsert)
