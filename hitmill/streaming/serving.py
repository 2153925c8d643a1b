"""Streaming jobs that materialize the metrics changelog into serving tables for dashboards."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from hitmill.functions.measures import values_at_max
from hitmill.operators.changelog import decode_metrics
from hitmill.operators.dashboard import (
    DASHBOARD_SCHEMA,
    DEFAULT_VIEW,
    as_snapshot,
    bars,
    filter_by_horizons,
    merge_snapshots,
)
from hitmill.session import counted
from hitmill.sources.tables import Table, UpsertTable
from hitmill.streaming.runtime import StreamJob, StreamSettings

_SNAPSHOT_SCHEMA = (
    "data_type string, metric_key string, window_start timestamp, window_end timestamp, "
    "request_count bigint, average double, last_offset bigint"
)


def dashboard_table(spark: SparkSession, path: str) -> Table:
    """Return the table that stores a dashboard's bar chart data."""
    return Table(spark, path, DASHBOARD_SCHEMA)


def follow_dashboard(
    messages: DataFrame,
    table: Table,
    settings: StreamSettings,
    horizon: str = DEFAULT_VIEW,
    per_window: bool = False,
) -> StreamJob:
    """Merge a changelog stream into a snapshot and overwrite the dashboard table after each relevant batch.

    The snapshot is a table in the checkpoint, to which each batch appends only the keys it contains. A batch
    with no messages for the selected horizons writes nothing. See ``dashboard`` for ``per_window``.
    """
    merge = partial(merge_snapshots, per_window=per_window)
    schema = f"{_SNAPSHOT_SCHEMA}, greatest_offset bigint, greatest_start timestamp, greatest_end timestamp"
    snapshot = UpsertTable(
        messages.sparkSession, f"{settings.checkpoint}/snapshot", schema, merge
    )

    def refresh_dashboard(batch: DataFrame, batch_name: str) -> bool:
        updates = merge(batch)
        with counted(updates) as update_count:
            if update_count:
                snapshot.append(updates, batch_name)
                snapshot.compact()
                table.replace(
                    bars(snapshot.read(), stale_averages=not per_window), batch_name
                )
                table.drop_outdated()
        return True

    horizon_metrics = as_snapshot(
        filter_by_horizons(decode_metrics(messages), [horizon])
    )
    return StreamJob(settings).start(
        "dashboard", horizon_metrics, "append", refresh_dashboard
    )


def _get_latest_values(rows: DataFrame) -> DataFrame:
    columns = ("window_start", "window_end", "request_count", "average", "last_offset")
    ordering_key = struct("window_start", "last_offset")
    return rows.groupBy("data_type", "metric_key").agg(
        *values_at_max(ordering_key, *columns)
    )


def snapshot_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table of each metric key's latest value in its most recent window.

    A late update never overwrites a newer one.
    """
    return UpsertTable(spark, path, _SNAPSHOT_SCHEMA, _get_latest_values)


def maintain_snapshot(
    messages: DataFrame, table: UpsertTable, settings: StreamSettings
) -> StreamJob:
    """Upsert a changelog stream into a ``snapshot_table``."""
    updates = decode_metrics(messages).withColumnRenamed("msg_offset", "last_offset")
    return StreamJob(settings).start(
        "snapshot", updates.select(*table.schema.names), "append", table.upsert
    )
