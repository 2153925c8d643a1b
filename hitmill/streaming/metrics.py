"""The main job, ``start_metrics_job``, which aggregates request messages into the metrics changelog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, lit

from hitmill.functions.agents import COMMON_RULES, Classifier
from hitmill.functions.clock import explode_horizon_windows
from hitmill.functions.measures import sum_columns, values_at_max
from hitmill.model import RUNNING, STANDARD_METRICS, MetricSpec
from hitmill.operators.changelog import encode_metrics
from hitmill.operators.metrics import (
    TOTAL_KEYS,
    unpivot_metric_fields,
    total_agg_exprs,
    totals_to_metrics,
)
from hitmill.operators.records import clean_requests, decode_requests
from hitmill.session import counted
from hitmill.sources.folders import Folder
from hitmill.sources.tables import Table, UpsertTable
from hitmill.sources.topics import MessageSource, Topic
from hitmill.streaming.runtime import NO_DATA_BATCHES_CONF, StreamJob, StreamSettings
from hitmill.streaming.watermarks import with_closing_time, with_watermark

_QUERY_NAME = "totals"
_KEY_SCHEMA = "field_name string, metric_key string, horizon string, window_start timestamp, window_end timestamp"
_MEASURES = ("request_count", "value_sum")


def _aggregate_totals(
    requests: DataFrame, spec: MetricSpec, lateness: str
) -> DataFrame:
    """Compute totals for every field and horizon in one stateful aggregation, so the input is read once."""
    unpivoted = unpivot_metric_fields(
        with_watermark(requests, lateness), spec, "event_time"
    )
    windowed = with_closing_time(
        unpivoted.select("*", explode_horizon_windows("record_time", spec.horizons))
    )
    return (
        windowed.groupBy(*TOTAL_KEYS, "closes_at")
        .agg(*total_agg_exprs())
        .drop("closes_at")
    )


def _get_latest_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy(*TOTAL_KEYS).agg(*values_at_max("request_count", *_MEASURES))


class _MetricsPublisher:
    """Publishes the totals updated by each micro-batch as changelog messages."""

    def __init__(
        self, spark: SparkSession, changelog: Topic, checkpoint: str, spec: MetricSpec
    ):
        self._changelog, self._spec = changelog, spec
        self._batches = Folder(spark, f"{checkpoint}/{_QUERY_NAME}/offsets")
        schema = f"{_KEY_SCHEMA}, value_sum double, request_count"
        self._running = UpsertTable(
            spark, f"{checkpoint}/running", f"{schema} bigint", _get_latest_totals
        )
        # Restored counts may each use all 64 bits, so sum them as decimals to avoid overflow.
        self._opening = Table(
            spark, f"{checkpoint}/opening", f"{schema} decimal(28, 0)"
        )

    def open_with(self, totals: DataFrame, batch_name: str) -> None:
        """Store and publish the initial totals, unless the job has already started a batch."""
        if self._batches.last_name("[0-9]*") is None:
            self._opening.replace(totals, "opening")
            self._publish(self._running.read(), batch_name, all_opening=True)

    def send_changes(self, updates: DataFrame, batch_name: str) -> bool:
        return self._publish(updates, batch_name, all_opening=False)

    def send_changes_and_running(self, updates: DataFrame, batch_name: str) -> bool:
        with counted(updates) as update_count:
            if update_count:
                previous_totals = self._running.read_commits(
                    self._running.current_commits()
                )
                self._publish(
                    updates.unionByName(previous_totals), batch_name, all_opening=True
                )
                self._running.append(
                    updates.filter(col("horizon") == RUNNING), batch_name
                )
                self._running.compact()
        return True

    def _publish(
        self, stream_totals: DataFrame, batch_name: str, all_opening: bool
    ) -> bool:
        """Publish each series' latest total plus its initial total. Aggregation and window ordering share a shuffle."""
        totals = _get_latest_totals(
            stream_totals.repartition("field_name", "metric_key")
        )
        if self._opening.current_commits():
            combined = totals.withColumn("due", lit(True)).unionByName(
                self._opening.read().withColumn("due", lit(all_opening))
            )
            series = combined.repartition("field_name", "metric_key").groupBy(
                *TOTAL_KEYS
            )
            totals = series.agg(
                *sum_columns(*_MEASURES), bool_or("due").alias("due")
            ).filter("due")
        sorted_metrics = totals_to_metrics(totals).sortWithinPartitions("window_start")
        return self._changelog.publish(
            encode_metrics(sorted_metrics, self._spec), batch_name
        )


def publish_metrics(
    requests: DataFrame,
    changelog: Topic,
    settings: StreamSettings,
    spec: MetricSpec = STANDARD_METRICS,
    resend_running: bool = True,
    opening: DataFrame | None = None,
    evict_on_stop: bool = False,
) -> StreamJob:
    """Aggregate a stream of cleaned requests into metrics and publish them to the changelog.

    After each batch, windowed metrics publish their updated totals, oldest window first for each key. A window
    closes, and its state is evicted, once record times are ``settings.lateness`` past its end. Running
    metrics count every request and republish all their keys each time, from a table in the checkpoint, so that
    a consumer can start at any offset. For high-cardinality keys, pass ``resend_running=False`` to publish
    only the updates. Replaying the changelog gives the same values either way.

    ``opening`` holds initial running totals, such as those from ``create_zero_averages`` or ``restore_totals``.
    A new job publishes them before processing any request and adds them to the totals it computes; a resumed
    job keeps the initial totals in its checkpoint.

    Windows closed by the last batch are evicted in the next run's first batch. With ``evict_on_stop``, a job
    without ``settings.follow`` evicts them before it ends, at the cost of one more pass over all state.
    """
    spark = requests.sparkSession
    job = StreamJob(
        settings, {NO_DATA_BATCHES_CONF: evict_on_stop and not settings.follow}
    )
    publisher = _MetricsPublisher(spark, changelog, settings.checkpoint, spec)
    if opening is not None:
        publisher.open_with(opening, f"opening-{job.identity(spark)}")
    should_resend = resend_running and RUNNING in spec.horizons
    publish_batch = (
        publisher.send_changes_and_running if should_resend else publisher.send_changes
    )
    return job.start(
        _QUERY_NAME,
        _aggregate_totals(requests, spec, settings.lateness),
        "update",
        publish_batch,
    )


def start_metrics_job(
    source: MessageSource,
    changelog: Topic,
    settings: StreamSettings,
    classifier: Classifier = COMMON_RULES,
    spec: MetricSpec = STANDARD_METRICS,
    resend_running: bool = True,
    opening: DataFrame | None = None,
    evict_on_stop: bool = False,
) -> StreamJob:
    """Decode and clean the request messages from ``source``, then pass them to ``publish_metrics``."""
    requests = clean_requests(decode_requests(source.read_stream()), classifier)
    return publish_metrics(
        requests, changelog, settings, spec, resend_running, opening, evict_on_stop
    )


def read_open_windows(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Read the windowed metrics that remain in a job's state store and may still be updated."""
    state = spark.read.format("statestore").load(f"{checkpoint}/{_QUERY_NAME}")
    totals = state.select(
        "key.*",
        col("value.count").alias("request_count"),
        col("value.sum").alias("value_sum"),
    )
    return totals_to_metrics(totals.filter(col("horizon") != RUNNING))
