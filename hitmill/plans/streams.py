"""Queries that run a streaming job over the stored request topic and return its output.

Some process the whole topic at once. Others replay it in deliveries (consecutive offset ranges,
one per micro-batch) to exercise state, late data and restarts as a live stream would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, posexplode, struct

from hitmill.jobs.changelog import repair_windows
from hitmill.model import RUNNING, SERIES_COLUMNS, STANDARD_METRICS, MetricSpec
from hitmill.operators.changelog import (
    current_metrics,
    decode_metrics,
    latest_messages,
    restore_totals,
)
from hitmill.operators.delivery import window_losses
from hitmill.operators.metrics import create_zero_averages, with_data_type_and_average
from hitmill.operators.records import decode_requests
from hitmill.plans.workspace import Workspace
from hitmill.sources.dataset import TableBackedTopic
from hitmill.sources.topics import Topic
from hitmill.streaming import addresses, alerts, heavy_keys, landing, rate_limit
from hitmill.streaming.metrics import (
    read_open_windows,
    publish_metrics,
    start_metrics_job,
)
from hitmill.streaming.runtime import StreamJob, StreamSettings

_REQUESTS = "ingress_messages"
_RUNNING_METRICS = STANDARD_METRICS.only(horizons=[RUNNING])
_RUNNING_COLUMNS = ("data_type", "metric_key", "request_count", "average")


def publish_metrics_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main metrics job to publish all 20 request metrics, and return their latest values."""
    workspace = Workspace(spark, data_dir)
    changelog = workspace.topic("changelog")
    start_metrics_job(
        TableBackedTopic(workspace, _REQUESTS),
        changelog,
        workspace.settings(_REQUESTS),
        workspace.rules(),
    ).wait()
    return current_metrics(changelog.read())


def _publish_in_two_runs(workspace: Workspace) -> Topic:
    changelog = workspace.topic("changelog")

    def start_job(messages: DataFrame, settings: StreamSettings) -> StreamJob:
        return publish_metrics(workspace.clean_messages(messages), changelog, settings)

    workspace.play(_REQUESTS, start_job, 1, 1)
    return changelog


def publish_metrics_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the metrics job with a restart halfway. Totals are preserved and closed windows stay closed."""
    return current_metrics(_publish_in_two_runs(Workspace(spark, data_dir)).read())


def publish_metrics_empty_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running metrics at three stages: before any requests, after all requests and after a restart."""
    workspace = Workspace(spark, data_dir)
    changelog = workspace.topic("changelog")
    replay = workspace.replay(_REQUESTS, 1)
    settings = workspace.settings(_REQUESTS, follow=True)
    stage_end_offsets = []

    def finish_stage(job: StreamJob) -> None:
        job.catch_up()
        stage_end_offsets.append(lit(changelog.next_offset()).cast("bigint"))

    for _ in range(2):
        with start_metrics_job(
            replay.topic,
            changelog,
            settings,
            workspace.rules(),
            opening=create_zero_averages(spark),
        ) as job:
            finish_stage(job)
            for _ in replay:
                finish_stage(job)
    stages = posexplode(array(*stage_end_offsets)).alias("stage", "end")
    published_metrics = decode_metrics(changelog.read(), _RUNNING_METRICS).select(
        "*", stages
    )
    metrics_as_of_stage = published_metrics.filter(col("msg_offset") < col("end"))
    return latest_messages(
        metrics_as_of_stage, ["stage", "data_type", "metric_key"]
    ).select("stage", *_RUNNING_COLUMNS)


def checkpoint_loss_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore running totals from the published changelog and use them as initial state for the request stream."""
    workspace = Workspace(spark, data_dir)
    changelog = workspace.topic("changelog")
    restored_totals = restore_totals(workspace.read("metric_messages"))

    def start_job(messages: DataFrame, settings: StreamSettings) -> StreamJob:
        return publish_metrics(
            workspace.clean_messages(messages),
            changelog,
            settings,
            _RUNNING_METRICS,
            opening=restored_totals,
        )

    workspace.play(_REQUESTS, start_job, 2, 1)
    join_key = struct("data_type", "metric_key").alias("key")
    offsets = with_data_type_and_average(restored_totals).select(
        join_key, "restored_offset"
    )
    return (
        current_metrics(changelog.read())
        .select(join_key, *_RUNNING_COLUMNS)
        .join(offsets, "key", "left")
        .drop("key")
    )


def late_request_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the windows that dropped late requests, then publish and return the corrections."""
    workspace = Workspace(spark, data_dir)
    return repair_windows(
        decode_requests(workspace.read(_REQUESTS)),
        workspace.rules(),
        _publish_in_two_runs(workspace),
    )


def stream_watermark_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the windows left in the metrics job's state after the whole stream. Closed windows are evicted."""
    workspace = Workspace(spark, data_dir)
    settings = workspace.settings(_REQUESTS)
    windowed_spec = STANDARD_METRICS.only(horizons=STANDARD_METRICS.windowed_horizons)
    source = TableBackedTopic(workspace, _REQUESTS)
    changelog = workspace.topic("changelog")
    start_metrics_job(
        source,
        changelog,
        settings,
        workspace.rules(),
        windowed_spec,
        evict_on_stop=True,
    ).wait()
    return read_open_windows(spark, settings.checkpoint)


def source_ip_count_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running count per source IP. Each micro-batch publishes only the counts that changed."""
    workspace = Workspace(spark, data_dir)
    changelog = workspace.topic("changelog")
    spec = STANDARD_METRICS.only(["sourceIp"], [RUNNING])

    def start_job(messages: DataFrame, settings: StreamSettings) -> StreamJob:
        return publish_metrics(
            decode_requests(messages), changelog, settings, spec, resend_running=False
        )

    workspace.play(_REQUESTS, start_job, 3)
    return current_metrics(changelog.read(), spec).select(
        col("metric_key").alias("source_ip"), "request_count"
    )


def stream_output_per_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the output of each of four micro-batches: all running keys, but only updated windows."""
    workspace = Workspace(spark, data_dir)
    changelog = workspace.topic("changelog")
    spec = STANDARD_METRICS.only(["httpVersion"], [RUNNING, "8h"])
    replay = workspace.replay(_REQUESTS, 4)
    requests = decode_requests(replay.topic.read_stream())
    batch_index = lit(0)
    with publish_metrics(
        requests, changelog, workspace.settings(_REQUESTS, follow=True), spec
    ) as job:
        for _ in replay:
            job.catch_up()
            batch_index += (col("msg_offset") >= changelog.next_offset()).cast("int")
    return decode_metrics(changelog.read(), spec).select(
        batch_index.alias("delivery"), *SERIES_COLUMNS, "request_count"
    )


def stream_late_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests each window accepts or drops as late when the topic is replayed in four micro-batches."""
    workspace = Workspace(spark, data_dir)
    changelog = workspace.topic("changelog")
    spec = MetricSpec({"requests": "topic"}, {}, STANDARD_METRICS.horizons)

    def start_job(messages: DataFrame, settings: StreamSettings) -> StreamJob:
        return publish_metrics(
            messages.select("record_time", lit("all").alias("topic")),
            changelog,
            settings,
            spec,
        )

    workspace.play(_REQUESTS, start_job, 4)
    return window_losses(
        workspace.read(_REQUESTS), current_metrics(changelog.read(), spec)
    )


def stream_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final count per source IP and closed 30-minute window. Each count is written once."""
    workspace = Workspace(spark, data_dir)
    requests = decode_requests(workspace.read_stream(_REQUESTS))
    table_path = workspace.output("windows")
    landing.land_closed_windows(
        requests, table_path, workspace.settings(_REQUESTS)
    ).wait()
    return landing.read_landed_table(spark, table_path, landing.CLOSED_WINDOW_SCHEMA)


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source IP's closed sessions, using a 30-minute inactivity gap."""
    workspace = Workspace(spark, data_dir)
    requests = decode_requests(workspace.read_stream(_REQUESTS))
    table_path = workspace.output("sessions")
    landing.land_sessions(requests, table_path, workspace.settings(_REQUESTS)).wait()
    return landing.read_landed_table(spark, table_path, landing.SESSION_SCHEMA)


def stream_sliding_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five-minute windows, sliding every minute, in which a source IP sent at least 30 requests."""
    workspace = Workspace(spark, data_dir)
    table = alerts.burst_table(spark, workspace.output("alerts"))
    alerts.alert_on_bursts(
        decode_requests(workspace.read_stream(_REQUESTS)),
        table,
        workspace.settings(_REQUESTS),
    ).wait()
    return table.read()


def stream_baseline_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30-minute windows in which a browser family's traffic far exceeds its historical baseline."""
    workspace = Workspace(spark, data_dir)
    table = alerts.surge_table(spark, workspace.output("alerts"))
    requests = decode_requests(workspace.read_stream(_REQUESTS))
    alerts.alert_on_surges(
        requests,
        workspace.read("request_log"),
        workspace.rules(),
        table,
        workspace.settings(_REQUESTS),
    ).wait()
    return table.read()


def stream_rate_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count allowed and rejected requests per source IP at a rate limit of one per 2 seconds (burst size 10)."""
    workspace = Workspace(spark, data_dir)
    buckets = rate_limit.bucket_table(spark, workspace.output("buckets"))
    workspace.play(
        _REQUESTS,
        lambda messages, settings: rate_limit.apply_rate_limit(
            messages, buckets, settings
        ),
        3,
    )
    return buckets.read().drop("clock", "credit", "first_rejected_partition")


def stream_new_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first message from each source IP that appears in the stream but not in the archive."""
    workspace = Workspace(spark, data_dir)
    archive = workspace.read("request_log")
    table = addresses.announcement_table(spark, workspace.output("new_sources"))

    def start_job(messages: DataFrame, settings: StreamSettings) -> StreamJob:
        return addresses.announce_new_sources(
            decode_requests(messages), archive, workspace.rules(), table, settings
        )

    workspace.play(_REQUESTS, start_job, 3)
    return table.read().drop("first_partition")


def source_registry_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap the source IP registry from the archive and upsert updates from the stream."""
    workspace = Workspace(spark, data_dir)
    archive = workspace.read("request_log")
    registry = addresses.registry_table(spark, workspace.output("registry"))

    def start_job(messages: DataFrame, settings: StreamSettings) -> StreamJob:
        return addresses.maintain_registry(
            decode_requests(messages), archive, workspace.rules(), registry, settings
        )

    workspace.play(_REQUESTS, start_job, 2)
    return registry.read()


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the stream's top ten source IPs, user agents and content types using bounded state."""
    workspace = Workspace(spark, data_dir)
    summary = heavy_keys.summary_table(spark, workspace.output("summary"))

    def start_job(messages: DataFrame, settings: StreamSettings) -> StreamJob:
        return heavy_keys.track_heavy_keys(decode_requests(messages), summary, settings)

    workspace.play(_REQUESTS, start_job, 3)
    return heavy_keys.get_top_keys(summary.read())
