"""Topics of several partitions: their health, their order, and the jobs between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hitmill.jobs.changelog import rekey_changelog
from hitmill.jobs.partitions import PartitionConsumer, merge_topic, merged_topic
from hitmill.model import METRIC_COLUMNS, SERIES_COLUMNS
from hitmill.operators.changelog import decode_metrics, latest_messages
from hitmill.operators.partitions import compute_partition_health
from hitmill.operators.records import describe_payloads
from hitmill.plans.workspace import Workspace
from hitmill.session import materialize_as_table
from hitmill.sources.topics import FolderTopic
from hitmill.streaming.metrics import start_metrics_job

_REQUESTS = "ingress_partitions"
_CHANGELOG_PARTITIONS = 4


def _get_first_half_per_partition(messages: DataFrame) -> DataFrame:
    """Return the messages at or below the midpoint of their partition's offset range."""
    offset = col("msg_offset").cast("decimal(20, 0)")
    bound_sums = messages.groupBy("partition_id").agg(
        (F.min(offset) + F.max(offset)).alias("ends")
    )
    return (
        messages.join(materialize_as_table(bound_sums), "partition_id")
        .filter(2 * offset <= col("ends"))
        .drop("ends")
    )


def partitioned_topic_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the metrics job on partitioned topics, restarting halfway; return each total and its changelog partition."""
    workspace = Workspace(spark, data_dir)
    consumer = PartitionConsumer(spark, workspace.output("consumer"))
    requests = FolderTopic(
        spark, workspace.output("requests"), carried="partition_id bigint"
    )
    changelog = workspace.topic("changelog", _CHANGELOG_PARTITIONS)
    for messages in (
        _get_first_half_per_partition(workspace.read(_REQUESTS)),
        workspace.read(_REQUESTS),
    ):
        consumer.forward(messages, requests)
        with start_metrics_job(
            requests,
            changelog,
            workspace.settings(_REQUESTS, follow=True),
            workspace.rules(),
        ) as job:
            job.catch_up()
    latest_metrics = latest_messages(
        decode_metrics(changelog.read()), ["partition_id", *SERIES_COLUMNS]
    )
    return latest_metrics.select(
        *METRIC_COLUMNS, col("partition_id").cast("int").alias("changelog_partition")
    )


def partitioned_changelog_rekey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy each series' latest message from an unkeyed changelog to a keyed one, flagging order-dependent results."""
    workspace = Workspace(spark, data_dir)
    return rekey_changelog(
        workspace.read("metric_partitions"),
        workspace.topic("keyed", _CHANGELOG_PARTITIONS),
        "rekeyed",
    )


def partitioned_topic_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the request topic's partitions into one topic in arrival order and return its message metadata."""
    workspace = Workspace(spark, data_dir)
    target_topic = merged_topic(spark, workspace.output("merged"))
    merge_topic(workspace.read(_REQUESTS), target_topic, "merged")
    return describe_payloads(target_topic.read()).select(
        col("origin_partition").alias("partition_id"),
        col("origin_offset").alias("msg_offset"),
        col("msg_offset").alias("merged_offset"),
        "record_time",
        "ready_time",
        "payload_bytes",
    )


def topic_partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each partition's missing offsets, duplicate fetches, message share and event-time lag."""
    return compute_partition_health(Workspace(spark, data_dir).read(_REQUESTS))
