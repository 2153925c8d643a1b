"""Reading request topics of several partitions: each from where it stopped, or all merged into one order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest

from hitmill.operators.partitions import merge_partitions
from hitmill.session import cached
from hitmill.sources.tables import Table
from hitmill.sources.topics import FolderTopic, Topic


def merged_topic(spark: SparkSession, path: str) -> FolderTopic:
    """Return a single-partition topic whose messages include their source partition and offset."""
    return FolderTopic(
        spark,
        path,
        carried="origin_partition bigint, origin_offset bigint, ready_time timestamp",
    )


def merge_topic(messages: DataFrame, target: FolderTopic, batch_name: str) -> bool:
    """Publish each message once to a ``merged_topic``, with offsets in arrival order. Idempotent per ``batch_name``."""
    if target.folder.has(batch_name):
        return False
    ordered = merge_partitions(messages).withColumnsRenamed(
        {"partition_id": "origin_partition", "msg_offset": "origin_offset"}
    )
    return target.publish(
        ordered.withColumn("msg_offset", col("merged_offset") + target.next_offset()),
        batch_name,
    )


class PartitionConsumer:
    """Tracks the offset of each partition of a fetched topic and forwards each message exactly once.

    Offset ranges are checkpointed before processing, so a crashed run is replayed with the same ranges.
    """

    def __init__(self, spark: SparkSession, checkpoint: str):
        self._ranges = Table(
            spark,
            f"{checkpoint}/positions",
            "partition_id bigint, after bigint, position bigint",
        )
        self._receipts = f"{checkpoint}/forwarded"

    def positions(self) -> DataFrame:
        """Return the last consumed offset (``position``) for each ``partition_id``."""
        return self._ranges.read().select("partition_id", "position")

    def forward(self, messages: DataFrame, topic: Topic) -> None:
        """Deduplicate and publish the messages after each partition's last consumed offset."""

        def publish_batch(offset_ranges: DataFrame, batch_name: str) -> None:
            offset = col("msg_offset")
            in_range = (offset <= col("position")) & (
                col("after").isNull() | (offset > col("after"))
            )
            batch = messages.join(offset_ranges, "partition_id").filter(in_range)
            topic.publish(batch.select(*messages.columns).distinct(), batch_name)

        latest_offsets = messages.groupBy("partition_id").agg(
            F.max("msg_offset").alias("latest")
        )
        offsets = self.positions().join(latest_offsets, "partition_id", "full")
        next_ranges = offsets.withColumns(
            {"after": col("position"), "position": greatest("position", "latest")}
        )
        with cached(next_ranges):
            if not next_ranges.filter(
                ~col("after").eqNullSafe(col("position"))
            ).isEmpty():
                self._ranges.replace(next_ranges)
        self._ranges.consume(self._receipts, publish_batch)
