"""Topics of several partitions, in which ``partition_id`` and ``msg_offset`` together identify a message.

Offsets order only the messages of one partition. Where a job needs one order for all, it is the
*arrival order*: a message is ready at the greatest record time of its partition up to itself, and
messages go by that ``ready_time``, then by partition, then by offset. Each partition keeps its own
order in it, so a late message stays late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, zeroifnull

from hitmill.functions.clock import elapsed_micros
from hitmill.model import SECOND
from hitmill.operators.ordered import (
    with_quantile_block,
    with_preceding_max,
    with_global_row_index,
)
from hitmill.session import materialize_as_table

_PARTITION_KEYS = ["partition_id"]


def with_partition_id(messages: DataFrame) -> DataFrame:
    """Ensure messages have a ``partition_id``, defaulting to 0 for single-partition topics."""
    if "partition_id" in messages.columns:
        return messages
    return messages.withColumn("partition_id", lit(0).cast("bigint"))


def merge_partitions(messages: DataFrame) -> DataFrame:
    """Deduplicate messages and add ``ready_time`` and ``merged_offset``, the index in arrival order."""
    # Refetched messages are identical in every column, so distinct() is enough.
    deduplicated = materialize_as_table(messages.distinct())
    with_ready_time = with_preceding_max(
        with_quantile_block(deduplicated, "msg_offset"),
        _PARTITION_KEYS,
        "msg_offset",
        "record_time",
        "ready_time",
    )
    with_ready_time = with_ready_time.withColumn(
        "ready_time", greatest("ready_time", "record_time")
    ).drop("block")
    return with_global_row_index(
        materialize_as_table(with_ready_time),
        ["ready_time", "partition_id", "msg_offset"],
        "merged_offset",
    )


def with_arrival_order(messages: DataFrame) -> DataFrame:
    """Add ``arrival``, a unique sequence number in arrival order, and ``partition_id`` if it is missing."""
    if "partition_id" not in messages.columns:
        return with_partition_id(messages).withColumn("arrival", col("msg_offset"))
    return (
        merge_partitions(messages)
        .drop("ready_time")
        .withColumnRenamed("merged_offset", "arrival")
    )


def compute_partition_health(
    messages: DataFrame, tolerance: int = 5 * SECOND
) -> DataFrame:
    """Report volume, duplicate fetches, offset gaps, out-of-order messages and event-time lag per partition."""
    fetched = with_quantile_block(
        messages.select("partition_id", "msg_offset", "record_time"), "msg_offset"
    )
    deduplicated = materialize_as_table(
        fetched.groupBy(*fetched.columns).agg((count("*") - 1).alias("copies"))
    )
    offset_gap = col("msg_offset") - col("previous_offset") - 1
    gap_stats = (
        with_preceding_max(
            deduplicated, _PARTITION_KEYS, "msg_offset", "msg_offset", "previous_offset"
        )
        .groupBy("partition_id")
        .agg(
            zeroifnull(F.sum(offset_gap)).alias("missing_offsets"),
            zeroifnull(F.max(offset_gap)).alias("longest_hole"),
        )
    )
    partition_stats = materialize_as_table(
        with_preceding_max(
            deduplicated, _PARTITION_KEYS, "msg_offset", "record_time", "high_mark"
        )
        .groupBy("partition_id")
        .agg(
            count("*").alias("message_count"),
            F.sum("copies").alias("copy_count"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            count_if(elapsed_micros("record_time", "high_mark") > tolerance).alias(
                "out_of_order_count"
            ),
            F.max("record_time").alias("latest"),
        )
        .join(gap_stats, "partition_id")
    )
    return partition_stats.select(
        "partition_id",
        "message_count",
        "copy_count",
        (
            col("message_count") / partition_stats.agg(F.sum("message_count")).scalar()
        ).alias("message_share"),
        *(
            "first_offset",
            "last_offset",
            "missing_offsets",
            "longest_hole",
            "out_of_order_count",
        ),
        (
            elapsed_micros("latest", partition_stats.agg(F.max("latest")).scalar())
            / SECOND
        ).alias("behind_seconds"),
    )
