"""Request archive maintenance: deduplication and replay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from hitmill.functions.clock import utc_day
from hitmill.functions.measures import total_length
from hitmill.operators.records import encode_requests
from hitmill.session import compute_task_count
from hitmill.sources.dataset import REQUEST_LOG_SCHEMA
from hitmill.sources.tables import PartitionedTable
from hitmill.sources.topics import Topic


def deduplicate_requests(
    request_log: DataFrame, row_count: int | None = None
) -> DataFrame:
    """Deduplicate requests after range-partitioning them by time into partitions of bounded size.

    Duplicates are rare, so map-side deduplication would buffer a whole input split without reducing the shuffle.
    Pass ``row_count`` (including duplicates), if known, to avoid an extra scan to count the rows.
    """
    partitioned_df = request_log.repartitionByRange(
        compute_task_count(request_log, row_count), "record_time", "log_seq"
    )
    # Rows with the same log_seq are identical, so a hash-based distinct over all columns is sufficient.
    return partitioned_df.distinct()


def archive_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the compacted archive table, partitioned by the UTC date of ``record_time``."""
    return PartitionedTable(
        spark, path, f"{REQUEST_LOG_SCHEMA}, request_day date", "request_day"
    )


def compact_archive(request_log: DataFrame, archive: PartitionedTable) -> DataFrame:
    """Overwrite the daily partitions covered by ``request_log`` with deduplicated rows and return per-day stats.

    Other partitions of ``archive`` are unchanged. Partitions are replaced in full, so pass complete days.
    """
    dated_df = request_log.withColumn("request_day", utc_day("record_time"))
    archive.replace_partitions(deduplicate_requests(dated_df))
    daily_stats = (
        archive.read()
        .groupBy("request_day")
        .agg(
            count("*").alias("rows_kept"),
            F.min("log_seq").alias("first_seq"),
            F.max("log_seq").alias("last_seq"),
            total_length(),
        )
    )
    return (
        dated_df.groupBy("request_day")
        .agg(count("*").alias("rows_read"))
        .join(daily_stats, "request_day")
    )


def replay_archive(request_log: DataFrame, topic: Topic, batch_name: str) -> bool:
    """Publish deduplicated archived requests, preserving ``record_time`` and using ``log_seq`` as the offset.

    ``batch_name`` is the idempotency key for these exact rows. If the topic already has it, nothing is
    published and False is returned.
    """
    requests = deduplicate_requests(request_log).withColumnRenamed(
        "log_seq", "msg_offset"
    )
    return topic.publish(encode_requests(requests), batch_name)
