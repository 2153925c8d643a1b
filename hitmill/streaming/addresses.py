"""Streaming jobs that track source IP addresses, bootstrapped from the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, unix_micros, zeroifnull

from hitmill.functions.agents import Classifier
from hitmill.functions.measures import sum_columns
from hitmill.operators.partitions import with_arrival_order
from hitmill.operators.records import (
    drop_null_source_ips,
    with_browser_family,
    with_browser_family_via_lookup,
)
from hitmill.session import cached
from hitmill.sources.tables import Table, UpsertTable
from hitmill.streaming.runtime import StreamJob, StreamSettings

_REGISTRY_SCHEMA = (
    "source_ip string, first_seen timestamp, last_seen timestamp, request_count bigint, "
    "total_length bigint, last_browser_family string"
)
_ANNOUNCEMENT_SCHEMA = "source_ip string, first_partition bigint, first_offset bigint, record_time timestamp, browser_family string"


def _to_registry_entries(classified_requests: DataFrame) -> DataFrame:
    return drop_null_source_ips(classified_requests).select(
        "source_ip",
        col("record_time").alias("first_seen"),
        col("record_time").alias("last_seen"),
        lit(1).alias("request_count"),
        zeroifnull("content_length").alias("total_length"),
        col("browser_family").alias("last_browser_family"),
    )


def _merge_entries(entries: DataFrame) -> DataFrame:
    latest_first = struct(-unix_micros("last_seen"), "last_browser_family")
    return entries.groupBy("source_ip").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        *sum_columns("request_count", "total_length"),
        F.min(latest_first)["last_browser_family"].alias("last_browser_family"),
    )


def registry_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table of known source IPs with their first and last seen times, totals and latest browser family."""
    return UpsertTable(spark, path, _REGISTRY_SCHEMA, _merge_entries)


def maintain_registry(
    requests: DataFrame,
    archive: DataFrame,
    classify: Classifier,
    registry: UpsertTable,
    settings: StreamSettings,
) -> StreamJob:
    """Backfill a ``registry_table`` from the archive on the first run, then upsert a request stream into it."""
    if not registry.current_commits():
        registry.upsert(
            _to_registry_entries(with_browser_family_via_lookup(archive, classify)),
            "archive",
        )
    entries = _to_registry_entries(with_browser_family(requests, classify))
    return StreamJob(settings).start("registry", entries, "append", registry.upsert)


def announcement_table(spark: SparkSession, path: str) -> Table:
    """Return the table of new source IPs and the first message from each."""
    return Table(spark, path, _ANNOUNCEMENT_SCHEMA)


def announce_new_sources(
    requests: DataFrame,
    archive: DataFrame,
    classify: Classifier,
    announcements: Table,
    settings: StreamSettings,
) -> StreamJob:
    """Append each source IP missing from the archive to ``announcements``, in the batch where it first appears.

    Its first message is the earliest in that batch by arrival order. The table is compacted as it grows.
    """
    archived_ips = Table(
        archive.sparkSession, f"{settings.checkpoint}/archived", "source_ip string"
    )
    archived_ips.append(
        drop_null_source_ips(archive).select("source_ip").distinct(), "archive"
    )

    def process_batch(batch: DataFrame, name: str) -> bool:
        position_columns = col("partition_id").alias("first_partition"), col(
            "msg_offset"
        ).alias("first_offset")
        message_struct = struct(
            "arrival", *position_columns, "record_time", "user_agent"
        )
        requests_with_ip = drop_null_source_ips(with_arrival_order(batch))
        with cached(
            requests_with_ip.groupBy("source_ip").agg(
                F.min(message_struct).alias("first")
            )
        ) as first_messages:
            # Semi-join on the batch's IPs first to avoid shuffling the large set of known IPs.
            known_ips = (
                archived_ips.read()
                .union(announcements.read().select("source_ip"))
                .join(first_messages, "source_ip", "left_semi")
            )
            new_sources = first_messages.join(
                known_ips, "source_ip", "left_anti"
            ).select("source_ip", "first.*")
            announcements.append(with_browser_family(new_sources, classify), name)
        announcements.compact()
        return True

    pruned_requests = requests.drop("http_version", "content_type", "content_length")
    return StreamJob(settings).start(
        "announce", pruned_requests, "append", process_batch
    )
