"""Streaming jobs that append finalized rows to Parquet tables: cleaned requests, closed windows and sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import session_window
from pyspark.sql.types import StructType

from hitmill.functions.agents import Classifier
from hitmill.functions.clock import utc_day
from hitmill.functions.measures import request_count, total_length
from hitmill.operators.partitions import with_partition_id
from hitmill.operators.records import (
    clean_requests,
    fill_defaults,
    drop_null_source_ips,
)
from hitmill.streaming.runtime import StreamJob, StreamSettings
from hitmill.streaming.watermarks import aggregate_by_window, with_watermark

CLEAN_REQUEST_SCHEMA = (
    "partition_id bigint, msg_offset bigint, record_time timestamp, request_day date, http_version string, "
    "browser_family string, source_ip string, content_type string, content_length int"
)
CLOSED_WINDOW_SCHEMA = "source_ip string, window_start timestamp, window_end timestamp, request_count bigint"
SESSION_SCHEMA = "source_ip string, session_start timestamp, session_end timestamp, request_count bigint, total_length bigint"


def read_landed_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the committed batches of a table written by this module. The table may still be empty."""
    parsed_schema = StructType.fromDDL(schema)
    return spark.read.schema(parsed_schema).parquet(path).select(*parsed_schema.names)


def land_clean_requests(
    requests: DataFrame, classifier: Classifier, path: str, settings: StreamSettings
) -> StreamJob:
    """Clean decoded requests and append them to a table partitioned by day. Late data is never dropped."""
    cleaned = clean_requests(with_partition_id(requests), classifier).withColumn(
        "request_day", utc_day("record_time")
    )
    return StreamJob(settings).start_appending(
        "requests", cleaned.drop("user_agent"), path, "request_day"
    )


def land_closed_windows(
    requests: DataFrame,
    path: str,
    settings: StreamSettings,
    window_duration: str = "30 minutes",
) -> StreamJob:
    """Append request counts per source IP as each window closes, for consumers that cannot handle updates."""
    window = F.window("record_time", window_duration)
    counts = aggregate_by_window(
        fill_defaults(requests), settings.lateness, "source_ip", window, request_count()
    )
    return StreamJob(settings).start_appending("windows", counts, path)


def land_sessions(
    requests: DataFrame, path: str, settings: StreamSettings, gap: str = "30 minutes"
) -> StreamJob:
    """Sessionize requests by source IP. After ``gap`` of inactivity, append the session and evict its state."""
    sessions = (
        with_watermark(drop_null_source_ips(requests), settings.lateness)
        .groupBy("source_ip", session_window("event_time", gap))
        .agg(
            F.min("record_time").alias("session_start"),
            F.max("record_time").alias("session_end"),
            request_count(),
            total_length(),
        )
        .drop("session_window")
    )
    # Merging before the shuffle reduces a hot IP's requests to a few partial sessions per task.
    local_merge_conf = {
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
    }
    return StreamJob(settings, local_merge_conf).start_appending(
        "sessions", sessions, path
    )
