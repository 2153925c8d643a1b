"""Request ingestion queries: capture, encoding and decoding, validation, cleaning and archiving."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct

from hitmill.functions.headers import first_header, leading_integer
from hitmill.jobs.archive import archive_table, compact_archive, replay_archive
from hitmill.jobs.capture import RequestLog
from hitmill.jobs.quarantine import QuarantineSink
from hitmill.jobs.retention import RetainedArchive
from hitmill.operators import records
from hitmill.plans.workspace import Workspace
from hitmill.streaming.landing import (
    CLEAN_REQUEST_SCHEMA,
    land_clean_requests,
    read_landed_table,
)
from hitmill.streaming.runtime import StreamJob, StreamSettings


def request_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the five recorded attributes from each raw request, dropping duplicate rows."""
    return records.capture(Workspace(spark, data_dir).read("raw_requests")).distinct()


def content_length_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each spelling of Content-Length that clients send, the length it is read as, and its requests."""
    raw_requests_df = Workspace(spark, data_dir).read("raw_requests")
    return (
        raw_requests_df.groupBy(
            first_header("headers", "Content-Length").alias("header_value")
        )
        .agg(count_distinct("request_id").alias("request_count"))
        .withColumn("content_length", leading_integer(col("header_value")))
    )


def request_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each raw request as the JSON record that the web server writes."""
    return records.encode_requests(request_extract(spark, data_dir)).withColumnRenamed(
        "payload", "payload_text"
    )


def capture_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw requests to a JSON request log, and read it back."""
    workspace = Workspace(spark, data_dir)
    request_log = RequestLog(spark, workspace.output("request_log"))
    request_log.record(workspace.read("raw_requests"))
    return request_log.read()


def envelope_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset, timestamp, payload text and payload size of each message in the request topic."""
    return records.describe_payloads(
        Workspace(spark, data_dir).read("ingress_messages")
    )


def request_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode request messages into typed columns, with nulls for missing or invalid fields."""
    return records.decode_requests(Workspace(spark, data_dir).read("ingress_messages"))


def request_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode request messages and fill missing values with defaults."""
    return records.fill_defaults(request_decode(spark, data_dir))


def browser_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user agent and browser family of each request message."""
    workspace = Workspace(spark, data_dir)
    return workspace.clean_messages(workspace.read("ingress_messages")).select(
        "msg_offset", "user_agent", "browser_family"
    )


def ingress_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate request messages, store them as accepted or quarantined, and return the verdict for each."""
    workspace = Workspace(spark, data_dir)
    sink = QuarantineSink(spark, workspace.output("screening"))
    sink.screen(workspace.read("ingress_messages"), "ingress")
    stored_df = sink.accepted().union(sink.quarantined())
    return records.describe_payloads(stored_df).select(
        "msg_offset", "verdict", "payload_bytes"
    )


def clean_request_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write cleaned requests to a table partitioned by day, restarting mid-stream, and read it back."""
    workspace = Workspace(spark, data_dir)
    table_path = workspace.output("requests")

    def start_stream(messages_df: DataFrame, settings: StreamSettings) -> StreamJob:
        return land_clean_requests(
            records.decode_requests(messages_df),
            workspace.rules(),
            table_path,
            settings,
        )

    workspace.play("ingress_messages", start_stream, 1, 1)
    return read_landed_table(spark, table_path, CLEAN_REQUEST_SCHEMA).drop(
        "partition_id"
    )


def archive_replay_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the archive as request messages, and read them back."""
    workspace = Workspace(spark, data_dir)
    topic = workspace.topic("requests")
    replay_archive(workspace.read("request_log"), topic, "archive")
    messages_df = records.describe_payloads(topic.read())
    return messages_df.select(
        col("msg_offset").alias("log_seq"), "record_time", "payload_text"
    )


def archive_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the archive, rewrite it partitioned by day, and report row counts per day."""
    workspace = Workspace(spark, data_dir)
    return compact_archive(
        workspace.read("request_log"), archive_table(spark, workspace.output("archive"))
    )


def archive_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retain 14 days of the archive, roll up older days into totals, and return the combined metrics."""
    workspace = Workspace(spark, data_dir)
    archive = RetainedArchive(spark, workspace.output("retained"), workspace.rules())
    archive.retain(workspace.read("request_log"), days=14)
    return archive.metrics()
