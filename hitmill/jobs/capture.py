"""Ingest raw HTTP requests into a JSON request log and publish it to the request topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hitmill.functions.clock import utc_day
from hitmill.model import REQUEST_FIELDS
from hitmill.operators.records import capture, encode_requests
from hitmill.sources.tables import Table
from hitmill.sources.topics import Topic

_LOG_SCHEMA = (
    "request_id string, received_at timestamp, httpVersion string, userAgent string, "
    "sourceIp string, contentType string, contentLength bigint, request_day date"
)
_JSON_OPTIONS = {
    "ignoreNullFields": "true",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


class RequestLog:
    """JSON Lines log partitioned by day, with one record per request ID. Null fields are omitted."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = Table(
            spark, path, _LOG_SCHEMA, "request_day", "json", _JSON_OPTIONS
        )

    def record(self, raw_requests: DataFrame) -> None:
        """Append requests that are not already in the log. Rows with the same ID represent the same request."""
        # Duplicates share the original's timestamp, so earlier partitions can be pruned.
        min_day = raw_requests.agg(F.min(utc_day("received_at"))).scalar()
        existing_df = self._table.read().filter(col("request_day") >= min_day)
        new_df = (
            capture(raw_requests)
            .distinct()
            .join(existing_df, "request_id", "left_anti")
        )
        records = new_df.withColumnsRenamed(
            {column: field for field, column in REQUEST_FIELDS.items()}
        )
        self._table.append(
            records.withColumn("request_day", utc_day("received_at")).hint(
                "rebalance", "request_day"
            )
        )

    def read(self) -> DataFrame:
        """Read all logged requests."""
        return self._table.read().withColumnsRenamed(REQUEST_FIELDS).drop("request_day")

    def forward(self, topic: Topic, checkpoint: str) -> None:
        """Publish records not yet marked as sent in ``checkpoint``, using arrival time as the record time."""

        def publish_batch(batch_df: DataFrame, batch_name: str) -> None:
            requests = batch_df.withColumnsRenamed(
                {**REQUEST_FIELDS, "received_at": "record_time"}
            )
            topic.publish(encode_requests(requests), batch_name)

        self._table.consume(checkpoint, publish_batch)
