"""Message topics backed by Kafka or by a directory.

Both are read as ``(msg_offset, record_time, payload)``, in batch or as a stream. Partitioned topics
add ``partition_id``, and their offsets are only meaningful within a partition. Published messages
require a ``payload``; ``record_time`` defaults to the current time. Messages with the same ``message_key``
go to the same partition, and order is preserved within each task.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from itertools import takewhile
from typing import Protocol
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    current_timestamp,
    get,
    lit,
    pmod,
    spark_partition_id,
    struct,
    timestamp_micros,
    unix_micros,
    xxhash64,
)
from pyspark.sql.types import StructType

from hitmill.model import MESSAGE_SCHEMA, PARTITIONED_MESSAGE_SCHEMA
from hitmill.operators.ordered import row_index_in_partition
from hitmill.operators.partitions import with_partition_id
from hitmill.session import (
    get_file_listing_settings,
    scoped_settings,
    get_shuffle_partitions,
)
from hitmill.sources.folders import COMMIT_OPTIONS, CommitFolder, Folder
from hitmill.sources.tables import empty_dataframe

# Spark cannot set the timestamp of a Kafka record, so the record time is stored in this header.
_TIME_HEADER = "record_time_micros"


class MessageSource(Protocol):
    """An ordered log of messages."""

    def read(self) -> DataFrame:
        """Read all currently available messages."""

    def read_stream(self) -> DataFrame:
        """Stream messages from the earliest offset, including new ones as they arrive."""


class Topic(MessageSource, Protocol):
    """A message log that supports publishing."""

    def publish(self, messages: DataFrame, name: str | None = None) -> bool:
        """Publish messages. Return False if the topic detects that batch ``name`` was already published."""


def _record_time_or_now(messages: DataFrame) -> Column:
    return (
        col("record_time") if "record_time" in messages.columns else current_timestamp()
    )


def _assign_offsets(messages: DataFrame, start_offset: int) -> DataFrame:
    """Assign offsets round-robin across tasks, so that no task needs another's row count."""
    spark = messages.sparkSession
    num_tasks = max(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    return messages.coalesce(num_tasks).withColumn(
        "msg_offset",
        start_offset + row_index_in_partition() * num_tasks + spark_partition_id(),
    )


class FolderTopic:
    """A topic stored as Parquet files. Named batches are written exactly once.

    If ``partitions`` is set, messages are hash-partitioned by key. ``carried`` is the DDL schema of extra
    columns stored with each message, and ``options`` are passed to Spark's file stream source.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        options: Mapping[str, str] | None = None,
        partitions: int | None = None,
        carried: str = "",
    ):
        if partitions is not None and partitions < 1:
            raise ValueError("a topic needs at least one partition")
        self.spark = spark
        self.folder = CommitFolder(spark, path)
        self.partitions = partitions
        base_schema = PARTITIONED_MESSAGE_SCHEMA if partitions else MESSAGE_SCHEMA
        self._schema = StructType.fromDDL(
            f"{base_schema}, {carried}" if carried else base_schema
        )
        self._stream_options = dict(options or {})

    def read(self, start_offset: int | None = None) -> DataFrame:
        """Read all messages, or only those from ``start_offset`` onward without listing older commits."""
        if start_offset is None:
            paths = [
                f"{self.folder.path}/{segment}"
                for segment in self.folder.names("segment=*")
            ]
        else:
            paths = list(
                map(
                    self.folder.path_of,
                    takewhile(
                        lambda commit: commit.mark > start_offset, self.folder.commits()
                    ),
                )
            )
        if not paths:
            return empty_dataframe(self.spark, self._schema)
        with scoped_settings(self.spark, get_file_listing_settings(self.spark)):
            messages = self.spark.read.schema(self._schema).parquet(
                *paths, recursiveFileLookup=True
            )
        return (
            messages
            if start_offset is None
            else messages.filter(col("msg_offset") >= start_offset)
        )

    def next_offset(self) -> int:
        """Return an offset greater than all assigned offsets and no greater than any assigned later."""
        last_commit = self.folder.last()
        return last_commit.mark if last_commit else 0

    def read_stream(self) -> DataFrame:
        reader = self.spark.readStream.schema(self._schema).options(
            recursiveFileLookup=True, **self._stream_options
        )
        return reader.parquet(f"{self.folder.path}/segment=*")

    def publish(self, messages: DataFrame, name: str | None = None) -> bool:
        """Publish messages from the next offset. Those with a ``msg_offset`` keep their offset and partition."""

        def write(path: str) -> int:
            start_offset = self.next_offset()
            observation = Observation()
            with_offsets = self._placed(messages, start_offset).withColumn(
                "record_time", _record_time_or_now(messages)
            )
            records = with_offsets.select(
                *(col(field.name).cast(field.dataType) for field in self._schema)
            )
            records.observe(
                observation, F.max("msg_offset").alias("greatest")
            ).write.options(**COMMIT_OPTIONS).parquet(path)
            max_offset = observation.get["greatest"]
            return (
                start_offset
                if max_offset is None
                else max(start_offset, max_offset + 1)
            )

        return self.folder.add(name or uuid.uuid4().hex, write)

    def _placed(self, messages: DataFrame, start_offset: int) -> DataFrame:
        if "msg_offset" in messages.columns:
            if (
                "partition_id" in messages.columns
                and "partition_id" not in self._schema.names
            ):
                raise ValueError(
                    "offsets of several partitions would clash in a topic that has only one"
                )
            return with_partition_id(messages)
        with_offsets = _assign_offsets(messages, start_offset)
        partition_key = (
            "message_key" if "message_key" in messages.columns else "msg_offset"
        )
        return with_offsets.withColumn(
            "partition_id", pmod(xxhash64(partition_key), lit(self.partitions or 1))
        )


class KafkaTopic:
    """A Kafka topic with at-least-once publishing. Requires Spark's Kafka connector.

    ``options`` are passed to the connector, for example ``kafka.security.protocol``,
    ``maxOffsetsPerTrigger``, or ``startingOffsets=latest`` to make a new stream skip the backlog.
    """

    def __init__(
        self,
        spark: SparkSession,
        servers: str,
        topic: str,
        options: Mapping[str, str] | None = None,
    ):
        if not servers or not topic:
            raise ValueError("a Kafka topic needs servers and a name")
        self.spark = spark
        self.topic = topic
        self.options = {
            "kafka.bootstrap.servers": servers,
            "includeHeaders": "true",
            **(options or {}),
        }

    def read(self) -> DataFrame:
        options = {
            **self.options,
            "subscribe": self.topic,
            "startingOffsets": "earliest",
        }
        return from_kafka_records(self.spark.read.load(format="kafka", **options))

    def read_stream(self) -> DataFrame:
        options = {
            "startingOffsets": "earliest",
            **self.options,
            "subscribe": self.topic,
        }
        return from_kafka_records(self.spark.readStream.load(format="kafka", **options))

    def publish(self, messages: DataFrame, name: str | None = None) -> bool:
        records = to_kafka_records(messages)
        records.write.save(
            format="kafka", mode="append", topic=self.topic, **self.options
        )
        return True


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages, using the time header and falling back to the Kafka timestamp."""
    header = get(F.filter("headers", lambda entry: entry["key"] == _TIME_HEADER), 0)
    header_time = timestamp_micros(header["value"].cast("string").try_cast("bigint"))
    return records.select(
        col("partition").cast("bigint").alias("partition_id"),
        col("offset").alias("msg_offset"),
        coalesce(header_time, "timestamp").alias("record_time"),
        col("value").alias("payload"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to records for the Kafka connector."""
    key = col("message_key") if "message_key" in messages.columns else lit(None)
    encoded_time = (
        unix_micros(_record_time_or_now(messages)).cast("string").cast("binary")
    )
    return messages.select(
        key.cast("binary").alias("key"),
        col("payload").cast("binary").alias("value"),
        array(
            struct(lit(_TIME_HEADER).alias("key"), encoded_time.alias("value"))
        ).alias("headers"),
    )


def open_topic(spark: SparkSession, uri: str, must_exist: bool = False) -> Topic:
    """Open the topic at ``kafka://host:port[,host:port]/name[?option=value]`` or ``folder[?partitions=n]``.

    A missing directory is treated as an empty topic unless ``must_exist`` is set.
    """
    if not uri.startswith("kafka://"):
        path, _, partitions = uri.partition("?partitions=")
        if must_exist and not Folder(spark, path).exists():
            raise FileNotFoundError(f"no topic at {path!r}")
        return FolderTopic(
            spark, path, partitions=int(partitions) if partitions else None
        )
    parts = urlsplit(uri)
    return KafkaTopic(
        spark, parts.netloc, parts.path.lstrip("/"), dict(parse_qsl(parts.query))
    )
