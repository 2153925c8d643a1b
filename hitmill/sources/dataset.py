"""Read input tables from a directory of Parquet files or directories named ``<table>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from hitmill.functions.agents import AGENT_RULE_SCHEMA, AgentRules
from hitmill.model import MESSAGE_SCHEMA, PARTITIONED_MESSAGE_SCHEMA
from hitmill.sources.folders import Folder

REQUEST_LOG_SCHEMA = (
    "log_seq bigint, record_time timestamp, http_version string, user_agent string, "
    "source_ip string, content_type string, content_length int"
)
RAW_REQUEST_SCHEMA = (
    "request_id string, received_at timestamp, http_version string, remote_addr string, "
    "headers array<struct<header_name string, header_value string>>"
)

TABLE_SCHEMAS = {
    "raw_requests": RAW_REQUEST_SCHEMA,
    "spool_files": "file_name string, modified_at timestamp, payload binary",
    "ingress_messages": MESSAGE_SCHEMA,
    "request_log": REQUEST_LOG_SCHEMA,
    "drill_requests": REQUEST_LOG_SCHEMA.replace("log_seq", "drill_seq"),
    "metric_messages": MESSAGE_SCHEMA,
    "ingress_partitions": PARTITIONED_MESSAGE_SCHEMA,
    "metric_partitions": PARTITIONED_MESSAGE_SCHEMA,
    "agent_rules": AGENT_RULE_SCHEMA,
    "trial_agent_rules": AGENT_RULE_SCHEMA,
    "source_labels": "source_ip string, is_automated boolean, held_out boolean",
    "network_blocks": "block_id bigint, block_cidr string, network_name string",
}


class Dataset:
    """Reads the input tables with their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._rules: dict[str, AgentRules] = {}

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """Read a table as a batch DataFrame."""
        return self.spark.read.schema(TABLE_SCHEMAS[table]).parquet(self.path(table))

    def read_stream(self, table: str) -> DataFrame:
        """Read a table as a stream, with all rows available from the start."""
        path = self.path(table)
        if not Folder(self.spark, path).exists():
            # The file stream source accepts a directory or a glob, but not a plain file path.
            path = f"{self.folder}/{{{table}}}.parquet"
        return self.spark.readStream.schema(TABLE_SCHEMAS[table]).parquet(path)

    def size(self, table: str) -> int:
        """Return the size of a table in bytes."""
        return Folder(self.spark, self.path(table)).size()

    def rules(self, table: str = "agent_rules") -> AgentRules:
        """Return the browser classifier defined by a rule table, cached after the first call."""
        if table not in self._rules:
            self._rules[table] = AgentRules.from_table(self.read(table))
        return self._rules[table]


@dataclass(frozen=True)
class TableBackedTopic:
    """Exposes a table of messages as a read-only topic."""

    dataset: Dataset
    table: str

    def read(self) -> DataFrame:
        return self.dataset.read(self.table)

    def read_stream(self) -> DataFrame:
        return self.dataset.read_stream(self.table)
