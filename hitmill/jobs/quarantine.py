"""Quarantine invalid request messages that the metrics would otherwise count with default values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from hitmill.model import PARTITIONED_MESSAGE_SCHEMA
from hitmill.operators.partitions import with_partition_id
from hitmill.operators.records import VERDICT_OK, with_validation_verdict
from hitmill.sources.tables import Table


class QuarantineSink:
    """Writes accepted and quarantined messages to separate partitions in a single pass and commit."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = Table(
            spark,
            path,
            f"{PARTITIONED_MESSAGE_SCHEMA}, verdict string, outcome string",
            "outcome",
        )

    def screen(self, messages: DataFrame, batch_name: str) -> bool:
        """Validate messages and append them unmodified, with verdict and outcome. Idempotent per ``batch_name``."""
        outcome = when(col("verdict") == VERDICT_OK, "accepted").otherwise("quarantine")
        return self._table.append(
            with_validation_verdict(with_partition_id(messages)).withColumn(
                "outcome", outcome
            ),
            batch_name,
        )

    def accepted(self) -> DataFrame:
        return self._with_outcome("accepted")

    def quarantined(self) -> DataFrame:
        return self._with_outcome("quarantine")

    def _with_outcome(self, outcome: str) -> DataFrame:
        return self._table.read().filter(col("outcome") == outcome).drop("outcome")
