"""Replay stored messages to a streaming job in arrival order, one batch at a time."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from hitmill.sources.folders import Folder
from hitmill.sources.topics import FolderTopic


def _delivery_index(messages: DataFrame, num_deliveries: int) -> Column:
    min_offset, max_offset = messages.agg(
        F.min("msg_offset"), F.max("msg_offset")
    ).first()
    index = lit(0)
    if min_offset is not None:
        for delivery in range(1, num_deliveries):
            previous_end_offset = (
                min_offset
                + (delivery * (max_offset - min_offset + 1) - 1) // num_deliveries
            )
            index += (col("msg_offset") > previous_end_offset).cast("int")
    return index


class Replay:
    """Splits messages into deliveries (batches) that cover equal offset ranges.

    A job reads ``topic``, which is initially empty. Each iteration atomically publishes the
    next delivery to the topic and yields its index.
    """

    def __init__(self, messages: DataFrame, folder: str, num_deliveries: int):
        spark = messages.sparkSession
        self.topic = FolderTopic(spark, f"{folder}/topic")
        self.topic.folder.make()
        self._waiting = Folder(spark, f"{folder}/waiting")
        self._numbers = iter(range(num_deliveries))
        indexed_messages = messages.withColumn(
            "delivery", _delivery_index(messages, num_deliveries)
        )
        indexed_messages.write.partitionBy("delivery").parquet(self._waiting.path)

    def __iter__(self) -> Iterator[int]:
        return self

    def __next__(self) -> int:
        index = next(self._numbers)
        for name in self._waiting.names(f"delivery={index}"):
            self.topic.folder.add_written(
                f"delivery-{index}", f"{self._waiting.path}/{name}"
            )
        return index
