"""Start, monitor and stop the streaming queries of a job."""

from __future__ import annotations

import math
import threading
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hitmill.session import (
    get_file_listing_settings,
    scoped_settings,
    get_shuffle_partitions,
)
from hitmill.sources.folders import Folder

# Writes a micro-batch under a name that is stable across retries (an idempotency key). Returns False
# if that name was already committed and the batch was therefore not evaluated.
BatchWriter = Callable[[DataFrame, str], bool]

NO_DATA_BATCHES_CONF = "spark.sql.streaming.noDataMicroBatches.enabled"

_START_LOCK = threading.Lock()
_POLL_SECONDS = 1
_BYTES_PER_STATE_PARTITION = 512 * 1024

_ROCKSDB_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamSettings:
    """Configuration for a streaming job.

    Attributes:
        checkpoint: shared directory for offsets and state; reusing it resumes the job.
        follow: run continuously, instead of stopping after the input available at startup.
        interval: processing-time trigger interval, used when ``follow`` is set.
        lateness: watermark delay, i.e. how long after its end a window still accepts requests.
        state_partitions: number of state partitions, fixed by the first run; defaults to the shuffle partition count.
        state_on_disk: keep state in RocksDB, so that it can exceed executor memory.
    """

    checkpoint: str
    follow: bool = False
    interval: str = "0 seconds"
    lateness: str = "5 seconds"
    state_partitions: int | None = None
    state_on_disk: bool = True


def estimate_state_partitions(spark: SparkSession, input_bytes: int) -> int:
    """Estimate the state partition count from the input size. Each partition writes a file per batch, even if empty."""
    max_partitions = max(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    return max(
        1, min(max_partitions, math.ceil(input_bytes / _BYTES_PER_STATE_PARTITION))
    )


class StreamJob:
    """A group of streaming queries that succeed or fail together. Exiting a ``with`` block stops them."""

    def __init__(
        self,
        settings: StreamSettings,
        session_settings: Mapping[str, object] | None = None,
    ):
        self.settings = settings
        self.queries: list[StreamingQuery] = []
        self._own_session_settings = dict(session_settings or {})

    def start(
        self, name: str, stream: DataFrame, output_mode: str, batch_writer: BatchWriter
    ) -> StreamJob:
        """Start an additional query that passes each micro-batch of ``stream`` to ``batch_writer``."""
        job_id = self.identity(stream.sparkSession)

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            if not batch_writer(batch, f"{name}-{job_id}-{batch_id}"):
                # A retried batch must still be evaluated so that its state is committed.
                batch.write.save(format="noop", mode="append")

        return self._start(
            name,
            stream.sparkSession,
            stream.writeStream.foreachBatch(write_batch),
            output_mode,
        )

    def start_appending(
        self, name: str, stream: DataFrame, path: str, *partition_by: str
    ) -> StreamJob:
        """Start an additional query that appends each row of ``stream`` to a Parquet table exactly once."""
        writer = (
            stream.writeStream.format("parquet")
            .option("path", path)
            .partitionBy(*partition_by)
        )
        return self._start(name, stream.sparkSession, writer, "append")

    def catch_up(self) -> None:
        """Block until all available input has been processed."""
        for query in self.queries:
            query.processAllAvailable()

    def wait(self, should_continue: Callable[[], bool] = lambda: True) -> None:
        """Block until all queries terminate. If one fails, stop the others and raise its error.

        ``should_continue`` is polled every few seconds; returning False stops the job.
        """
        with self:
            active_queries = self.queries
            while active_queries and should_continue():
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(_POLL_SECONDS)
                ]

    def stop(self) -> None:
        for query in self.queries:
            query.stop()

    def __enter__(self) -> StreamJob:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self.stop()

    def _start(
        self, name: str, spark: SparkSession, writer: DataStreamWriter, output_mode: str
    ) -> StreamJob:
        if self.settings.follow:
            writer = writer.trigger(processingTime=self.settings.interval)
        else:
            writer = writer.trigger(availableNow=True)
        checkpoint = f"{self.settings.checkpoint}/{name}"
        try:
            # A query copies the session configuration when it starts.
            with _START_LOCK, scoped_settings(
                spark,
                get_file_listing_settings(spark) | self._session_settings(output_mode),
            ):
                self.queries.append(
                    writer.start(outputMode=output_mode, checkpointLocation=checkpoint)
                )
        except BaseException:
            self.stop()
            raise
        return self

    def identity(self, spark: SparkSession) -> str:
        """Get or create the job ID stored in the checkpoint, which keeps batch names unique across jobs."""
        checkpoint_folder = Folder(spark, self.settings.checkpoint)
        job_id = checkpoint_folder.last_name("job_*")
        if job_id is None:
            job_id = f"job_{uuid.uuid4().hex[:12]}"
            checkpoint_folder.make(job_id)
        return job_id

    def _session_settings(self, output_mode: str) -> dict[str, object]:
        conf: dict[str, object] = {
            # With a single stateful operator per query, the watermark for dropping late rows reflects
            # all previous batches. Otherwise it lags by one batch and depends on timing.
            "spark.sql.streaming.statefulOperator.allowMultiple": "false",
            # Closed windows are evicted from state in the next batch. A no-data batch is only
            # needed if windows are emitted on close (append mode), or if the job is about to stop.
            NO_DATA_BATCHES_CONF: output_mode == "append" or not self.settings.follow,
            **self._own_session_settings,
        }
        if self.settings.state_partitions:
            conf["spark.sql.shuffle.partitions"] = self.settings.state_partitions
        return {**conf, **_ROCKSDB_CONF} if self.settings.state_on_disk else conf
