"""Spark session configuration and helpers for materializing intermediate results on shared storage."""

from __future__ import annotations

import math
import re
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
ROWS_PER_TASK = 250_000

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Requests compress to about 12 bytes each, so even a small split justifies its own task.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs share their decoding code. These settings let Spark compile it once rather than once per stream.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of every column makes large plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a SparkSession tuned for these jobs. Results do not depend on this tuning or the session time zone."""
    builder = SparkSession.builder.appName("hitmill")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


@contextmanager
def scoped_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Apply SQL settings within a ``with`` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_task_count(rows: DataFrame, row_count: int | None = None) -> int:
    """Return the task count for an in-memory stage: one per ``ROWS_PER_TASK`` rows, and at least one per core.

    Counts ``rows`` unless ``row_count`` is provided. Spark's default sizing uses compressed bytes,
    which would assign millions of requests to a single task.
    """
    if row_count is None:
        row_count = rows.count()
    return max(
        rows.sparkSession.sparkContext.defaultParallelism,
        math.ceil(row_count / ROWS_PER_TASK),
    )


def get_file_listing_settings(spark: SparkSession) -> dict[str, object]:
    """Return settings that list many small directories with one task per core instead of one per directory."""
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": spark.sparkContext.defaultParallelism
    }


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="hitmill-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def make_work_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``rows`` within a ``with`` block, giving Spark accurate size statistics for broadcast joins."""
    rows.persist()
    try:
        rows.write.save(format="noop", mode="append")
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def counted(rows: DataFrame) -> Iterator[int]:
    """Cache ``rows`` like ``cached``, but yield the row count."""
    rows.persist()
    try:
        yield rows.count()
    finally:
        rows.unpersist()


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_table(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet so Spark has accurate size statistics.

    A checkpoint inherits the size estimate of its source plan. In iterative self-joins, that
    estimate compounds with every iteration until computing the estimate alone takes minutes.
    """
    path = make_work_folder_path(rows.sparkSession, "rows")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_bucketed(
    rows: DataFrame, num_partitions: int, *join_keys: str
) -> DataFrame:
    """Materialize ``rows`` partitioned and sorted by ``join_keys`` so later joins avoid a shuffle and sort."""
    # Disable AQE because checkpointing an adaptive plan loses its output partitioning.
    with scoped_settings(rows.sparkSession, {"spark.sql.adaptive.enabled": False}):
        return materialize(
            rows.repartition(num_partitions, *join_keys).sortWithinPartitions(
                *join_keys
            )
        )
