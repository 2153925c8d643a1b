"""Shared Spark helpers for corpus operators: document keys, checkpoints and training samples."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    pmod,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hitmill.llm.arrays import CHUNK_BYTES, iter_chunks
from hitmill.session import scoped_settings, make_work_folder_path

KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"
MAX_BROADCAST_BYTES = 32 << 20

_CHECKPOINT_CONFIG = {
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.block.size": 16 << 20,
    # Shuffle files are no longer needed once the checkpoint is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": True,
    # Spark estimates table size from files, which can be 20x smaller than the data. Broadcast by row count instead.
    "spark.sql.autoBroadcastJoinThreshold": -1,
}
_checkpoints: ContextVar[list[str]] = ContextVar("steps")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def documents(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with an operator's internal columns."""
    return docs.select(
        col("doc_id").cast("bigint").alias("doc_id"), text_or_empty().alias("text")
    )


def document_key() -> Column:
    """Build the non-null composite key (id and text hash) used to join results back to documents."""
    return struct(
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def digest(value: Column | str) -> Column:
    """Hash a string or binary column to 128 bits, enough to make collisions negligible in any corpus."""
    return unhex(substring(sha2(value, 256), 1, 32))


def keyed(docs: DataFrame) -> DataFrame:
    """Select each document's join ``key`` and ``text``."""
    return docs.select(document_key().alias("key"), text_or_empty().alias("text"))


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select the join ``key`` and nest all input columns in a ``row`` struct to avoid name collisions."""
    return docs.select(document_key().alias("key"), struct("*").alias("row"))


def stored(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to Parquet in the shared work folder, so that it survives executor loss.

    Per-key aggregates are also checkpointed before being joined back to their rows. Spark optimizes a
    skewed join only if both sides read directly from a shuffle, which an intervening aggregate prevents.
    """
    spark = df.sparkSession
    path = make_work_folder_path(spark, "corpus")
    with scoped_settings(spark, _CHECKPOINT_CONFIG):
        df.write.parquet(path)
    _checkpoints.get([]).append(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def keeping_last_step(spark: SparkSession) -> Iterator[None]:
    """On successful exit, delete the checkpoints ``stored`` wrote in the block, except the last (its result)."""
    checkpoint_paths: list[str] = []
    token = _checkpoints.set(checkpoint_paths)
    try:
        yield
    finally:
        _checkpoints.reset(token)
    for path in map(spark._jvm.org.apache.hadoop.fs.Path, checkpoint_paths[:-1]):
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    _checkpoints.get([]).extend(checkpoint_paths[-1:])


def broadcast_if_small(df: DataFrame, row_bytes: int) -> DataFrame:
    """Hint a broadcast join if row count times ``row_bytes`` is within the limit, otherwise a sort-merge join."""
    return (
        broadcast(df)
        if df.count() * row_bytes <= MAX_BROADCAST_BYTES
        else hint_shuffle_join(df)
    )


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a checkpoint that grows with the corpus.

    Auto-broadcast is already disabled for joins executed inside ``stored``.
    """
    return df.hint("merge")


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Mapping],
    schema: str,
    size: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func``, which returns the output columns, to each chunk of about ``size`` bytes of ``text``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, size):
            yield pa.RecordBatch.from_pydict(func(chunk), arrow_schema)

    return df.mapInArrow(process_partition, schema)


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string modulo ``n_folds`` equals ``fold``. False for null ids."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % n_folds == fold, lit(False)
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for a hash-based sample of up to ``max_rows`` labelled documents.

    Null ids and labels are dropped. Rows are deduplicated by id, taking the maximum label and text.
    """
    docs = documents(docs)
    targets = labels.select(
        col("doc_id").cast("bigint"),
        (col("label").cast("int") > 0).cast("int").alias("label"),
    )
    targets = stored(
        targets.dropna()
        .join(docs, "doc_id")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    sample_key = pmod(xxhash64("doc_id"), lit(1 << 52)) / (1 << 52)
    # Prefilter so that the final sort stays close to the sample size, regardless of the number of upstream tasks.
    candidates = targets.where(sample_key * targets.count() < 1.2 * max_rows + 100)
    sampled_labels = broadcast(candidates.orderBy(sample_key, "doc_id").limit(max_rows))
    return (
        docs.join(sampled_labels, "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )
