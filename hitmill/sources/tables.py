"""File-backed tables that support append, replace and upsert.

Every write is a single ``CommitFolder`` commit. Nothing is overwritten in place, so a job can read
the table it is writing, and a failed write leaves the previous data intact. Writes with a
``name`` are idempotent: repeating one returns False and changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Mapping
from itertools import islice, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from hitmill.sources.folders import COMMIT_OPTIONS, Commit, CommitFolder

COMPACTION_THRESHOLD = 16

_SNAPSHOT_PREFIX = "whole-"
_PART_PREFIX = "part-"


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows to be empty."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(*null_columns).limit(0)


class Table:
    """A table with a declared schema, optionally partitioned by one column."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str | None = None,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.folder = CommitFolder(spark, path)
        self.schema = StructType.fromDDL(schema)
        self.partition_by = partition_by
        self._format = file_format
        self._options = dict(options or {})

    def append(self, df: DataFrame, name: str | None = None) -> bool:
        """Append ``df`` to the table."""
        return self._write(df, _PART_PREFIX, name)

    def replace(self, df: DataFrame, name: str | None = None) -> bool:
        """Replace the table's contents by writing ``df`` as a new snapshot."""
        return self._write(df, _SNAPSHOT_PREFIX, name)

    def read(self) -> DataFrame:
        """Read the table's current contents. Later writes do not affect the returned DataFrame."""
        return self.read_commits(self.current_commits())

    def read_commits(self, commits: Iterable[Commit]) -> DataFrame:
        """Read the rows written by the given commits."""
        return self._load([self.folder.path_of(commit) for commit in commits])

    def current_commits(self) -> list[Commit]:
        """Return the latest snapshot, if any, and all subsequent commits, oldest first."""
        commits = []
        for commit in self.folder.commits():
            commits.append(commit)
            if commit.name.startswith(_SNAPSHOT_PREFIX):
                break
        return commits[::-1]

    def consume(
        self, checkpoint: str, handler: Callable[[DataFrame, str], None]
    ) -> None:
        """Call ``handler`` with the rows and name of each commit in order, resuming from ``checkpoint``."""
        checkpoint_log = CommitFolder(self.spark, checkpoint)
        last_processed = checkpoint_log.last()
        for commit in sorted(
            takewhile(
                lambda c: not last_processed or c > last_processed,
                self.folder.commits(),
            )
        ):
            handler(self.read_commits([commit]), commit.name)
            checkpoint_log.make(commit.folder_name)

    def compact(self, max_commits: int = COMPACTION_THRESHOLD) -> None:
        """Rewrite the table as a single snapshot if a read spans more than ``max_commits`` commits."""
        if len(self.current_commits()) > max_commits:
            self.replace(self.read().hint("rebalance"))
            self.drop_outdated()

    def drop_outdated(self) -> None:
        """Delete data written by this instance that predates the previous snapshot.

        The previous table version is retained for readers that are still using it.
        """
        for previous_snapshot in islice(
            self.folder.commits(f"{_SNAPSHOT_PREFIX}*"), 1, 2
        ):
            self.folder.drop_own_before(previous_snapshot.number)

    def _write(self, df: DataFrame, prefix: str, name: str | None) -> bool:
        def write(path: str) -> None:
            writer = df.select(
                *(col(field.name).cast(field.dataType) for field in self.schema)
            ).write
            writer.options(**COMMIT_OPTIONS).save(
                path, self._format, partitionBy=self.partition_by, **self._options
            )

        return self.folder.add(prefix + (name or uuid.uuid4().hex), write)

    def _load(self, paths: list[str]) -> DataFrame:
        if not paths:
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.options(basePath=self.folder.path, **self._options)
        return reader.load(paths, self._format, self.schema).select(*self.schema.names)


class PartitionedTable(Table):
    """A table whose partitions are overwritten independently. Reads use the latest version of each partition."""

    def __init__(self, spark: SparkSession, path: str, schema: str, partition_by: str):
        super().__init__(spark, path, schema, partition_by)

    def replace_partitions(self, df: DataFrame, name: str | None = None) -> bool:
        """Atomically replace the partitions present in ``df``, leaving the others unchanged."""
        return self._write(df, _PART_PREFIX, name)

    def append(self, df: DataFrame, name: str | None = None) -> bool:
        raise TypeError("partitions of this table are replaced, not appended to")

    def read(self) -> DataFrame:
        latest_paths = {}
        for commit in self.current_commits():
            for partition in self.folder.names(
                f"{commit.folder_name}/{self.partition_by}=*"
            ):
                latest_paths[partition] = f"{self.folder.path_of(commit)}/{partition}"
        return self._load(list(latest_paths.values()))


class UpsertTable(Table):
    """A keyed merge-on-read table for streams. Upsert cost scales with batch size rather than table size.

    ``merge`` reduces rows of the table's schema to one per key, and must give the same result
    regardless of how the rows are batched. Upserts are stored as deltas and merged at read time.
    The table is compacted once a read spans more than ``compact_after`` commits.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
        compact_after: int = COMPACTION_THRESHOLD,
    ):
        super().__init__(spark, path, schema)
        self._merge = merge
        self._compact_after = compact_after

    def upsert(self, df: DataFrame, name: str) -> bool:
        """Merge ``df`` into the table. Return False if ``name`` has already been committed."""
        if not self.append(self._merge(df), name):
            return False
        self.compact(self._compact_after)
        return True

    def read(self) -> DataFrame:
        return self._merge(super().read()).select(*self.schema.names)

    def look_up(self, keys: DataFrame) -> DataFrame:
        """Return the rows for ``keys``. With few keys, the rest of the table is neither merged nor shuffled."""
        return self._merge(super().read().join(keys, keys.columns, "left_semi")).select(
            *self.schema.names
        )
