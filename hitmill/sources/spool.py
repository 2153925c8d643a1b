"""Read the spool, a flat directory where the web server writes one file per request.

Files are read in full, without parsing, as ``(file_name, record_time, payload)``. The record time is the
file's modification time truncated to milliseconds. Names that start with ``.`` or ``_``, or end with
``._COPYING_``, are ignored, so a writer can stage a file under such a name and rename it when complete.

Spark's file sources keep every file's status on the driver, which here would mean one per request.
To avoid that, file names are listed into a DataFrame and the executors stat and read the files.
"""

from __future__ import annotations

import hashlib
import os
import sys
from collections.abc import Iterator
from contextlib import suppress
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import timestamp_millis
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from hitmill.sources.folders import Folder

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPOOL_SCHEMA = "file_name string, record_time timestamp, payload binary"
NAME_SCHEMA = "file_name string"

_NAMES_PER_BATCH = 10_000
_BYTES_PER_BATCH = 8 << 20
_FILE_COLUMNS = pa.schema(
    {"file_name": pa.string(), "millis": pa.int64(), "payload": pa.binary()}
)


class Spool:
    """Reads a spool directory without modifying or deleting its files."""

    def __init__(self, spark: SparkSession, path: str):
        if not path or not (folder := Folder(spark, path)).exists():
            raise FileNotFoundError(f"no spool folder at {path!r}")
        self.spark = spark
        self.path = folder.qualified_path()
        scheme, location = folder.resolved_path().split(":", 1)
        self._address = (
            location
            if scheme == "file"
            else f"{scheme.replace('s3a', 's3')}:{quote(location, safe='/:@')}"
        )

    def listing(self) -> DataFrame:
        """Return each entry's ``file_name``. A single task streams the names, with no per-file status lookups."""
        address = self._address
        return self.spark.range(1, numPartitions=1).mapInArrow(
            lambda batches: (
                name_batch
                for _ in batches
                for name_batch in _iter_name_batches(address)
            ),
            NAME_SCHEMA,
        )

    def listing_stream(self) -> DataFrame:
        """Return a stream that emits the full ``listing`` as a batch whenever a file name is added or removed."""
        self.spark.dataSource.register(_ListingSource)
        return self.spark.readStream.load(
            format=_ListingSource.name(), address=self._address
        )

    def read(
        self, listing: DataFrame | None = None, include_empty: bool = False
    ) -> DataFrame:
        """Read the files currently in the spool, restricted to those in ``listing`` if given."""
        return self._fetch(listing, filled=True, empty=include_empty)

    def read_empty(self, listing: DataFrame | None = None) -> DataFrame:
        """Like ``read``, but return only the zero-byte files, without opening them."""
        return self._fetch(listing, filled=False, empty=True)

    def _fetch(self, listing: DataFrame | None, filled: bool, empty: bool) -> DataFrame:
        address = self._address

        def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            file_system, folder = fs.FileSystem.from_uri(address)
            for batch in batches:
                entries = file_system.get_file_info(
                    [f"{folder}/{name}" for name in batch["file_name"].to_pylist()]
                )
                selected_files = [
                    entry
                    for entry in entries
                    if entry.is_file and (filled if entry.size else empty)
                ]
                yield from _iter_file_batches(file_system, selected_files)

        return (
            (self.listing() if listing is None else listing)
            .repartition(self.spark.sparkContext.defaultParallelism, "file_name")
            .mapInArrow(read_files, "file_name string, millis bigint, payload binary")
            .select(
                "file_name", timestamp_millis("millis").alias("record_time"), "payload"
            )
        )


class _ListingSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "hitmill_spool_listing"

    def schema(self) -> str:
        return NAME_SCHEMA

    def streamReader(self, schema: object) -> DataSourceStreamReader:
        return _ListingReader(self.options["address"])


class _ListingReader(DataSourceStreamReader):
    """Uses a checksum of the file names as its offset, so the offset stays small regardless of the file count."""

    def __init__(self, address: str):
        self._address = address

    def initialOffset(self) -> dict:
        return {"names": hex(0)}

    def latestOffset(self) -> dict:
        digests = (
            hashlib.blake2b(name.encode(), digest_size=16).digest()
            for name in _list_file_names(self._address)
        )
        return {"names": hex(sum(map(int.from_bytes, digests)))}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [InputPartition(0)]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        return _iter_name_batches(self._address)


def _list_file_names(address: str) -> Iterator[str]:
    file_system, folder = fs.FileSystem.from_uri(address)
    if isinstance(file_system, fs.LocalFileSystem):
        names = (
            entry.name.decode(errors="replace") for entry in os.scandir(folder.encode())
        )
    else:
        # PyArrow cannot list a remote directory incrementally.
        names = (
            entry.base_name
            for entry in file_system.get_file_info(fs.FileSelector(folder))
        )
    return (
        name
        for name in names
        if not name.startswith((".", "_")) and not name.endswith("._COPYING_")
    )


def _iter_name_batches(address: str) -> Iterator[pa.RecordBatch]:
    for names in batched(_list_file_names(address), _NAMES_PER_BATCH):
        yield pa.record_batch({"file_name": pa.array(names, pa.string())})


def _iter_file_batches(
    file_system: fs.FileSystem, entries: list[fs.FileInfo]
) -> Iterator[pa.RecordBatch]:
    rows, batch_bytes = [], 0
    for entry in entries:
        # The spool's owner may delete relayed files at any time.
        with suppress(FileNotFoundError):
            payload = _read_file_bytes(file_system, entry.path) if entry.size else b""
            rows.append(
                {
                    "file_name": entry.base_name,
                    "millis": entry.mtime_ns // 1_000_000,
                    "payload": payload,
                }
            )
            batch_bytes += len(payload)
        if batch_bytes >= _BYTES_PER_BATCH:
            yield pa.RecordBatch.from_pylist(rows, _FILE_COLUMNS)
            rows, batch_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, _FILE_COLUMNS)


def _read_file_bytes(file_system: fs.FileSystem, path: str) -> bytes:
    with file_system.open_input_file(path) as file:
        return file.read()
