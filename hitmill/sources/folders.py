"""Directory operations and atomic commits on any file system that Spark supports."""

from __future__ import annotations

import re
import threading
import uuid
import zlib
from collections.abc import Callable, Iterator
from fnmatch import fnmatchcase
from typing import NamedTuple

from pyspark.sql import SparkSession

COMMITS_PER_SEGMENT = 1000
# The rename already marks a commit as complete. A _SUCCESS marker would only add a file for every reader to list.
COMMIT_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


class Folder:
    """A path accessed through the session's Hadoop file system and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        if not path:
            raise ValueError("a folder needs a path")
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _at(self, name: str = ""):
        return self._hadoop_path(f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether the path exists and is a directory."""
        return self._files.isDirectory(self._at())

    def size(self) -> int:
        """Return the total size in bytes of the files at or under the path."""
        return self._files.getContentSummary(self._at()).getLength()

    def qualified_path(self) -> str:
        """Return the absolute path including its scheme, as Spark reports it."""
        return self._files.makeQualified(self._at()).toString()

    def names(self, pattern: str) -> Iterator[str]:
        """Return the names of the entries matching a glob pattern, in descending order."""
        statuses = self._files.globStatus(self._at(pattern)) or []
        return (statuses[i].getPath().getName() for i in reversed(range(len(statuses))))

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching a glob pattern, or None."""
        return next(self.names(pattern), None)

    def resolved_path(self) -> str:
        """Return the qualified path with symlinks and mount points resolved."""
        return self._files.resolvePath(self._at()).toString()

    def make(self, name: str = "") -> None:
        """Create the directory, or the subdirectory ``name`` if given."""
        self._files.mkdirs(self._at(name))


class Commit(NamedTuple):
    """A completed write to a ``CommitFolder``. ``mark`` is writer-defined metadata, such as the next offset."""

    number: int
    name: str
    mark: int = 0

    @property
    def segment(self) -> str:
        return f"segment={self.number // COMMITS_PER_SEGMENT:016d}"

    @property
    def folder_name(self) -> str:
        return f"{self.segment}/commit={self.number:019d}-{self.mark}-{self.name}"

    @classmethod
    def parse(cls, folder_name: str) -> Commit:
        number, mark, name = folder_name.removeprefix("commit=").split("-", 2)
        return cls(int(number), name, int(mark))


class CommitFolder(Folder):
    """A log of atomic commits, each stored as a numbered, named subdirectory.

    A commit is written to a hidden staging directory and renamed when complete, so a lost executor
    or a crashed job never exposes a partial write. Committing an existing name is a no-op, which
    makes batch retries idempotent. Only one process may write to the directory at a time; its
    threads may share this instance.

    The cost of a commit is independent of the number of commits. Commits are grouped into segments,
    which can be expired as a unit. Empty markers track the names in use and the latest commit.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._adding = threading.RLock()
        self._last: Commit | None = None
        self._made_here: set[Commit] = set()

    def commits(self, pattern: str = "*") -> Iterator[Commit]:
        """Yield the commits whose name matches a glob pattern, newest first. Segments are listed lazily."""
        for segment in self.names("segment=*"):
            for commit in map(Commit.parse, self.names(f"{segment}/commit=*")):
                if fnmatchcase(commit.name, pattern):
                    yield commit

    def last(self) -> Commit | None:
        """Return the latest commit. The result is cached until another writer commits."""
        with self._adding:
            if not (
                self._last
                and self._files.exists(self._at(_head_marker_path(self._last)))
            ):
                self._last = next(self.commits(), None)
            return self._last

    def path_of(self, commit: Commit) -> str:
        return f"{self.path}/{commit.folder_name}"

    def has(self, name: str) -> bool:
        """Return whether ``name`` has already been committed."""
        if not re.fullmatch(r"[A-Za-z0-9_.-]+", name):
            raise ValueError(
                f"a commit name consists of letters, digits and _.-, unlike {name!r}"
            )
        last_commit = self.last()
        return bool(last_commit and last_commit.name == name) or self._files.exists(
            self._at(_name_marker_path(name))
        )

    def add(self, name: str, write: Callable[[str], int | None]) -> bool:
        """Commit the output of ``write(path)`` with the mark it returns. Return False if ``name`` already exists."""
        with self._adding:
            if self.has(name):
                return False
            staging_path = f"{self.path}/_pending-{uuid.uuid4().hex}"
            mark = write(staging_path)
            self._made_here.add(self.add_written(name, staging_path, mark or 0))
            return True

    def add_written(self, name: str, path: str, mark: int = 0) -> Commit:
        """Commit a fully written directory by renaming it. It must be on the same file system."""
        with self._adding:
            last_commit = self.last()
            commit = Commit(last_commit.number + 1 if last_commit else 0, name, mark)
            # Update the markers first: a crash may leave them ahead of the commits, but never behind.
            if last_commit:
                self.make(_name_marker_path(last_commit.name))
            if last_commit and self._files.exists(
                self._at(_head_marker_path(last_commit))
            ):
                self._files.rename(
                    self._at(_head_marker_path(last_commit)),
                    self._at(_head_marker_path(commit)),
                )
            else:
                self.make(_head_marker_path(commit))
            self.make(commit.segment)
            if not self._files.rename(
                self._hadoop_path(path), self._at(commit.folder_name)
            ):
                raise OSError(f"could not rename {path} to {self.path_of(commit)}")
            self._last = commit
            return commit

    def drop_own_before(self, number: int) -> None:
        """Delete the data of this instance's commits numbered below ``number``. Their names remain reserved."""
        for commit in [
            candidate for candidate in self._made_here if candidate.number < number
        ]:
            self._files.delete(self._at(commit.folder_name), True)
            self.make(commit.folder_name)
            self._made_here.remove(commit)


def _head_marker_path(commit: Commit) -> str:
    return f"_head-{commit.number}"


def _name_marker_path(name: str) -> str:
    return f"_names/{zlib.crc32(name.encode()) % 4096:03x}/name-{name}"
