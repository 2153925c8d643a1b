"""Relay that publishes each file in a spool directory as one message on the request topic."""

from __future__ import annotations

import threading
import time
from collections.abc import Callable

from pyspark.sql import DataFrame

from hitmill.session import counted
from hitmill.sources.spool import NAME_SCHEMA, SPOOL_SCHEMA, Spool
from hitmill.sources.tables import COMPACTION_THRESHOLD, Table
from hitmill.sources.topics import Topic
from hitmill.streaming.runtime import StreamJob, StreamSettings


class SpoolRelay:
    """Publishes the raw bytes of each spool file exactly once, as a message without a key.

    Files are staged in an outbox in the checkpoint and published from there, so an interruption at
    any point neither loses nor duplicates a message. After publishing, only the file names are
    retained, and only while the files remain in the spool.

    The web server owns the spool, and the relay never deletes from it. Once messages are stored,
    the relay calls ``on_stored`` with a DataFrame of their ``file_name`` values; only then can the
    owner safely delete those files. The callback may be invoked again after a crash.
    """

    def __init__(
        self,
        spool: Spool,
        destination: Topic,
        settings: StreamSettings,
        on_stored: Callable[[DataFrame], None] | None = None,
    ):
        self._spool = spool
        self._destination = destination
        self._settings = settings
        self._on_stored = on_stored
        self._outbox = Table(spool.spark, f"{settings.checkpoint}/outbox", SPOOL_SCHEMA)
        self._sent = Table(spool.spark, f"{settings.checkpoint}/names", NAME_SCHEMA)
        self._sending = threading.Lock()

    def send_backlog(self, include_empty: bool = True) -> None:
        """Publish all unsent files currently in the spool. If there are none, no file is opened."""
        self._send_new(self._spool.listing(), include_empty)

    def watch(self) -> StreamJob:
        """Publish files as they appear, starting with those that arrived while the relay was stopped.

        Empty files are treated as not yet written. The stream rechecks them only when another file
        is added or removed; ``run`` rechecks them regardless.
        """

        def publish_batch(listing: DataFrame, _batch_name: str) -> bool:
            self._send_new(listing, include_empty=False)
            return True

        return StreamJob(self._settings).start(
            "listings", self._spool.listing_stream(), "append", publish_batch
        )

    def run(
        self,
        should_continue: Callable[[], bool] = lambda: True,
        sweep_seconds: float = 60,
    ) -> None:
        """Watch the spool until the job ends, sweeping periodically and once at the end for files written late."""
        last_sweep = time.monotonic()

        def sweep_if_due() -> bool:
            nonlocal last_sweep
            if time.monotonic() - last_sweep >= sweep_seconds:
                self.send_backlog(include_empty=False)
                last_sweep = time.monotonic()
            return should_continue()

        self.watch().wait(sweep_if_due)
        self.send_backlog(include_empty=False)

    def _send_new(self, listing: DataFrame, include_empty: bool) -> None:
        with self._sending:
            self._send_outbox()
            # There is one file name per request, so force a sort-merge join to avoid broadcasting them.
            unsent = listing.join(
                self._sent.read().hint("merge"), "file_name", "left_anti"
            )
            files = self._spool.read(unsent, include_empty)
            with counted(files) as file_count:
                if file_count:
                    self._outbox.append(files)
            self._send_outbox()

    def _send_outbox(self) -> None:
        self._outbox.consume(f"{self._settings.checkpoint}/sent", self._publish)
        if last_commit := self._outbox.folder.last():
            self._outbox.folder.drop_own_before(last_commit.number + 1)
        if len(self._sent.current_commits()) > COMPACTION_THRESHOLD:
            current_files = self._spool.listing().hint("merge")
            self._sent.replace(
                self._sent.read().join(current_files, "file_name", "left_semi")
            )
            self._sent.drop_outdated()

    def _publish(self, records: DataFrame, batch_name: str) -> None:
        self._destination.publish(records.drop("file_name"), batch_name)
        self._sent.append(records, batch_name)
        if self._on_stored:
            self._on_stored(records.select("file_name"))
