"""Input tables and a per-run working directory for the built-in queries."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property
from itertools import islice

from pyspark.sql import DataFrame

from hitmill.operators.records import clean_requests, decode_requests
from hitmill.session import make_work_folder_path
from hitmill.sources.dataset import Dataset
from hitmill.sources.replay import Replay
from hitmill.sources.topics import FolderTopic
from hitmill.streaming.runtime import (
    StreamJob,
    StreamSettings,
    estimate_state_partitions,
)


class Workspace(Dataset):
    """A dataset with a unique directory on shared storage for one run's tables, topics and checkpoints."""

    @cached_property
    def _work_folder(self) -> str:
        return make_work_folder_path(self.spark, "hitmill")

    def output(self, name: str) -> str:
        """Return the output path for ``name`` in this run's working directory."""
        return f"{self._work_folder}/{name}"

    def topic(self, name: str, num_partitions: int | None = None) -> FolderTopic:
        return FolderTopic(self.spark, self.output(name), partitions=num_partitions)

    def settings(self, table: str, follow: bool = False) -> StreamSettings:
        """Build this run's stream settings, estimating the state partition count from the input table's size."""
        num_partitions = estimate_state_partitions(self.spark, self.size(table))
        return StreamSettings(
            self.output("checkpoint"), follow=follow, state_partitions=num_partitions
        )

    def replay(self, table: str, num_batches: int) -> Replay:
        return Replay(self.read(table), self.output("replay"), num_batches)

    def play(
        self,
        table: str,
        start_job: Callable[[DataFrame, StreamSettings], StreamJob],
        *batches_per_run: int,
    ) -> None:
        """Replay a message table, running the job once per ``batches_per_run`` entry for that many micro-batches."""
        replay = self.replay(table, sum(batches_per_run))
        for num_batches in batches_per_run:
            with start_job(
                replay.topic.read_stream(), self.settings(table, follow=True)
            ) as job:
                for _ in islice(replay, num_batches):
                    job.catch_up()

    def clean_messages(self, messages: DataFrame) -> DataFrame:
        """Decode and clean request messages for metric aggregation."""
        return clean_requests(decode_requests(messages), self.rules())
