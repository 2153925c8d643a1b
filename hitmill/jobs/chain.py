"""Run the pipeline stages sequentially in a single call. Reruns process only new data."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from hitmill.functions.agents import Classifier
from hitmill.jobs.capture import RequestLog
from hitmill.operators.changelog import current_metrics, decode_metrics
from hitmill.operators.dashboard import dashboard
from hitmill.sources.spool import Spool
from hitmill.sources.topics import Topic
from hitmill.streaming.metrics import start_metrics_job
from hitmill.streaming.relay import SpoolRelay
from hitmill.streaming.runtime import StreamSettings


@dataclass(frozen=True)
class MetricsPipeline:
    """Pipeline that ingests requests into ``request_topic`` and publishes their metrics to ``changelog``."""

    request_topic: Topic
    changelog: Topic
    classify: Classifier
    settings: StreamSettings

    def spool_to_metrics(
        self, spool: Spool, on_stored: Callable[[DataFrame], None] | None = None
    ) -> DataFrame:
        """Relay the spool's new files, publish their metrics, and return all current metrics."""
        SpoolRelay(spool, self.request_topic, self._stage("relay"), on_stored).run()
        self._publish_metrics()
        return current_metrics(self.changelog.read())

    def requests_to_dashboard(
        self, raw_requests: DataFrame, log: RequestLog, horizon: str
    ) -> DataFrame:
        """Record new raw requests, publish their metrics, and return the dashboard for ``horizon``."""
        log.record(raw_requests)
        log.forward(self.request_topic, self._stage("forward").checkpoint)
        self._publish_metrics()
        # A later run may update only an older window for a key, so select by window rather than message order.
        return dashboard(
            decode_metrics(self.changelog.read()), horizon, per_window=True
        )

    def _publish_metrics(self) -> None:
        start_metrics_job(
            self.request_topic, self.changelog, self._stage("metrics"), self.classify
        ).wait()

    def _stage(self, name: str) -> StreamSettings:
        return replace(
            self.settings, checkpoint=f"{self.settings.checkpoint}/{name}", follow=False
        )
