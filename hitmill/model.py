"""Definitions shared by all jobs: request fields, defaults, durations and the metric spec."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

NOT_DEFINED = "Not Defined"
OTHER = "Other"
RUNNING = "running"
COUNT = "count"
AVERAGE = "average"

# Durations are integer microseconds, the resolution of Spark timestamps.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HALF_HOUR = 30 * MINUTE
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Request message fields, in serialization order, mapped to their column names.
TEXT_FIELDS = {
    "httpVersion": "http_version",
    "userAgent": "user_agent",
    "sourceIp": "source_ip",
    "contentType": "content_type",
}
LENGTH_FIELD = "contentLength"
REQUEST_FIELDS = {**TEXT_FIELDS, LENGTH_FIELD: "content_length"}
REQUEST_COLUMNS = tuple(REQUEST_FIELDS.values())

MESSAGE_SCHEMA = "msg_offset bigint, record_time timestamp, payload binary"
PARTITIONED_MESSAGE_SCHEMA = f"partition_id bigint, {MESSAGE_SCHEMA}"

SERIES_COLUMNS = ("data_type", "metric_key", "window_start")
METRIC_COLUMNS = (*SERIES_COLUMNS, "window_end", "request_count", "average")

_HORIZON_UNITS = {"s": SECOND, "m": MINUTE, "h": HOUR, "d": DAY}
_METRIC_JSON_FIELDS = ("window", COUNT, AVERAGE, "data_type")


def horizon_width(horizon: str) -> int | None:
    """Return the window width in microseconds for a horizon such as ``30m`` or ``7d``; ``None`` for ``running``."""
    if horizon == RUNNING:
        return None
    match = re.fullmatch(r"([1-9][0-9]*)([smhd])", horizon)
    if not match:
        raise ValueError(
            f"a horizon is '{RUNNING}' or a number and s, m, h or d, not {horizon!r}"
        )
    return int(match[1]) * _HORIZON_UNITS[match[2]]


@dataclass(frozen=True)
class MetricSpec:
    """The metrics to compute: each counted or averaged field, aggregated over each horizon.

    ``counted`` and ``averaged`` map published field names to their source columns in the
    cleaned requests.
    """

    counted: Mapping[str, str]
    averaged: Mapping[str, str]
    horizons: Sequence[str]

    def __post_init__(self) -> None:
        if not self.fields or not self.horizons:
            raise ValueError("a metric spec needs at least one field and one horizon")
        for names in (self.fields, self.horizons):
            if len(set(names)) < len(names):
                raise ValueError(f"names must not repeat: {list(names)}")
        for field in self.fields:
            if not field or "-" in field:
                raise ValueError(
                    f"'-' separates the parts of a data_type; bad field name {field!r}"
                )
            if field in _METRIC_JSON_FIELDS:
                raise ValueError(f"{field!r} is already a member of metric messages")
        for horizon in self.horizons:
            horizon_width(horizon)

    @property
    def fields(self) -> list[str]:
        return [*self.counted, *self.averaged]

    @property
    def windowed_horizons(self) -> list[str]:
        return [horizon for horizon in self.horizons if horizon != RUNNING]

    @property
    def data_types(self) -> list[str]:
        """All metric tags, formatted as ``<field>-<count|average>-window-<horizon>``."""
        return [
            f"{field}-{COUNT if field in self.counted else AVERAGE}-window-{horizon}"
            for field in self.fields
            for horizon in self.horizons
        ]

    def only(
        self, fields: Iterable[str] | None = None, horizons: Iterable[str] | None = None
    ) -> MetricSpec:
        """Return a copy of this spec restricted to the given fields and horizons."""
        fields = list(self.fields if fields is None else fields)
        horizons = list(self.horizons if horizons is None else horizons)
        unknown = (set(fields) - set(self.fields)) | (
            set(horizons) - set(self.horizons)
        )
        if unknown:
            raise ValueError(f"not part of this metric spec: {sorted(unknown)}")
        return MetricSpec(
            {
                field: column
                for field, column in self.counted.items()
                if field in fields
            },
            {
                field: column
                for field, column in self.averaged.items()
                if field in fields
            },
            tuple(horizons),
        )


STANDARD_METRICS = MetricSpec(
    counted={
        "userAgent": "browser_family",
        "httpVersion": "http_version",
        "sourceIp": "source_ip",
        "contentType": "content_type",
    },
    averaged={LENGTH_FIELD: "content_length"},
    horizons=(RUNNING, "30m", "8h", "24h"),
)
