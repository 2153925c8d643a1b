"""Registry of the built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hitmill.plans import (
    addresses,
    browsers,
    changelog,
    dashboards,
    estimates,
    ingest,
    metrics,
    models,
    partitions,
    quality,
    streams,
    traffic,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    ingest,
    metrics,
    streams,
    partitions,
    changelog,
    dashboards,
    browsers,
    traffic,
    addresses,
    quality,
    estimates,
    models,
)

QUERIES: dict[str, Query] = {
    name: member
    for module in MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
