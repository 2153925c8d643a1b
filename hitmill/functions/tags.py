"""Build and parse the ``data_type`` tag that identifies a metric: ``<field>-<measure>-window-<horizon>``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, lit, split_part


def metric_tag(
    field: Column | str, measure: Column | str, horizon: Column | str
) -> Column:
    """Build the ``data_type`` tag for a metric."""
    return concat_ws("-", field, measure, lit("window"), horizon)


def parse_metric_tag(data_type: Column | str = "data_type") -> dict[str, Column]:
    """Split a tag into ``field_name``, ``measure`` and ``horizon`` columns."""
    positions = {"field_name": 1, "measure": 2, "horizon": 4}
    return {
        name: split_part(data_type, lit("-"), lit(position))
        for name, position in positions.items()
    }
