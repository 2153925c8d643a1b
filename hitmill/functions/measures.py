"""Aggregate expressions shared across reports, with standard column aliases."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by, min_by, struct


def request_count() -> Column:
    """Count the rows in a group as ``request_count``."""
    return count("*").alias("request_count")


def total_length() -> Column:
    """Sum the declared content length in bytes as ``total_length``, treating nulls as 0."""
    return F.sum(coalesce("content_length", lit(0))).alias("total_length")


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column, preserving its name, to roll up partial aggregates."""
    return [F.sum(column).alias(column) for column in columns]


def values_at_max(order_by: Column | str, *columns: str) -> list[Column]:
    """Return ``columns`` from the row with the maximum ``order_by``, preserving names. There must be no ties."""
    return [max_by(column, order_by).alias(column) for column in columns]


def earliest_peak(value_col: str, time_col: str) -> list[Column]:
    """Return a group's maximum ``value_col`` and the earliest ``time_col`` at which it occurs, preserving names."""
    return [
        F.max(value_col).alias(value_col),
        min_by(time_col, struct(-col(value_col), time_col)).alias(time_col),
    ]
