"""Ordered window operations for groups too large for a single task.

A window function sends each group to a single task. These operators split a group into *blocks*,
contiguous ranges of its sort order, and process the blocks in parallel. Only one or two rows per
block reach the final per-group step. Results match those of the plain window function.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    shiftleft,
    spark_partition_id,
    zeroifnull,
)

from hitmill.functions.clock import elapsed_micros, window_start
from hitmill.model import MINUTE
from hitmill.session import materialize_as_table, get_shuffle_partitions

_BLOCKS_PER_PARTITION = 4
TIME_BLOCK = 10 * MINUTE


def with_quantile_block(df: DataFrame, column: str) -> DataFrame:
    """Add ``block``, a bucket index that increases with a numeric column and splits the rows evenly.

    Boundaries are approximate quantiles computed in one pass, so gaps and bursts do not cause skew.
    """
    max_blocks = _BLOCKS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    probabilities = expr(
        f"array({', '.join(f'{i} / {max_blocks}' for i in range(max_blocks))})"
    )
    summary = df.agg(
        count("*"),
        percentile_approx(col(column).cast("double"), probabilities, 2 * max_blocks),
    )
    row_count, quantiles = summary.first()
    # Having more blocks than rows per block would only shift the work to the cross-block step.
    num_blocks = min(max_blocks, math.isqrt(row_count) + 1)
    boundaries = (
        {quantiles[i * max_blocks // num_blocks] for i in range(num_blocks)}
        if quantiles
        else {0.0}
    )
    splits = [-math.inf, *sorted(boundaries), math.inf]
    bucketized = Bucketizer(
        splits=splits, inputCol=column, outputCol="block"
    ).transform(df)
    return bucketized.withColumn("block", col("block").cast("int"))


def row_index_in_partition() -> Column:
    """Return the zero-based index of a row within its Spark partition."""
    return monotonically_increasing_id() - shiftleft(
        spark_partition_id().cast("bigint"), 33
    )


def with_global_row_index(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a consecutive, zero-based row index in sort order. Each task sorts and indexes one range partition."""
    indexed = df.orderBy(*order_by).withColumns(
        {"_range": spark_partition_id(), output_col: row_index_in_partition()}
    )
    indexed = materialize_as_table(indexed)
    preceding_count = F.sum("count").over(Window.orderBy("_range")) - col("count")
    partition_offsets = (
        indexed.groupBy("_range")
        .count()
        .select("_range", preceding_count.alias("_start"))
    )
    return (
        indexed.join(partition_offsets, "_range")
        .withColumn(output_col, col("_start") + col(output_col))
        .drop("_range", "_start")
    )


def with_lag(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    block_levels: Sequence[Sequence[Column | str]],
) -> DataFrame:
    """Add ``previous``: the ``value`` of the preceding row in the group, or null for the first row.

    ``block_levels`` lists the keys that split a group into blocks, from finest to coarsest. Only the
    first and last rows of each block pass to the next level. ``order_by`` must be unique within a
    group and ``value`` must not be null.
    """
    resolved_dfs = []
    boundary_rows = df.withColumn("previous", lit(None))
    for block_keys in [*block_levels, []]:
        block_window = Window.partitionBy(*keys, *block_keys).orderBy(*order_by)
        boundary_rows = boundary_rows.withColumns(
            {
                "previous": coalesce("previous", lag(value).over(block_window)),
                "_inner": lag(lit(True), default=False).over(block_window)
                & lead(lit(True), default=False).over(block_window),
            }
        )
        if block_keys:
            resolved_dfs.append(boundary_rows.filter("_inner"))
            boundary_rows = boundary_rows.filter(~col("_inner"))
    return reduce(DataFrame.unionByName, [*resolved_dfs, boundary_rows]).drop("_inner")


def with_time_gaps(df: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Return each group's distinct timestamps with ``gap``, the microseconds since the previous one."""
    timestamps = df.select(*keys, time_col).distinct()
    lagged = with_lag(
        timestamps,
        keys,
        [time_col],
        col(time_col),
        [[window_start(time_col, TIME_BLOCK)]],
    )
    return lagged.select(
        *keys, time_col, elapsed_micros("previous", time_col).alias("gap")
    )


def _with_preceding_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Column | str,
    value_col: str,
    output_col: str,
    agg_func: Callable[[str], Column],
    merge_func: Callable[[Column, Column], Column],
) -> DataFrame:
    preceding_frame = (Window.unboundedPreceding, -1)
    preceding_blocks = (
        Window.partitionBy(*keys).orderBy("block").rowsBetween(*preceding_frame)
    )
    preceding_rows = (
        Window.partitionBy(*keys, "block")
        .orderBy(order_by)
        .rowsBetween(*preceding_frame)
    )
    prefix_aggregates = (
        df.groupBy(*keys, "block")
        .agg(agg_func(value_col).alias("_block_value"))
        .select(
            *keys,
            "block",
            agg_func("_block_value").over(preceding_blocks).alias("_carried"),
        )
    )
    return (
        df.withColumn(output_col, agg_func(value_col).over(preceding_rows))
        .join(prefix_aggregates, [*keys, "block"])
        .withColumn(output_col, merge_func(col(output_col), col("_carried")))
        .drop("_carried")
    )


def with_preceding_max(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Column | str,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the maximum of ``value_col`` over the group's preceding rows, or null for the first row.

    ``df`` must have non-null keys and a ``block`` column that increases with ``order_by``.
    """
    return _with_preceding_aggregate(
        df, keys, order_by, value_col, output_col, F.max, greatest
    )


def with_preceding_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Column | str,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the sum of ``value_col`` over the group's preceding rows. See ``with_preceding_max`` for requirements."""
    return _with_preceding_aggregate(
        df,
        keys,
        order_by,
        value_col,
        output_col,
        F.sum,
        lambda a, b: zeroifnull(a) + zeroifnull(b),
    )
