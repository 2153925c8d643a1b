"""Skew-tolerant top-N rankings and shares within groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, grouping, when

from hitmill.functions.measures import sum_columns


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, ranked from 1.

    For limits up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000 by default), each task
    shuffles only its local top rows per group, so a very large group is not a bottleneck.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def filter_small_groups(
    df: DataFrame, keys: Sequence[str], order_by: str, max_rows: int
) -> DataFrame:
    """Keep the groups with at most ``max_rows`` rows and add the group size as ``group_rows``.

    ``max_rows + 1`` rows are enough to detect an oversized group, so the rest are never shuffled.
    """
    top_rows = top_n_per_group(df, keys, [order_by], max_rows + 1).withColumn(
        "group_rows", count("*").over(Window.partitionBy(*keys))
    )
    return top_rows.filter(col("group_rows") <= max_rows).drop("rank")


def top_members_with_totals(
    df: DataFrame,
    keys: Sequence[str],
    member_col: str,
    measures: Sequence[str],
    score: Column,
    limit: int,
) -> DataFrame:
    """Sum ``measures`` per member and keep each group's top ``limit`` members by ``score``.

    Ties are broken by ascending ``member_col``. Adds ``rank`` and the group totals as ``group_<measure>``.
    The totals are ranked as one extra row per group, which avoids a second pass and a join.
    """
    is_total = col("_is_total") == 1
    aggregated = df.groupingSets(
        [[*keys, member_col], list(keys)], *keys, member_col
    ).agg(*sum_columns(*measures), grouping(member_col).alias("_is_total"))
    ranked = top_n_per_group(
        aggregated, keys, [desc("_is_total"), score.desc(), member_col], limit + 1
    )
    group_window = Window.partitionBy(*keys)
    totals = {
        f"group_{name}": F.max(when(is_total, col(name))).over(group_window)
        for name in measures
    }
    return (
        ranked.withColumns({**totals, "rank": col("rank") - 1})
        .filter(~is_total)
        .drop("_is_total")
    )


def with_group_share(
    counts: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Add each row's share of its group's ``request_count``; keys must not be null.

    The totals are joined back, since Spark can split a skewed join but not a skewed window.
    """
    totals = counts.groupBy(*keys).agg(F.sum("request_count").alias("_total"))
    share = col("request_count") / col("_total")
    return counts.join(totals, list(keys)).select(
        *counts.columns, share.alias(output_col)
    )
