"""Simulate a token-bucket rate limiter per source IP, counting allowed and rejected requests.

A bucket must process its messages in order, but a hot IP must not skew the work onto a single task. Both
are possible because heavy traffic can be pre-aggregated: within one token's refill period, only the first
``burst + 1`` messages, the number of remaining messages and the last timestamp matter. Messages are
reduced to such runs in parallel, so the sequential pass scales with a batch's duration, not its volume:
under the default limit, an hour of traffic, however heavy, yields about 22,000 runs. A long backlog is then
processed in slices of a fixed number of runs, with the bucket state carried from one slice to the next.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from hitmill.functions.clock import elapsed_micros, window_start
from hitmill.functions.measures import values_at_max
from hitmill.model import SECOND
from hitmill.operators.ordered import with_quantile_block, with_preceding_sum
from hitmill.operators.partitions import with_arrival_order
from hitmill.operators.records import decode_requests, drop_null_source_ips
from hitmill.session import cached, materialize_as_table
from hitmill.sources.tables import UpsertTable
from hitmill.streaming.runtime import StreamJob, StreamSettings

# ``credit`` stores the token balance as microseconds of refill time, which keeps fractional tokens exact.
_BUCKET_SCHEMA = (
    "source_ip string, clock timestamp, credit bigint, allowed_count bigint, rejected_count bigint, "
    "first_rejected_offset bigint, first_rejected_partition bigint"
)
# Parquet is read in batches of thousands of rows, so each stored row must stay small.
_PIECE_MESSAGES = 64


@dataclass(frozen=True)
class RateLimit:
    """Token-bucket settings: a capacity of ``burst`` tokens, with one added every ``refill`` microseconds.

    ``slice_runs`` caps the number of runs held in one row for a source IP. It does not affect results.
    """

    burst: int = 10
    refill: int = 2 * SECOND
    slice_runs: int = 200_000

    def __post_init__(self) -> None:
        if self.burst < 2 or self.refill < 1 or self.slice_runs < 1:
            raise ValueError(
                "a rate limit needs a burst of at least 2 and a positive refill time and slice"
            )


def build_message_runs(messages: DataFrame, limit: RateLimit) -> DataFrame:
    """Group messages into ordered runs per source IP and ``slice``. Each run needs only one bucket update."""
    block_window = Window.partitionBy("source_ip", "block").orderBy("arrival")
    period_window = Window.partitionBy("source_ip", "block", "period").orderBy(
        "arrival"
    )
    full_period_window = period_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # The first messages in a period each form their own run; the next one represents all remaining messages.
    max_single_runs = limit.burst + 1
    is_remainder = col("position") > max_single_runs
    runs = (
        drop_null_source_ips(
            decode_requests(
                with_quantile_block(with_arrival_order(messages), "arrival")
            )
        )
        .withColumns(
            {
                "clock": F.max("record_time").over(block_window),
                "number": row_number().over(block_window),
            }
        )
        .withColumn("period", window_start("clock", limit.refill))
        .withColumn("position", row_number().over(period_window))
        .withColumns(
            {
                "clock": when(
                    is_remainder, F.max("clock").over(full_period_window)
                ).otherwise(col("clock")),
                "size": when(
                    is_remainder, count("*").over(full_period_window) - max_single_runs
                ).otherwise(1),
            }
        )
        .filter(col("position") <= max_single_runs + 1)
    )
    # The prefix sum reads its input twice, sorts it and joins it, so pack consecutive runs into chunks first.
    chunks = runs.groupBy(
        "source_ip", "block", ceil(col("number") / _PIECE_MESSAGES).alias("piece")
    ).agg(
        sort_array(
            collect_list(
                struct("arrival", "partition_id", "msg_offset", "clock", "size")
            )
        ).alias("runs"),
        count("*").alias("run_count"),
    )
    return (
        with_preceding_sum(
            materialize_as_table(chunks),
            ["source_ip"],
            "piece",
            "run_count",
            "runs_before",
        )
        .select("source_ip", "runs_before", posexplode("runs").alias("in_piece", "run"))
        .groupBy(
            "source_ip",
            floor((col("runs_before") + col("in_piece")) / limit.slice_runs).alias(
                "slice"
            ),
        )
        .agg(sort_array(collect_list("run")).alias("runs"))
    )


def update_buckets(buckets: DataFrame, runs: DataFrame, limit: RateLimit) -> DataFrame:
    """Return updated buckets for the IPs in one slice of ``build_message_runs``. Late messages add no tokens."""
    max_credit = lit(limit.burst * limit.refill).cast("bigint")

    def apply_run(bucket: Column, run: Column) -> Column:
        latest_time = greatest(bucket["clock"], run["clock"])
        credit = least(
            bucket["credit"] + elapsed_micros(bucket["clock"], latest_time), max_credit
        )
        allowed_count = least(run["size"], floor(credit / limit.refill))
        rejected = when(allowed_count < run["size"], run)
        return struct(
            latest_time.alias("clock"),
            (credit - allowed_count * limit.refill).alias("credit"),
            (bucket["allowed_count"] + allowed_count).alias("allowed_count"),
            (bucket["rejected_count"] + run["size"] - allowed_count).alias(
                "rejected_count"
            ),
            coalesce(bucket["first_rejected_offset"], rejected["msg_offset"]).alias(
                "first_rejected_offset"
            ),
            coalesce(
                bucket["first_rejected_partition"], rejected["partition_id"]
            ).alias("first_rejected_partition"),
        )

    # A new IP has null ``clock`` and ``credit``. ``least`` above skips nulls, so it starts with a full bucket.
    initial_state = struct(*buckets.drop("source_ip").columns)
    return (
        runs.join(buckets, "source_ip", "left")
        .fillna(0, ["allowed_count", "rejected_count"])
        .select("source_ip", inline(array(aggregate("runs", initial_state, apply_run))))
    )


def update_buckets_by_slice(
    buckets: DataFrame, runs: DataFrame, limit: RateLimit
) -> DataFrame:
    """Return the bucket states after each slice of ``build_message_runs``. Few IPs have more than one slice."""
    states = [update_buckets(buckets, runs.filter(col("slice") == 0), limit)]
    for slice_index in range(runs.agg(zeroifnull(F.max("slice"))).first()[0]):
        states[-1] = materialize_as_table(states[-1])
        states.append(
            update_buckets(
                states[-1], runs.filter(col("slice") == slice_index + 1), limit
            )
        )
    return reduce(DataFrame.unionByName, states)


def _get_latest_buckets(buckets: DataFrame) -> DataFrame:
    processed_count = col("allowed_count") + col("rejected_count")
    return buckets.groupBy("source_ip").agg(
        *values_at_max(processed_count, *buckets.drop("source_ip").columns)
    )


def bucket_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table of bucket state per source IP, including cumulative allowed and rejected counts."""
    return UpsertTable(spark, path, _BUCKET_SCHEMA, _get_latest_buckets)


def apply_rate_limit(
    messages: DataFrame,
    buckets: UpsertTable,
    settings: StreamSettings,
    limit: RateLimit = RateLimit(),
) -> StreamJob:
    """Apply the limit to a request message stream in arrival order, keeping state in ``buckets`` across batches."""

    def process_batch(batch: DataFrame, name: str) -> bool:
        with cached(build_message_runs(batch, limit)) as runs:
            buckets.upsert(
                update_buckets_by_slice(
                    buckets.look_up(runs.select("source_ip")), runs, limit
                ),
                name,
            )
        return True

    return StreamJob(settings).start("buckets", messages, "append", process_batch)
