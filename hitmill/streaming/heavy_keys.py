"""Track a stream's heavy hitters with a fixed-size summary instead of an exact count per key.

Uses a Misra-Gries summary, merged batch by batch (Agarwal et al., "Mergeable
summaries", 2012). With k counters, an estimate never exceeds the true count and undercounts
by at most N / (k + 1), where N is the number of requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, when

from hitmill.model import RUNNING, TEXT_FIELDS, MetricSpec
from hitmill.operators.groups import top_members_with_totals, top_n_per_group
from hitmill.operators.metrics import unpivot_metric_fields
from hitmill.sources.tables import Table
from hitmill.streaming.runtime import StreamJob, StreamSettings

DEFAULT_MAX_COUNTERS = 900

_TRACKED_METRICS = MetricSpec(
    {f: TEXT_FIELDS[f] for f in ("sourceIp", "userAgent", "contentType")}, {}, [RUNNING]
)

# ``weight`` is the counter that determines which keys are retained, ``count_estimate`` counts a key's requests
# since it entered the summary, and ``messages`` sums to N for each field.
_SUMMARY_SCHEMA = "field_name string, metric_key string, weight bigint, count_estimate bigint, messages bigint"
_MEASURES = ("weight", "count_estimate", "messages")


def merge_into_summary(
    summary: DataFrame, requests: DataFrame, counters: int = DEFAULT_MAX_COUNTERS
) -> DataFrame:
    """Merge ``requests`` into the summary, keeping at most ``counters`` rows per field."""
    increments = unpivot_metric_fields(requests, _TRACKED_METRICS).withColumns(
        dict.fromkeys(_MEASURES, lit(1))
    )
    combined = summary.unionByName(increments.select(*summary.columns))
    rank, weight = col("rank"), col("weight")
    max_evicted_weight = F.max(when(rank > counters, weight).otherwise(0)).over(
        Window.partitionBy("field_name")
    )
    return (
        top_members_with_totals(
            combined, ["field_name"], "metric_key", _MEASURES, weight, counters + 1
        )
        .withColumn("weight", weight - max_evicted_weight)
        .withColumn("messages", when(rank == 1, col("group_messages")).otherwise(0))
        .filter(rank <= counters)
        .select(*summary.columns)
    )


def get_top_keys(summary: DataFrame, limit: int = 10) -> DataFrame:
    """Return each field's top keys by estimated count, with the exact number of requests summarized."""
    with_totals = summary.withColumn(
        "message_count", F.sum("messages").over(Window.partitionBy("field_name"))
    )
    ranked = top_n_per_group(
        with_totals,
        ["field_name"],
        [desc("count_estimate"), "metric_key"],
        limit,
        "key_rank",
    )
    return ranked.select(
        "field_name", "key_rank", "metric_key", "count_estimate", "message_count"
    )


def summary_table(spark: SparkSession, path: str) -> Table:
    """Return the summary table for source IPs, full user agent strings and content types."""
    return Table(spark, path, _SUMMARY_SCHEMA)


def track_heavy_keys(
    requests: DataFrame,
    summary: Table,
    settings: StreamSettings,
    counters: int = DEFAULT_MAX_COUNTERS,
) -> StreamJob:
    """Merge every batch of a request stream into ``summary``, the job's only state."""

    def merge_batch(batch: DataFrame, name: str) -> bool:
        committed = summary.replace(
            merge_into_summary(summary.read(), batch, counters), name
        )
        summary.drop_outdated()
        return committed

    return StreamJob(settings).start("summary", requests, "append", merge_batch)
