"""Scalability tests covering query plans and data skew."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    input_file_name,
    lag,
    lit,
    timestamp_seconds,
    zeroifnull,
)

from hitmill.functions.agents import COMMON_RULES
from hitmill.jobs.archive import archive_table, compact_archive, replay_archive
from hitmill.jobs.retention import RetainedArchive
from hitmill.operators import (
    changelog_history,
    delivery,
    graph,
    metrics,
    ordered,
    records,
    sketches,
    traffic,
    visitors,
)
from hitmill.plans import addresses_sql
from hitmill.plans.catalog import QUERIES
from hitmill.session import materialize_as_table, materialize_bucketed, scoped_settings
from hitmill.sources.dataset import Dataset
from hitmill.streaming import rate_limit
from tests.support import assert_matches_sql, plan_text, rows

NUM_ROWS = 240_000
NUM_PARTITIONS = 32
HOT_KEY_CONDITION = "id % 3 = 0"


def archive(spark) -> DataFrame:
    """Generate three days of requests, a third of which share one source IP and user agent."""
    return spark.range(NUM_ROWS).selectExpr(
        "id * 7 AS log_seq",
        "timestamp_millis(1700000000000 + id * 1000 + pmod(hash(id), 900)) AS record_time",
        "'1.1' AS http_version",
        f"if({HOT_KEY_CONDITION}, 'curl/8', concat('Firefox/', id % 50)) AS user_agent",
        f"if({HOT_KEY_CONDITION}, 'proxy', string(pmod(hash(id), 30000))) AS source_ip",
        "string(NULL) AS content_type",
        "pmod(hash(id), 5000) AS content_length",
    )


def make_topic(spark, payload_expr: str, seconds_expr: str = "id") -> DataFrame:
    """Generate messages with one offset gap far larger than all the others."""
    return spark.range(NUM_ROWS).selectExpr(
        "if(id = 0, -1000000000000000, id * 1000) AS msg_offset",
        f"timestamp_seconds(1700000000 + {seconds_expr}) AS record_time",
        f"binary({payload_expr}) AS payload",
    )


def request_topic(spark, seconds_expr: str = "id") -> DataFrame:
    return make_topic(
        spark,
        f"to_json(named_struct('sourceIp', if({HOT_KEY_CONDITION}, 'proxy', string(id % 30000))))",
        seconds_expr,
    )


def make_metric_topic(spark) -> DataFrame:
    struct_fields = (
        f"'sourceIp', if({HOT_KEY_CONDITION}, 'proxy', string(id % 3000)), 'count', id"
    )
    return make_topic(
        spark,
        f"to_json(named_struct({struct_fields}, 'data_type', 'sourceIp-count-window-running'))",
    )


def limit_a_flood(spark) -> DataFrame:
    empty_buckets_df = rate_limit.bucket_table(spark, "unwritten").read()
    runs_df = rate_limit.build_message_runs(
        request_topic(spark, "id / 2000"), rate_limit.RateLimit()
    )
    return rate_limit.update_buckets(empty_buckets_df, runs_df, rate_limit.RateLimit())


SKEWED_JOBS = {
    "metric suite": lambda spark: metrics.metric_suite(
        records.clean_requests(archive(spark), COMMON_RULES)
    ),
    "sessions": lambda spark: visitors.sessions(archive(spark)),
    "peak rates": lambda spark: visitors.compute_peak_rates(archive(spark)),
    "peak concurrency": lambda spark: visitors.compute_peak_concurrency(archive(spark)),
    "periodic callers": lambda spark: visitors.detect_periodic_sources(archive(spark)),
    "top sources": lambda spark: traffic.find_top_sources(archive(spark)),
    "trailing counts": lambda spark: traffic.compute_sliding_window_counts(
        archive(spark), COMMON_RULES
    ),
    "cube": lambda spark: traffic.cube(archive(spark), COMMON_RULES),
    "sample": lambda spark: sketches.stratified_sample(archive(spark), COMMON_RULES),
    "increments": lambda spark: changelog_history.increments(make_metric_topic(spark)),
    "changelog health": lambda spark: changelog_history.health(
        make_metric_topic(spark)
    ),
    "lateness": lambda spark: delivery.lateness_profile(request_topic(spark)),
    "resends over time": lambda spark: delivery.resends(request_topic(spark)),
    "resends at one instant": lambda spark: delivery.resends(request_topic(spark, "0")),
    "rate limit": limit_a_flood,
}


def shuffle_sizes(node) -> Iterator[list[int]]:
    """Yield the partition sizes, in bytes, of each shuffle in an executed plan."""
    node_type = node.getClass().getSimpleName()
    if node_type == "ShuffleQueryStageExec" and node.mapStats().isDefined():
        yield list(node.mapStats().get().bytesByPartitionId())
    if node_type == "AdaptiveSparkPlanExec":
        yield from shuffle_sizes(node.executedPlan())
    elif node_type.endswith("QueryStageExec"):
        yield from shuffle_sizes(node.plan())
    for i in range(node.children().size()):
        yield from shuffle_sizes(node.children().apply(i))


def largest_partition_share(spark, job) -> float:
    """Return the size of a job's largest shuffle partition as a fraction of its largest shuffle."""
    # Exclude this rule, or AQE would discard the plan of a job whose result is empty.
    excluded_rule = "org.apache.spark.sql.execution.adaptive.AQEPropagateEmptyRelation"
    settings = {
        "spark.sql.shuffle.partitions": NUM_PARTITIONS,
        "spark.sql.adaptive.optimizer.excludedRules": excluded_rule,
    }
    with scoped_settings(spark, settings):
        result_df = job(spark)
        result_df.toArrow()
    shuffles = list(shuffle_sizes(result_df._jdf.queryExecution().executedPlan()))
    return max(map(max, shuffles)) / max(map(sum, shuffles))


@pytest.mark.parametrize("job", SKEWED_JOBS)
def test_hot_key_does_not_skew_shuffle_partitions(spark, job):
    assert largest_partition_share(spark, SKEWED_JOBS[job]) < 0.12


def test_hot_key_skews_naive_window(spark):
    previous_time = lag("record_time").over(
        Window.partitionBy("source_ip").orderBy("record_time")
    )
    assert (
        largest_partition_share(
            spark, lambda _: archive(spark).withColumn("previous", previous_time)
        )
        > 0.2
    )


@pytest.mark.parametrize(
    ("name", "columns", "shuffles"),
    [
        ("metric_suite", "record_time,payload", 2),
        ("user_agent_count_30m", "record_time,payload", 3),
        ("metric_decode", "msg_offset,payload", 0),
        ("changelog_increments", "msg_offset,payload", 2),
        ("suspected_resends", "msg_offset,record_time,payload", 3),
        ("top_sources_per_window", "record_time,source_ip,content_length", 3),
        ("source_sessions", "record_time,user_agent,source_ip,content_length", 2),
        ("periodic_sources", "record_time,source_ip", 5),
        (
            "traffic_cube",
            "record_time,http_version,user_agent,source_ip,content_type,content_length",
            3,
        ),
    ],
)
def test_query_scans_once_with_column_pruning(
    spark, sample_dir, name, columns, shuffles
):
    result_df = QUERIES[name](spark, sample_dir)
    result_df.toArrow()
    plan = re.sub(r"#\d+L?", "", plan_text(result_df))
    assert re.findall(
        rf"FileScan parquet \[(.*?)\].*{re.escape(sample_dir)}", plan
    ) == [columns]
    assert len(re.findall("- Exchange ", plan)) == shuffles
    assert plan.count("from_json(StructField(items") <= 1


def test_blockwise_operators_match_window_functions(spark):
    df = spark.range(5_000).selectExpr(
        "id * id AS place",
        f"if({HOT_KEY_CONDITION}, 0, id % 700) AS key",
        "hash(id) AS value",
    )
    blocked_df = ordered.with_quantile_block(df, "place")
    actual_df = ordered.with_lag(
        blocked_df, ["key"], ["place"], col("value"), [["block"], [expr("block DIV 4")]]
    )
    actual_df = ordered.with_preceding_max(
        actual_df, ["key"], "place", "value", "greatest"
    )
    actual_df = ordered.with_preceding_sum(
        actual_df, ["key"], "place", "value", "total"
    )

    window = Window.partitionBy("key").orderBy("place")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_cols = (
        lag("value").over(window),
        F.max("value").over(preceding),
        zeroifnull(F.sum("value").over(preceding)),
    )
    assert rows(actual_df, "place", "previous", "greatest", "total") == rows(
        df.select("place", *expected_cols)
    )


def test_hub_sharding_preserves_scores(spark, awkward_dir):
    dataset = Dataset(spark, awkward_dir)
    scores_df = graph.propagate_labels(
        dataset.read("request_log"), dataset.read("source_labels"), shard_size=3
    )
    assert_matches_sql(scores_df, addresses_sql.AUTOMATION_SCORE_SPREAD, awkward_dir)


def test_grouping_by_bucket_key_avoids_shuffle(spark):
    bucketed_df = materialize_bucketed(
        spark.range(100).selectExpr("id % 7 AS key"), 3, "key"
    )
    assert "Exchange" not in plan_text(bucketed_df.groupBy("key").count())


@pytest.fixture
def task_rows(monkeypatch) -> int:
    """Lower ``ROWS_PER_TASK`` so that ``archive`` is treated as a large dataset."""
    monkeypatch.setattr("hitmill.session.ROWS_PER_TASK", 4_000)
    return 4_000


def test_cube_address_count_parallelism_scales_with_input_size(spark, task_rows):
    result_df = traffic.cube(archive(spark), COMMON_RULES)
    totals = [row[4] for row in rows(result_df) if row[:4] == (None,) * 4]
    assert totals == [NUM_ROWS]
    assert (
        max(map(len, shuffle_sizes(result_df._jdf.queryExecution().executedPlan())))
        >= NUM_ROWS / task_rows
    )


def rows_per_file(df: DataFrame) -> list[int]:
    return [count for (count,) in rows(df.groupBy(input_file_name()).count(), "count")]


def test_replay_bounds_task_size_with_identical_timestamps(spark, topic, task_rows):
    burst_df = archive(spark).withColumn(
        "record_time", timestamp_seconds(lit(1_700_000_000))
    )
    replay_archive(burst_df.union(burst_df), topic, "flood")
    row_counts = rows_per_file(topic.read())
    assert sum(row_counts) == NUM_ROWS and max(row_counts) < 2 * task_rows


def test_compaction_bounds_task_size_and_clusters_by_day(spark, tmp_path, task_rows):
    table = archive_table(spark, str(tmp_path / "archive"))
    compact_archive(
        archive(spark).union(archive(spark).filter("log_seq % 10 = 0")), table
    )
    row_counts = rows_per_file(table.read())
    assert sum(row_counts) == NUM_ROWS and max(row_counts) < 2 * task_rows
    assert len(row_counts) < 1.5 * max(
        NUM_ROWS / task_rows, spark.sparkContext.defaultParallelism
    )


def test_retention_bounds_task_size_and_deduplicates_requests(
    spark, tmp_path, task_rows
):
    retained = RetainedArchive(spark, str(tmp_path / "retained"), COMMON_RULES)
    retained.retain(
        archive(spark).union(archive(spark).filter("log_seq % 10 = 0")), days=2
    )
    row_counts = rows_per_file(retained.requests.read())
    expired_count = (
        retained.expired.read()
        .filter("field_name = 'sourceIp'")
        .agg(F.sum("request_count"))
        .first()[0]
    )
    assert (
        sum(row_counts) + expired_count == NUM_ROWS and max(row_counts) < 2 * task_rows
    )


def with_row_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return an instrumented DataFrame and an accumulator counting the rows read across all its scans."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def test_retention_computes_period_and_row_counts_in_one_pass(spark, tmp_path):
    log_df, rows_read = with_row_counter(archive(spark))
    RetainedArchive(spark, str(tmp_path), COMMON_RULES).retain(log_df, days=2)
    # The other four passes sample and then shuffle the expired and the retained requests.
    assert NUM_ROWS <= rows_read.value <= 5 * NUM_ROWS


def test_retention_pushes_cutoff_filter_down_to_scan(
    spark, sample_dir, tmp_path, monkeypatch
):
    retained = RetainedArchive(spark, str(tmp_path), COMMON_RULES)
    written_dfs = []
    monkeypatch.setattr(retained.expired, "append", written_dfs.append)
    monkeypatch.setattr(retained.requests, "replace", written_dfs.append)
    retained.retain(Dataset(spark, sample_dir).read("request_log"))
    expired_plan, retained_plan = map(plan_text, written_dfs)
    assert (
        "LessThan(record_time," in expired_plan
        and "GreaterThanOrEqual(record_time," in retained_plan
    )


@pytest.mark.parametrize(("size", "blocks"), [(100, 11), (10_000, 32)])
def test_quantile_blocks_are_balanced_and_computed_in_one_pass(spark, size, blocks):
    df, rows_read = with_row_counter(spark.range(size).selectExpr("id * id AS place"))
    with scoped_settings(spark, {"spark.sql.shuffle.partitions": 8}):
        blocked_df = ordered.with_quantile_block(df, "place")
    assert rows_read.value == size
    block_sizes = [count for _, count in rows(blocked_df.groupBy("block").count())]
    assert (
        blocks <= len(block_sizes) <= blocks + 1
        and max(block_sizes) <= 2 * size / blocks
    )


def test_rate_limit_scans_batch_twice_and_numbers_runs_in_bounded_chunks(
    spark, monkeypatch
):
    materialized_dfs = []

    def materialize_spy(df: DataFrame) -> DataFrame:
        materialized_dfs.append(materialize_as_table(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(rate_limit, "materialize_as_table", materialize_spy)
    batch_df, rows_read = with_row_counter(
        make_topic(spark, "to_json(named_struct('sourceIp', string(id % 5)))")
    )
    assert rows(
        rate_limit.build_message_runs(batch_df, rate_limit.RateLimit()).agg(
            F.sum(F.size("runs"))
        )
    ) == [(NUM_ROWS,)]
    assert rows_read.value == 2 * NUM_ROWS
    num_chunks, max_chunk_size = (
        materialized_dfs[0].agg(F.count("*"), F.max(F.size("runs"))).first()
    )
    assert num_chunks < NUM_ROWS / 50 and max_chunk_size <= 64
