"""Tests for sketch estimates and stratified sampling, checked against exact results."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import combinations
from statistics import mean

from pyspark.sql.functions import col, floor, timestamp_seconds

from hitmill.operators import sketches
from hitmill.plans import common_sql as sql
from hitmill.plans import estimates
from hitmill.sources.dataset import Dataset
from tests.support import rows, sql_rows


def test_approx_distinct_sources(spark, folder):
    query = f"""SELECT horizon, window_start, count(*), count(DISTINCT source_ip)
                    FROM {sql.explode_horizons(sql.LOG_WITH_SOURCE_IP)} GROUP BY ALL"""
    row_pairs = list(
        zip(
            rows(estimates.approx_distinct_sources(spark, folder)),
            sql_rows(query, folder),
            strict=True,
        )
    )
    for (*window, estimate), (*expected_window, exact_count) in row_pairs:
        assert window == expected_window
        assert estimate >= 1 and abs(estimate - exact_count) <= max(
            0.05 * exact_count, 1
        )


def test_approx_length_quantiles(spark, folder):
    query = f"""SELECT horizon, window_start, count(*), list(content_length ORDER BY content_length)
                    FROM {sql.explode_horizons(sql.REQUEST_LOG)} WHERE content_length > 0 GROUP BY ALL"""
    actual = rows(estimates.approx_length_quantiles(spark, folder))
    for row, (*window, lengths) in zip(actual, sql_rows(query, folder), strict=True):
        assert list(row[:3]) == window
        assert lengths[0] <= row[3] <= row[4] <= row[5] <= lengths[-1]
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            assert (
                bisect_left(lengths, estimate) <= (quantile + 0.005) * len(lengths) + 1
            )
            assert (
                bisect_right(lengths, estimate) >= (quantile - 0.005) * len(lengths) - 1
            )


def test_approx_source_overlap(spark, folder):
    query = f"SELECT record_time::DATE, list(DISTINCT source_ip) FROM {sql.LOG_WITH_SOURCE_IP} GROUP BY 1"
    ips_by_day = {day: set(addresses) for day, addresses in sql_rows(query, folder)}
    actual = sorted(rows(estimates.approx_source_overlap(spark, folder)))
    assert [row[:2] for row in actual] == list(combinations(sorted(ips_by_day), 2))
    for day_a, day_b, union_estimate, shared_estimate in actual:
        union_count = len(ips_by_day[day_a] | ips_by_day[day_b])
        assert 0 <= shared_estimate <= union_estimate
        assert (
            max(
                abs(union_estimate - union_count),
                abs(shared_estimate - len(ips_by_day[day_a] & ips_by_day[day_b])),
            )
            <= 0.05 * union_count + 2
        )


def test_sketch_size_and_error_are_bounded_at_high_cardinality(spark):
    """Use two days of 300,000 source IPs each, with 50% overlap and content lengths from 1 to 600,000."""
    day = floor(col("id") / 300_000)
    log_df = spark.range(600_000).select(
        timestamp_seconds(day * 86_400 + col("id") % 7_200).alias("record_time"),
        (col("id") - day * 150_000).cast("string").alias("source_ip"),
        (col("id") + 1).cast("int").alias("content_length"),
    )
    sketches_df = sketches.source_sketches(log_df)
    assert all(len(sketch) < 17_000 for (sketch,) in rows(sketches_df, "sketch"))
    [(distinct_estimate,)] = rows(
        sketches.estimate_distinct_sources(sketches_df).filter("horizon = 'running'"),
        "source_estimate",
    )
    [(union_estimate, shared_estimate)] = rows(
        sketches.estimate_daily_overlap(log_df), "union_estimate", "shared_estimate"
    )
    assert (
        max(
            abs(distinct_estimate - 450_000),
            abs(union_estimate - 450_000),
            abs(shared_estimate - 150_000),
        )
        < 0.05 * 450_000
    )
    [quantiles] = rows(
        sketches.estimate_length_quantiles(log_df).filter("horizon = 'running'"),
        "p50",
        "p90",
        "p99",
    )
    assert all(
        abs(estimate / 600_000 - expected) < 0.005
        for estimate, expected in zip(quantiles, (0.5, 0.9, 0.99))
    )


def test_sample_is_uniform_weighted_and_covers_every_stratum(spark, folder):
    query = f"""SELECT record_time::DATE, browser_family, list(DISTINCT log_seq)
                    FROM {sql.CLASSIFIED_LOG} GROUP BY ALL"""
    samples_by_stratum = defaultdict(list)
    for day, family, *row in rows(estimates.request_sample(spark, folder)):
        samples_by_stratum[day, family].append(row)
    relative_ranks = []
    for day, family, stratum_seqs in sql_rows(query, folder):
        sample_numbers, sampled_seqs, weights = zip(
            *sorted(samples_by_stratum.pop((day, family)))
        )
        assert sample_numbers == tuple(range(1, min(20, len(stratum_seqs)) + 1))
        assert list(sampled_seqs) == sorted(set(sampled_seqs) & set(stratum_seqs))
        assert set(weights) == {len(stratum_seqs) / len(sampled_seqs)}
        if len(stratum_seqs) > 20:
            relative_ranks += [
                (sorted(stratum_seqs).index(seq) + 0.5) / len(stratum_seqs)
                for seq in sampled_seqs
            ]
    assert not samples_by_stratum
    assert abs(mean(relative_ranks) - 0.5) <= 1.5 / math.sqrt(len(relative_ranks))


def test_sample_ignores_row_order_and_duplicates(spark, awkward_dir, rules):
    log_df = Dataset(spark, awkward_dir).read("request_log")
    shuffled_df = log_df.union(log_df.limit(500)).repartition(7)
    assert rows(sketches.stratified_sample(shuffled_df, rules)) == rows(
        sketches.stratified_sample(log_df, rules)
    )
