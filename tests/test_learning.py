"""Tests for ML model quality on held-out data and behaviour with minimal training data."""

from __future__ import annotations

import re
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hitmill.functions.agent_parsers import make_product_parser
from hitmill.functions.agents import COMMON_RULES, AgentRules
from hitmill.learning.automation import score_automation
from hitmill.learning.families import predict_families
from hitmill.learning.forecast import backtest_last_week
from hitmill.learning.outliers import rank_daily_anomalies
from hitmill.learning.rule_mining import propose_rules
from hitmill.learning.segments import segment_addresses
from hitmill.operators.browsers import compare_classifiers
from hitmill.plans import browsers, models
from hitmill.plans import common_sql as sql
from hitmill.sources.dataset import TABLE_SCHEMAS, Dataset
from tests.support import (
    assert_rows,
    at,
    make_dataframe,
    messages,
    request_log,
    rows,
    sql_rows,
)


def test_every_address_gets_an_automation_score(spark, folder):
    actual = rows(models.automated_source_model(spark, folder))
    query = f"""SELECT source_ip, count(*),
                           CASE held_out WHEN true THEN 'test' WHEN false THEN 'train' ELSE 'none' END
                    FROM {sql.LOG_WITH_SOURCE_IP} LEFT JOIN source_labels USING (source_ip) GROUP BY ALL"""
    assert_rows([row[:3] for row in actual], sql_rows(query, folder))
    assert all(0 <= row[3] <= 1 for row in actual)


def test_automation_scores_meet_holdout_auc_without_label_leakage(
    spark, sample_dir, rules
):
    dataset = Dataset(spark, sample_dir)
    log = dataset.read("request_log")
    labels = dataset.read("source_labels")
    scores = score_automation(log, labels, rules)
    held_out = rows(
        scores.join(labels.filter("held_out"), "source_ip"),
        "is_automated",
        "automation_score",
    )
    bots, humans = (
        np.array([score for label, score in held_out if label is target])
        for target in (True, False)
    )
    assert (np.sign(bots[:, None] - humans).mean() + 1) / 2 >= 0.8

    flipped_labels = labels.withColumn(
        "is_automated", col("is_automated") != col("held_out")
    )
    assert rows(score_automation(log, flipped_labels, rules)) == rows(scores)


@pytest.mark.parametrize(
    "verdicts", [[], [("a", True, False)], [("a", True, True), ("b", False, True)]]
)
def test_automation_scores_are_constant_without_both_training_classes(
    spark, rules, verdicts
):
    log = request_log(spark, [{"source_ip": "a"}, {"source_ip": "b"}])
    labels = make_dataframe(spark, verdicts, TABLE_SCHEMAS["source_labels"])
    scores = rows(score_automation(log, labels, rules), "automation_score")
    assert scores[0] == scores[1] and 0 < scores[0][0] < 1


@pytest.fixture
def observed_log(spark):
    """Return one bot and one human request, in a session that has used an Observation as publishing does."""
    requests = [
        {"source_ip": "a", "user_agent": "curl/8"},
        {"source_ip": "b", "user_agent": "Firefox/9"},
    ]
    log = request_log(spark, requests)
    log.observe(Observation(), F.count("*")).collect()
    return log


def test_automation_scores_after_observed_query(spark, observed_log):
    labels = make_dataframe(
        spark, [("a", True, False), ("b", False, False)], TABLE_SCHEMAS["source_labels"]
    )
    scores = dict(
        rows(
            score_automation(observed_log, labels, COMMON_RULES),
            "source_ip",
            "automation_score",
        )
    )
    assert scores["a"] > 0.5 > scores["b"]


def test_automation_scores_after_publishing_to_a_topic(spark, topic):
    topic.publish(messages(spark, [(at(), b"{}")]))
    log = request_log(
        spark, [{"source_ip": "a", "user_agent": "curl/8"}, {"source_ip": "b"}]
    )
    labels = make_dataframe(
        spark, [("a", True, False), ("b", False, False)], TABLE_SCHEMAS["source_labels"]
    )
    scores = dict(
        rows(
            score_automation(log, labels, COMMON_RULES), "source_ip", "automation_score"
        )
    )
    assert scores["a"] > 0.5 > scores["b"]


def test_predicts_two_families_after_observed_query(observed_log):
    predictions = predict_families(observed_log, COMMON_RULES, test_period=0)
    assert rows(predictions, "user_agent", "suggested_family") == [
        ("Firefox/9", "Firefox"),
        ("curl/8", "curl"),
    ]


def test_clusters_are_compact_and_converged(spark, folder):
    actual = rows(models.source_clusters(spark, folder))
    query = f"""SELECT source_ip, count(*), count(DISTINCT user_agent), count(DISTINCT {sql.bucket(1800)}),
                           count(*) FILTER (content_length > 0) / count(*) FROM {sql.LOG_WITH_SOURCE_IP} GROUP BY 1"""
    assert_rows([row[:5] for row in actual], sql_rows(query, folder))

    points = np.array([[*np.log1p(row[1:4]), row[4]] for row in actual])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    clusters = np.array([row[5] for row in actual])
    assert set(clusters) == set(range(5))
    distances = np.array(
        [
            ((points - points[clusters == i].mean(axis=0)) ** 2).sum(axis=1)
            for i in range(5)
        ]
    )
    assigned_distances = np.choose(clusters, distances)
    assert (assigned_distances <= distances.min(axis=0)).mean() >= 0.95
    assert assigned_distances.sum() <= (points**2).sum() / 2


@pytest.mark.parametrize(("senders", "clusters"), [("a", 1), ("abc", 1), ("abcc", 2)])
def test_clustering_with_fewer_distinct_points_than_clusters(spark, senders, clusters):
    actual = rows(
        segment_addresses(
            request_log(spark, [{"source_ip": address} for address in senders])
        ),
        "cluster_id",
    )
    assert (len(actual), len(set(actual))) == (len(set(senders)), clusters)


def test_forecast_is_no_worse_than_daily_mean_baseline(spark, folder):
    query = f"SELECT browser_family, {sql.bucket(1800)}, count(*) FROM {sql.CLASSIFIED_LOG} GROUP BY ALL"
    counts = {
        (family, start): count for family, start, count in sql_rows(query, folder)
    }
    test_start = max(start for _, start in counts).replace(
        hour=0, minute=0
    ) - timedelta(days=6)
    history = Counter()
    for (family, start), count in counts.items():
        if start < test_start:
            history[family, start.time()] += count
    days = len({start.date() for _, start in counts if start < test_start})
    families = {family for family, _ in history}
    test_windows = [
        (family, test_start + timedelta(minutes=30 * step))
        for family in families
        for step in range(336)
    ]

    results = rows(models.traffic_forecast(spark, folder))
    assert_rows(
        [row[:3] for row in results],
        [(*window, counts.get(window, 0)) for window in test_windows],
    )
    assert all(0 <= forecast < np.inf for *_, forecast in results)
    baseline_sse = sum(
        (actual - history[family, start.time()] / days) ** 2
        for family, start, actual, _ in results
    )
    assert (
        sum((actual - forecast) ** 2 for *_, actual, forecast in results)
        <= 1.05 * baseline_sse
    )


def test_forecast_has_no_leakage_from_test_week(spark, rules):
    normal = [{"record_time": at(days=day, hours=day % 3)} for day in range(15)]
    spike = [{"record_time": at(days=8)}] * 100 + [
        {"record_time": at(days=9), "user_agent": "curl/8"}
    ]
    without_spike, with_spike = (
        rows(backtest_last_week(request_log(spark, log), rules).drop("actual_count"))
        for log in (normal, normal + spike)
    )
    assert len(without_spike) == 336
    assert_rows(with_spike, without_spike)


def test_agent_train_test_split_uses_first_seen_time(spark, folder):
    query = f"""
        SELECT user_agent, browser_family,
               CASE WHEN browser_family = 'Other' THEN 'none'
                    WHEN min(record_time) > (SELECT max(record_time) FROM {sql.REQUEST_LOG}) - INTERVAL 7 DAY THEN 'test'
                    ELSE 'train' END
        FROM {sql.CLASSIFIED_LOG} WHERE user_agent <> 'Not Defined' GROUP BY 1, 2"""
    actual = rows(models.browser_family_model(spark, folder))
    assert_rows([row[:3] for row in actual], sql_rows(query, folder))
    assert {row[3] for row in actual} <= {row[1] for row in actual if row[2] == "train"}
    assert all(0 <= row[4] <= 1 for row in actual)


def test_family_predictions_are_accurate_on_held_out_agents(spark, sample_dir):
    held_out = rows(
        models.browser_family_model(spark, sample_dir).filter("label_use = 'test'")
    )
    assert len(held_out) >= 30
    assert np.mean([row[1] == row[3] for row in held_out]) >= 0.95


def test_family_predictions_with_one_or_zero_training_classes(spark, rules):
    def get_predictions(days_apart: int) -> set[tuple]:
        log = request_log(
            spark,
            [
                {"user_agent": "curl/8"},
                {"user_agent": "", "record_time": at(days=days_apart)},
            ],
        )
        return set(rows(predict_families(log, rules), "suggested_family", "confidence"))

    assert get_predictions(7) == {("curl", 1.0)}
    assert get_predictions(6) == {(None, None)}


def test_traffic_spike_outranks_steady_high_volume_proxy(spark, rules):
    def make_requests(address: str, day: int, count: int) -> list[dict]:
        return [
            {"source_ip": address, "user_agent": "curl/8", "record_time": at(days=day)}
        ] * count

    log = make_requests("home-7", 8, 300)
    for day in range(10):
        log += make_requests("proxy", day, 300)
        log += [
            request
            for host in range(30)
            for request in make_requests(f"home-{host}", day, 1 + (host + day) % 3)
        ]
    ranked = sorted(rows(rank_daily_anomalies(request_log(spark, log), rules)))
    assert ranked[0][:3] == (1, "home-7", date(2024, 1, 9)) and ranked[0][4] in (
        "volume",
        "burst",
    )
    assert max(row[-1] for row in ranked if row[1] == "proxy") < ranked[0][-1] / 2


def test_all_address_days_are_ranked_by_score(spark, folder):
    actual = rows(models.unusual_source_days(spark, folder))
    query = f"SELECT source_ip, record_time::DATE, count(*) FROM {sql.LOG_WITH_SOURCE_IP} GROUP BY ALL"
    assert_rows([row[1:4] for row in actual], sql_rows(query, folder))
    scores = np.array([row[-1] for row in actual])
    assert all(row[0] == 1 + (scores > row[-1]).sum() for row in actual)


def test_most_anomaly_drills_rank_within_review_cutoff(spark, sample_dir):
    actual = rows(models.anomaly_drill_results(spark, sample_dir))
    query = f"""SELECT source_ip, record_time::DATE, count(DISTINCT drill_seq)
                    FROM {sql.with_utc_time("drill_requests")} WHERE source_ip IS NOT NULL GROUP BY ALL"""
    assert_rows([row[:3] for row in actual], sql_rows(query, sample_dir))
    assert np.mean([row[-1] for row in actual]) >= 0.85


def test_agents_that_differ_in_numbers_and_ids_share_a_template_and_rule(spark, rules):
    agents = [
        "zub-sdk/1.2 (build 8)",
        "zub-sdk/10.0.1 (build 9)",
        "zub-sdk/1.2 (build 8)",
    ]
    agents += [
        "poke 0a1b2c3d4e",
        "poke 1234567890",
        "Mozilla/5.0 (compatible; Zubbot/2.1)",
        "?!",
        "curl/8",
        None,
    ]
    proposals = propose_rules(
        request_log(spark, [{"user_agent": agent} for agent in agents]), rules
    )
    assert_rows(
        rows(proposals.drop("example_agent")),
        [
            ("zub-sdk/<n> (build <n>)", "^zub-sdk/[0-9]", "zub-sdk", 2, 3, 3 / 7),
            ("poke <id>", "^poke [0-9A-Fa-f]", "poke", 2, 2, 2 / 7),
            (
                "Mozilla/<n> (compatible; Zubbot/<n>)",
                "compatible; Zubbot/[0-9]",
                "Zubbot",
                1,
                1,
                1 / 7,
            ),
            ("?!", None, None, 1, 1, 1 / 7),
        ],
    )


def test_proposed_rules_classify_most_unknown_traffic_without_regressions(
    spark, sample_dir, rules
):
    templates = models.agent_rule_mining(spark, sample_dir)
    proposals = rows(
        templates.dropna(), "agent_regex", "browser_family", "example_agent"
    )
    assert all(re.search(regex, example) for regex, _, example in proposals)
    new_rules = [
        (1000 + i, *rule)
        for i, rule in enumerate(sorted({proposal[:2] for proposal in proposals}))
    ]
    log = Dataset(spark, sample_dir).read("request_log")
    transitions = [
        row[:3]
        for row in rows(
            compare_classifiers(log, rules, AgentRules([*rules.rules, *new_rules]))
        )
    ]
    assert all(before in (after, "Other") for before, after, _ in transitions)
    unknown_before = sum(count for before, _, count in transitions if before == "Other")
    assert (
        sum(count for _, after, count in transitions if after == "Other")
        < 0.2 * unknown_before
    )


def test_parser_plugin_classifies_every_agent(spark, folder):
    def parse_family(agent: str) -> str:
        try:
            return make_product_parser()(agent)
        except ValueError:
            return "Not Defined"

    agents = sql_rows(
        "SELECT coalesce(user_agent, 'Not Defined'), count(*) FROM request_log GROUP BY 1",
        folder,
    )
    assert_rows(
        rows(browsers.browser_family_plugin(spark, folder)),
        [(ua, parse_family(ua), n) for ua, n in agents],
    )
