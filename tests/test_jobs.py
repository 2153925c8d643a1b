"""Tests for the persisted output and rerun behavior of batch jobs."""

from __future__ import annotations

import json
from datetime import date

import pytest

from hitmill.jobs.archive import archive_table, compact_archive, replay_archive
from hitmill.jobs.capture import RequestLog
from hitmill.jobs.chain import MetricsPipeline
from hitmill.jobs.changelog import compact_changelog, publish_backfill, repair_windows
from hitmill.jobs.metric_store import MetricStore, backfill, metric_table
from hitmill.jobs.quarantine import QuarantineSink
from hitmill.jobs.retention import RetainedArchive
from hitmill.model import STANDARD_METRICS
from hitmill.operators.changelog import current_metrics, decode_metrics
from hitmill.operators.dashboard import dashboard, build_dashboards
from hitmill.operators.metrics import metric_suite
from hitmill.operators.records import clean_requests, decode_requests
from hitmill.sources.dataset import RAW_REQUEST_SCHEMA, Dataset
from hitmill.streaming.metrics import publish_metrics
from hitmill.streaming.serving import dashboard_table, follow_dashboard
from tests.support import (
    assert_rows,
    at,
    make_dataframe,
    messages,
    payload,
    request_log,
    rows,
)

DAILY_AVERAGE = STANDARD_METRICS.only(["contentLength"], ["running", "24h"])


def raw_requests(spark, *request_ids: str):
    headers = [("user-agent", "curl/8"), ("Content-Length", "0x10")]
    return make_dataframe(
        spark,
        [
            (request_id, at(microseconds=7), "1.1", None, headers)
            for request_id in request_ids
        ],
        RAW_REQUEST_SCHEMA,
    )


def make_daily_requests(spark, *requests: tuple[int, int]):
    return request_log(
        spark,
        [
            {"record_time": at(days=day), "content_length": size}
            for day, size in requests
        ],
    )


def test_request_log_stores_one_json_record_per_id(spark, tmp_path):
    RequestLog(spark, str(tmp_path)).record(raw_requests(spark, "a", "a"))
    RequestLog(spark, str(tmp_path)).record(raw_requests(spark, "a", "b"))
    files = tmp_path.rglob("request_day=2024-01-01/*.json")
    lines = sorted(line for file in files for line in file.read_text().splitlines())
    record = {"received_at": "2024-01-01T00:00:00.000007Z", "httpVersion": "1.1"}
    record |= {"userAgent": "curl/8", "contentLength": 16}
    assert list(map(json.loads, lines)) == [
        {"request_id": "a", **record},
        {"request_id": "b", **record},
    ]


def test_pipeline_ingests_only_new_requests(
    spark, tmp_path, topic, changelog, rules, settings
):
    def ingest_and_get_curl_counts(*request_ids: str) -> list[tuple]:
        log = RequestLog(spark, str(tmp_path / "log"))
        pipeline = MetricsPipeline(topic, changelog, rules, settings)
        dashboard_df = pipeline.requests_to_dashboard(
            raw_requests(spark, *request_ids), log, "24h"
        )
        return rows(dashboard_df.filter("label = 'curl'"), "metric_value")

    assert (
        ingest_and_get_curl_counts("a", "b")
        == ingest_and_get_curl_counts("a", "b")
        == [(2.0,), (2.0,)]
    )
    assert ingest_and_get_curl_counts("b", "c") == [(3.0,), (3.0,)]


def test_each_message_is_accepted_or_quarantined_unmodified(spark, tmp_path):
    valid_payload = payload(httpVersion="1.1", sourceIp="a")
    sink = QuarantineSink(spark, str(tmp_path))
    for _ in range(2):
        sink.screen(
            messages(
                spark, [(at(), valid_payload), (at(days=1), b"\xff"), (at(), None)]
            ),
            "monday",
        )
    assert rows(sink.accepted()) == [(0, 0, at(), valid_payload, "ok")]
    assert rows(sink.quarantined()) == [
        (0, 1, at(days=1), b"\xff", "malformed"),
        (0, 2, at(), None, "empty"),
    ]


def test_compaction_overwrites_only_affected_partitions_and_is_idempotent(
    spark, tmp_path
):
    archive = archive_table(spark, str(tmp_path))
    log_df = make_daily_requests(spark, (0, 1), (0, 1), (1, 5))
    compact_archive(log_df.union(log_df), archive)
    assert rows(compact_archive(make_daily_requests(spark, (1, 7)), archive)) == [
        (date(2024, 1, 2), 1, 1, 0, 0, 7)
    ]
    assert rows(compact_archive(archive.read(), archive)) == [
        (date(2024, 1, 1), 2, 2, 0, 1, 2),
        (date(2024, 1, 2), 1, 1, 0, 0, 7),
    ]


def test_archive_replay_matches_batch_metrics(
    spark, awkward_dir, topic, changelog, rules, settings
):
    log_df = Dataset(spark, awkward_dir).read("request_log")
    assert replay_archive(log_df, topic, "all") and not replay_archive(
        log_df, topic, "all"
    )
    publish_metrics(
        clean_requests(decode_requests(topic.read_stream()), rules), changelog, settings
    ).wait()
    assert_rows(
        rows(current_metrics(changelog.read())),
        rows(metric_suite(clean_requests(log_df.distinct(), rules))),
    )


def test_backfill_overwrites_previous_output(spark, tmp_path, rules):
    table = metric_table(spark, str(tmp_path))
    backfill(make_daily_requests(spark, (0, 1)), rules, table, DAILY_AVERAGE)
    backfill(make_daily_requests(spark, (1, 4)), rules, table, DAILY_AVERAGE)
    assert_rows(
        rows(table.read(), "window_start", "average"), [(at(days=1), 4.0), (None, 4.0)]
    )
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == {
        "horizon=24h",
        "horizon=running",
    }


def test_merge_uses_weighted_averages_and_is_idempotent(spark, tmp_path, rules):
    archive_df = make_daily_requests(spark, (0, 5), (1, 1), (1, 1), (1, 1))
    MetricStore(spark, str(tmp_path), rules, DAILY_AVERAGE).rebuild(archive_df)
    store = MetricStore(spark, str(tmp_path), rules, DAILY_AVERAGE)
    increment_df = make_daily_requests(spark, (1, 9), (2, 1))
    assert store.merge(increment_df, "late") and not store.merge(increment_df, "late")
    assert_rows(
        rows(store.read(), "window_start", "request_count", "average", "merge_action"),
        [
            (at(), 1, 5.0, "kept"),
            (at(days=1), 4, 3.0, "updated"),
            (at(days=2), 1, 1.0, "inserted"),
            (None, 6, 3.0, "updated"),
        ],
    )
    rewritten_partitions = {path.name for path in tmp_path.rglob("*late/period=*")}
    assert rewritten_partitions == {
        "period=2024-01-02",
        "period=2024-01-03",
        "period=running",
    }


def test_rebuilt_store_accepts_previously_merged_increment(spark, tmp_path, rules):
    store = MetricStore(spark, str(tmp_path), rules, DAILY_AVERAGE)
    for _ in range(2):
        store.rebuild(make_daily_requests(spark, (0, 1)))
        assert store.merge(make_daily_requests(spark, (0, 3)), "late")
    assert rows(store.read(), "request_count", "average") == [(2, 2.0), (2, 2.0)]


def test_repair_corrects_changelog_and_is_idempotent(
    spark, awkward_dir, rules, changelog
):
    requests_df = clean_requests(Dataset(spark, awkward_dir).read("request_log"), rules)
    windowed_spec = STANDARD_METRICS.only(horizons=STANDARD_METRICS.windowed_horizons)
    publish_backfill(
        requests_df.filter("log_seq > 300"), rules, changelog, windowed_spec
    )
    assert (
        0
        < repair_windows(requests_df, rules, changelog).count()
        < metric_suite(requests_df, windowed_spec).count() / 2
    )
    assert_rows(
        rows(current_metrics(changelog.read())),
        rows(metric_suite(requests_df, windowed_spec)),
    )
    assert rows(repair_windows(requests_df, rules, changelog)) == []


def test_changelog_compaction_copies_messages_unmodified_and_is_idempotent(
    spark, awkward_dir, topic, changelog
):
    original_df = Dataset(spark, awkward_dir).read("metric_messages")
    series_df = compact_changelog(original_df, topic)
    compact_changelog(topic.read(), changelog)
    compacted_rows = rows(topic.read())
    assert len(compacted_rows) == series_df.count() and set(compacted_rows) < set(
        rows(original_df)
    )
    assert rows(changelog.read()) == compacted_rows


def test_replays_with_distinct_ids_are_both_published(spark, topic):
    log_df = make_daily_requests(spark, (0, 1), (1, 2))
    assert all(
        replay_archive(log_df.filter(f"log_seq = {day}"), topic, f"day-{day}")
        for day in range(2)
    )
    assert rows(decode_requests(topic.read()), "content_length") == [(1,), (2,)]


def test_repair_from_partially_expired_topic_does_not_reduce_totals(
    spark, rules, changelog
):
    spec = STANDARD_METRICS.only(["httpVersion", "contentLength"], ["24h"])
    publish_backfill(
        make_daily_requests(spark, (0, 1), (0, 3), (1, 1), (2, 1), (3, 1)),
        rules,
        changelog,
        spec,
    )
    unexpired_df = make_daily_requests(spark, (0, 3), *[(1, 1), (2, 1), (3, 1)] * 2)
    corrections_df = repair_windows(
        unexpired_df,
        rules,
        changelog,
        spec,
        since=at(days=1, hours=1),
        until=at(days=3, hours=1),
    )
    assert rows(corrections_df, "window_start", "published_value", "true_value") == [
        (at(days=2), 1.0, 2.0)
    ]
    assert rows(
        repair_windows(unexpired_df, rules, changelog, spec), "window_start"
    ) == [(at(days=1),), (at(days=3),)]
    assert {(at(), 2, None), (at(), None, 2.0)} < set(
        rows(
            current_metrics(changelog.read()),
            "window_start",
            "request_count",
            "average",
        )
    )


@pytest.mark.parametrize("job", ["stream", "backfill", "repair"])
def test_default_dashboards_show_latest_window(
    spark, sample_dir, rules, changelog, settings, job
):
    dataset = Dataset(spark, sample_dir)
    requests_df = decode_requests(dataset.read("ingress_messages"))
    if job == "stream":
        stream_df = clean_requests(
            decode_requests(dataset.read_stream("ingress_messages")), rules
        )
        publish_metrics(stream_df, changelog, settings).wait()
    else:
        publish_backfill(requests_df.filter("msg_offset % 50 > 0"), rules, changelog)
    if job == "repair":
        repair_windows(requests_df, rules, changelog)
    decoded_df = decode_metrics(changelog.read())
    serving_table = dashboard_table(spark, f"{settings.checkpoint}-bars")
    follow_dashboard(changelog.read_stream(), serving_table, settings).wait()
    assert rows(build_dashboards(decoded_df)) == rows(
        build_dashboards(decoded_df, per_window=True)
    )
    assert rows(serving_table.read()) == rows(dashboard(decoded_df, per_window=True))


def test_retention_keeps_only_aggregates_for_expired_days_without_double_counting(
    spark, tmp_path, rules
):
    sensitive_fields = {
        "source_ip": "192.0.2.7",
        "user_agent": "curl/8.1",
        "content_length": 4,
    }
    log_df = request_log(
        spark,
        [{"record_time": at(days=day), **sensitive_fields} for day in (0, 1, 2, 3)],
    )
    archive = RetainedArchive(spark, str(tmp_path), rules)

    def retain_and_get_totals(requests_df) -> list[tuple]:
        archive.retain(requests_df, days=2)
        totals_df = archive.metrics().filter(
            "data_type = 'sourceIp-count-window-running'"
        )
        return rows(totals_df, "metric_key", "request_count", "expired_count")

    assert retain_and_get_totals(log_df.union(log_df).filter("log_seq < 3")) == [
        ("192.0.2.7", 2, 0),
        ("Not Defined", 1, 1),
    ]
    updated_log_df = (
        archive.requests.read().drop("request_day").union(log_df.filter("log_seq = 3"))
    )
    assert (
        retain_and_get_totals(updated_log_df)
        == retain_and_get_totals(log_df)
        == [("192.0.2.7", 2, 0), ("Not Defined", 2, 2)]
    )
    assert rows(archive.requests.read(), *log_df.columns) == rows(
        log_df.filter("log_seq >= 2")
    )
    assert set(rows(archive.expired.read(), "metric_key")) == {
        ("curl",),
        ("Not Defined",),
        (None,),
    }


@pytest.mark.parametrize(
    ("days", "kept", "expired"), [(2, [2, 3, 3], 2), (10**9, [0, 1, 2, 3, 3], 0)]
)
def test_retention_splits_edge_case_rows_at_midnight_and_drops_null_timestamps(
    spark, tmp_path, rules, days, kept, expired
):
    timestamps = [
        at(days=-30_000),
        at(days=1, microseconds=-1),
        at(days=1),
        at(days=2),
        None,
    ]
    duplicate_seq_request = {"log_seq": 3, "record_time": at(days=2), "source_ip": ""}
    log_df = request_log(
        spark,
        [
            *({"record_time": timestamp} for timestamp in timestamps),
            duplicate_seq_request,
        ],
    )
    archive = RetainedArchive(spark, str(tmp_path), rules)

    archive.retain(log_df.filter("record_time IS NULL"), days)
    assert rows(archive.metrics()) == []

    archive.retain(log_df.union(log_df), days)
    totals_df = archive.metrics().filter("data_type = 'sourceIp-count-window-running'")
    assert rows(archive.requests.read(), "log_seq") == [(seq,) for seq in kept]
    assert rows(totals_df, "metric_key", "request_count", "expired_count") == [
        ("", 1, 0),
        ("Not Defined", 4, expired),
    ]
