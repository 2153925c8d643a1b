"""Per-batch tests for streaming jobs: output, late data, state and failure recovery."""

from __future__ import annotations

import random
from collections import Counter
from dataclasses import replace
from datetime import datetime, timedelta, timezone
from fractions import Fraction

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from hitmill.model import STANDARD_METRICS, TEXT_FIELDS
from hitmill.operators.changelog import current_metrics, decode_metrics, restore_totals
from hitmill.operators.metrics import create_zero_averages
from hitmill.operators.records import decode_requests
from hitmill.plans import common_sql, streams
from hitmill.sources.tables import COMPACTION_THRESHOLD
from hitmill.sources.topics import FolderTopic
from hitmill.streaming import (
    addresses,
    alerts,
    heavy_keys,
    landing,
    rate_limit,
    serving,
)
from hitmill.streaming.metrics import read_open_windows, publish_metrics
from tests.support import (
    assert_rows,
    at,
    messages,
    payload,
    request_log,
    rows,
    sql_rows,
)

NO_TIMESTAMP = datetime.fromtimestamp(-0.001, timezone.utc)
ADDRESS_COUNTS = STANDARD_METRICS.only(["sourceIp"], ["running", "30m"])
DECISION_COLUMNS = (
    "source_ip",
    "allowed_count",
    "rejected_count",
    "first_rejected_offset",
)


@pytest.fixture
def send(spark, topic):
    """Return a function that publishes one batch of ``(record_time, address)`` requests."""

    def publish(*requests: tuple) -> None:
        batch = messages(
            spark, [(time, payload(sourceIp=address)) for time, address in requests]
        )
        topic.publish(batch.drop("msg_offset"))

    return publish


@pytest.fixture
def requests(topic):
    return decode_requests(topic.read_stream())


def crash_after(monkeypatch, sink, method_name: str, start_job) -> None:
    """Run a job and inject a failure after a batch is written but before its checkpoint is committed."""
    original_method = getattr(sink, method_name)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(sink, method_name, lambda *args: original_method(*args) and 1 / 0)
        start_job().wait()


def addresses_in_state(spark, checkpoint: str) -> list[tuple]:
    return rows(spark.read.format("statestore").load(checkpoint), "key.source_ip")


def test_window_accepts_late_data_until_five_seconds_past_end(
    spark, send, requests, changelog, settings
):
    def send_and_collect_updates(*request) -> list[tuple]:
        start_offset = changelog.next_offset()
        send(request)
        job.catch_up()
        updates_df = decode_metrics(changelog.read()).filter(
            col("msg_offset") >= start_offset
        )
        return rows(updates_df, "metric_key", "window_start", "request_count")

    first_window, second_window = at(), at(minutes=30)
    with publish_metrics(
        requests, changelog, replace(settings, follow=True), ADDRESS_COUNTS
    ) as job:
        assert_rows(
            send_and_collect_updates(at(minutes=10), "a"),
            [("a", first_window, 1), ("a", None, 1)],
        )
        assert_rows(
            send_and_collect_updates(at(minutes=30, seconds=4.999), "b"),
            [("b", second_window, 1), ("a", None, 1), ("b", None, 1)],
        )
        assert_rows(
            send_and_collect_updates(at(minutes=5), "a"),
            [("a", first_window, 2), ("a", None, 2), ("b", None, 1)],
        )
        assert_rows(
            send_and_collect_updates(at(minutes=30, seconds=5), "b"),
            [("b", second_window, 2), ("a", None, 2), ("b", None, 2)],
        )
        assert_rows(
            send_and_collect_updates(at(minutes=6), "a"),
            [("a", None, 3), ("b", None, 2)],
        )
    assert rows(
        read_open_windows(spark, settings.checkpoint), "metric_key", "window_start"
    ) == [("b", second_window)]


@pytest.mark.parametrize(
    ("evict_on_stop", "batches", "held"), [(False, 1, ["a", "b"]), (True, 2, ["b"])]
)
def test_window_stays_closed_after_restart_regardless_of_eviction(
    spark, send, requests, changelog, settings, evict_on_stop, batches, held
):
    send((at(), "a"), (at(days=1), "b"))
    job = publish_metrics(
        requests, changelog, settings, ADDRESS_COUNTS, evict_on_stop=evict_on_stop
    )
    job.wait()
    assert job.queries[0].lastProgress.batchId + 1 == batches
    assert [
        key
        for (key,) in rows(read_open_windows(spark, settings.checkpoint), "metric_key")
    ] == held

    send((at(), "a"))
    publish_metrics(requests, changelog, settings, ADDRESS_COUNTS).wait()
    assert rows(read_open_windows(spark, settings.checkpoint), "metric_key") == [("b",)]
    late_address_metrics_df = current_metrics(changelog.read()).filter(
        col("metric_key") == "a"
    )
    assert_rows(
        rows(late_address_metrics_df, "window_start", "request_count"),
        [(at(), 1), (None, 2)],
    )


def test_publishes_only_changed_running_totals_when_resend_is_disabled(
    send, requests, changelog, settings
):
    for request in [(at(days=9), "a"), (at(), "b"), (at(days=-9), "a")]:
        send(request)
        publish_metrics(
            requests, changelog, settings, ADDRESS_COUNTS, resend_running=False
        ).wait()
    assert_rows(
        rows(
            decode_metrics(changelog.read()),
            "metric_key",
            "window_start",
            "request_count",
        ),
        [("a", at(days=9), 1), ("a", None, 1), ("b", None, 1), ("a", None, 2)],
    )


@pytest.mark.parametrize("state_on_disk", [True, False])
def test_batch_retry_is_idempotent(
    send, requests, changelog, settings, monkeypatch, state_on_disk
):
    def start_job():
        return publish_metrics(
            requests,
            changelog,
            replace(settings, state_on_disk=state_on_disk),
            ADDRESS_COUNTS,
        )

    send((at(), "a"))
    crash_after(monkeypatch, changelog, "publish", start_job)
    start_job().wait()
    assert changelog.read().count() == 2
    send((at(), "a"))
    start_job().wait()
    assert rows(current_metrics(changelog.read()), "request_count") == [(2,), (2,)]


def test_new_checkpoint_republishes_metrics(send, requests, changelog, settings):
    send((at(), "a"))
    for checkpoint in (settings.checkpoint, f"{settings.checkpoint}-new"):
        publish_metrics(
            requests,
            changelog,
            replace(settings, checkpoint=checkpoint),
            ADDRESS_COUNTS,
        ).wait()
    assert changelog.read().count() == 4


def test_metrics_job_reads_input_once_and_counts_messages_without_timestamp(
    send, requests, changelog, settings
):
    send((at(), "a"), (NO_TIMESTAMP, "a"))
    job = publish_metrics(requests, changelog, settings, ADDRESS_COUNTS)
    job.wait()
    assert (
        sum(
            progress.numInputRows
            for query in job.queries
            for progress in query.recentProgress
        )
        == 2
    )
    expected = [
        (None, 2),
        (at(minutes=30), 1),
        (NO_TIMESTAMP + timedelta(milliseconds=1), 1),
    ]
    assert_rows(
        rows(current_metrics(changelog.read()), "window_end", "request_count"), expected
    )


def test_streams_retain_pre_epoch_records(
    spark, send, requests, rules, tmp_path, settings
):
    send((NO_TIMESTAMP - timedelta(days=1), "a"), (at(), "b"))
    windows_path = str(tmp_path / "windows")
    sessions_path = str(tmp_path / "sessions")
    bursts = alerts.burst_table(spark, f"{tmp_path}/bursts")
    surges = alerts.surge_table(spark, f"{tmp_path}/surges")
    landing.land_closed_windows(requests, windows_path, settings).wait()
    landing.land_sessions(requests, sessions_path, settings).wait()
    alerts.alert_on_bursts(requests, bursts, settings, least_requests=1).wait()
    alerts.alert_on_surges(
        requests, request_log(spark, []), rules, surges, settings, least_requests=1
    ).wait()
    assert rows(
        landing.read_landed_table(spark, windows_path, landing.CLOSED_WINDOW_SCHEMA),
        "source_ip",
    ) == [("a",)]
    assert rows(
        landing.read_landed_table(spark, sessions_path, landing.SESSION_SCHEMA),
        "source_ip",
    ) == [("a",)]
    assert (bursts.read().count(), surges.read().count()) == (10, 2)


def test_initial_zero_average_is_published_once(
    spark, topic, requests, changelog, settings
):
    spec = STANDARD_METRICS.only(["contentLength"], ["running"])

    def run_and_collect_averages() -> list[float]:
        publish_metrics(
            requests,
            changelog,
            settings,
            spec,
            opening=create_zero_averages(spark, spec),
        ).wait()
        return [
            average
            for _, average in sorted(
                rows(decode_metrics(changelog.read()), "msg_offset", "average")
            )
        ]

    assert run_and_collect_averages() == run_and_collect_averages() == [0.0]
    topic.publish(messages(spark, [(at(), payload(contentLength=8))]))
    assert run_and_collect_averages() == run_and_collect_averages() == [0.0, 8.0]


@pytest.mark.parametrize("resend_running", [True, False])
def test_restored_totals_are_added_once_across_restarts(
    spark, topic, requests, changelog, settings, resend_running
):
    spec = STANDARD_METRICS.only(["httpVersion", "contentLength"], ["running"])
    counts = [
        {"httpVersion": key, "count": count}
        for key, count in [("1.1", 9), ("1.1", 2), ("1.0", 1)]
    ]
    previous_metrics = [
        payload(**count, data_type=spec.data_types[0]) for count in counts
    ]
    previous_metrics.append(payload(average=10, data_type=spec.data_types[1]))
    changelog.publish(
        messages(spark, [(at(), message) for message in previous_metrics])
    )
    for count, average in [(3, 8.0), (4, 6.8)]:
        topic.publish(
            messages(spark, [(at(), payload(httpVersion="1.1", contentLength=2))])
        )
        publish_metrics(
            requests,
            changelog,
            settings,
            spec,
            resend_running,
            restore_totals(changelog.read()),
        ).wait()
        actual = rows(
            current_metrics(changelog.read()), "metric_key", "request_count", "average"
        )
        assert_rows(
            actual, [("1.0", 1, None), ("1.1", count, None), (None, None, average)]
        )


def test_single_metric_failure_stops_job(spark, send, requests, tmp_path, settings):
    class FailOnRunningTotalsTopic(FolderTopic):
        def publish(self, batch, name=None):
            assert batch.filter("window_start IS NULL").isEmpty(), "the topic is down"
            return super().publish(batch, name)

    send((at(), "a"))
    changelog = FailOnRunningTotalsTopic(spark, str(tmp_path / "out"))
    job = publish_metrics(
        requests, changelog, replace(settings, follow=True), ADDRESS_COUNTS
    )
    with pytest.raises(StreamingQueryException, match="the topic is down"):
        job.wait()
    assert len(job.queries) == 1 and not any(query.isActive for query in job.queries)


def test_closed_windows_are_written_once(spark, send, requests, tmp_path, settings):
    def send_and_collect_windows(*batch) -> list[tuple]:
        send(*batch)
        landing.land_closed_windows(requests, str(tmp_path / "out"), settings).wait()
        return rows(
            landing.read_landed_table(
                spark, str(tmp_path / "out"), landing.CLOSED_WINDOW_SCHEMA
            )
        )

    assert (
        send_and_collect_windows((at(), None), (at(minutes=30, seconds=4), "b")) == []
    )
    closed_windows = [("Not Defined", at(), at(minutes=30), 2)]
    assert (
        send_and_collect_windows((at(), None), (at(minutes=30, seconds=5), "b"))
        == closed_windows
    )
    assert send_and_collect_windows((at(), None)) == closed_windows
    assert addresses_in_state(spark, f"{settings.checkpoint}/windows") == [("b",)]


def test_session_extends_across_batches_until_idle_timeout(
    spark, send, requests, tmp_path, settings
):
    def send_and_collect_sessions(*batch) -> list[tuple]:
        send(*batch)
        landing.land_sessions(requests, str(tmp_path / "out"), settings).wait()
        return rows(
            landing.read_landed_table(
                spark, str(tmp_path / "out"), landing.SESSION_SCHEMA
            )
        )

    assert send_and_collect_sessions((at(), "a"), (at(days=1), None)) == []
    assert (
        send_and_collect_sessions((at(minutes=30), "a"), (at(hours=1, seconds=4), "b"))
        == []
    )
    closed_sessions = [("a", at(), at(minutes=30), 2, 0)]
    assert send_and_collect_sessions((at(hours=1, seconds=5), "b")) == closed_sessions
    assert addresses_in_state(spark, f"{settings.checkpoint}/sessions") == [("b",)]
    assert send_and_collect_sessions((at(hours=1, minutes=1), "a")) == closed_sessions


def test_session_with_sub_millisecond_expiry_is_emitted_in_next_batch(
    spark, send, requests, tmp_path, settings
):
    for micros, expected in [(500, []), (1000, [("a",)])]:
        send(
            *[(at(microseconds=500), "a")] * (not expected),
            (at(minutes=30, seconds=5, microseconds=micros), "b"),
        )
        landing.land_sessions(requests, str(tmp_path / "out"), settings).wait()
        assert (
            rows(
                landing.read_landed_table(
                    spark, str(tmp_path / "out"), landing.SESSION_SCHEMA
                ),
                "source_ip",
            )
            == expected
        )


def test_active_alert_is_updated_across_batches(
    spark, send, requests, tmp_path, settings
):
    table = alerts.burst_table(spark, str(tmp_path / "out"))
    for expected in ([], [(2,)] * 5, [(3,)] * 5):
        send((at(), "a"), (at(), None), (at(), None))
        alerts.alert_on_bursts(requests, table, settings, least_requests=2).wait()
        assert rows(table.read(), "request_count") == expected


def test_alerts_skip_eviction_batch_and_state_row_count_tracking(
    spark, send, requests, tmp_path, settings
):
    send((at(), "a"), (at(hours=1), "b"))
    job = alerts.alert_on_bursts(
        requests, alerts.burst_table(spark, str(tmp_path / "out")), settings
    )
    job.wait()
    recent_progress = job.queries[0].recentProgress
    assert [progress.numInputRows for progress in recent_progress] == [2]
    assert [
        (state.numRowsUpdated, state.numRowsTotal)
        for state in recent_progress[0].stateOperators
    ] == [(10, 0)]


def test_alerts_evict_closed_windows_on_stop_when_enabled(
    spark, send, requests, tmp_path, settings
):
    send((at(), "a"), (at(hours=1), "b"))
    table = alerts.burst_table(spark, str(tmp_path / "out"))
    alerts.alert_on_bursts(requests, table, settings, evict_on_stop=True).wait()
    assert addresses_in_state(spark, f"{settings.checkpoint}/bursts") == [("b",)] * 5


def test_resumed_alerts_count_duplicates_in_open_windows_and_evict_closed_windows(
    spark, send, requests, tmp_path, settings
):
    table = alerts.burst_table(spark, str(tmp_path / "out"))
    on_time_batch = [
        (at(), "a"),
        (at(minutes=10, seconds=5), ""),
        (at(hours=1), None),
        (None, "timeless"),
    ]
    late_batch = [(at(), "a"), (at(minutes=6), "b"), (at(minutes=6), "b")]
    for batch in ([], on_time_batch, late_batch):
        send(*batch)
        alerts.alert_on_bursts(requests, table, settings, least_requests=1).wait()
    expected = [("a", at(minutes=end), 1) for end in range(1, 6)] + [
        ("", at(minutes=end), 1) for end in range(11, 16)
    ]
    assert_rows(
        rows(table.read(), "source_ip", "window_end", "request_count"),
        [*expected, ("b", at(minutes=11), 2)],
    )
    assert addresses_in_state(spark, f"{settings.checkpoint}/bursts") == [("",)] * 5 + [
        ("b",)
    ]


def test_registry_merges_archive_and_each_batch_exactly_once(
    spark, send, requests, rules, tmp_path, settings, monkeypatch
):
    archive_df = request_log(
        spark, [{"source_ip": "a", "user_agent": "curl/8", "content_length": 3}]
    )
    registry = addresses.registry_table(spark, str(tmp_path / "out"))

    def start_job():
        return addresses.maintain_registry(
            requests, archive_df, rules, registry, settings
        )

    start_job().wait()
    send((at(days=-1), "a"))
    crash_after(monkeypatch, registry, "upsert", start_job)
    start_job().wait()
    assert rows(registry.read()) == [("a", at(days=-1), at(), 2, 3, "curl")]


def test_new_address_is_announced_only_on_first_occurrence(
    spark, send, requests, rules, tmp_path, settings, monkeypatch
):
    archive_df = request_log(spark, [{"source_ip": "old"}, {}])
    table = addresses.announcement_table(spark, str(tmp_path / "out"))

    def start_job():
        return addresses.announce_new_sources(
            requests, archive_df, rules, table, settings
        )

    send((at(hours=2), "a"), (at(hours=1), "a"), (at(), "old"))
    crash_after(monkeypatch, table, "append", start_job)
    assert rows(table.read(), "source_ip", "record_time") == [("a", at(hours=2))]
    start_job().wait()
    send((at(), "a"), (at(), ""))
    start_job().wait()
    assert rows(table.read(), "source_ip", "record_time") == [
        ("", at()),
        ("a", at(hours=2)),
    ]


def test_announcements_are_compacted(spark, send, requests, rules, tmp_path, settings):
    table = addresses.announcement_table(spark, str(tmp_path / "out"))
    empty_df = table.read()
    for _ in range(COMPACTION_THRESHOLD):
        table.append(empty_df)
    send((at(), "a"))
    addresses.announce_new_sources(
        requests, request_log(spark, []), rules, table, settings
    ).wait()
    assert len(table.current_commits()) == 1 and rows(table.read(), "source_ip") == [
        ("a",)
    ]


def test_batch_without_dashboard_metrics_writes_nothing(
    spark, topic, tmp_path, settings
):
    table = serving.dashboard_table(spark, str(tmp_path / "out"))
    window = {"start": "2024-01-01T00:00:00.000Z", "end": "2024-01-01T08:00:00.000Z"}
    unrelated_metric = payload(
        window=window, average=1.5, data_type="contentLength-average-window-8h"
    )
    topic.publish(messages(spark, [(at(), unrelated_metric), (at(), None)]))
    serving.follow_dashboard(topic.read_stream(), table, settings).wait()
    assert not table.folder.exists() and not any(
        (tmp_path / "checkpoint").rglob("*.parquet")
    )


def test_dashboard_is_refreshed_after_each_batch(spark, topic, tmp_path, settings):
    table = serving.dashboard_table(spark, str(tmp_path / "out"))
    for key, expected in [("a", [("a",)]), ("b", [("a",), ("b",)])]:
        running_total = payload(
            sourceIp=key, count=1, data_type="sourceIp-count-window-running"
        )
        topic.publish(messages(spark, [(at(), running_total)]))
        serving.follow_dashboard(topic.read_stream(), table, settings).wait()
        assert rows(table.read(), "label") == expected


def reference_token_bucket(requests: list[tuple], burst: int = 10) -> list[tuple]:
    """The token bucket as it is defined, over ``(msg_offset, record_time, source_ip)`` rows."""
    buckets = {}
    for offset, time, address in sorted(
        request for request in requests if request[2] is not None
    ):
        last_refill, tokens, allowed_count, rejected_offsets = buckets.get(
            address, (time, burst, 0, [])
        )
        if time > last_refill:
            tokens = min(
                burst,
                tokens
                + Fraction(
                    (time - last_refill) // timedelta(microseconds=1), 2_000_000
                ),
            )
        is_allowed = tokens >= 1
        rejected_offsets += [] if is_allowed else [offset]
        buckets[address] = (
            max(last_refill, time),
            tokens - is_allowed,
            allowed_count + is_allowed,
            rejected_offsets,
        )
    return [
        (
            address,
            allowed_count,
            len(rejected_offsets),
            min(rejected_offsets, default=None),
        )
        for address, (_, _, allowed_count, rejected_offsets) in buckets.items()
    ]


def test_rate_limit_matches_reference_on_source_tables(spark, folder):
    requests = sql_rows(
        f"SELECT msg_offset, record_time, source_ip FROM {common_sql.REQUESTS}", folder
    )
    assert_rows(
        rows(streams.stream_rate_limit(spark, folder)), reference_token_bucket(requests)
    )


@pytest.mark.parametrize("burst", [2, 10])
def test_rate_limit_matches_reference_at_high_request_rates(
    spark, topic, tmp_path, settings, burst
):
    rng, time, requests = random.Random(burst), at(), []
    for offset in range(20_000):
        interval_micros = (1_000, 40_000, 900_000)[offset // 1_500 % 3]
        time += timedelta(
            microseconds=rng.choice(
                [0, interval_micros, rng.randrange(interval_micros)]
            ),
            seconds=30 * (rng.random() < 0.001),
        )
        requests.append(
            (
                offset,
                time - timedelta(seconds=5 * (rng.random() < 0.1)),
                rng.choice("aaaabbc"),
            )
        )
    for start in range(0, len(requests), 7_000):
        batch = [
            (time, payload(sourceIp=address))
            for _, time, address in requests[start : start + 7_000]
        ]
        topic.publish(messages(spark, batch, start).repartition(3))
        buckets = rate_limit.bucket_table(spark, str(tmp_path / "out"))
        rate_limit.apply_rate_limit(
            topic.read_stream(), buckets, settings, rate_limit.RateLimit(burst)
        ).wait()
    assert_rows(
        rows(buckets.read(), *DECISION_COLUMNS), reference_token_bucket(requests, burst)
    )


def test_large_single_address_backlog_is_processed_in_bounded_slices(
    spark, topic, tmp_path, settings
):
    limit = rate_limit.RateLimit(slice_runs=1000)
    requests = [(offset, at(seconds=offset / 5), "a") for offset in range(4500)]
    backlog_df = messages(
        spark, [(time, payload(sourceIp="a")) for _, time, _ in requests]
    )
    for batch in (backlog_df.filter("msg_offset < 1500"), backlog_df):
        assert rows(
            rate_limit.build_message_runs(batch, limit).agg(F.max(size("runs")))
        ) == [(1000,)]
    topic.publish(backlog_df)
    buckets = rate_limit.bucket_table(spark, str(tmp_path / "out"))
    rate_limit.apply_rate_limit(topic.read_stream(), buckets, settings, limit).wait()
    assert_rows(
        rows(buckets.read(), *DECISION_COLUMNS), reference_token_bucket(requests)
    )


def test_rate_limit_counts_duplicate_offsets_and_skips_messages_without_source_ip(
    spark, topic, tmp_path, settings
):
    requests = [
        (offset, at(seconds=offset / 10), ("a", "a", "", None)[offset % 4])
        for offset in range(400)
    ]
    messages_df = messages(
        spark, [(time, payload(sourceIp=address)) for _, time, address in requests]
    )
    # The truncated payload is synthetic test data.
    edge_cases_df = messages(
        spark,
        [
            (None, payload(sourceIp="timeless")),
            (at(), None),
            (at(), b'{"sourceIp":"a"'),
        ],
        400,
    )
    buckets = rate_limit.bucket_table(spark, str(tmp_path / "out"))
    for batch in (
        messages_df.limit(0),
        messages_df.union(messages_df).union(edge_cases_df),
    ):
        topic.publish(batch)
        rate_limit.apply_rate_limit(
            topic.read_stream(), buckets, settings, rate_limit.RateLimit(slice_runs=151)
        ).wait()
    assert_rows(
        rows(buckets.read(), *DECISION_COLUMNS),
        [*reference_token_bucket(requests * 2), ("timeless", 1, 0, None)],
    )


def assert_heavy_keys(
    actual: list[tuple], exact_counts: Counter, max_error: float
) -> None:
    """Check one field's ``(key_rank, metric_key, count_estimate, message_count)`` rows against exact counts."""
    ranks, keys, estimates, totals = zip(*sorted(actual))
    assert ranks == tuple(range(1, min(10, len(exact_counts)) + 1)) and set(totals) == {
        exact_counts.total()
    }
    assert list(zip(estimates, keys)) == sorted(
        zip(estimates, keys), key=lambda pair: (-pair[0], pair[1])
    )
    assert all(
        key in exact_counts and 0 <= exact_counts[key] - estimate <= max_error
        for key, estimate in zip(keys, estimates)
    )
    assert all(
        count <= min(map(exact_counts.get, keys)) + max_error
        for key, count in exact_counts.items()
        if key not in keys
    )


def test_heavy_keys_are_within_error_bound_on_source_tables(spark, folder):
    actual = rows(streams.approx_heavy_keys(spark, folder))
    for field in ("sourceIp", "userAgent", "contentType"):
        keys = sql_rows(
            f"SELECT coalesce({TEXT_FIELDS[field]}, 'Not Defined') FROM {common_sql.REQUESTS}",
            folder,
        )
        assert_heavy_keys(
            [row[1:] for row in actual if row[0] == field],
            Counter(key for (key,) in keys),
            0.002 * len(keys),
        )


def test_summary_stays_bounded_and_finds_top_key_that_never_ranks_first_in_a_batch(
    spark, tmp_path
):
    summary = heavy_keys.summary_table(spark, str(tmp_path))
    exact_counts = Counter()
    for batch_id in range(8):
        source_ips = ["steady"] * 9 + [
            f"brief-{batch_id}-{key}" for key in range(4) for _ in range(10)
        ]
        source_ips += [f"once-{batch_id}-{key}" for key in range(30)]
        exact_counts.update(source_ips)
        requests_df = request_log(
            spark, [{"source_ip": address} for address in source_ips]
        )
        summary.replace(
            heavy_keys.merge_into_summary(summary.read(), requests_df, counters=12)
        )
        assert summary.read().filter("field_name = 'sourceIp'").count() == 12
    actual = rows(
        heavy_keys.get_top_keys(summary.read())
        .filter("field_name = 'sourceIp'")
        .drop("field_name")
    )
    assert_heavy_keys(actual, exact_counts, exact_counts.total() / 13)
    assert min(actual)[1] == "steady"
