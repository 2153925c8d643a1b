"""Boundary condition tests for reports, checked against hand-computed values."""

from __future__ import annotations

from datetime import date

from hitmill.functions.agents import COMMON_RULES
from hitmill.operators import changelog_history, delivery, traffic, visitors
from tests.support import assert_rows, at, messages, payload, request_log, rows

TICK = 0.000_001
DAY = 86_400


def make_request_log(spark, **seconds_by_ip: list[float]):
    return request_log(
        spark,
        [
            {
                "source_ip": source_ip,
                "record_time": at(seconds=second),
                "content_length": 2,
            }
            for source_ip, seconds in seconds_by_ip.items()
            for second in seconds
        ],
    )


def test_session_continues_after_exactly_thirty_idle_minutes(spark):
    last_request_time = at(seconds=3600 + TICK)
    assert_rows(
        rows(visitors.sessions(make_request_log(spark, a=[0, 0, 1800, 3600 + TICK]))),
        [
            ("a", "Not Defined", at(), at(minutes=30), 3, 6),
            ("a", "Not Defined", last_request_time, last_request_time, 1, 2),
        ],
    )


def test_adjacent_activity_intervals_are_not_concurrent(spark):
    assert_rows(
        rows(
            visitors.compute_peak_concurrency(
                make_request_log(spark, a=[0, 1700], b=[300], c=[600 - TICK], d=[3300])
            )
        ),
        [(at(), 2, at(seconds=600 - TICK)), (at(minutes=30), 1, at(minutes=30))],
    )


def test_peak_rate_excludes_request_exactly_sixty_seconds_earlier(spark):
    assert_rows(
        rows(
            visitors.compute_peak_rates(
                make_request_log(
                    spark, a=[30, 90, 150], b=[30, 90 - TICK, 90 - TICK, 500, 500, 500]
                )
            )
        ),
        [("a", 3, 1, at(seconds=30)), ("b", 6, 3, at(seconds=90 - TICK))],
    )


def test_periodic_source_requires_seven_of_ten_gaps_within_ten_percent(spark):
    periodic_seconds = [0, 90, 200, 300, 400, 500, 600, 700, 705, 1000, 2000]
    requests_df = make_request_log(
        spark,
        a=[0, *periodic_seconds],
        b=[TICK, *periodic_seconds[1:]],
        c=periodic_seconds[:-1],
    )
    assert rows(visitors.detect_periodic_sources(requests_df)) == [("a", 10, 100.0, 7)]


def test_message_gap_must_exceed_ten_minutes(spark):
    seconds = [-900, -300, -300 + TICK, 0, 0, 600 + TICK, 900, 900 + TICK]
    gaps_df = delivery.find_message_gaps(
        messages(spark, [(at(seconds=second), None) for second in seconds])
    )
    assert_rows(rows(gaps_df), [(at(), at(seconds=600 + TICK), 600 + TICK, 3, 2)])


def test_spike_must_exceed_five_deviations(spark):
    requests_df = make_request_log(
        spark,
        b=[0] * 3 + [1800] * 5,
        a=[0] * 3,
        c=[3600, DAY + 3600] * 6,
        d=[2 * DAY + 7200],
    )
    assert_rows(
        rows(traffic.detect_spikes(requests_df)),
        [
            (at(), "spike", 6, 0.0, 0.0, "a"),
            (at(days=2, hours=1), "drop", 0, 6.0, 0.0, None),
        ],
    )


def test_sliding_window_includes_start_and_excludes_end(spark):
    actual = rows(
        traffic.compute_sliding_window_counts(
            make_request_log(spark, a=[0, 1800], b=[1800 - TICK]), COMMON_RULES
        )
    )
    counts = [(2, 2), *[(3, 2)] * 47, (1, 1)]
    assert_rows(
        actual,
        [
            ("Not Defined", at(minutes=30 * step), *count, 2.0)
            for step, count in enumerate(counts, 1)
        ],
    )


def test_top_daily_changes_require_previous_day_and_nonzero_delta(spark):
    requests_df = make_request_log(
        spark, gone=[0, DAY - TICK], fresh=[DAY, DAY], same=[5, DAY + 5], lone=[3 * DAY]
    )
    assert rows(traffic.find_top_daily_changes(requests_df, COMMON_RULES)) == [
        (date(2024, 1, 2), "sourceIp", 1, "fresh", 2, 0, 2),
        (date(2024, 1, 2), "sourceIp", 2, "gone", 0, 2, -2),
    ]


def test_daily_total_uses_latest_offset_before_midnight_and_forward_fills(spark):
    data_type = "sourceIp-count-window-running"
    totals = [
        (DAY - TICK, "a", 9),
        (DAY, "a", 7),
        (5, "a", 3),
        (DAY, "b", 1),
        (3 * DAY, "b", 0),
    ]
    records = [
        (at(seconds=second), payload(sourceIp=key, count=count, data_type=data_type))
        for second, key, count in totals
    ]
    expected = [
        (1, "a", 3.0, 2),
        (2, "a", 3.0, 2),
        (2, "b", 1.0, 3),
        (4, "a", 3.0, 2),
        (4, "b", 0.0, 4),
    ]
    actual = rows(changelog_history.running_totals_by_day(messages(spark, records)))
    assert_rows(
        actual, [(date(2024, 1, day), data_type, *rest) for day, *rest in expected]
    )
