"""Tests for metric specs, metric message encoding and decoding, and the dashboard built from the changelog."""

from __future__ import annotations

import json
from datetime import timedelta

import pytest

from hitmill.functions.agent_parsers import make_parser_classifier
from hitmill.model import METRIC_COLUMNS, STANDARD_METRICS, MetricSpec
from hitmill.operators.changelog import decode_metrics, encode_metrics
from hitmill.operators.changelog_history import health
from hitmill.operators.dashboard import current_window_metrics, dashboard, top_keys
from hitmill.operators.metrics import metric_suite
from hitmill.operators.records import clean_requests
from hitmill.plans import metrics, metrics_sql
from hitmill.sources.dataset import Dataset
from tests.support import (
    assert_rows,
    at,
    messages,
    payload,
    request_log,
    rows,
    sql_rows,
)

RUNNING_VERSIONS = "httpVersion-count-window-running"
VERSIONS_30M = "httpVersion-count-window-30m"
RUNNING_AVERAGE = "contentLength-average-window-running"
AVERAGE_30M = "contentLength-average-window-30m"
FIRST_WINDOW = {"start": "2024-01-01T00:00:00.000Z", "end": "2024-01-01T00:30:00.000Z"}
SECOND_WINDOW = {"start": "2024-01-01T00:30:00.000Z", "end": "2024-01-01T01:00:00.000Z"}


def decode_payloads(spark, payloads):
    return decode_metrics(messages(spark, [(at(), message) for message in payloads]))


@pytest.mark.parametrize(
    ("counted", "averaged", "horizons"),
    [
        ({"user-agent": "user_agent"}, {}, ["1h"]),
        ({}, {"body-size": "content_length"}, ["1h"]),
        ({"window": "source_ip"}, {}, ["1h"]),
        ({"a": "source_ip"}, {"a": "content_length"}, ["1h"]),
        ({"a": "source_ip"}, {}, ["0m"]),
        ({"a": "source_ip"}, {}, ["weekly"]),
        ({"a": "source_ip"}, {}, ["1h", "1h"]),
        ({"a": "source_ip"}, {}, []),
        ({}, {}, ["1h"]),
    ],
)
def test_invalid_specs_are_rejected(counted, averaged, horizons):
    with pytest.raises(ValueError):
        MetricSpec(counted, averaged, horizons)


@pytest.mark.parametrize("horizons", [["running"], ["30m", "24h"]])
def test_classifying_before_or_after_aggregation_is_equivalent(
    spark, awkward_dir, rules, horizons
):
    log = Dataset(spark, awkward_dir).read("request_log")
    spec = STANDARD_METRICS.only(horizons=horizons)
    expected = rows(metric_suite(clean_requests(log, rules), spec))
    for classifier in (rules, make_parser_classifier(rules.as_parser())):
        assert rows(metric_suite(log, spec, classifier)) == expected


def test_encodes_all_four_message_schemas(spark):
    spec = STANDARD_METRICS.only(["httpVersion", "contentLength"], ["running", "30m"])
    log = request_log(
        spark, [{"http_version": "", "content_length": 25}, {"http_version": ""}]
    )
    assert {
        text.encode()
        for (text,) in rows(encode_metrics(metric_suite(log, spec), spec), "payload")
    } == {
        payload(httpVersion="", count=2, data_type=RUNNING_VERSIONS),
        payload(httpVersion="", window=FIRST_WINDOW, count=2, data_type=VERSIONS_30M),
        payload(average=12.5, data_type=RUNNING_AVERAGE),
        payload(window=FIRST_WINDOW, average=12.5, data_type=AVERAGE_30M),
    }


def test_custom_suite_round_trips_through_encoding(spark):
    counted = {f"key.{i}": "user_agent" for i in range(8)}
    spec = MetricSpec(
        {**counted, "size": "content_length"},
        {"a": "log_seq", "b": "content_length"},
        ["7s", "1d"],
    )
    log = request_log(
        spark,
        [
            {"user_agent": agent, "content_length": 2**31 - 1}
            for agent in ('"\\\n', "📎", None)
        ],
    )
    suite = metric_suite(log, spec)
    assert_rows(
        rows(
            decode_metrics(encode_metrics(suite, spec).select("payload"), spec),
            *METRIC_COLUMNS,
        ),
        rows(suite),
    )


def test_published_archive_messages_match_backfill_metrics(spark, folder):
    expected = [
        (data_type, key, start, float(count if average is None else average))
        for data_type, key, start, _, count, average in sql_rows(
            metrics_sql.METRIC_SUITE_BACKFILL, folder
        )
        if data_type.endswith(("running", "24h"))
    ]
    published = rows(metrics.metric_encode(spark, folder))
    assert_rows([row[:4] for row in published], expected)
    for data_type, key, start, value, message in published:
        field, measure, *_ = data_type.split("-")
        window = start and {
            "start": f"{start:%F}T00:00:00.000Z",
            "end": f"{start + timedelta(1):%F}T00:00:00.000Z",
        }
        expected_items = [
            (field, key),
            ("window", window),
            (measure, value),
            ("data_type", data_type),
        ]
        assert list(json.loads(message).items()) == [
            item for item in expected_items if item[1] is not None
        ]


def test_invalid_messages_are_skipped(spark):
    valid = {
        "httpVersion": "1.1",
        "window": FIRST_WINDOW,
        "count": 1,
        "data_type": VERSIONS_30M,
    }
    invalid_starts = [
        "2024-02-30T00:00:00.000Z",
        "2024-01-01T24:00:00.000Z",
        "2024-01-01T00:00:00.000+00:00",
    ]
    invalid_starts += ["2024", 0, None]
    overrides = [
        *({"count": count} for count in ("1", 1.0, 2**63, None, True)),
        *({"httpVersion": key} for key in (1.1, None, ["1.1"])),
        *(
            {"window": window}
            for window in (
                None,
                json.dumps(FIRST_WINDOW),
                {"start": FIRST_WINDOW["start"]},
            )
        ),
        *({"window": {**FIRST_WINDOW, "start": start}} for start in invalid_starts),
        *(
            {"data_type": tag}
            for tag in (
                None,
                "httpVersion-count-window-1h",
                "sourceIp-count-window-30m",
            )
        ),
        {"data_type": AVERAGE_30M},
        {"data_type": RUNNING_AVERAGE, "average": "1.5"},
    ]
    # The invalid messages are synthetic test data.
    invalid = [payload(**{**valid, **override}) for override in overrides]
    invalid += [None, payload(**valid)[:-1], payload(**valid) * 2]
    assert rows(decode_payloads(spark, [payload(**valid), *invalid]), "msg_offset") == [
        (0,)
    ]


def test_fields_outside_message_schema_are_ignored(spark):
    valid = [
        payload(
            data_type=RUNNING_VERSIONS,
            count=2**63 - 1,
            httpVersion="é",
            window=5,
            sourceIp=1,
            average="x",
        ),
        payload(
            httpVersion="1.1",
            window=FIRST_WINDOW,
            count=3,
            average=0.5,
            data_type=RUNNING_AVERAGE,
        ),
        json.dumps(
            {
                "window": {**FIRST_WINDOW, "zone": 1},
                "average": 7,
                "data_type": AVERAGE_30M,
            },
            indent=1,
        ).encode(),
        b'{"average":1.9E7,"data_type":"%s"}' % RUNNING_AVERAGE.encode(),
    ]
    assert rows(decode_payloads(spark, valid), "msg_offset", *METRIC_COLUMNS) == [
        (0, RUNNING_VERSIONS, "é", None, None, 2**63 - 1, None),
        (1, RUNNING_AVERAGE, None, None, None, None, 0.5),
        (2, AVERAGE_30M, None, at(), at(minutes=30), None, 7.0),
        (3, RUNNING_AVERAGE, None, None, None, None, 1.9e7),
    ]


@pytest.fixture(scope="module")
def late_updates(spark):
    """Return a changelog in which the first 30-minute window is updated after the second has started."""
    return decode_payloads(
        spark,
        [
            payload(httpVersion="1.1", count=1, data_type=RUNNING_VERSIONS),
            payload(
                httpVersion="1.1", window=FIRST_WINDOW, count=1, data_type=VERSIONS_30M
            ),
            payload(
                httpVersion="1.0", window=FIRST_WINDOW, count=1, data_type=VERSIONS_30M
            ),
            payload(
                httpVersion="1.1", window=SECOND_WINDOW, count=2, data_type=VERSIONS_30M
            ),
            payload(
                httpVersion="2.0", window=SECOND_WINDOW, count=1, data_type=VERSIONS_30M
            ),
            payload(window=SECOND_WINDOW, average=40.0, data_type=AVERAGE_30M),
            payload(
                httpVersion="1.1", window=FIRST_WINDOW, count=3, data_type=VERSIONS_30M
            ),
            payload(window=FIRST_WINDOW, average=10.0, data_type=AVERAGE_30M),
            payload(httpVersion="1.1", count=4, data_type=RUNNING_VERSIONS),
            payload(
                httpVersion="1.1",
                window=FIRST_WINDOW,
                count=4,
                data_type="httpVersion-count-window-8h",
            ),
            payload(average=0.0, data_type=RUNNING_AVERAGE),
        ],
    )


def test_late_updates_overwrite_unless_per_window_is_enabled(late_updates):
    title = "httpVersion count 30m (2024-01-01 00:30:00 - 2024-01-01 01:00:00)"
    common_rows = [("httpVersion count running", "1.1", 4.0), (title, "2.0", 1.0)]
    columns = ("title", "label", "metric_value")
    assert_rows(
        rows(dashboard(late_updates), *columns),
        [*common_rows, ("Averages", "contentLength 30m", 10.0)],
    )
    assert_rows(
        rows(dashboard(late_updates, per_window=True), *columns),
        [*common_rows, (title, "1.1", 2.0), ("Averages", "contentLength 30m", 40.0)],
    )


def test_current_window_flags_overwritten_values(late_updates):
    assert_rows(
        rows(
            current_window_metrics(late_updates),
            "metric_key",
            "metric_value",
            "overwritten",
        ),
        [
            ("1.1", 2.0, True),
            ("2.0", 1.0, False),
            (None, 40.0, True),
            ("1.1", 4.0, False),
        ],
    )


@pytest.mark.parametrize("horizon", ["running", "1h", ""])
def test_dashboard_rejects_unsupported_horizons(late_updates, horizon):
    with pytest.raises(ValueError, match="30m, 8h, 24h"):
        dashboard(late_updates, horizon)


def test_top_keys_handles_zero_totals_and_int64_overflow(spark):
    large_counts = [
        payload(httpVersion=key, count=2**62, data_type=RUNNING_VERSIONS)
        for key in "cab"
    ]
    zero_count = payload(
        sourceIp="x", count=0, data_type="sourceIp-count-window-running"
    )
    assert_rows(
        rows(
            top_keys(decode_payloads(spark, [*large_counts, zero_count]), limit=2).drop(
                "data_type"
            )
        ),
        [
            (1, "a", 2**62, 1, 1 / 3),
            (2, "b", 2**62, 1, 1 / 3),
            (3, None, 2**62, 1, 1 / 3),
            (1, "x", 0, 1, None),
        ],
    )


def test_message_gap_is_zero_for_equal_timestamps_and_null_for_single_message(spark):
    count = payload(httpVersion="1.1", count=1, data_type=RUNNING_VERSIONS)
    changelog = messages(
        spark,
        [
            (at(), count),
            (at(), count),
            (at(), payload(average=1, data_type=RUNNING_AVERAGE)),
        ],
    )
    assert rows(health(changelog)) == [
        (RUNNING_AVERAGE, 1, 1, 0, at(), None),
        (RUNNING_VERSIONS, 2, 1, 0, at(), 0.0),
    ]
