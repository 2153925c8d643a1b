"""Tests for every catalog query against its reference SQL, where one exists, and on empty tables."""

from __future__ import annotations

import importlib
import importlib.util
import re

import pytest

from hitmill.plans.catalog import QUERIES
from tests.support import assert_matches_sql, assert_rows, plan_text, rows


def _get_sql_statement(name: str) -> str | None:
    module = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(importlib.import_module(module), name.upper(), None)
        if importlib.util.find_spec(module)
        else None
    )


_EMPTY_AVERAGE_ROW = (
    "contentLength-average-window-running",
    None,
    None,
    None,
    None,
    0.0,
)
_EXPECTED_ROWS_FOR_EMPTY_INPUT = {
    "metric_suite": [_EMPTY_AVERAGE_ROW],
    "metric_suite_backfill": [_EMPTY_AVERAGE_ROW],
    "custom_metric_suite": [
        ("agentLength-average-window-running", *_EMPTY_AVERAGE_ROW[1:]),
        _EMPTY_AVERAGE_ROW,
    ],
    "metric_encode": [
        (
            _EMPTY_AVERAGE_ROW[0],
            None,
            None,
            0.0,
            f'{{"average":0.0,"data_type":"{_EMPTY_AVERAGE_ROW[0]}"}}',
        )
    ],
    "publish_metrics_empty_start": [
        (stage, _EMPTY_AVERAGE_ROW[0], None, None, 0.0) for stage in range(3)
    ],
    "content_length_avg_running": [(0.0,)],
    "content_length_averages": [("running", None, 0, 0.0, 0, None)],
    "ingress_lateness_profile": [
        (horizon, delay, 0, 0, 0)
        for horizon in ("30m", "8h", "24h")
        for delay in (0, 5, 60, 600, 3600, 86400)
    ],
}


@pytest.mark.parametrize("name", [name for name in QUERIES if _get_sql_statement(name)])
def test_query_matches_reference_sql(spark, folder, name):
    result = QUERIES[name](spark, folder)
    assert_matches_sql(result, _get_sql_statement(name), folder)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", plan_text(result)
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_on_empty_tables(spark, empty_dir, name):
    assert_rows(
        rows(QUERIES[name](spark, empty_dir)),
        _EXPECTED_ROWS_FOR_EMPTY_INPUT.get(name, []),
    )
