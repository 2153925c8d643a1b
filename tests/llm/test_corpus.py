"""Tests for shared corpus operator behaviour: array helpers, materialized steps, and query plans."""

from __future__ import annotations

import re
from pathlib import Path
from urllib.parse import urlsplit

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hitmill.llm import decontamination, licenses, queries
from hitmill.llm.arrays import (
    hash_spans,
    offsets,
    pack_segments,
    unpack_segments,
    window_hashes,
    window_minima,
)
from hitmill.llm.corpus import keeping_last_step, stored
from tests.support import plan_text

short_byte_strings = st.lists(
    st.sampled_from([0, 1, 255]), min_size=1, max_size=40
).map(bytes)
deterministic_settings = settings(deadline=None, database=None, derandomize=True)


@deterministic_settings
@given(st.lists(short_byte_strings, max_size=12))
def test_span_hashes_match_iff_spans_are_equal_and_packing_round_trips(segments):
    segments = segments * 2
    data = np.frombuffer(b"".join(segments), np.uint8)
    bounds = offsets([len(segment) for segment in segments])
    hashes = hash_spans(data, bounds[:-1], bounds[1:]).tolist()
    assert len(set(segments)) == len(set(hashes)) == len(set(zip(segments, hashes)))
    assert all(
        map(
            np.array_equal,
            unpack_segments(pack_segments(data, bounds), np.uint8),
            (data, bounds),
        )
    )


@deterministic_settings
@given(short_byte_strings, short_byte_strings, st.integers(1, 30))
def test_window_hashes_match_iff_windows_are_equal(first, second, width):
    text = first + second + first
    data = np.frombuffer(text, np.uint8)
    windows = [text[i : i + width] for i in range(len(text) - width + 1)]
    hashes = window_hashes(data, width).tolist()
    assert (
        len(set(windows))
        == len(set(hashes))
        == len(set(zip(windows, hashes, strict=True)))
    )
    assert window_minima(data, width).tolist() == list(map(min, windows))


def test_cleanup_deletes_only_intermediate_steps(spark):
    preexisting_df = stored(spark.range(3))
    with keeping_last_step(spark):
        with keeping_last_step(spark):
            first_df = stored(preexisting_df)
        second_df = stored(first_df)
        result_df = stored(second_df)
    steps = (preexisting_df, first_df, second_df, result_df)
    assert [Path(urlsplit(step.inputFiles()[0]).path).exists() for step in steps] == [
        True,
        False,
        False,
        True,
    ]
    assert result_df.count() == 3


@pytest.mark.parametrize(
    ("module", "query"),
    [
        (decontamination, queries.benchmark_contamination),
        (licenses, queries.document_licenses),
    ],
)
def test_scan_plans_have_no_python_operators_or_cross_joins(
    spark, sample_dir, monkeypatch, module, query
):
    plans = []
    monkeypatch.setattr(
        module, "stored", lambda df: plans.append(plan_text(df)) or stored(df)
    )
    plans.append(plan_text(query(spark, sample_dir)))
    assert len(plans) > 3 and not re.search(
        "Python|Arrow|Pandas|ExistingRDD|Cartesian|NestedLoop", "".join(plans)
    )
