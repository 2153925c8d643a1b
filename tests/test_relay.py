"""Tests for relaying files from a spool directory to the request topic."""

from __future__ import annotations

import os
from dataclasses import replace

import pytest
from pyspark.sql.functions import spark_partition_id

from hitmill.jobs.chain import MetricsPipeline
from hitmill.sources.spool import Spool
from hitmill.sources.tables import COMPACTION_THRESHOLD, Table
from hitmill.streaming.relay import SpoolRelay
from tests.support import assert_rows, at, make_dataframe, payload, rows


@pytest.fixture
def directory(tmp_path):
    (tmp_path / "the spool").mkdir()
    return tmp_path / "the spool"


@pytest.fixture
def put(directory):
    def write_file(name: str, content: bytes, modified=at()) -> None:
        path = directory / name
        path.parent.mkdir(exist_ok=True)
        path.write_bytes(content)
        os.utime(path, ns=(0, round(modified.timestamp() * 1e6) * 1000))

    return write_file


@pytest.fixture
def spool(spark, directory) -> Spool:
    return Spool(spark, str(directory))


@pytest.mark.parametrize("path", [None, "", "missing"])
def test_spool_requires_existing_directory(spark, tmp_path, path):
    with pytest.raises(FileNotFoundError):
        Spool(spark, path and str(tmp_path / path))


def test_read_empty_finds_empty_files_in_parallel(spool, put):
    empty_names = [f"empty {i:02d}" for i in range(40)]
    for name in [*empty_names, ".hidden", "_hidden", "folder/nested"]:
        put(name, b"")
    put("filled", b"filled")
    actual = rows(
        spool.read_empty().withColumn("task", spark_partition_id()), "file_name", "task"
    )
    assert [name for name, _ in actual] == empty_names
    assert len({task for _, task in actual}) >= min(
        2, spool.spark.sparkContext.defaultParallelism
    )


def test_backlog_is_published_unchanged_exactly_once(
    spool, put, directory, topic, settings
):
    # The malformed records are synthetic test data.
    contents = [b"{}", b"{}", b'{\r\n "a": 1\n}\n', b'{"a":"\xff', b""]
    for i, content in enumerate(contents):
        put(f"r{i}", content, at(microseconds=1999))
    put("day=1/nested", b"elsewhere")
    put("day=1/empty", b"")
    for _ in range(2):
        SpoolRelay(spool, topic, settings).send_backlog()
        assert_rows(
            rows(topic.read(), "record_time", "payload"),
            [(at(milliseconds=1), body) for body in contents],
        )
    assert len(list(directory.glob("r*"))) == len(contents)


def test_files_are_released_only_after_publish_succeeds(
    spool, put, topic, settings, monkeypatch
):
    released = []

    def release(files_df) -> None:
        released.append((rows(files_df), topic.read().count()))

    put("a", b"1")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(topic, "publish", lambda *_: 1 / 0)
        SpoolRelay(spool, topic, settings, release).send_backlog()
    assert released == []

    put("b", b"2")
    SpoolRelay(spool, topic, settings, release).send_backlog()
    assert released == [([("a",)], 1), ([("b",)], 2)]


def test_crash_after_publish_does_not_duplicate_messages(spool, put, topic, settings):
    put("a", b"1")
    with pytest.raises(Exception, match="ZeroDivisionError"):
        SpoolRelay(spool, topic, settings, lambda _: 1 / 0).watch().wait()
    released = []
    SpoolRelay(
        spool, topic, settings, lambda files_df: released.extend(rows(files_df))
    ).watch().wait()
    assert (rows(topic.read(), "payload"), released) == ([(b"1",)], [("a",)])


def test_watch_resumes_and_reads_old_files_but_skips_subdirectories(
    spool, put, directory, topic, settings
):
    def delete_files(files_df) -> None:
        for (name,) in rows(files_df):
            (directory / name).unlink()

    put("new", b"new", at(days=400))
    put("sub/nested", b"elsewhere")
    put("unwritten", b"")
    SpoolRelay(spool, topic, settings, delete_files).watch().wait()
    put("old", b"old", at(days=-4000))
    SpoolRelay(spool, topic, settings, delete_files).watch().wait()
    assert rows(topic.read(), "payload") == [(b"new",), (b"old",)]
    assert {path.name for path in directory.iterdir()} == {"sub", "unwritten"}


def test_backlog_scans_and_watcher_publish_each_file_once(spool, put, topic, settings):
    relay = SpoolRelay(spool, topic, replace(settings, follow=True))
    put("before", b"before")
    put("slow", b"")
    relay.send_backlog(include_empty=False)
    with relay.watch() as job:
        job.catch_up()
        put("slow", b"slow")
        put("while", b"while")
        job.catch_up()
        relay.send_backlog(include_empty=False)
    assert rows(topic.read(), "payload") == [(b"before",), (b"slow",), (b"while",)]


def test_running_relay_retries_initially_empty_file(spool, put, topic, settings):
    put("quick", b"quick")
    put("slow", b"")
    message_counts = []

    def poll_and_fill_file() -> bool:
        message_counts.append(topic.read().count())
        if message_counts[-1] == 1 and len(message_counts) > 2:
            put("slow", b"slow")
        return message_counts[-1] < 2 and len(message_counts) < 30

    SpoolRelay(spool, topic, replace(settings, follow=True)).run(
        poll_and_fill_file, sweep_seconds=0
    )
    assert message_counts[-1] == 2 and rows(topic.read(), "payload") == [
        (b"quick",),
        (b"slow",),
    ]


def test_backlog_scan_does_not_reopen_published_files(
    spool, put, directory, topic, settings
):
    relay = SpoolRelay(spool, topic, settings)
    put("sent", b"1")
    relay.send_backlog()
    # Spark rejects files this large, so any read would fail the scan. The file is sparse and uses no disk space.
    os.truncate(directory / "sent", 2**31)
    os.utime(directory / "sent", (0, at().timestamp()))
    relay.send_backlog()
    put("new", b"2", at(seconds=1))
    relay.send_backlog()
    assert rows(topic.read(), "payload") == [(b"1",), (b"2",)]


def test_backlog_scan_lists_once_and_skips_files_deleted_after_listing(
    spool, put, directory, topic, settings, monkeypatch
):
    put("stays", b"1")
    put("goes", b"2")
    monkeypatch.setattr(spool, "listing", [spool.listing()].pop)
    (directory / "goes").unlink()
    SpoolRelay(spool, topic, settings).send_backlog()
    assert rows(topic.read(), "payload") == [(b"1",)]


def test_relay_purges_payloads_and_deleted_file_names_from_checkpoint(
    spark, spool, put, directory, topic, settings, tmp_path
):
    relay = SpoolRelay(spool, topic, settings)
    put("stays", b"stays")
    for i in range(COMPACTION_THRESHOLD + 1):
        put(f"r{i}", b"goes")
        relay.send_backlog(include_empty=False)
        (directory / f"r{i}").unlink()
    relay.send_backlog()
    assert topic.read().count() == COMPACTION_THRESHOLD + 2
    assert not any((tmp_path / "checkpoint" / "outbox").rglob("*.parquet"))
    names_table = Table(spark, f"{settings.checkpoint}/names", "file_name string")
    assert rows(names_table.read()) == [(f"r{COMPACTION_THRESHOLD}",), ("stays",)]


def test_spool_to_metrics_counts_each_file_once_across_reruns(
    spool, put, topic, changelog, rules, settings
):
    def compute_running_totals() -> list[tuple]:
        metrics_df = MetricsPipeline(
            topic, changelog, rules, settings
        ).spool_to_metrics(spool)
        return rows(
            metrics_df.filter("data_type = 'userAgent-count-window-running'"),
            "metric_key",
            "request_count",
        )

    assert compute_running_totals() == []
    put("a", payload(userAgent="curl/8"))
    assert compute_running_totals() == compute_running_totals() == [("curl", 1)]
    put("b", payload(userAgent="curl/8"))
    assert compute_running_totals() == [("curl", 2)]


def test_read_loads_only_listed_existing_files_and_handles_special_names(
    spark, spool, put
):
    names = ["a.gz", "b*[1]{2}", "c%20d", "é:#?"]
    for name in [*names, "unwanted"]:
        put(name, name.encode())
    listing_df = make_dataframe(
        spark, [(name,) for name in [*names, "gone"]], "file_name string"
    )
    assert_rows(
        rows(spool.read(listing_df)), [(name, at(), name.encode()) for name in names]
    )


def result_bytes_by_stage(spark) -> dict[int, int]:
    """Return the bytes each recent stage sent to the driver, less a 20 kB allowance per task for metrics."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    context.listenerBus().waitUntilEmpty()
    no_quantiles = spark.sparkContext._gateway.new_array(jvm.double, 0)
    stages = (
        context.statusStore()
        .stageList(None, False, False, no_quantiles, None)
        .take(200)
    )
    recent_stages = map(stages.apply, range(stages.size()))
    return {
        stage.stageId(): max(0, stage.resultSize() - 20_000 * stage.numTasks())
        for stage in recent_stages
    }


def bytes_sent_to_driver(spark, job) -> int:
    last_stage_id = max(result_bytes_by_stage(spark), default=-1)
    job()
    return sum(
        size
        for stage_id, size in result_bytes_by_stage(spark).items()
        if stage_id > last_stage_id
    )


@pytest.fixture
def many_files(put) -> int:
    for i in range(3_000):
        put(f"{i:0100d}", payload(userAgent="curl/8"))
    return 3_000


def test_relay_does_not_collect_per_file_data_to_driver(
    spark, spool, many_files, topic, settings
):
    assert (
        bytes_sent_to_driver(spark, SpoolRelay(spool, topic, settings).run)
        < 20 * many_files
    )
    assert topic.read().count() == many_files


def test_spool_to_metrics_does_not_collect_per_file_data_to_driver(
    spark, spool, many_files, topic, changelog, rules, settings
):
    def count_requests() -> None:
        metrics_df = MetricsPipeline(
            topic, changelog, rules, settings
        ).spool_to_metrics(spool)
        assert rows(
            metrics_df.filter("data_type = 'userAgent-count-window-running'"),
            "request_count",
        ) == [(many_files,)]

    assert bytes_sent_to_driver(spark, count_requests) < 20 * many_files
