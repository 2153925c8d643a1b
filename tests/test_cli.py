"""End-to-end CLI tests, from spool directory ingestion to dashboard output."""

from __future__ import annotations

import re

import pytest

from hitmill.cli import main
from hitmill.jobs.metric_store import metric_table
from hitmill.jobs.retention import RetainedArchive
from hitmill.operators.metrics import metric_suite
from hitmill.plans.catalog import QUERIES
from hitmill.sources.dataset import Dataset
from hitmill.sources.topics import open_topic
from hitmill.streaming.serving import dashboard_table
from tests.support import at, messages, payload, rows


def test_relay_metrics_and_dashboards(spark, tmp_path, capsys):
    spool_dir, requests_dir, changelog_dir, table_dir = (
        str(tmp_path / name) for name in ("spool", "requests", "changelog", "table")
    )
    (tmp_path / "spool").mkdir()
    for name in "ab":
        (tmp_path / "spool" / name).write_bytes(
            payload(userAgent="curl/8", contentLength=5)
        )

    main(
        [
            "relay",
            spool_dir,
            requests_dir,
            "--checkpoint",
            str(tmp_path / "relay"),
            "--released",
            str(tmp_path / "done"),
        ]
    )
    released = "".join(file.read_text() for file in (tmp_path / "done").rglob("*.txt"))
    assert sorted(released.split()) == ["a", "b"]
    main(
        [
            "metrics",
            requests_dir,
            changelog_dir,
            "--checkpoint",
            str(tmp_path / "metrics"),
            "--state-partitions",
            "1",
        ]
    )
    main(["dashboard", changelog_dir, "--horizon", "8h"])
    stdout = capsys.readouterr().out
    assert re.search(r"userAgent count running\n  curl +#{40} 2\n", stdout)
    assert re.search(r"Averages\n  contentLength 8h +#{40} 5\n", stdout)

    main(
        [
            "follow-dashboard",
            changelog_dir,
            table_dir,
            "--checkpoint",
            str(tmp_path / "dashboard"),
        ]
    )
    assert ("userAgent count running", "curl") in rows(
        dashboard_table(spark, table_dir).read(), "title", "label"
    )


def test_capture(spark, awkward_dir, tmp_path, topic):
    dataset = Dataset(spark, awkward_dir)
    log_dir = str(tmp_path / "log")
    checkpoint_dir = str(tmp_path / "checkpoint")
    main(
        [
            "capture",
            dataset.path("raw_requests"),
            log_dir,
            topic.folder.path,
            "--checkpoint",
            checkpoint_dir,
        ]
    )
    assert topic.read().count() == dataset.read("raw_requests").distinct().count()


def test_backfill_after_repeated_compaction_counts_each_request_once(
    spark, awkward_dir, tmp_path
):
    dataset = Dataset(spark, awkward_dir)
    archive_dir = str(tmp_path / "archive")
    table_dir = str(tmp_path / "metrics")
    main(["compact-archive", dataset.path("request_log"), archive_dir])
    main(["compact-archive", archive_dir, archive_dir])
    main(["backfill", archive_dir, table_dir, "--rules", dataset.path("agent_rules")])
    expected_df = metric_suite(
        dataset.read("request_log").distinct(), classify=dataset.rules()
    )
    assert rows(metric_table(spark, table_dir).read().drop("horizon")) == rows(
        expected_df
    )


def test_repair_and_compact_changelog(spark, topic, changelog, tmp_path, capsys):
    changelog.folder.make()
    for _ in range(2):
        topic.publish(messages(spark, [(at(), None)]))
        main(["repair", topic.folder.path, changelog.folder.path])
    main(["compact-changelog", changelog.folder.path, str(tmp_path / "compacted")])
    assert capsys.readouterr().out.splitlines() == [
        "corrected 15 totals",
        "corrected 12 totals",
        "kept 15 messages",
    ]


def test_merge_rekey_and_retain(spark, awkward_dir, tmp_path, capsys):
    dataset = Dataset(spark, awkward_dir)
    partitioned_uri = f"{tmp_path}/spread?partitions=2"
    merged_uri = f"{tmp_path}/merged"
    open_topic(spark, partitioned_uri).publish(dataset.read("metric_partitions"))
    main(["merge-topic", partitioned_uri, merged_uri, "all"])
    assert (
        open_topic(spark, merged_uri).read().count()
        == dataset.read("metric_partitions").distinct().count()
    )
    main(["rekey-changelog", partitioned_uri, f"{tmp_path}/keyed?partitions=2", "all"])
    assert re.search(r"\d+ of [\d,]+ series depend", capsys.readouterr().out)
    main(["retain", dataset.path("request_log"), f"{tmp_path}/retained", "--days", "1"])
    retained_df = RetainedArchive(
        spark, f"{tmp_path}/retained", dataset.rules()
    ).requests.read()
    assert retained_df.select("request_day").distinct().count() == 1


def test_lists_queries_and_writes_query_output(spark, awkward_dir, tmp_path, capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
    main(["query", "subnet_rollup", awkward_dir, "--output", str(tmp_path / "out")])
    assert rows(spark.read.parquet(str(tmp_path / "out"))) == rows(
        QUERIES["subnet_rollup"](spark, awkward_dir)
    )


@pytest.mark.parametrize(
    "arguments",
    [["dashboard", "log", "--horizon", "1h"], ["relay"], ["query", "none", "dir"]],
)
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit):
        main(arguments)


def test_dashboard_fails_on_missing_changelog(spark, tmp_path):
    with pytest.raises(SystemExit, match="no topic at"):
        main(["dashboard", str(tmp_path / "typo")])
