"""Tests for commits, tables, topics, replays and the shared folder."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from unittest.mock import MagicMock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, raise_error, when

from hitmill.functions.measures import sum_columns
from hitmill.model import MESSAGE_SCHEMA
from hitmill.session import scoped_settings, get_shared_folder
from hitmill.sources.dataset import Dataset
from hitmill.sources.folders import Commit, Folder
from hitmill.sources.replay import Replay
from hitmill.sources.tables import PartitionedTable, Table, UpsertTable
from hitmill.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    open_topic,
    to_kafka_records,
)
from hitmill.streaming.runtime import StreamJob
from tests.support import assert_rows, at, make_dataframe, messages, rows

SCHEMA = "name string, amount bigint"


def add_up(amounts):
    return amounts.groupBy("name").agg(*sum_columns("amount"))


def test_append_replace_and_idempotent_named_writes(spark, tmp_path):
    table = Table(spark, str(tmp_path), SCHEMA)
    assert rows(table.read()) == []
    assert table.append(make_dataframe(spark, [("a", 1)], SCHEMA), "first")
    assert not table.append(make_dataframe(spark, [("never", 0)], SCHEMA), "first")
    table.append(make_dataframe(spark, [("b", 2)], SCHEMA))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("amount", col("amount") * 10))
    assert rows(table.read()) == [("a", 10), ("b", 20)]
    assert rows(snapshot_df) == [("a", 1), ("b", 2)]


def test_commits_need_no_success_marker_even_when_empty(spark, topic, tmp_path):
    table = Table(
        spark, str(tmp_path / "table"), "payload binary, id bigint", partition_by="id"
    )
    for count in (0, 2):
        batch_df = spark.range(count).withColumn("payload", lit(b"{}"))
        assert table.append(batch_df) and topic.publish(batch_df)
        assert table.read().count() == topic.read().count() == count
    assert not any(tmp_path.rglob("_SUCCESS"))


def test_failed_write_leaves_table_unchanged_and_can_be_retried(spark, tmp_path):
    table = Table(spark, str(tmp_path), SCHEMA)
    table.replace(make_dataframe(spark, [("a", 1)], SCHEMA))
    failing_col = when(col("id") < 7, "b").otherwise(raise_error("lost"))
    with pytest.raises(Exception, match="lost"):
        table.replace(
            spark.range(8).select(failing_col.alias("name"), col("id").alias("amount")),
            "second",
        )
    assert rows(table.read()) == [("a", 1)]
    assert table.replace(make_dataframe(spark, [("b", 2)], SCHEMA), "second")
    assert rows(table.read()) == [("b", 2)]


@pytest.mark.parametrize("name", ["a/b", "*", "a b", "{a,b}"])
def test_commit_names_cannot_be_paths_or_globs(spark, tmp_path, name):
    with pytest.raises(ValueError, match="commit name"):
        Table(spark, str(tmp_path), SCHEMA).append(
            make_dataframe(spark, [], SCHEMA), name
        )


def test_partition_overwrite_preserves_files_in_other_partitions(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), SCHEMA, "name")
    table.replace(make_dataframe(spark, [("a", 1), ("a", 2), ("b", 3)], SCHEMA))
    partition_b_files = {path for path in table.read().inputFiles() if "name=b" in path}
    table.replace_partitions(make_dataframe(spark, [("a", 9), ("c", 4)], SCHEMA))
    assert rows(table.read()) == [("a", 9), ("b", 3), ("c", 4)]
    assert partition_b_files and partition_b_files < set(table.read().inputFiles())


def test_upsert_compaction_deletes_only_files_from_current_run(spark, tmp_path):
    batch_df = make_dataframe(spark, [("a", 1), (None, 2)], SCHEMA)
    UpsertTable(spark, str(tmp_path), SCHEMA, add_up).upsert(batch_df, "earlier-run")
    (tmp_path / "notes.txt").write_text("not the table's")
    existing_files = set(tmp_path.rglob("*.*"))

    table = UpsertTable(spark, str(tmp_path), SCHEMA, add_up, compact_after=2)
    for batch_id in range(7):
        assert table.upsert(batch_df, f"batch-{batch_id}")
        assert not table.upsert(batch_df, f"batch-{batch_id}")
    assert_rows(rows(table.read()), [("a", 8), (None, 16)])
    assert len(table.current_commits()) <= 2
    assert existing_files < set(tmp_path.rglob("*.*")) and any(
        tmp_path.rglob("*earlier-run/*.parquet")
    )
    assert not any(tmp_path.rglob("*batch-0/*.parquet"))
    assert not table.upsert(batch_df, "batch-0")


def test_topic_offsets_are_unique_and_increase_across_batches(spark, topic):
    batch_df = spark.range(20).select(col("id").cast("string").alias("payload"))
    assert rows(topic.read()) == []
    assert topic.publish(batch_df, "first")
    assert not topic.publish(batch_df, "first")
    boundary = topic.next_offset()
    FolderTopic(spark, topic.folder.path).publish(batch_df)
    offsets = {offset for (offset,) in rows(topic.read(), "msg_offset")}
    assert len(offsets) == 40
    assert sum(offset < boundary for offset in offsets) == 20


def test_generated_offsets_follow_explicit_offsets(spark, topic):
    topic.publish(messages(spark, [(at(), b"copied")], first_offset=2**50))
    topic.publish(messages(spark, [(at(), b"new")]).drop("msg_offset"))
    assert [payload for *_, payload in sorted(rows(topic.read()))] == [
        b"copied",
        b"new",
    ]


def test_topic_supports_large_commit_and_task_counts(spark, topic):
    topic.folder.make(Commit(2**22, "long-ago", mark=2**45).folder_name)
    topic.publish(
        spark.range(70_000, numPartitions=70_000).select(
            col("id").cast("string").alias("payload")
        )
    )
    summary_df = topic.read().agg(count_distinct("msg_offset"), F.min("msg_offset"))
    assert (
        rows(summary_df) == [(70_000, 2**45)]
        and topic.folder.last().number == 2**22 + 1
    )
    assert topic.next_offset() < 2**45 + 2 * 70_000


def test_publish_and_read_from_offset_avoid_full_commit_listing(
    spark, topic, monkeypatch
):
    for i in range(2500):
        Path(topic.folder.path_of(Commit(i, f"old-{i}", mark=i))).mkdir(parents=True)
    batch_df = messages(spark, [(at(), b"new")]).drop("msg_offset")
    list_calls = []
    list_names = Folder.names
    topic.publish(batch_df, "first")
    start_offset = topic.next_offset()
    monkeypatch.setattr(
        Folder,
        "names",
        lambda folder, pattern: list_calls.append(pattern)
        or list_names(folder, pattern),
    )
    assert [topic.publish(batch_df, name) for name in "abab"] == [
        True,
        True,
        False,
        False,
    ]
    assert list_calls == []
    assert rows(topic.read(start_offset), "payload") == [(b"new",)] * 2
    assert len(list_calls) == 2


def test_named_write_can_be_retried_after_crash_between_marker_and_commit(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path), SCHEMA)
    df = make_dataframe(spark, [("a", 1)], SCHEMA)
    table.append(df, "first")
    with pytest.raises(Exception, match="nowhere"):
        table.folder.add_written("part-second", str(tmp_path / "nowhere"))
    reopened_table = Table(spark, str(tmp_path), SCHEMA)
    assert [
        reopened_table.append(df, name) for name in ("first", "second", "second")
    ] == [False, True, False]
    assert not table.append(df, "second") and table.read().count() == 2


def test_replay_splits_full_offset_range_evenly(spark, tmp_path):
    offsets = [-(2**63), -(2**62) - 1, -(2**62), 2**62, 2**63 - 1]
    replay = Replay(
        make_dataframe(
            spark, [(offset, at(), None) for offset in offsets], MESSAGE_SCHEMA
        ),
        str(tmp_path),
        4,
    )
    assert [replay.topic.read().count() for _ in replay] == [2, 3, 3, 5]


def test_multi_file_table_can_be_streamed(spark, tmp_path, topic, settings):
    messages_df = messages(spark, [(at(), b"a"), (at(), None)])
    messages_df.repartition(2).write.parquet(str(tmp_path / "ingress_messages.parquet"))
    stream_df = Dataset(spark, str(tmp_path)).read_stream("ingress_messages")
    StreamJob(settings).start("copy", stream_df, "append", topic.publish).wait()
    assert rows(topic.read()) == rows(messages_df)


def test_open_topic_parses_kafka_urls_and_folder_paths(spark, tmp_path):
    kafka = open_topic(
        spark, "kafka://one:9092,two:9092/requests?maxOffsetsPerTrigger=5"
    )
    assert (kafka.topic, kafka.options["kafka.bootstrap.servers"]) == (
        "requests",
        "one:9092,two:9092",
    )
    assert kafka.options["maxOffsetsPerTrigger"] == "5"
    assert isinstance(open_topic(spark, str(tmp_path)), FolderTopic)
    assert open_topic(spark, f"{tmp_path}?partitions=4").partitions == 4
    with pytest.raises(ValueError):
        open_topic(spark, "kafka://one:9092")


def test_kafka_batch_reads_from_earliest_and_stream_from_configured_offsets(spark):
    session = MagicMock()
    kafka = KafkaTopic(session, "one:9092", "requests", {"startingOffsets": "latest"})
    kafka.read(), kafka.read_stream()
    common_options = {"format": "kafka", "kafka.bootstrap.servers": "one:9092"}
    common_options |= {"subscribe": "requests", "includeHeaders": "true"}
    session.read.load.assert_called_once_with(
        **common_options, startingOffsets="earliest"
    )
    session.readStream.load.assert_called_once_with(
        **common_options, startingOffsets="latest"
    )


def test_kafka_records_preserve_payload_and_timestamp_and_have_null_key(spark):
    produced_df = to_kafka_records(messages(spark, [(at(microseconds=1), b"\xff")]))
    consumed_df = produced_df.withColumns(
        {"partition": lit(3), "offset": lit(7), "timestamp": lit(at(days=9))}
    )
    assert rows(produced_df, "key") == [(None,)]
    assert rows(from_kafka_records(consumed_df)) == [
        (3, 7, at(microseconds=1), b"\xff")
    ]
    no_headers_df = consumed_df.withColumn("headers", when(lit(False), col("headers")))
    assert rows(from_kafka_records(no_headers_df)) == [(3, 7, at(days=9), b"\xff")]


def test_scoped_settings_restores_config_on_error(spark):
    original_conf = spark.conf.getAll
    overrides = {"spark.sql.shuffle.partitions": 3, "spark.sql.ansi.enabled": False}
    with pytest.raises(KeyError), scoped_settings(spark, overrides):
        raise KeyError
    assert spark.conf.getAll == original_conf


def test_shared_folder_is_required_outside_local_mode():
    def make_session(master: str, checkpoint_dir: str | None) -> SimpleNamespace:
        context = MagicMock(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(
            sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
        )

    assert get_shared_folder(make_session("yarn", "hdfs:///shared")) == "hdfs:///shared"
    assert Path(get_shared_folder(make_session("local[2]", None))).is_dir()
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            get_shared_folder(make_session(master, None))
