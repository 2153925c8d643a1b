"""Topics of several partitions, as the Kafka connector hands them over: equal offsets and no common order."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import collect_list, count_distinct, sort_array, struct

from hitmill.jobs.changelog import rekey_changelog
from hitmill.jobs.partitions import PartitionConsumer, merge_topic, merged_topic
from hitmill.jobs.quarantine import QuarantineSink
from hitmill.operators import delivery
from hitmill.operators.changelog import decode_metrics
from hitmill.operators.records import decode_requests
from hitmill.plans import partitions, partitions_sql
from hitmill.sources.dataset import Dataset
from hitmill.sources.topics import FolderTopic, from_kafka_records
from hitmill.streaming import addresses, landing, rate_limit
from tests.support import (
    assert_matches_sql,
    at,
    make_dataframe,
    payload,
    request_log,
    rows,
)

CONNECTOR_SCHEMA = "partition int, offset bigint, timestamp timestamp, value binary, headers array<struct<key string, value binary>>"
# (partition, offset, timestamp in seconds) per message, in arrival order. The last is late within its partition.
ARRIVALS = [(1, 0, 0), (0, 0, 1), (1, 1, 1), (0, 1, 20), (0, 2, 2)]
PARTITION_OFFSETS = sorted(arrival[:2] for arrival in ARRIVALS)


@pytest.fixture
def fetched(spark):
    request = payload(httpVersion="1.1", sourceIp="a")
    records = [
        (partition, offset, at(seconds=second), request, None)
        for partition, offset, second in ARRIVALS
    ]
    return from_kafka_records(make_dataframe(spark, records[::-1], CONNECTOR_SCHEMA))


@pytest.fixture
def spread(spark, tmp_path) -> FolderTopic:
    return FolderTopic(spark, str(tmp_path / "spread"), partitions=3)


@pytest.fixture
def stream(fetched, spread):
    spread.publish(fetched)
    return spread.read_stream()


def test_stored_requests_are_unique_by_partition_and_offset(
    spark, fetched, stream, rules, tmp_path, settings
):
    landing.land_clean_requests(
        decode_requests(stream), rules, str(tmp_path / "clean"), settings
    ).wait()
    quarantine_sink = QuarantineSink(spark, str(tmp_path / "screened"))
    quarantine_sink.screen(fetched, "all")
    clean_df = landing.read_landed_table(
        spark, str(tmp_path / "clean"), landing.CLEAN_REQUEST_SCHEMA
    )
    for df in (clean_df, quarantine_sink.accepted()):
        assert rows(df, "partition_id", "msg_offset") == PARTITION_OFFSETS


def test_rate_limit_uses_arrival_order(spark, stream, tmp_path, settings):
    buckets = rate_limit.bucket_table(spark, str(tmp_path / "out"))
    rate_limit.apply_rate_limit(
        stream, buckets, settings, rate_limit.RateLimit(burst=2)
    ).wait()
    assert rows(buckets.read().drop("clock", "credit")) == [("a", 4, 1, 1, 1)]


def test_new_address_announcement_uses_first_arrival(
    spark, stream, rules, tmp_path, settings
):
    table = addresses.announcement_table(spark, str(tmp_path / "out"))
    addresses.announce_new_sources(
        decode_requests(stream), request_log(spark, []), rules, table, settings
    ).wait()
    assert rows(table.read()) == [("a", 1, 0, at(), "Not Defined")]


def test_resend_and_lateness_detection_are_partition_aware(fetched):
    duplicated = fetched.union(fetched)
    actual = rows(
        delivery.resends(duplicated),
        "partition_id",
        "msg_offset",
        "previous_partition",
        "previous_offset",
    )
    assert actual == [(0, 0, 1, 0), (0, 2, 1, 1), (1, 1, 0, 0)]
    assert (
        rows(delivery.lateness_profile(duplicated, [0]), "message_count", "late_count")
        == [(5, 1)] * 3
    )


def test_single_partition_topic_rejects_conflicting_offsets(fetched, topic):
    with pytest.raises(ValueError, match="several partitions"):
        topic.publish(fetched)


def test_merge_assigns_offsets_in_arrival_order_and_is_idempotent(
    spark, fetched, tmp_path
):
    merged = merged_topic(spark, str(tmp_path))
    assert merge_topic(fetched.union(fetched), merged, "monday") and not merge_topic(
        fetched, merged, "monday"
    )
    expected = [(offset, *arrival[:2]) for offset, arrival in enumerate(ARRIVALS)]
    assert (
        rows(merged.read(), "msg_offset", "origin_partition", "origin_offset")
        == expected
    )
    assert (
        decode_requests(FolderTopic(spark, str(tmp_path)).read())
        .filter("source_ip = 'a'")
        .count()
        == 5
    )


def test_consumer_resumes_from_partition_offsets_after_crash(
    spark, fetched, spread, tmp_path, monkeypatch
):
    def make_consumer() -> PartitionConsumer:
        return PartitionConsumer(spark, str(tmp_path / "consumer"))

    original_publish = spread.publish
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            spread, "publish", lambda *args: original_publish(*args) and 1 / 0
        )
        make_consumer().forward(
            fetched.filter("partition_id = 0 AND msg_offset < 2"), spread
        )
    assert rows(make_consumer().positions()) == [(0, 1)]
    for _ in range(2):
        make_consumer().forward(fetched.union(fetched), spread)
    assert rows(spread.read(), "partition_id", "msg_offset") == PARTITION_OFFSETS
    assert rows(make_consumer().positions()) == [(0, 2), (1, 1)]


def test_rekeyed_changelog_is_partitioned_by_key_and_ordered_by_window(
    spark, awkward_dir, spread
):
    unkeyed = Dataset(spark, awkward_dir).read("metric_partitions")
    for _ in range(2):
        n_series = rekey_changelog(unkeyed, spread, "all").count()
    assert spread.read().count() == n_series and set(
        rows(spread.read(), "payload")
    ) < set(rows(unkeyed, "payload"))
    starts_by_offset = sort_array(collect_list(struct("msg_offset", "window_start")))[
        "window_start"
    ]
    grouped = decode_metrics(spread.read()).groupBy("data_type", "metric_key")
    key_checks = grouped.agg(
        count_distinct("partition_id"), starts_by_offset == sort_array(starts_by_offset)
    )
    assert {row[2:] for row in rows(key_checks)} == {(1, True)}


def test_metrics_between_partitioned_topics(spark, folder):
    result = partitions.partitioned_topic_metrics(spark, folder)
    assert_matches_sql(
        result.drop("changelog_partition"), partitions_sql.TOTALS_AFTER_TWO_RUNS, folder
    )
    assignments = set(rows(result, "data_type", "metric_key", "changelog_partition"))
    assert len(assignments) == len({row[:2] for row in assignments}) and {
        row[2] for row in assignments
    } == {0, 1, 2, 3}
