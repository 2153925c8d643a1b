"""DuckDB SQL equivalents of the queries in ``hitmill.plans.partitions``."""

from hitmill.plans import common_sql as sql

_MESSAGES = f"(SELECT DISTINCT * FROM {sql.with_utc_time('ingress_partitions')})"

# Replace each message's offset with the index of the run (0 or 1) that processes it.
_MESSAGES_BY_RUN = f"""(
    SELECT (2 * msg_offset::HUGEINT > min(msg_offset::HUGEINT) OVER p + max(msg_offset) OVER p)::INTEGER AS msg_offset,
           record_time, payload
    FROM {_MESSAGES} WINDOW p AS (PARTITION BY partition_id))"""

# Matches ``partitioned_topic_metrics`` but omits the changelog partition, which the job assigns.
TOTALS_AFTER_TWO_RUNS = sql.metrics(
    f"""(
    SELECT *, if(msg_offset = 1, max(record_time) FILTER (msg_offset = 0) OVER () - INTERVAL 5 SECOND, NULL) AS cutoff
    FROM {sql.clean_requests(sql.decode_requests(_MESSAGES_BY_RUN))})""",
    where="coalesce(window_end > cutoff, true)",
)

PARTITIONED_CHANGELOG_REKEY = f"""
WITH candidates AS (
    FROM {sql.decode_valid_metrics("metric_partitions", "partition_id, msg_offset")}
    QUALIFY row_number() OVER (PARTITION BY partition_id, data_type, metric_key, window_start
                               ORDER BY msg_offset DESC) = 1)
SELECT data_type, metric_key, window_start, window_end, request_count, average, partition_id, msg_offset,
       count(*) OVER series AS candidate_count,
       coalesce(min(request_count) OVER series < max(request_count) OVER series,
                min(average) OVER series < max(average) OVER series) AS order_dependent
FROM candidates WINDOW series AS (PARTITION BY data_type, metric_key, window_start)
QUALIFY row_number() OVER (series ORDER BY record_time DESC, request_count DESC, average DESC, partition_id) = 1
"""

PARTITIONED_TOPIC_MERGE = f"""
SELECT partition_id, msg_offset, row_number() OVER (ORDER BY ready_time, partition_id, msg_offset) - 1 AS merged_offset,
       record_time, ready_time, octet_length(payload) AS payload_bytes
FROM (SELECT *, max(record_time) OVER (PARTITION BY partition_id ORDER BY msg_offset) AS ready_time FROM {_MESSAGES})
"""

TOPIC_PARTITION_HEALTH = f"""
WITH messages AS (
    SELECT partition_id, msg_offset, record_time, count(*) - 1 AS copies,
           msg_offset - lag(msg_offset) OVER earlier - 1 AS hole, max(record_time) OVER earlier AS mark
    FROM {sql.with_utc_time("ingress_partitions")} GROUP BY 1, 2, 3
    WINDOW earlier AS (PARTITION BY partition_id ORDER BY msg_offset))
SELECT partition_id, count(*) AS message_count, sum(copies)::BIGINT AS copy_count,
       count(*) / (SELECT count(*) FROM messages) AS message_share,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       max(msg_offset) - min(msg_offset) + 1 - count(*) AS missing_offsets, coalesce(max(hole), 0) AS longest_hole,
       count(*) FILTER (record_time < mark - INTERVAL 5 SECOND) AS out_of_order_count,
       ((SELECT epoch_us(max(record_time)) FROM messages) - epoch_us(max(record_time))) / 1e6 AS behind_seconds
FROM messages GROUP BY partition_id
"""
