"""DuckDB reference SQL for the queries in ``hitmill.plans.changelog``."""

from hitmill.plans import common_sql as sql

METRIC_DECODE = f"SELECT * EXCLUDE (record_time, metric_value) FROM {sql.VALID_METRICS}"

METRIC_TAG_SPLIT = f"""
SELECT data_type, count(*) AS message_count, field_name, measure, horizon FROM {sql.VALID_METRICS} GROUP BY ALL
"""

WINDOW_BOUNDS_PARSE = f"""
SELECT horizon, window_start, window_end, count(*) AS message_count
FROM {sql.VALID_METRICS} WHERE horizon <> 'running' GROUP BY ALL
"""

CHANGELOG_COMPACT = f"""
SELECT data_type, metric_key, window_start, window_end, request_count, average, msg_offset AS last_offset,
       count(*) OVER series AS message_count
FROM {sql.VALID_METRICS}
WINDOW series AS (PARTITION BY data_type, metric_key, window_start)
QUALIFY msg_offset = max(msg_offset) OVER series
"""

SNAPSHOT_UPSERT_STREAM = f"""
SELECT data_type, metric_key, window_start, window_end, request_count, average, msg_offset AS last_offset
FROM {sql.VALID_METRICS}
QUALIFY row_number() OVER (PARTITION BY data_type, metric_key ORDER BY window_start DESC, msg_offset DESC) = 1
"""

CHANGELOG_INCREMENTS = f"""
SELECT msg_offset, data_type, metric_key, window_start, request_count,
       CASE WHEN previous IS NULL THEN 'first' WHEN request_count > previous THEN 'rise'
            WHEN request_count = previous THEN 'repeat' ELSE 'reset' END AS change_kind,
       if(change_kind IN ('first', 'reset'), request_count, request_count - previous) AS added_count
FROM (
    SELECT *, lag(request_count) OVER (
        PARTITION BY data_type, metric_key, window_start ORDER BY msg_offset) AS previous
    FROM {sql.VALID_METRICS} WHERE measure = 'count')
"""

RUNNING_TOTALS_AS_OF = f"""
WITH m AS (FROM {sql.VALID_METRICS})
SELECT snapshot_day, data_type, metric_key, arg_max(metric_value, msg_offset) AS metric_value,
       max(msg_offset) AS last_offset
FROM (SELECT DISTINCT record_time::DATE AS snapshot_day FROM m) JOIN m ON record_time::DATE <= snapshot_day
WHERE horizon = 'running' GROUP BY 1, 2, 3
"""

CHANGELOG_ROLLUP_AUDIT = f"""
SELECT split_part(data_type, '-', 1) AS field_name, metric_key, window_start::DATE AS request_day,
       sum(if(data_type LIKE '%-30m', request_count, 0))::BIGINT AS total_30m,
       sum(if(data_type LIKE '%-8h', request_count, 0))::BIGINT AS total_8h,
       sum(if(data_type LIKE '%-24h', request_count, 0))::BIGINT AS total_24h
FROM ({CHANGELOG_COMPACT}) WHERE metric_key IS NOT NULL AND window_start IS NOT NULL
GROUP BY 1, 2, 3 HAVING total_30m <> total_8h OR total_8h <> total_24h
"""

CHANGELOG_HEALTH = f"""
SELECT data_type, count(*) AS message_count, count(DISTINCT [metric_key, window_start::VARCHAR]) AS series_count,
       count(*) FILTER (window_start < newest) AS stale_count, max(record_time) AS last_published,
       max(silence) / 1e6 AS longest_silence_seconds
FROM (
    SELECT *, max(window_start) OVER (PARTITION BY data_type ORDER BY msg_offset) AS newest,
           epoch_us(record_time) - lag(epoch_us(record_time)) OVER by_time AS silence
    FROM {sql.VALID_METRICS} WINDOW by_time AS (PARTITION BY data_type ORDER BY record_time))
GROUP BY 1
"""
