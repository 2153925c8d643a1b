"""DuckDB SQL equivalents of the queries in ``hitmill.plans.traffic``."""

from hitmill.plans import common_sql as sql

_HALF_HOURS = f"""(
    SELECT day + to_minutes(30 * step) AS window_start
    FROM (SELECT DISTINCT record_time::DATE AS day FROM {sql.REQUEST_LOG}), range(48) t(step))"""

MEDIA_TYPE_COUNT_8H = f"""
SELECT {sql.MEDIA_TYPE} AS media_type, {sql.bucket(28800)} AS window_start, count(*) AS request_count,
       sum(coalesce(content_length, 0))::BIGINT AS total_length, count(DISTINCT content_type) AS spelling_count
FROM {sql.REQUEST_LOG} GROUP BY 1, 2
"""

CONTENT_LENGTH_AVERAGES = f"""
SELECT horizon, window_start, count(*) AS request_count, avg(coalesce(content_length, 0)) AS average,
       count(*) FILTER (content_length > 0) AS body_count,
       avg(content_length) FILTER (content_length > 0) AS body_average
FROM {sql.explode_horizons(sql.REQUEST_LOG)} GROUP BY 1, 2
"""

CONTENT_LENGTH_PERCENTILES = f"""
SELECT media_type, len(lengths) AS body_count, lengths[(50 * body_count + 99) // 100] AS p50,
       lengths[(90 * body_count + 99) // 100] AS p90, lengths[(99 * body_count + 99) // 100] AS p99,
       lengths[-1] AS max_length
FROM (SELECT {sql.MEDIA_TYPE} AS media_type, list(content_length ORDER BY content_length) AS lengths
      FROM request_log WHERE content_length > 0 GROUP BY 1)
"""

CONTENT_LENGTH_HISTOGRAM = f"""
WITH buckets AS (
    SELECT request_day, if(size = 0, 0, 1::BIGINT << (length(bin(size)) - 1)) AS bucket_floor,
           count(*) AS request_count, sum(size)::BIGINT AS total_length
    FROM (SELECT record_time::DATE AS request_day, greatest(coalesce(content_length, 0), 0) AS size FROM {sql.REQUEST_LOG})
    GROUP BY 1, 2)
SELECT *, sum(request_count) OVER (PARTITION BY request_day ORDER BY bucket_floor)
          / sum(request_count) OVER (PARTITION BY request_day) AS cumulative_share
FROM buckets
"""

TRAFFIC_SERIES_FILLED = f"""
WITH counts AS (
    SELECT browser_family, {sql.bucket(1800)} AS window_start, count(*) AS n, avg(coalesce(content_length, 0)) AS mean
    FROM {sql.CLASSIFIED_LOG} GROUP BY 1, 2)
SELECT browser_family, window_start, coalesce(n, 0) AS request_count, coalesce(mean, 0) AS average,
       sum(coalesce(n, 0)) OVER (PARTITION BY browser_family ORDER BY window_start)::BIGINT AS running_count
FROM (FROM (SELECT DISTINCT browser_family FROM counts), {_HALF_HOURS})
LEFT JOIN counts USING (browser_family, window_start)
"""

TRAILING_24H_COUNTS = f"""
SELECT browser_family, {sql.bucket(1800)} + to_minutes(30 * step) AS window_end, count(*) AS request_count,
       count(DISTINCT source_ip) AS source_count, avg(coalesce(content_length, 0)) AS average
FROM {sql.CLASSIFIED_LOG}, range(1, 49) t(step) GROUP BY 1, 2
"""

TOP_SOURCES_PER_WINDOW = f"""
WITH totals AS (
    SELECT horizon, window_start, source_ip, count(*) AS request_count,
           sum(coalesce(content_length, 0))::BIGINT AS total_length
    FROM {sql.explode_horizons(sql.LOG_WITH_SOURCE_IP)} GROUP BY ALL)
SELECT horizon, window_start, row_number() OVER (w ORDER BY request_count DESC, source_ip)::INTEGER AS source_rank,
       source_ip, request_count, request_count / sum(request_count) OVER w AS request_share, total_length
FROM totals WINDOW w AS (PARTITION BY horizon, window_start) QUALIFY source_rank <= 10
"""

KEY_MOVERS_DAILY = f"""
WITH counts AS (
    SELECT window_start::DATE AS request_day, split_part(data_type, '-', 1) AS field_name, metric_key,
           request_count AS n
    FROM ({sql.metrics(sql.clean_requests(sql.REQUEST_LOG), averaged={}, horizons={"24h": 86400})})
), changes AS (
    SELECT request_day, field_name, metric_key, coalesce(c.n, 0) AS request_count,
           coalesce(p.n, 0) AS previous_count, request_count - previous_count AS count_change
    FROM counts c FULL JOIN (SELECT * REPLACE (request_day + 1 AS request_day) FROM counts) p
    USING (request_day, field_name, metric_key))
SELECT request_day, field_name, row_number() OVER by_change::INTEGER AS mover_rank, metric_key, request_count,
       previous_count, count_change
FROM changes
WHERE count_change <> 0 AND request_day IN (SELECT request_day FROM counts)
  AND request_day - 1 IN (SELECT request_day FROM counts)
WINDOW by_change AS (PARTITION BY request_day, field_name ORDER BY abs(count_change) DESC, metric_key)
QUALIFY mover_rank <= 5
"""

TRAFFIC_CUBE = f"""
SELECT request_day, browser_family, version AS http_version, media_type, count(*) AS request_count,
       count(DISTINCT source_ip) AS source_count, avg(coalesce(content_length, 0)) AS average
FROM (SELECT *, record_time::DATE AS request_day, coalesce(http_version, 'Not Defined') AS version,
             {sql.MEDIA_TYPE} AS media_type
      FROM {sql.CLASSIFIED_LOG})
GROUP BY CUBE (request_day, browser_family, version, media_type)
"""

WEEKLY_LOAD_PROFILE = f"""
SELECT isodow(record_time)::INTEGER AS iso_weekday, hour(record_time)::INTEGER AS hour_of_day,
       count(*) AS request_count, count(*) / max(dates) AS mean_requests,
       max(in_minute) AS peak_minute_requests, max(in_second) AS peak_second_requests
FROM (SELECT record_time, count(DISTINCT record_time::DATE) OVER (PARTITION BY isodow(record_time)) AS dates,
             count(*) OVER (PARTITION BY {sql.bucket(60)}) AS in_minute,
             count(*) OVER (PARTITION BY {sql.bucket(1)}) AS in_second
      FROM {sql.REQUEST_LOG})
GROUP BY 1, 2
"""

TRAFFIC_SPIKES = f"""
WITH senders AS (
    SELECT {sql.bucket(1800)} AS window_start, source_ip, count(*) AS n FROM {sql.REQUEST_LOG} GROUP BY 1, 2
), windows AS (
    SELECT window_start, coalesce(sum(n), 0)::BIGINT AS request_count,
           first(source_ip ORDER BY n DESC, source_ip) FILTER (source_ip IS NOT NULL) AS top_source
    FROM {_HALF_HOURS} LEFT JOIN senders USING (window_start) GROUP BY 1
), usual AS (
    SELECT window_start::TIME AS time_of_day, median(request_count::DOUBLE) AS usual_count,
           mad(request_count::DOUBLE) AS usual_deviation
    FROM windows GROUP BY 1)
SELECT window_start, if(request_count > usual_count, 'spike', 'drop') AS direction, request_count, usual_count,
       usual_deviation, top_source
FROM windows JOIN usual ON window_start::TIME = time_of_day
WHERE abs(request_count - usual_count) > 5 * greatest(usual_deviation, 1)
"""
