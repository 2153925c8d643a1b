"""DuckDB SQL equivalents of the queries in ``hitmill.plans.streams``."""

from hitmill.plans import common_sql as sql

_CLEAN_REQUESTS = sql.clean_requests(sql.REQUESTS)
_REQUESTS_WITH_SOURCE_IP = f"(FROM {sql.REQUESTS} WHERE source_ip IS NOT NULL)"
_FINAL_WATERMARK = f"(SELECT max(record_time) - INTERVAL 5 SECOND FROM {sql.MESSAGES})"
_IS_WINDOW_OPEN = "coalesce(window_end > cutoff, true)"


def _with_delivery_cutoff(requests: str, num_batches: int) -> str:
    """Build SQL that adds each request's micro-batch (``delivery``) and the watermark from earlier ones (``cutoff``)."""
    return f"""(
        WITH r AS (FROM {requests}), numbered AS (
            SELECT r.*, ({num_batches} * (msg_offset - low) // (high - low + 1))::INTEGER AS delivery
            FROM r, (SELECT min(msg_offset) AS low, max(msg_offset) AS high FROM r)
        ), marks AS (SELECT delivery, max(record_time) AS mark FROM numbered GROUP BY 1)
        SELECT *, (SELECT max(mark) FROM marks m WHERE m.delivery < n.delivery) - INTERVAL 5 SECOND AS cutoff
        FROM numbered n)"""


PUBLISH_METRICS_STREAM = sql.metrics(_CLEAN_REQUESTS)

PUBLISH_METRICS_RESTART = sql.metrics(
    _with_delivery_cutoff(_CLEAN_REQUESTS, 2), where=_IS_WINDOW_OPEN
)

_RUNNING_HORIZON = {"running": None}

PUBLISH_METRICS_EMPTY_START = f"""
SELECT stage::INTEGER AS stage, data_type, metric_key, request_count, average
FROM ({sql.metrics(_CLEAN_REQUESTS, horizons=_RUNNING_HORIZON)}), range(1, 3) s(stage)
UNION ALL SELECT 0, 'contentLength-average-window-running', NULL, NULL, 0
"""

CHECKPOINT_LOSS_RECOVERY = f"""
WITH restored AS (
    FROM {sql.VALID_METRICS} WHERE horizon = 'running'
    QUALIFY msg_offset = max(msg_offset) OVER (PARTITION BY data_type, metric_key)
), parts AS (
    SELECT data_type, metric_key, average, msg_offset, coalesce(
        request_count, (SELECT sum(request_count) FROM restored WHERE field_name = 'httpVersion'), 0) AS weight
    FROM restored
    UNION ALL SELECT data_type, metric_key, average, NULL, request_count
    FROM ({sql.metrics(_CLEAN_REQUESTS, horizons=_RUNNING_HORIZON, average_count="count(*)")}))
SELECT data_type, metric_key, if(metric_key IS NULL, NULL, sum(weight))::BIGINT AS request_count,
       if(metric_key IS NULL, coalesce(sum(average * weight) / nullif(sum(weight), 0), 0), NULL) AS average,
       max(msg_offset) AS restored_offset
FROM parts GROUP BY 1, 2
"""

LATE_REQUEST_REPAIR = f"""
SELECT t.data_type, t.metric_key, t.window_start, coalesce(p.request_count::DOUBLE, p.average) AS published_value,
       coalesce(t.request_count::DOUBLE, t.average) AS true_value
FROM ({PUBLISH_METRICS_STREAM}) t LEFT JOIN ({PUBLISH_METRICS_RESTART}) p
  ON t.data_type = p.data_type AND t.metric_key IS NOT DISTINCT FROM p.metric_key AND t.window_start = p.window_start
WHERE t.window_start IS NOT NULL AND true_value IS DISTINCT FROM published_value
"""

STREAM_WATERMARK_STATE = sql.metrics(
    _CLEAN_REQUESTS, where=f"window_end > {_FINAL_WATERMARK}"
)

SOURCE_IP_COUNT_RUNNING = (
    f"SELECT source_ip, count(*) AS request_count FROM {_CLEAN_REQUESTS} GROUP BY 1"
)

STREAM_OUTPUT_PER_DELIVERY = f"""
WITH counted AS (FROM {sql.explode_horizons(_with_delivery_cutoff(_CLEAN_REQUESTS, 4), {"running": None, "8h": 28800})} WHERE {_IS_WINDOW_OPEN})
SELECT d.delivery, 'httpVersion-count-window-' || horizon AS data_type, http_version AS metric_key, window_start,
       count(*) AS request_count
FROM (SELECT DISTINCT delivery FROM counted) d JOIN counted c ON c.delivery <= d.delivery
GROUP BY d.delivery, horizon, http_version, window_start
HAVING horizon = 'running' OR max(c.delivery) = d.delivery
"""

STREAM_LATE_DATA = f"""
SELECT horizon, window_start, count(*) FILTER ({_IS_WINDOW_OPEN}) AS counted_requests,
       count(*) FILTER (NOT {_IS_WINDOW_OPEN}) AS dropped_requests
FROM {sql.explode_horizons(_with_delivery_cutoff(sql.MESSAGES, 4))} GROUP BY 1, 2
"""

STREAM_CLOSED_WINDOWS = f"""
SELECT source_ip, window_start, window_end, count(*) AS request_count
FROM {sql.explode_horizons(_CLEAN_REQUESTS, {"30m": 1800})} WHERE window_end <= {_FINAL_WATERMARK} GROUP BY ALL
"""

STREAM_SESSIONS = f"""
WITH r AS (FROM {_REQUESTS_WITH_SOURCE_IP}), marked AS (
    SELECT *, record_time > lag(record_time) OVER (PARTITION BY source_ip ORDER BY record_time)
                            + INTERVAL 30 MINUTE AS starts
    FROM r)
SELECT source_ip, min(record_time) AS session_start, max(record_time) AS session_end, count(*) AS request_count,
       sum(coalesce(content_length, 0))::BIGINT AS total_length
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY source_ip ORDER BY record_time) AS session FROM marked)
GROUP BY source_ip, session
HAVING session_end + INTERVAL 30 MINUTE <= (SELECT max(record_time) - INTERVAL 5 SECOND FROM r)
"""

STREAM_SLIDING_ALERTS = f"""
SELECT source_ip, window_start, window_start + INTERVAL 5 MINUTE AS window_end, count(*) AS request_count,
       sum(coalesce(content_length, 0))::BIGINT AS total_length
FROM (SELECT *, {sql.bucket(60)} - to_minutes(back) AS window_start FROM {_REQUESTS_WITH_SOURCE_IP}, range(5) t(back))
GROUP BY 1, 2 HAVING count(*) >= 30
"""

STREAM_BASELINE_ALERTS = f"""
WITH live AS (
    SELECT browser_family, {sql.bucket(1800)} AS window_start, count(*) AS request_count FROM {_CLEAN_REQUESTS} GROUP BY 1, 2
), archived AS (
    SELECT browser_family, {sql.bucket(1800)}::TIME AS time_of_day, count(*) AS total
    FROM {sql.CLASSIFIED_LOG} GROUP BY 1, 2
), calendar AS (SELECT greatest(count(DISTINCT record_time::DATE), 1) AS days FROM {sql.REQUEST_LOG})
SELECT l.*, coalesce(total, 0) / days AS usual_count
FROM live l LEFT JOIN archived a ON a.browser_family = l.browser_family AND time_of_day = window_start::TIME, calendar
WHERE request_count >= 10 AND request_count * days > 3 * coalesce(total, 0)
"""

STREAM_NEW_SOURCES = f"""
SELECT source_ip, msg_offset AS first_offset, record_time, browser_family
FROM {sql.classify_requests(_REQUESTS_WITH_SOURCE_IP)} ANTI JOIN request_log USING (source_ip)
QUALIFY msg_offset = min(msg_offset) OVER (PARTITION BY source_ip)
"""

SOURCE_REGISTRY_UPSERT = f"""
SELECT source_ip, min(record_time) AS first_seen, max(record_time) AS last_seen, count(*) AS request_count,
       sum(coalesce(content_length, 0))::BIGINT AS total_length,
       first(browser_family ORDER BY record_time DESC, browser_family) AS last_browser_family
FROM {sql.classify_requests(f"(FROM {sql.LOG_WITH_SOURCE_IP} UNION ALL BY NAME FROM {_REQUESTS_WITH_SOURCE_IP})")} GROUP BY 1
"""
