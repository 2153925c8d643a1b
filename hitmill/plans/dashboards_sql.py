"""DuckDB reference SQL for the queries in ``hitmill.plans.dashboards``."""

from hitmill.plans import common_sql as sql
from hitmill.plans import ingest_sql

_TRUNCATED_KEY = (
    "if(length(metric_key) > 13, substring(metric_key, 1, 13) || '...', metric_key)"
)

_BAR_COLUMNS = f"""data_type, metric_key, metric_value,
    if(measure = 'average', field_name || ' ' || horizon, {_TRUNCATED_KEY}) AS label,
    if(measure = 'average', 'Averages', concat(field_name, ' count ', horizon, ' ('
       || strftime(latest_start, '%Y-%m-%d %H:%M:%S') || ' - '
       || strftime(latest_end, '%Y-%m-%d %H:%M:%S') || ')')) AS title"""


def _with_latest_window(messages: str) -> str:
    return f"""(
        SELECT *, max(window_start) OVER (PARTITION BY horizon) AS latest_start,
               max(window_end) OVER (PARTITION BY horizon) AS latest_end,
               window_start IS NOT DISTINCT FROM latest_start AS is_current,
               max(msg_offset) OVER (PARTITION BY data_type, metric_key) AS key_offset
        FROM {messages})"""


_LATEST_PER_KEY = (
    f"(FROM {_with_latest_window(sql.VALID_METRICS)} WHERE msg_offset = key_offset)"
)

_CURRENT_WINDOW_METRICS = f"""(
    FROM {_with_latest_window(sql.VALID_METRICS)} WHERE is_current
    QUALIFY msg_offset = max(msg_offset) OVER (PARTITION BY data_type, metric_key))"""


def _build_latest_window_dashboard(
    horizon: str, current_metrics: str = _CURRENT_WINDOW_METRICS
) -> str:
    return f"""
        SELECT {_BAR_COLUMNS} FROM {current_metrics}
        WHERE is_current AND horizon IN ('running', '{horizon}') AND (measure = 'count' OR average > 0)"""


DASHBOARD_REPLAY = f"""
SELECT view_horizon, {_BAR_COLUMNS}
FROM {_LATEST_PER_KEY} JOIN (VALUES ('30m'), ('8h'), ('24h')) v(view_horizon) ON horizon IN ('running', view_horizon)
WHERE if(measure = 'count', is_current, average > 0)
"""

DASHBOARD_30M = _build_latest_window_dashboard("30m")
DASHBOARD_8H = _build_latest_window_dashboard("8h")
DASHBOARD_24H = _build_latest_window_dashboard("24h")

DASHBOARD_FOLLOW = f"SELECT * EXCLUDE (view_horizon) FROM ({DASHBOARD_REPLAY}) WHERE view_horizon = '30m'"

_CAPTURED_REQUESTS = f"""(
    SELECT * REPLACE (TRY_CAST(content_length AS INTEGER) AS content_length), received_at AS record_time
    FROM ({ingest_sql.REQUEST_EXTRACT}))"""

_CAPTURED_METRICS = f"""(
    SELECT *, 0 AS msg_offset, coalesce(request_count::DOUBLE, average) AS metric_value,
           split_part(data_type, '-', 1) AS field_name, split_part(data_type, '-', 2) AS measure,
           split_part(data_type, '-', 4) AS horizon
    FROM ({sql.metrics(sql.clean_requests(_CAPTURED_REQUESTS))}))"""

REQUESTS_TO_DASHBOARD = _build_latest_window_dashboard(
    "24h", _with_latest_window(_CAPTURED_METRICS)
)

DASHBOARD_CURRENT_WINDOW = f"""
SELECT data_type, metric_key, window_start, window_end, metric_value, key_offset > msg_offset AS overwritten
FROM {_CURRENT_WINDOW_METRICS} WHERE horizon <> 'running' AND (measure = 'count' OR average > 0)
"""

DASHBOARD_TOP_KEYS = f"""
SELECT data_type, least(place, 11)::INTEGER AS bar_rank, if(place <= 10, key, NULL) AS metric_key,
       sum(value)::BIGINT AS request_count, count(*) AS key_count, sum(value) / nullif(max(total), 0) AS request_share
FROM (
    SELECT data_type, metric_key AS key, request_count AS value,
           row_number() OVER (PARTITION BY data_type ORDER BY request_count DESC, metric_key) AS place,
           sum(request_count) OVER (PARTITION BY data_type) AS total
    FROM {_CURRENT_WINDOW_METRICS} WHERE measure = 'count')
GROUP BY 1, 2, 3
"""

HORIZON_FILTER = f"""
SELECT msg_offset, data_type, metric_key, window_start, window_end, request_count, average
FROM {sql.VALID_METRICS} WHERE horizon IN ('running', '30m')
"""

CHANGELOG_COMPACT_BY_KEY = f"""
SELECT data_type, metric_key, window_start, window_end, request_count, average, msg_offset AS last_offset
FROM {_LATEST_PER_KEY}
"""

LATEST_WINDOW_BOUNDS = f"""
SELECT horizon, max(window_start) AS latest_start, max(window_end) AS latest_end
FROM {sql.VALID_METRICS} WHERE horizon <> 'running' GROUP BY 1
"""

LATEST_WINDOW_ROWS = f"""
SELECT data_type, metric_key, window_start, window_end, request_count, average FROM {_LATEST_PER_KEY} WHERE is_current
"""

POSITIVE_AVERAGES = (
    f"SELECT data_type, window_start, average FROM {_LATEST_PER_KEY} WHERE average > 0"
)

KEY_LABELS = f"SELECT DISTINCT metric_key, {_TRUNCATED_KEY} AS label FROM {sql.VALID_METRICS} WHERE measure = 'count'"

SERIES_TITLES = f"SELECT view_horizon, title, count(*) AS bar_count FROM ({DASHBOARD_REPLAY}) GROUP BY ALL"
