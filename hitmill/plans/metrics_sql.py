"""DuckDB reference SQL for the queries in ``hitmill.plans.metrics``."""

from hitmill.plans import common_sql as sql

METRIC_SUITE = sql.metrics(sql.clean_requests(sql.REQUESTS))

METRIC_SUITE_BACKFILL = sql.metrics(sql.clean_requests(sql.REQUEST_LOG))

METRIC_STORE_MERGE = f"""
WITH stored AS ({METRIC_SUITE_BACKFILL}), added AS ({METRIC_SUITE}), merged AS (
    {sql.metrics(sql.clean_requests(f"(FROM {sql.REQUEST_LOG} UNION ALL BY NAME FROM {sql.REQUESTS})"), average_count="count(*)")})
SELECT m.data_type, m.metric_key, m.window_start, m.request_count, m.average,
       CASE WHEN a.data_type IS NULL THEN 'kept' WHEN s.data_type IS NULL THEN 'inserted'
            ELSE 'updated' END AS merge_action
FROM merged m
LEFT JOIN stored s ON m.data_type = s.data_type AND m.metric_key IS NOT DISTINCT FROM s.metric_key
                  AND m.window_start IS NOT DISTINCT FROM s.window_start
LEFT JOIN added a ON m.data_type = a.data_type AND m.metric_key IS NOT DISTINCT FROM a.metric_key
                 AND m.window_start IS NOT DISTINCT FROM a.window_start
"""

CUSTOM_METRIC_SUITE = sql.metrics(
    sql.REQUEST_LOG,
    {
        "httpVersion": "coalesce(http_version, 'Not Defined')",
        "sourceIp": "coalesce(source_ip, 'Not Defined')",
    },
    {
        "contentLength": "coalesce(content_length, 0)",
        "agentLength": "coalesce(length(user_agent), 0)",
    },
    {"running": None, "45m": 2700, "2h": 7200, "7d": 604800},
)


def _build_metric_query(key_column: str, agg_expr: str, horizon: str) -> str:
    window_seconds = sql.HORIZON_SECONDS[horizon]
    columns = [
        key_column,
        "window_start, window_end" if window_seconds else "",
        agg_expr,
    ]
    requests = sql.explode_horizons(
        sql.clean_requests(sql.REQUESTS), {horizon: window_seconds}
    )
    return f"SELECT {', '.join(filter(None, columns))} FROM {requests} GROUP BY ALL"


def _build_count_query(column: str, horizon: str) -> str:
    return _build_metric_query(column, "count(*) AS request_count", horizon)


def _build_average_query(horizon: str) -> str:
    return _build_metric_query(
        "", "coalesce(avg(content_length), 0) AS average", horizon
    )


USER_AGENT_COUNT_RUNNING = _build_count_query("browser_family", "running")
USER_AGENT_COUNT_30M = _build_count_query("browser_family", "30m")
USER_AGENT_COUNT_8H = _build_count_query("browser_family", "8h")
USER_AGENT_COUNT_24H = _build_count_query("browser_family", "24h")
HTTP_VERSION_COUNT_RUNNING = _build_count_query("http_version", "running")
HTTP_VERSION_COUNT_30M = _build_count_query("http_version", "30m")
HTTP_VERSION_COUNT_8H = _build_count_query("http_version", "8h")
HTTP_VERSION_COUNT_24H = _build_count_query("http_version", "24h")
SOURCE_IP_COUNT_30M = _build_count_query("source_ip", "30m")
SOURCE_IP_COUNT_8H = _build_count_query("source_ip", "8h")
SOURCE_IP_COUNT_24H = _build_count_query("source_ip", "24h")
CONTENT_TYPE_COUNT_RUNNING = _build_count_query("content_type", "running")
CONTENT_TYPE_COUNT_30M = _build_count_query("content_type", "30m")
CONTENT_TYPE_COUNT_8H = _build_count_query("content_type", "8h")
CONTENT_TYPE_COUNT_24H = _build_count_query("content_type", "24h")
CONTENT_LENGTH_AVG_RUNNING = _build_average_query("running")
CONTENT_LENGTH_AVG_30M = _build_average_query("30m")
CONTENT_LENGTH_AVG_8H = _build_average_query("8h")
CONTENT_LENGTH_AVG_24H = _build_average_query("24h")
