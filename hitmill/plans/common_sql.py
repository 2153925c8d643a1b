"""Shared SQL fragments for the DuckDB reference queries that the Spark queries are tested against.

The SQL is deliberately naive and not designed to scale, so that it shares no optimisations with
the Spark code. Timestamps are timezone-naive UTC. DuckDB's JSON parser is more lenient than ours and
keeps the first value of a duplicate key; such payloads are tested separately.
"""

from __future__ import annotations

from collections.abc import Mapping

HORIZON_SECONDS = {"running": None, "30m": 1800, "8h": 28800, "24h": 86400}
COUNT_FIELDS = {
    "userAgent": "browser_family",
    "httpVersion": "http_version",
    "sourceIp": "source_ip",
    "contentType": "content_type",
}
AVERAGE_FIELDS = {"contentLength": "content_length"}


def with_utc_time(table: str, time_column: str = "record_time") -> str:
    """Build a subquery that converts the time column to naive UTC, regardless of the session time zone."""
    return f"(SELECT * REPLACE (make_timestamp(epoch_us({time_column})) AS {time_column}) FROM {table})"


def bucket(seconds: int | str, time_column: str = "record_time") -> str:
    """Build an expression for the start of the epoch-aligned window containing a timestamp."""
    return f"time_bucket(to_seconds({seconds}), {time_column}, TIMESTAMP '1970-01-01')"


def ascii_lower(expr: str) -> str:
    return (
        f"translate({expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def trim_blanks(expr: str) -> str:
    return f"trim({expr}, ' ' || chr(9))"


def first_header(name: str) -> str:
    return f"list_filter(headers, lambda h: {ascii_lower('h.header_name')} = '{name}')[1].header_value"


def explode_horizons(
    relation: str, horizons: Mapping[str, int | None] = HORIZON_SECONDS
) -> str:
    """Build a subquery that cross joins each row with the horizons and adds its window bounds."""
    horizon_values = ", ".join(
        f"('{name}', {seconds or 'NULL'}::BIGINT)" for name, seconds in horizons.items()
    )
    return f"""(
        SELECT r.*, horizon, {bucket("seconds")} AS window_start, window_start + to_seconds(seconds) AS window_end
        FROM {relation} r, (VALUES {horizon_values}) h(horizon, seconds))"""


def classify_requests(
    requests: str, rules_table: str = "agent_rules", name: str = "browser_family"
) -> str:
    """Build a subquery that assigns each request a browser family using a rules table."""
    return f"""(
        WITH r AS (FROM {requests}), known AS (
            SELECT user_agent, arg_min(browser_family, rule_rank) AS family
            FROM (SELECT DISTINCT user_agent FROM r) JOIN {rules_table} ON regexp_matches(user_agent, agent_regex)
            GROUP BY user_agent)
        SELECT r.*, if(coalesce(r.user_agent, 'Not Defined') = 'Not Defined', 'Not Defined',
                       coalesce(family, 'Other')) AS {name}
        FROM r LEFT JOIN known USING (user_agent))"""


def clean_requests(requests: str) -> str:
    """Build a subquery that adds the browser family to requests and fills nulls with defaults."""
    return f"""(
        SELECT * REPLACE (
            coalesce(http_version, 'Not Defined') AS http_version, coalesce(user_agent, 'Not Defined') AS user_agent,
            coalesce(source_ip, 'Not Defined') AS source_ip, coalesce(content_type, 'Not Defined') AS content_type,
            coalesce(content_length, 0) AS content_length)
        FROM {classify_requests(requests)})"""


def parse_payloads(messages: str) -> str:
    """Build a subquery that parses each payload into ``j``, which is null unless it is a JSON object."""
    return f"""(
        SELECT *, CASE WHEN json_valid(text) THEN if(json_type(text) = 'OBJECT', text::JSON, NULL) END AS j
        FROM (SELECT *, decode(payload, 'replace') AS text FROM {with_utc_time(messages)}))"""


def integer_member(name: str, sql_type: str) -> str:
    return f"if(json_type(j, '$.{name}') IN ('BIGINT', 'UBIGINT'), TRY_CAST(j ->> '$.{name}' AS {sql_type}), NULL)"


def decode_requests(messages: str) -> str:
    """Build a subquery that decodes request messages into typed columns."""
    return f"""(
        SELECT msg_offset, record_time, j ->> '$.httpVersion' AS http_version, j ->> '$.userAgent' AS user_agent,
               j ->> '$.sourceIp' AS source_ip, j ->> '$.contentType' AS content_type,
               {integer_member("contentLength", "INTEGER")} AS content_length
        FROM {parse_payloads(messages)})"""


def metrics(
    requests: str,
    counted: Mapping[str, str] = COUNT_FIELDS,
    averaged: Mapping[str, str] = AVERAGE_FIELDS,
    horizons: Mapping[str, int | None] = HORIZON_SECONDS,
    where: str = "true",
    average_count: str = "NULL",
) -> str:
    """Build a query that computes the metric table from cleaned requests, with one aggregation per field."""
    count_queries = [
        f"""SELECT '{field}-count-window-' || horizon AS data_type, {column} AS metric_key, window_start,
                   window_end, count(*) AS request_count, NULL::DOUBLE AS average FROM w GROUP BY 1, 2, 3, 4"""
        for field, column in counted.items()
    ]
    average_queries = [
        f"""SELECT '{field}-average-window-' || horizon, NULL, window_start, window_end, {average_count},
                   avg({column}) FROM w GROUP BY 1, 3, 4"""
        for field, column in averaged.items()
    ]
    return (
        f"WITH w AS (FROM {explode_horizons(requests, horizons)} WHERE {where}) "
        + " UNION ALL ".join(count_queries + average_queries)
    )


def _parse_window_bound(name: str) -> str:
    bound_expr = rf"regexp_extract(j ->> '$.window.{name}', '^\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{{3}}Z$')"
    return f"if(horizon = 'running', NULL, try_strptime({bound_expr}, '%Y-%m-%dT%H:%M:%S.%gZ'))"


def decode_valid_metrics(table: str, position_columns: str = "msg_offset") -> str:
    """Build a subquery that decodes valid changelog messages, keeping the columns that identify their position."""
    return f"""(
    SELECT {position_columns}, record_time, j ->> '$.data_type' AS data_type,
           split_part(data_type, '-', 1) AS field_name, split_part(data_type, '-', 2) AS measure,
           split_part(data_type, '-', 4) AS horizon,
           if(measure = 'count' AND json_type(j, '/' || field_name) = 'VARCHAR',
              j ->> ('/' || field_name), NULL) AS metric_key,
           {_parse_window_bound("start")} AS window_start, {_parse_window_bound("end")} AS window_end,
           if(measure = 'count', {integer_member("count", "BIGINT")}, NULL) AS request_count,
           if(measure = 'average' AND json_type(j, '$.average') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
              TRY_CAST(j ->> '$.average' AS DOUBLE), NULL) AS average,
           coalesce(request_count::DOUBLE, average) AS metric_value
    FROM {parse_payloads(table)}
    WHERE regexp_full_match(data_type,
            '((userAgent|httpVersion|sourceIp|contentType)-count|contentLength-average)-window-(running|30m|8h|24h)')
      AND (average IS NOT NULL OR metric_key IS NOT NULL AND request_count IS NOT NULL)
      AND (horizon = 'running' OR window_start IS NOT NULL AND window_end IS NOT NULL))"""


REQUEST_LOG = with_utc_time("request_log")
LOG_WITH_SOURCE_IP = f"(FROM {REQUEST_LOG} WHERE source_ip IS NOT NULL)"
CLASSIFIED_LOG = classify_requests(REQUEST_LOG)
MESSAGES = with_utc_time("ingress_messages")
REQUESTS = decode_requests("ingress_messages")
RAW_REQUESTS = (
    f"(SELECT DISTINCT * FROM {with_utc_time('raw_requests', 'received_at')})"
)

MEDIA_TYPE = f"""coalesce(nullif(
    {ascii_lower(trim_blanks("split_part(nullif(content_type, 'Not Defined'), ';', 1)"))}, ''), 'Not Defined')"""

VALID_METRICS = decode_valid_metrics("metric_messages")
