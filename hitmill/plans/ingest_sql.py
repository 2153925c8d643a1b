"""DuckDB reference SQL for the queries in ``hitmill.plans.ingest``."""

from hitmill.plans import common_sql as sql


def _parse_leading_integer(expr: str) -> str:
    trimmed = (
        f"ltrim({expr}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"
    )
    return f"""TRY_CAST(if({trimmed} LIKE '-%', -1, 1) * if(regexp_matches({trimmed}, '^[+-]?0[xX]'),
        TRY_CAST('0x' || regexp_extract({trimmed}, '^[+-]?0[xX]([0-9a-fA-F]+)', 1) AS UBIGINT)::HUGEINT,
        TRY_CAST(regexp_extract({trimmed}, '^[+-]?([0-9]+)', 1) AS HUGEINT)) AS BIGINT)"""


_PAYLOAD_TEXT = """'{' || concat_ws(',',
    '"httpVersion":' || to_json(http_version), '"userAgent":' || to_json(user_agent),
    '"sourceIp":' || to_json(source_ip), '"contentType":' || to_json(content_type),
    '"contentLength":' || coalesce(content_length::VARCHAR, 'null')) || '}'"""

REQUEST_EXTRACT = f"""
SELECT request_id, received_at, http_version, {sql.first_header("user-agent")} AS user_agent,
       remote_addr AS source_ip, {sql.first_header("content-type")} AS content_type,
       {_parse_leading_integer("stated")} AS content_length
FROM (SELECT *, {sql.first_header("content-length")} AS stated FROM {sql.RAW_REQUESTS})
"""

CAPTURE_REQUESTS = REQUEST_EXTRACT

CONTENT_LENGTH_PARSE = f"""
SELECT *, {_parse_leading_integer("header_value")} AS content_length
FROM (SELECT {sql.first_header("content-length")} AS header_value, count(*) AS request_count
      FROM {sql.RAW_REQUESTS} GROUP BY 1)
"""

REQUEST_ENCODE = f"SELECT request_id, received_at, {_PAYLOAD_TEXT} AS payload_text FROM ({REQUEST_EXTRACT})"

ENVELOPE_PROJECT = f"""
SELECT msg_offset, record_time, decode(payload, 'replace') AS payload_text, octet_length(payload) AS payload_bytes
FROM {sql.MESSAGES}
"""

REQUEST_DECODE = f"SELECT * FROM {sql.REQUESTS}"

REQUEST_DEFAULTS = (
    f"SELECT * EXCLUDE (browser_family) FROM {sql.clean_requests(sql.REQUESTS)}"
)

BROWSER_FAMILY = f"SELECT msg_offset, user_agent, browser_family FROM {sql.clean_requests(sql.REQUESTS)}"

INGRESS_QUARANTINE = rf"""
SELECT msg_offset,
       CASE WHEN payload IS NULL OR regexp_full_match(text, '[ \t\n\r]*') THEN 'empty'
            WHEN j IS NULL THEN 'malformed'
            WHEN json_type(j, '$.contentLength') <> 'NULL'
                 AND coalesce({sql.integer_member("contentLength", "INTEGER")}, -1) < 0 THEN 'bad_length'
            WHEN (j ->> '$.httpVersion') IS NULL OR (j ->> '$.sourceIp') IS NULL THEN 'missing_field'
            ELSE 'ok' END AS verdict,
       octet_length(payload) AS payload_bytes
FROM {sql.parse_payloads("ingress_messages")}
"""

CLEAN_REQUEST_TABLE = f"""
SELECT msg_offset, record_time, record_time::DATE AS request_day, http_version, browser_family, source_ip,
       content_type, content_length
FROM {sql.clean_requests(sql.REQUESTS)}
"""

ARCHIVE_REPLAY_MESSAGES = f"SELECT DISTINCT log_seq, record_time, {_PAYLOAD_TEXT} AS payload_text FROM {sql.REQUEST_LOG}"

ARCHIVE_COMPACTION = f"""
SELECT record_time::DATE AS request_day, sum(copies)::BIGINT AS rows_read, count(*) AS rows_kept,
       min(log_seq) AS first_seq, max(log_seq) AS last_seq,
       sum(coalesce(content_length, 0))::BIGINT AS total_length
FROM (SELECT log_seq, record_time, content_length, count(*) AS copies FROM {sql.REQUEST_LOG} GROUP BY ALL)
GROUP BY 1
"""

_LOG_AFTER_RETENTION = f"""(
    SELECT * REPLACE (if(expired, NULL, source_ip) AS source_ip)
    FROM (SELECT DISTINCT *, record_time::DATE <= max(record_time::DATE) OVER () - 14 AS expired FROM {sql.REQUEST_LOG}))"""

ARCHIVE_RETENTION = f"""
SELECT a.data_type, a.metric_key, a.window_start, a.request_count, coalesce(e.request_count, 0) AS expired_count,
       a.average
FROM ({sql.metrics(sql.clean_requests(_LOG_AFTER_RETENTION), average_count="count(*)")}) a
LEFT JOIN ({sql.metrics(sql.clean_requests(_LOG_AFTER_RETENTION), where="expired", average_count="count(*)")}) e
  ON a.data_type = e.data_type AND a.metric_key IS NOT DISTINCT FROM e.metric_key
 AND a.window_start IS NOT DISTINCT FROM e.window_start
"""
