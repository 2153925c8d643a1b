"""DuckDB SQL equivalents of the queries in ``hitmill.plans.quality``."""

from hitmill.model import TEXT_FIELDS
from hitmill.plans import common_sql as sql


def _build_completeness_query(field: str, column: str, suspect_condition: str) -> str:
    return f"""
        SELECT record_time::DATE AS request_day, '{field}' AS field_name, count(*) AS request_count,
               count(*) - count({column}) AS missing_count, count(*) FILTER ({suspect_condition}) AS suspect_count,
               count(DISTINCT {column}) AS distinct_count
        FROM {sql.REQUEST_LOG} GROUP BY 1"""


FIELD_COMPLETENESS_DAILY = " UNION ALL ".join(
    [
        *(
            _build_completeness_query(
                f, c, rf"regexp_full_match({c}, '[ \t]*|Not Defined')"
            )
            for f, c in TEXT_FIELDS.items()
        ),
        _build_completeness_query(
            "contentLength", "content_length", "content_length < 0"
        ),
    ]
)

HEADER_USAGE = f"""
WITH entries AS (
    SELECT request_id, {sql.ascii_lower("h.header_name")} AS name, h.header_value AS value
    FROM (SELECT request_id, unnest(headers) AS h FROM {sql.RAW_REQUESTS}) WHERE name IS NOT NULL)
SELECT name AS header_name, count(DISTINCT request_id) AS request_count,
       count(DISTINCT request_id) FILTER (times > 1) AS repeated_count,
       count(DISTINCT request_id) / (SELECT count(DISTINCT request_id) FROM raw_requests) AS request_share,
       count(DISTINCT value) AS distinct_values, max(strlen(value)) AS max_value_bytes
FROM (SELECT *, count(*) OVER (PARTITION BY request_id, name) AS times FROM entries) GROUP BY 1
"""

INGRESS_LATENESS_PROFILE = f"""
WITH marked AS (
    SELECT record_time,
           max(record_time) OVER (ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
    FROM {sql.MESSAGES})
SELECT horizon, delay_seconds, count(*) AS message_count,
       count(*) FILTER (record_time < mark - to_seconds(delay_seconds)) AS late_count,
       count(*) FILTER (window_end <= mark - to_seconds(delay_seconds)) AS dropped_count
FROM {sql.explode_horizons("marked")}, unnest([0, 5, 60, 600, 3600, 86400]) d(delay_seconds)
WHERE horizon <> 'running' GROUP BY 1, 2
"""

SUSPECTED_RESENDS = f"""
SELECT msg_offset, record_time, lag(msg_offset) OVER copies AS previous_offset,
       (epoch_us(record_time) - lag(epoch_us(record_time)) OVER copies) / 1e6 AS gap_seconds
FROM {sql.MESSAGES} WHERE payload IS NOT NULL
WINDOW copies AS (PARTITION BY payload ORDER BY record_time, msg_offset) QUALIFY gap_seconds <= 3
"""

INGRESS_SILENCES = f"""
WITH m AS (SELECT record_time FROM {sql.MESSAGES}), silences AS (
    SELECT lag(record_time) OVER (ORDER BY record_time) AS silence_start, record_time AS silence_end
    FROM m QUALIFY silence_end > silence_start + INTERVAL 10 MINUTE)
SELECT *, (epoch_us(silence_end) - epoch_us(silence_start)) / 1e6 AS silence_seconds,
       (SELECT count(*) FROM m
        WHERE record_time > silence_start - INTERVAL 5 MINUTE AND record_time <= silence_start) AS requests_before,
       (SELECT count(*) FROM m
        WHERE record_time >= silence_end AND record_time < silence_end + INTERVAL 5 MINUTE) AS requests_after
FROM silences
"""
