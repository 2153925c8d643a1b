"""DuckDB SQL reference implementations of the queries in ``hitmill.plans.addresses``."""

from hitmill.plans import common_sql as sql

_ACTIVE_DAYS = f"(SELECT DISTINCT source_ip, record_time::DATE AS day FROM {sql.LOG_WITH_SOURCE_IP})"
_SOURCE_AGENT_PAIRS = """(
    SELECT DISTINCT source_ip, user_agent FROM request_log WHERE source_ip IS NOT NULL AND user_agent IS NOT NULL)"""
_OCTET_PATTERN = "(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_IPV4_PATTERN = rf"{_OCTET_PATTERN}(\.{_OCTET_PATTERN}){{3}}"


def _ipv4_to_number(ip_expr: str) -> str:
    return f"list_reduce(string_split({ip_expr}, '.')::BIGINT[], lambda high, low: 256 * high + low)"


_ADDRESS_TOTALS = f"""(
    SELECT source_ip, count(*) AS n, sum(coalesce(content_length, 0)) AS size,
           CASE WHEN regexp_full_match(source_ip, '(::ffff:)?{_IPV4_PATTERN}')
                THEN {_ipv4_to_number("replace(source_ip, '::ffff:', '')")} END AS number
    FROM request_log GROUP BY 1)"""

ACTIVE_SOURCES_DAILY = f"""
WITH a AS (FROM {_ACTIVE_DAYS})
SELECT day AS request_day, count(*) AS active_sources,
       count(*) FILTER (NOT EXISTS (FROM a e WHERE e.source_ip = a.source_ip AND e.day < a.day)) AS new_sources,
       count(*) FILTER (EXISTS (FROM a e WHERE e.source_ip = a.source_ip AND e.day = a.day - 1)) AS retained_sources,
       (SELECT count(DISTINCT source_ip) FROM a e WHERE e.day BETWEEN a.day - 6 AND a.day) AS weekly_sources
FROM a GROUP BY day
"""

SOURCE_RETENTION_COHORTS = f"""
WITH a AS (FROM {_ACTIVE_DAYS}), cohorts AS (SELECT source_ip, min(day) AS cohort_day FROM a GROUP BY 1)
SELECT cohort_day, (day - cohort_day)::INTEGER AS day_offset, count(*) AS active_sources, cohort_size,
       count(*) / cohort_size AS retention
FROM a JOIN cohorts USING (source_ip)
JOIN (SELECT cohort_day, count(*) AS cohort_size FROM cohorts GROUP BY 1) USING (cohort_day)
GROUP BY 1, 2, 4
"""

SOURCE_SESSIONS = f"""
WITH r AS (
    SELECT * REPLACE (coalesce(user_agent, 'Not Defined') AS user_agent) FROM {sql.LOG_WITH_SOURCE_IP}
), marked AS (
    SELECT *, record_time > lag(record_time) OVER (PARTITION BY source_ip, user_agent ORDER BY record_time)
                            + INTERVAL 30 MINUTE AS starts
    FROM r
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY source_ip, user_agent ORDER BY record_time) AS session
    FROM marked)
SELECT source_ip, user_agent, min(record_time) AS session_start, max(record_time) AS session_end,
       count(*) AS request_count, sum(coalesce(content_length, 0))::BIGINT AS total_length
FROM numbered GROUP BY source_ip, user_agent, session
"""

CONCURRENT_SOURCES = f"""
WITH r AS (SELECT DISTINCT source_ip, record_time FROM {sql.LOG_WITH_SOURCE_IP}), instants AS (
    SELECT record_time AS instant FROM r UNION SELECT {sql.bucket(1800)} + INTERVAL 30 MINUTE FROM r
), levels AS (
    SELECT instant, count(DISTINCT source_ip) AS n
    FROM instants JOIN r ON record_time <= instant AND instant < record_time + INTERVAL 5 MINUTE GROUP BY 1)
SELECT {sql.bucket(1800, "instant")} AS window_start, max(n) AS peak_sources,
       first(instant ORDER BY n DESC, instant) AS peak_time
FROM levels GROUP BY 1
"""

SOURCE_PEAK_RATE = f"""
SELECT source_ip, count(*) AS request_count, max(n) AS peak_requests,
       first(record_time ORDER BY n DESC, record_time) AS peak_time
FROM (SELECT *, count(*) OVER (PARTITION BY source_ip ORDER BY epoch_us(record_time)
                               RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW) AS n
      FROM {sql.LOG_WITH_SOURCE_IP})
GROUP BY 1
"""

PERIODIC_SOURCES = f"""
WITH gaps AS (
    SELECT source_ip, micros - lag(micros) OVER (PARTITION BY source_ip ORDER BY micros) AS gap
    FROM (SELECT DISTINCT source_ip, epoch_us(record_time) AS micros FROM {sql.LOG_WITH_SOURCE_IP})
    QUALIFY gap IS NOT NULL
), medians AS (
    SELECT source_ip, count(*) AS gap_count, list(gap ORDER BY gap)[(count(*) + 1) // 2] AS period
    FROM gaps GROUP BY 1)
SELECT source_ip, gap_count, period / 1e6 AS period_seconds,
       count(*) FILTER (10 * abs(gap - period) <= period) AS regular_count
FROM gaps JOIN medians USING (source_ip) GROUP BY 1, 2, 3
HAVING gap_count >= 10 AND 10 * regular_count >= 7 * gap_count
"""

NETWORK_ATTRIBUTION = f"""
WITH blocks AS MATERIALIZED (
    FROM network_blocks WHERE regexp_full_match(block_cidr, '{_IPV4_PATTERN}/(3[0-2]|[12]?[0-9])')
), ranges AS (
    SELECT *, 1::BIGINT << (32 - split_part(block_cidr, '/', 2)::INTEGER) AS width,
           {_ipv4_to_number("split_part(block_cidr, '/', 1)")} // width * width AS low
    FROM blocks
), best AS (
    FROM {_ADDRESS_TOTALS} LEFT JOIN ranges ON low <= number AND number < low + width
    QUALIFY row_number() OVER (PARTITION BY source_ip ORDER BY width, block_id) = 1)
SELECT block_id, block_cidr, network_name, sum(n)::BIGINT AS request_count, count(source_ip) AS source_count,
       sum(size)::BIGINT AS total_length
FROM best GROUP BY 1, 2, 3
"""

FORWARDED_CLIENT_COUNTS = f"""
WITH claims AS (
    SELECT coalesce(remote_addr, 'Not Defined') AS source_ip, {sql.first_header("x-forwarded-for")} AS claim
    FROM {sql.RAW_REQUESTS}
), counts AS (
    SELECT source_ip, coalesce(nullif({sql.trim_blanks("split_part(claim, ',', 1)")}, ''), source_ip) AS client_ip,
           count(*) AS request_count
    FROM claims GROUP BY 1, 2)
SELECT *, request_count / sum(request_count) OVER (PARTITION BY source_ip) AS source_share FROM counts
"""

LINKED_SOURCE_GROUPS = f"""
WITH RECURSIVE rare AS (
    FROM (FROM {_SOURCE_AGENT_PAIRS} QUALIFY count(*) OVER (PARTITION BY source_ip) <= 20)
    QUALIFY count(*) OVER (PARTITION BY user_agent) BETWEEN 2 AND 5
), links AS (
    SELECT DISTINCT a.source_ip, b.source_ip AS other FROM rare a JOIN rare b USING (user_agent)
), reach AS (
    FROM links UNION SELECT r.source_ip, l.other FROM reach r JOIN links l ON l.source_ip = r.other)
SELECT source_ip, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY 1
"""

_SCORE_PROPAGATION_CTES = "".join(f""", scores_{step} AS (
    SELECT source_ip, verdict, coalesce(verdict, avg(score)) AS score
    FROM pairs JOIN (SELECT user_agent, avg(score) AS score
                     FROM pairs JOIN scores_{step - 1} USING (source_ip) GROUP BY 1) USING (user_agent)
    GROUP BY 1, 2)""" for step in range(1, 11))

AUTOMATION_SCORE_SPREAD = f"""
WITH pairs AS (
    SELECT source_ip, user_agent, if(held_out, NULL, is_automated::DOUBLE) AS verdict
    FROM {_SOURCE_AGENT_PAIRS} LEFT JOIN source_labels USING (source_ip)
), scores_0 AS (SELECT DISTINCT source_ip, coalesce(verdict, 0.5) AS score FROM pairs){_SCORE_PROPAGATION_CTES}
SELECT source_ip, verdict IS NOT NULL AS reviewed, score AS automation_score FROM scores_10
"""
