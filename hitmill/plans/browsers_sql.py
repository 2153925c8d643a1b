"""DuckDB reference SQL for the queries in ``hitmill.plans.browsers``."""

from hitmill.plans import common_sql as sql

_USER_AGENT_TOTALS = """(
    SELECT coalesce(user_agent, 'Not Defined') AS user_agent, count(*) AS request_count,
           count(DISTINCT source_ip) AS source_count
    FROM request_log GROUP BY 1)"""

BROWSER_FAMILY_LOOKUP = f"""
SELECT user_agent, a.browser_family, min(rule_rank) AS rule_rank, request_count, source_count
FROM {sql.classify_requests(_USER_AGENT_TOTALS)} a
LEFT JOIN agent_rules ON user_agent <> 'Not Defined' AND regexp_matches(user_agent, agent_regex)
GROUP BY ALL
"""

BROWSER_RULE_COVERAGE = f"""
WITH matches AS (
    SELECT rule_rank, request_count, rule_rank = min(rule_rank) OVER (PARTITION BY user_agent) AS wins
    FROM {_USER_AGENT_TOTALS} JOIN trial_agent_rules ON regexp_matches(user_agent, agent_regex)
    WHERE user_agent <> 'Not Defined')
SELECT rule_rank, browser_family, coalesce(sum(request_count), 0)::BIGINT AS matched_requests,
       coalesce(sum(request_count) FILTER (wins), 0)::BIGINT AS won_requests, count(*) FILTER (wins) AS won_agents,
       CASE WHEN matched_requests = 0 THEN 'unused' WHEN won_requests = 0 THEN 'shadowed'
            ELSE 'active' END AS rule_state
FROM trial_agent_rules LEFT JOIN matches USING (rule_rank) GROUP BY 1, 2
"""

BROWSER_RULES_UPGRADE_DIFF = f"""
SELECT current_family, trial_family, sum(a.request_count)::BIGINT AS request_count, count(*) AS agent_count,
       first(user_agent ORDER BY a.request_count DESC, user_agent) AS top_agent
FROM {sql.classify_requests(sql.classify_requests(_USER_AGENT_TOTALS, name="current_family"), "trial_agent_rules", "trial_family")} a
GROUP BY 1, 2
"""

BROWSER_VERSION_ADOPTION = f"""
WITH tokens(browser_family, token) AS (VALUES
    ('Chrome', 'Chrome/'), ('Chrome Mobile', 'Chrome/'), ('Firefox', 'Firefox/'), ('Firefox Mobile', 'Firefox/'),
    ('Safari', 'Version/'), ('Mobile Safari', 'Version/')
), versions AS (
    SELECT *, if(contains(user_agent, token),
                 substring(user_agent, instr(user_agent, token) + length(token)), '') AS rest
    FROM {sql.CLASSIFIED_LOG} JOIN tokens USING (browser_family)
), counts AS (
    SELECT record_time::DATE AS request_day, browser_family,
           coalesce(nullif(regexp_extract(rest, '^[0-9]+'), ''), 'Not Defined') AS major_version,
           count(*) AS request_count
    FROM versions GROUP BY ALL)
SELECT *, request_count / sum(request_count) OVER (PARTITION BY request_day, browser_family) AS family_share
FROM counts
"""

HTTP_VERSION_SHARE_24H = f"""
WITH r AS (
    SELECT record_time::DATE AS request_day, browser_family, coalesce(http_version, 'Not Defined') AS version,
           source_ip
    FROM {sql.CLASSIFIED_LOG})
SELECT request_day, browser_family, version AS http_version, count(*) AS request_count,
       count(*) / max(total) AS family_share, count(DISTINCT source_ip) FILTER (versions = 1) AS sole_sources
FROM (SELECT *, count(*) OVER (PARTITION BY request_day, browser_family) AS total,
             count(DISTINCT version) OVER (PARTITION BY request_day, browser_family, source_ip) AS versions
      FROM r)
GROUP BY 1, 2, 3
"""
