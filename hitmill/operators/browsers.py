"""Reports on browser usage and user agent classification rules.

Where possible, requests are pre-aggregated by user agent, so that each distinct agent is
classified once rather than once per request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    min_by,
    nullif,
    posexplode,
    regexp_extract,
    struct,
    when,
)

from hitmill.functions.agents import AgentRules, Classifier, has_user_agent
from hitmill.functions.clock import utc_day
from hitmill.functions.measures import request_count, sum_columns
from hitmill.functions.text import fill_not_defined
from hitmill.operators.groups import with_group_share
from hitmill.operators.records import (
    with_browser_family,
    with_browser_family_via_lookup,
)

# The User-Agent product token that carries the browser version, by family.
VERSION_TOKENS = {
    "Chrome": "Chrome/",
    "Chrome Mobile": "Chrome/",
    "Firefox": "Firefox/",
    "Firefox Mobile": "Firefox/",
    "Safari": "Version/",
    "Mobile Safari": "Version/",
}


def agent_counts(requests: DataFrame) -> DataFrame:
    """Count requests per user agent, grouping missing values under ``Not Defined``."""
    return requests.groupBy(fill_not_defined("user_agent").alias("user_agent")).agg(
        request_count()
    )


def build_family_lookup(requests: DataFrame, rules: AgentRules) -> DataFrame:
    """Build a lookup table of each user agent's family, winning rule, request count and source IP count."""
    agent = col("user_agent")
    return (
        requests.groupBy(fill_not_defined(agent).alias("user_agent"))
        .agg(request_count(), count_distinct("source_ip").alias("source_count"))
        .select(
            agent,
            rules(agent).alias("browser_family"),
            rules.winning_rank(agent).alias("rule_rank"),
            "request_count",
            "source_count",
        )
    )


def rule_coverage(requests: DataFrame, rule_table: DataFrame) -> DataFrame:
    """Report the traffic each rule matches and the traffic for which it is the first match.

    ``rule_state`` is ``unused`` if the rule never matches, ``shadowed`` if a rule with a lower
    ``rule_rank`` always takes precedence, and ``active`` otherwise.
    """
    agent = col("user_agent")
    matching_ranks = AgentRules.from_table(rule_table).matching_ranks(agent)
    is_first_match = col("position") == 0
    rule_stats = (
        agent_counts(requests.filter(has_user_agent(agent)))
        .select(
            "request_count", posexplode(matching_ranks).alias("position", "rule_rank")
        )
        .groupBy("rule_rank")
        .agg(
            F.sum("request_count").alias("matched_requests"),
            F.sum(when(is_first_match, col("request_count"))).alias("won_requests"),
            count_if(is_first_match).alias("won_agents"),
        )
    )
    state = (
        when(col("matched_requests") == 0, "unused")
        .when(col("won_requests") == 0, "shadowed")
        .otherwise("active")
    )
    rules = rule_table.select("rule_rank", "browser_family")
    return (
        rules.join(rule_stats, "rule_rank", "left")
        .fillna(0)
        .withColumn("rule_state", state)
    )


def compare_classifiers(
    requests: DataFrame, current: Classifier, trial: Classifier
) -> DataFrame:
    """Cross-tabulate traffic by current and trial browser family, with the top user agent for each pair."""
    agent = col("user_agent")
    top_agent = min_by(agent, struct(-col("request_count"), agent))
    return (
        agent_counts(requests)
        .groupBy(
            current(agent).alias("current_family"), trial(agent).alias("trial_family")
        )
        .agg(
            *sum_columns("request_count"),
            count("*").alias("agent_count"),
            top_agent.alias("top_agent"),
        )
    )


def version_adoption(requests: DataFrame, classifier: Classifier) -> DataFrame:
    """Compute the daily traffic share of each major version within the main browser families."""
    family = col("browser_family")
    version_exprs = [
        when(family == name, regexp_extract("user_agent", rf"{token}(\d*)", 1))
        for name, token in VERSION_TOKENS.items()
    ]
    version = fill_not_defined(nullif(coalesce(*version_exprs), lit("")))
    daily_agents = requests.groupBy(
        utc_day("record_time").alias("request_day"), "user_agent"
    ).agg(request_count())
    counts = (
        with_browser_family(daily_agents, classifier)
        .filter(family.isin(*VERSION_TOKENS))
        .groupBy("request_day", family, version.alias("major_version"))
        .agg(*sum_columns("request_count"))
    )
    return with_group_share(counts, ["request_day", "browser_family"], "family_share")


def http_version_share(requests: DataFrame, classifier: Classifier) -> DataFrame:
    """Compute each HTTP version's share per day and family, and count source IPs that use only that version."""
    group_keys = ["request_day", "browser_family"]
    version = fill_not_defined("http_version").alias("http_version")
    # Partitions of both windows hold one row per HTTP version, regardless of request volume.
    versions_per_source = count("*").over(Window.partitionBy(*group_keys, "source_ip"))
    family_total = F.sum("request_count").over(Window.partitionBy(*group_keys))
    return (
        with_browser_family_via_lookup(requests, classifier)
        .withColumn("request_day", utc_day("record_time"))
        .groupBy(*group_keys, version, "source_ip")
        .agg(request_count())
        .withColumn(
            "is_sole", col("source_ip").isNotNull() & (versions_per_source == 1)
        )
        .groupBy(*group_keys, "http_version")
        .agg(*sum_columns("request_count"), count_if("is_sole").alias("sole_sources"))
        .withColumn("family_share", col("request_count") / family_total)
        .select(
            *group_keys, "http_version", "request_count", "family_share", "sole_sources"
        )
    )
