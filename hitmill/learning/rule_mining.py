"""Propose browser rules for user agents that match no existing rule."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    format_string,
    min_by,
    regexp_extract,
    regexp_replace,
    struct,
    when,
)

from hitmill.functions.agents import Classifier
from hitmill.functions.measures import sum_columns
from hitmill.model import OTHER
from hitmill.operators.browsers import agent_counts
from hitmill.operators.records import with_browser_family
from hitmill.session import materialize

_HEX_ID = r"\b(?=[a-fA-F]*+\d)\p{XDigit}{8,}+\b"
_NUMBER = r"\d++(?:[._]\d++)*+"
_NAME = r"\p{L}[\p{L}_-]*+"

# Pairs of (product name regex, rule template), ordered from most to least specific.
# Names contain only letters, '_' and '-', so they need no escaping in a rule.
_PRODUCT_PATTERNS = (
    (rf"\AMozilla/[\d.]+ \(compatible; ({_NAME})/\d", "compatible; %s/[0-9]"),
    (rf"\A(?![Mm]ozilla/)({_NAME})/\d", "^%s/[0-9]"),
    (rf"\A({_NAME}) \p{{XDigit}}", "^%s [0-9A-Fa-f]"),
    (rf"\A({_NAME})\z", "^%s$"),
)


def agent_template(agent: Column) -> Column:
    """Normalize a user agent by replacing hex IDs with ``<id>`` and numbers and versions with ``<n>``."""
    return regexp_replace(regexp_replace(agent, _HEX_ID, "<id>"), _NUMBER, "<n>")


def _candidate_rule(agent: Column) -> Column:
    candidates = []
    for pattern, rule_template in _PRODUCT_PATTERNS:
        product = regexp_extract(agent, pattern, 1)
        rule = struct(
            format_string(rule_template, product).alias("agent_regex"),
            product.alias("browser_family"),
        )
        candidates.append(when(product != "", rule))
    return coalesce(*candidates)


def propose_rules(requests: DataFrame, classify: Classifier) -> DataFrame:
    """Return one row per template of the ``Other`` user agents, with its traffic and a candidate rule.

    The rule matches every user agent in its row and is shared by templates of the same product. It is
    null if no product name is found. ``other_share`` is the row's share of all ``Other`` requests. When
    appended to the existing rules, a candidate only reclassifies ``Other`` user agents.
    """
    agent = col("user_agent")
    top_agent = min_by(agent, struct(-col("request_count"), agent))
    templates = (
        with_browser_family(agent_counts(requests), classify)
        .filter(col("browser_family") == OTHER)
        .select(
            agent,
            "request_count",
            agent_template(agent).alias("template"),
            _candidate_rule(agent).alias("rule"),
        )
        .groupBy("template", "rule.agent_regex", "rule.browser_family")
        .agg(
            count("*").alias("agent_count"),
            *sum_columns("request_count"),
            top_agent.alias("example_agent"),
        )
    )
    templates = materialize(templates)
    return templates.withColumn(
        "other_share",
        col("request_count") / templates.agg(F.sum("request_count")).scalar(),
    )
