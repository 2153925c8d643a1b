"""Classify User-Agent headers by browser family.

A classifier is any function that maps a user-agent column to a browser family column. ``AgentRules`` is the
standard implementation: ordered regular expressions, evaluated in the JVM without a join or a shuffle.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    concat,
    get,
    lit,
    parse_json,
    rlike,
    when,
)

from hitmill.model import NOT_DEFINED, OTHER

Classifier = Callable[[Column], Column]

AGENT_RULE_SCHEMA = "rule_rank bigint, agent_regex string, browser_family string"

# Maximum number of rules compiled into the query plan. The rest are embedded as data and are slower to evaluate.
_MAX_COMPILED_RULES = 200


class AgentRule(NamedTuple):
    """Rule mapping user agents that match ``agent_regex`` to ``browser_family``. Lower ranks take precedence."""

    rule_rank: int
    agent_regex: str
    browser_family: str


def has_user_agent(user_agent: Column) -> Column:
    """Check whether a request has a user agent. An empty string counts as present."""
    return user_agent.isNotNull() & (user_agent != NOT_DEFINED)


class AgentRules:
    """Classifier that returns the family of the matching rule with the lowest rank, or ``Other`` if none match."""

    def __init__(self, rules: Iterable[tuple[int, str, str]]):
        self.rules = sorted(AgentRule(*rule) for rule in rules)

    @classmethod
    def from_table(cls, rules_df: DataFrame) -> AgentRules:
        """Load rules from a DataFrame with ``rule_rank``, ``agent_regex`` and ``browser_family`` columns."""
        return cls(rules_df.select(*AgentRule._fields).collect())

    def __call__(self, user_agent: Column) -> Column:
        return coalesce(
            self._of_winner(user_agent, "browser_family", NOT_DEFINED), lit(OTHER)
        )

    def winning_rank(self, user_agent: Column) -> Column:
        """Return the rank of the rule that determines the browser family, or null if there is none."""
        return self._of_winner(user_agent, "rule_rank", None).cast("bigint")

    def matching_ranks(self, user_agent: Column) -> Column:
        """Return the ranks of all rules that match the user agent, in priority order."""
        ranks = [
            when(user_agent.rlike(rule.agent_regex), rule.rule_rank)
            for rule in self.rules[:_MAX_COMPILED_RULES]
        ]
        return concat(
            array_compact(array(*ranks).cast("array<bigint>")),
            self._further(user_agent)["rule_rank"],
        )

    def _of_winner(
        self, user_agent: Column, field: str, value_if_missing: str | None
    ) -> Column:
        case_expr = when(~has_user_agent(user_agent), value_if_missing)
        for rule in self.rules[:_MAX_COMPILED_RULES]:
            case_expr = case_expr.when(
                user_agent.rlike(rule.agent_regex), getattr(rule, field)
            )
        return case_expr.otherwise(get(self._further(user_agent), 0)[field])

    def _further(self, user_agent: Column) -> Column:
        """Return the matching rules among those not compiled into the query plan."""
        rules = [rule._asdict() for rule in self.rules[_MAX_COMPILED_RULES:]]
        rules_array = parse_json(lit(json.dumps(rules))).cast(
            f"array<struct<{AGENT_RULE_SCHEMA}>>"
        )
        return (
            F.filter(rules_array, lambda rule: rlike(user_agent, rule["agent_regex"]))
            if rules
            else rules_array
        )

    def as_parser(self) -> Callable[[str], str]:
        """Return the rules as a Python function for use with ``make_parser_classifier``.

        Streaming queries evaluate the rules for every request. With hundreds of rules, a parser is much cheaper
        because it runs once per distinct user agent. The patterns must be compatible with Python's ``re`` module.
        """
        patterns = [
            (re.compile(rule.agent_regex, re.ASCII), rule.browser_family)
            for rule in self.rules
        ]
        return lambda user_agent: next(
            (family for pattern, family in patterns if pattern.search(user_agent)),
            OTHER,
        )


# The most common clients, used when no rule table is provided. Browsers based on Chrome or Safari
# also include those tokens, so their rules must come first.
_COMMON_CLIENTS = (
    ("Googlebot/", "Googlebot"),
    ("bingbot/", "bingbot"),
    ("^curl/", "curl"),
    ("^Wget/", "Wget"),
    ("^python-requests/", "Python Requests"),
    ("^PostmanRuntime/", "PostmanRuntime"),
    ("Edge?/", "Edge"),
    ("OPR/", "Opera"),
    ("SamsungBrowser/", "Samsung Internet"),
    ("CriOS/", "Chrome Mobile iOS"),
    ("Mobile.*Firefox/", "Firefox Mobile"),
    ("Firefox/", "Firefox"),
    ("Chrome/.* Mobile", "Chrome Mobile"),
    ("Chrome/", "Chrome"),
    ("Mobile/.*Safari/", "Mobile Safari"),
    ("Version/.*Safari/", "Safari"),
    ("MSIE |Trident/", "IE"),
)
COMMON_RULES = AgentRules(
    (rank, *client) for rank, client in enumerate(_COMMON_CLIENTS, 1)
)
