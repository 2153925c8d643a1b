"""Adapters for using a Python user-agent parser as a classifier."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql.functions import pandas_udf

from hitmill.functions.agents import Classifier
from hitmill.model import NOT_DEFINED, OTHER

Parser = Callable[[str], str | None]

_AGENT_CACHE_SIZE = 50_000

# Product tokens that browsers include only for compatibility, ordered from least to most specific.
_COMPATIBILITY_TOKENS = (
    "Mozilla",
    "AppleWebKit",
    "Gecko",
    "Version",
    "Mobile",
    "Safari",
    "Chrome",
)


def make_parser_classifier(parser: Parser) -> Classifier:
    """Wrap ``parser`` in a pandas UDF that memoizes results by user agent in a per-task LRU cache.

    Missing user agents map to ``Not Defined`` without being parsed. The result is also
    ``Not Defined`` if the parser raises or returns a non-string value.
    """

    def parse_family(user_agent: str) -> str:
        if user_agent == NOT_DEFINED:
            return NOT_DEFINED
        try:
            family = parser(user_agent)
        except Exception:
            return NOT_DEFINED
        return family if isinstance(family, str) else NOT_DEFINED

    @pandas_udf("string")
    def browser_family(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        cached_parser = lru_cache(_AGENT_CACHE_SIZE)(parse_family)
        for user_agents in batches:
            yield user_agents.fillna(NOT_DEFINED).map(cached_parser)

    return browser_family


def make_product_parser() -> Parser:
    """Create a parser that uses the most specific ``name/version`` product token as the browser family.

    The parser needs no rules and raises ``ValueError`` if the user agent has no product token.
    """
    product_pattern = re.compile(r"(?<![\w./-])([^\W\d][\w.-]*)/\d")
    priorities = {name: i for i, name in enumerate(_COMPATIBILITY_TOKENS)}

    def parse(user_agent: str) -> str:
        names = product_pattern.findall(user_agent)
        if not names:
            raise ValueError(f"no product in {user_agent!r}")
        best_match = max(names, key=lambda name: priorities.get(name, len(priorities)))
        return (
            OTHER
            if priorities.get(best_match, len(priorities)) < priorities["Safari"]
            else best_match
        )

    return parse
