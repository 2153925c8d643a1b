"""Detect automated traffic from the behavioural features of each IP address."""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    cos,
    count_if,
    hypot,
    lit,
    log1p,
    sin,
    stddev_pop,
    unix_micros,
    when,
)

from hitmill.functions.agents import AgentRules
from hitmill.functions.clock import elapsed_micros, window_start
from hitmill.functions.measures import request_count, sum_columns
from hitmill.learning.regression import fit_without_summary
from hitmill.model import DAY, HALF_HOUR, NOT_DEFINED, OTHER, SECOND
from hitmill.operators.records import (
    drop_null_source_ips,
    with_browser_family_via_lookup,
)
from hitmill.session import materialize


def _request_features(rules: AgentRules) -> dict[str, Column]:
    families = sorted(
        {rule.browser_family for rule in rules.rules} | {OTHER, NOT_DEFINED}
    )
    return {
        "has_body": col("content_length") > 0,
        "has_content_type": col("content_type").isNotNull(),
        "old_http": col("http_version").isin("0.9", "1.0"),
        "new_http": col("http_version").isin("2.0", "3.0"),
        **{
            f"family_{index}": col("browser_family") == family
            for index, family in enumerate(families)
        },
    }


def build_address_features(requests: DataFrame, rules: AgentRules) -> DataFrame:
    """Return the ``request_count`` and a ``features`` vector for each IP address.

    The features cover the share of requests by browser family, HTTP version and body presence, as well
    as activity patterns: volume, frequency, duration and time-of-day concentration.
    """
    indicators = _request_features(rules)
    count = col("request_count")
    angle = unix_micros("half_hour") % DAY * (2 * math.pi / DAY)
    features = {
        "volume": log1p(F.sum(count)),
        "half_hours": log1p(F.count("*")),
        "busiest_half_hour": log1p(F.max(count)),
        "unevenness": stddev_pop(count) / avg(count),
        "stay": log1p(avg("stay") / SECOND),
        "lifetime": log1p(elapsed_micros(F.min("half_hour"), F.max("half_hour")) / DAY),
        "daily_rhythm": hypot(avg(sin(angle)), avg(cos(angle))),
        "morning": avg(sin(angle)),
        "night": avg(cos(angle)),
        **{name: F.sum(name) / F.sum(count) for name in indicators},
    }
    addresses = (
        with_browser_family_via_lookup(drop_null_source_ips(requests), rules)
        .groupBy("source_ip", window_start("record_time", HALF_HOUR).alias("half_hour"))
        .agg(
            request_count(),
            elapsed_micros(F.min("record_time"), F.max("record_time")).alias("stay"),
            *(
                count_if(indicator).alias(name)
                for name, indicator in indicators.items()
            ),
        )
        .groupBy("source_ip")
        .agg(
            *sum_columns("request_count"),
            *(feature.alias(name) for name, feature in features.items()),
        )
    )
    return (
        VectorAssembler(inputCols=list(features), outputCol="features")
        .transform(addresses)
        .drop(*features)
    )


def score_automation(
    requests: DataFrame, labels: DataFrame, rules: AgentRules
) -> DataFrame:
    """Estimate the probability that each IP address is automated, using logistic regression on the labels.

    Held-out labels are only used to mark their address as ``test``. Unless the training set contains
    both classes, all addresses get the same score.
    """
    split = (
        when(col("held_out"), "test").when(~col("held_out"), "train").otherwise("none")
    )
    addresses = materialize(
        build_address_features(requests, rules)
        .join(labels, "source_ip", "left")
        .withColumn("label_use", split)
        .withColumn("label", when(~col("held_out"), col("is_automated").cast("double")))
    )
    training = addresses.filter(col("label").isNotNull())
    labelled_count, automated_count = training.agg(
        F.count("*"), count_if(col("label") == 1)
    ).first()
    if 0 < automated_count < labelled_count:
        model = fit_without_summary(
            LogisticRegression(regParam=0.02, maxIter=25, tol=1e-4), training
        )
        addresses = model.transform(addresses)
        score = vector_to_array(col("probability"))[1]
    else:
        score = lit((automated_count + 1) / (labelled_count + 2))
    # Round off floating-point noise, which depends on task completion order.
    return addresses.select(
        "source_ip",
        "request_count",
        "label_use",
        F.round(score, 6).alias("automation_score"),
    )
