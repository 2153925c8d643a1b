"""Predict browser families from user agent strings, to suggest one where no rule matches."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_max,
    array_position,
    col,
    collect_set,
    concat_ws,
    count,
    get,
    lit,
    log1p,
    regexp_extract_all,
    when,
)

from hitmill.functions.agents import AgentRules, has_user_agent
from hitmill.functions.clock import elapsed_micros
from hitmill.learning.regression import fit_without_summary
from hitmill.model import DAY, OTHER
from hitmill.session import materialize

_HASHED_FEATURES = 2**12


def tokenize_agent(agent: Column) -> Column:
    """Return a user agent's distinct tokens, plus the first one prefixed with ``^``. Versions and IDs are dropped."""
    tokens = regexp_extract_all(agent, lit(r"(?<![\p{L}\d])\p{L}++(?!\d)"), 0)
    return array_distinct(array_append(tokens, concat_ws("", lit("^"), get(tokens, 0))))


def _label_agents(
    requests: DataFrame, rules: AgentRules, test_period: int
) -> DataFrame:
    agent = col("user_agent")
    age = elapsed_micros("first_seen", requests.agg(F.max("record_time")).scalar())
    split = (
        when(col("rule_family") == OTHER, "none")
        .when(age < test_period, "test")
        .otherwise("train")
    )
    return (
        requests.filter(has_user_agent(agent))
        .groupBy(agent)
        .agg(F.min("record_time").alias("first_seen"))
        .withColumn("rule_family", rules(agent))
        .select(
            agent,
            "rule_family",
            split.alias("label_use"),
            tokenize_agent(agent).alias("words"),
        )
    )


def predict_families(
    requests: DataFrame, rules: AgentRules, test_period: int = 7 * DAY
) -> DataFrame:
    """Return a suggested browser family and its confidence for each distinct user agent.

    Trains a multinomial logistic regression on the tokens of user agents that match a rule. Those first
    seen in the archive's last ``test_period`` are held out to evaluate the model on unseen user agents.
    """
    agents = materialize(_label_agents(requests, rules, test_period))
    training = agents.filter(col("label_use") == "train")
    families = sorted(training.agg(collect_set("rule_family")).first()[0])
    if len(families) > 1:
        hashing_tf = HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=_HASHED_FEATURES,
            binary=True,
        )
        # User agents that differ only by version form one example, log-weighted so rare families still contribute.
        examples = (
            training.groupBy("words", "rule_family")
            .agg(log1p(count("*")).alias("weight"))
            .withColumn("label", array_position(lit(families), col("rule_family")) - 1)
        )
        estimator = LogisticRegression(
            family="multinomial",
            weightCol="weight",
            regParam=1e-3,
            standardization=False,
            maxIter=25,
            tol=1e-3,
        )
        model = fit_without_summary(
            estimator, materialize(hashing_tf.transform(examples))
        )
        agents = model.transform(hashing_tf.transform(agents))
        family = get(lit(families), col("prediction").cast("int"))
        confidence = array_max(vector_to_array(col("probability")))
    else:
        family = lit(families[0] if families else None).cast("string")
        confidence = when(family.isNotNull(), 1.0)
    return agents.select(
        "user_agent",
        "rule_family",
        "label_use",
        family.alias("suggested_family"),
        F.round(confidence, 6).alias("confidence"),
    )
