"""Detect days on which an IP address deviates from both its own history and its peers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    coalesce,
    col,
    count_distinct,
    count_if,
    floor,
    greatest,
    lit,
    log1p,
    sqrt,
    struct,
    transform,
    var_pop,
    zeroifnull,
)

from hitmill.functions.agents import Classifier
from hitmill.functions.clock import utc_day, window_start
from hitmill.functions.measures import request_count, sum_columns
from hitmill.model import HALF_HOUR, NOT_DEFINED, OTHER
from hitmill.operators.ordered import with_preceding_sum
from hitmill.operators.records import (
    drop_null_source_ips,
    with_browser_family_via_lookup,
)
from hitmill.session import materialize

# Standard deviation floor for each daily feature, so a small change in a zero-variance feature does
# not produce a huge z-score. Counts are log-scaled; the other features are proportions.
_MIN_STDDEV = {
    "volume": 0.5,
    "burst": 0.5,
    "active_time": 0.35,
    "agent_variety": 0.35,
    "upload_bytes": 2.0,
    "body_share": 0.2,
    "unknown_agent_share": 0.2,
}
# An address with no history falls back to the peer baseline, down-weighted by this factor.
_FIRST_DAY_WEIGHT = 0.25
# Pseudocount of ordinary requests, which shrinks proportions from small samples towards zero.
_PRIOR_REQUESTS = 5


def build_daily_address_features(
    requests: DataFrame, classify: Classifier
) -> DataFrame:
    """Return the ``request_count`` and behavioural features for each IP address and day."""
    count = col("request_count")
    agent_cardinality = requests.groupBy(
        "source_ip", utc_day("record_time").alias("request_day")
    ).agg(log1p(count_distinct("user_agent")).alias("agent_variety"))
    return (
        with_browser_family_via_lookup(drop_null_source_ips(requests), classify)
        .groupBy("source_ip", window_start("record_time", HALF_HOUR).alias("half_hour"))
        .agg(
            request_count(),
            F.sum(greatest("content_length", lit(0))).alias("bytes"),
            count_if(col("content_length") > 0).alias("bodies"),
            count_if(col("browser_family").isin(OTHER, NOT_DEFINED)).alias("unknown"),
        )
        .groupBy("source_ip", utc_day("half_hour").alias("request_day"))
        .agg(
            *sum_columns("request_count"),
            log1p(F.sum(count)).alias("volume"),
            log1p(F.max(count)).alias("burst"),
            log1p(F.count("*")).alias("active_time"),
            log1p(F.sum("bytes")).alias("upload_bytes"),
            (F.sum("bodies") / (F.sum(count) + _PRIOR_REQUESTS)).alias("body_share"),
            (F.sum("unknown") / (F.sum(count) + _PRIOR_REQUESTS)).alias(
                "unknown_agent_share"
            ),
        )
        .join(agent_cardinality, ["source_ip", "request_day"])
    )


def _z_scores(trait: str) -> Column:
    """Compute a daily feature's absolute z-scores against the address's history and against its peers.

    A short history is unreliable, so its variance is shrunk towards the peers' and its score is down-weighted.
    """
    value = col(trait)
    peer_mean = col(f"{trait}_mean")
    peer_variance = col(f"{trait}_variance")
    history_window = (
        Window.partitionBy("source_ip")
        .orderBy("request_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    num_days = F.count("*").over(history_window)

    def abs_z_score(mean: Column, variance: Column) -> Column:
        return F.abs(value - mean) / greatest(sqrt(variance), lit(_MIN_STDDEV[trait]))

    own_mean = coalesce(avg(value).over(history_window), peer_mean)
    own_variance = (
        num_days * zeroifnull(var_pop(value).over(history_window)) + peer_variance
    ) / (num_days + 1)
    own_score = (
        abs_z_score(own_mean, own_variance)
        * (num_days + _FIRST_DAY_WEIGHT)
        / (num_days + 1)
    )
    return struct(
        lit(trait).alias("reason"),
        own_score.alias("own"),
        abs_z_score(peer_mean, peer_variance).alias("peer"),
    )


def rank_daily_anomalies(requests: DataFrame, classify: Classifier) -> DataFrame:
    """Rank every active address-day by descending anomaly score. Ties share a rank.

    A feature's score is the geometric mean of its two z-scores, so neither a consistently busy proxy nor
    a global traffic spike is anomalous. The highest-scoring feature is reported as ``reason``.
    """
    daily_features = materialize(build_daily_address_features(requests, classify))
    peer_stats = daily_features.groupBy("request_day").agg(
        *(avg(feature).alias(f"{feature}_mean") for feature in _MIN_STDDEV),
        *(var_pop(feature).alias(f"{feature}_variance") for feature in _MIN_STDDEV),
    )
    top_feature = array_max(
        transform(
            "deviations",
            lambda d: struct(
                sqrt(d["own"] * d["peer"]).alias("score"), d.alias("trait")
            ),
        )
    )
    score = col("unusual_score")
    score_bucket = floor(-col("unusual_score"))
    scored = materialize(
        daily_features.join(peer_stats, "request_day")
        .withColumn("deviations", array(*map(_z_scores, _MIN_STDDEV)))
        .withColumn("strongest", top_feature)
        .select(
            "source_ip",
            "request_day",
            "request_count",
            col("strongest.trait.reason").alias("reason"),
            F.round("strongest.trait.own", 4).alias("own_deviation"),
            F.round("strongest.trait.peer", 4).alias("peer_deviation"),
            F.round("strongest.score", 4).alias("unusual_score"),
        )
    )
    score_counts = scored.groupBy(score).count().withColumn("block", score_bucket)
    ranks = with_preceding_sum(score_counts, [], score.desc(), "count", "higher")
    ranks = ranks.select(score, (col("higher") + 1).alias("unusual_rank"))
    return scored.join(ranks, "unusual_score").select("unusual_rank", *scored.columns)


def evaluate_injected_anomalies(
    requests: DataFrame,
    injected: DataFrame,
    classify: Classifier,
    review_fraction: float = 0.02,
) -> DataFrame:
    """Inject synthetic requests and report how ``rank_daily_anomalies`` ranks each affected address-day.

    Injected requests are not labelled in the ranking input. An anomaly is detected (``noticed``) if it
    ranks in the top ``review_fraction`` of all address-days.
    """
    injected = injected.distinct()
    ranked = materialize(
        rank_daily_anomalies(
            requests.unionByName(injected, allowMissingColumns=True), classify
        )
    )
    injected_groups = injected.groupBy(
        "source_ip", utc_day("record_time").alias("request_day")
    )
    rank_share = col("unusual_rank") / ranked.agg(F.count("*")).scalar()
    return (
        injected_groups.agg(F.count("*").alias("drill_requests"))
        .join(ranked, ["source_ip", "request_day"])
        .select(
            "source_ip",
            "request_day",
            "drill_requests",
            "request_count",
            "reason",
            "unusual_rank",
        )
        .withColumns(
            {"rank_share": rank_share, "noticed": rank_share <= review_fraction}
        )
    )
