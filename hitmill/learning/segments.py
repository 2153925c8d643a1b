"""Cluster IP addresses into behavioural segments."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    log1p,
    stddev_pop,
)

from hitmill.functions.clock import window_start
from hitmill.functions.measures import request_count
from hitmill.model import HALF_HOUR
from hitmill.operators.records import drop_null_source_ips
from hitmill.session import materialize


def build_behaviour_features(requests: DataFrame) -> DataFrame:
    """Return per-IP counts of requests, distinct user agents and active half hours, and the share with a body."""
    return (
        drop_null_source_ips(requests)
        .groupBy("source_ip")
        .agg(
            request_count(),
            count_distinct("user_agent").alias("agent_count"),
            count_distinct(window_start("record_time", HALF_HOUR)).alias(
                "window_count"
            ),
            (count_if(col("content_length") > 0) / count("*")).alias("body_share"),
        )
    )


def segment_addresses(
    requests: DataFrame, num_clusters: int = 5, seed: int = 1
) -> DataFrame:
    """Return the output of ``build_behaviour_features`` with a k-means ``cluster_id``.

    Counts span orders of magnitude, so they are log-scaled; all four features are then standardized.
    """
    addresses = materialize(build_behaviour_features(requests))
    features = [
        *map(log1p, ("request_count", "agent_count", "window_count")),
        col("body_share"),
    ]
    means, stddevs = addresses.agg(
        array(*map(avg, features)), array(*map(stddev_pop, features))
    ).first()
    if not any(stddevs):
        return addresses.withColumn("cluster_id", lit(0))
    scaled = [
        (value - mean) / (stddev or 1.0)
        for value, mean, stddev in zip(features, means, stddevs)
    ]
    vectorized = addresses.withColumn("features", array_to_vector(array(*scaled)))
    # Only the row solver handles fewer distinct points than clusters.
    estimator = KMeans(
        k=num_clusters,
        seed=seed,
        maxIter=40,
        tol=0.01,
        solver="row",
        predictionCol="cluster_id",
    )
    return estimator.fit(vectorized).transform(vectorized).drop("features")
