"""Algorithms on the bipartite graph of source IPs and user agents.

Each step is a join followed by a partial aggregation, so a node's adjacency list is never collected
in one task. Every iteration truncates lineage by writing to the shared checkpoint directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sha2,
    stack,
    struct,
    unhex,
    xxhash64,
)

from hitmill.operators.groups import filter_small_groups
from hitmill.session import materialize, materialize_as_table, materialize_bucketed

_DEFAULT_SCORE = 0.5


def address_agent_pairs(requests: DataFrame) -> DataFrame:
    """Return distinct ``(source_ip, agent)`` pairs. User agents can be kilobytes long, so ``agent`` is a SHA-256."""
    pairs = requests.select("source_ip", "user_agent").dropna().distinct()
    return pairs.select("source_ip", unhex(sha2("user_agent", 256)).alias("agent"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the undirected ``(a, b)`` edges to its component's representative, ``root``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into the
    neighbour with the lowest hash. Each iteration removes a constant fraction of the nodes, so even a
    long chain takes O(log n) iterations, and the total work is a small multiple of the first iteration's.
    The first iteration picks the smallest neighbour instead, which immediately contracts any star
    centred on its smallest node.
    """
    a, b = col("a"), col("b")
    root_mappings: list[DataFrame] = []
    edges = materialize_as_table(edges.select(a, b))
    while not root_mappings or not edges.isEmpty():
        neighbours = edges.select(
            stack(lit(4), a, a, a, b, b, a, b, b).alias("node", "neighbour")
        )
        sort_key = struct(
            xxhash64("neighbour", lit(len(root_mappings))) if root_mappings else lit(0),
            "neighbour",
        )
        root_mapping = neighbours.groupBy("node").agg(
            F.min(sort_key)["neighbour"].alias("root")
        )
        root_mappings.append(root_mapping)
        edges = materialize_as_table(
            edges.join(root_mapping.toDF("a", "root_a"), "a")
            .join(root_mapping.toDF("b", "root_b"), "b")
            .select(
                least("root_a", "root_b").alias("a"),
                greatest("root_a", "root_b").alias("b"),
            )
            .filter(a != b)
            .distinct()
        )
    roots = root_mappings.pop()
    for root_mapping in reversed(root_mappings):
        joined = root_mapping.join(roots.toDF("root", "later_root"), "root", "left")
        roots = joined.select("node", coalesce("later_root", "root").alias("root"))
    return roots


def find_linked_groups(
    requests: DataFrame, max_agents_per_ip: int = 20, max_ips_per_agent: int = 5
) -> DataFrame:
    """Find groups of IPs connected, directly or transitively, by rare user agents.

    IPs with more than ``max_agents_per_ip`` agents are treated as gateways and excluded. An agent is
    rare if 2 to ``max_ips_per_agent`` of the remaining IPs send it. A group's ID is its smallest IP.
    """
    pairs = filter_small_groups(
        address_agent_pairs(requests), ["source_ip"], "agent", max_agents_per_ip
    )
    rare_pairs = filter_small_groups(pairs, ["agent"], "source_ip", max_ips_per_agent)
    # An edge from each of an agent's IPs to the smallest one is enough to connect them all.
    edges = rare_pairs.select(
        col("source_ip").alias("a"),
        F.min("source_ip").over(Window.partitionBy("agent")).alias("b"),
    )
    components = materialize(connected_components(edges.filter(col("a") != col("b"))))
    groups = components.groupBy("root").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    return components.join(groups, "root").select(
        col("node").alias("source_ip"), "group_id", "group_size"
    )


def _with_shard_counts(pairs: DataFrame, node_col: str, shard_size: int) -> DataFrame:
    """Add ``<node_col>_shards``, the number of shards to split each node's pairs into."""
    shard_count_col = f"{node_col}_shards"
    hot_keys = (
        pairs.groupBy(node_col)
        .agg(ceil(count("*") / shard_size).alias(shard_count_col))
        .filter(col(shard_count_col) > 1)
    )
    return pairs.join(hot_keys, node_col, "left").fillna({shard_count_col: 1})


def _materialize_by_node(
    pairs: DataFrame, node_col: str, num_partitions: int
) -> DataFrame:
    shard = pmod(xxhash64("source_ip", "agent"), f"{node_col}_shards")
    return materialize_bucketed(
        pairs.withColumn("shard", shard), num_partitions, node_col, "shard"
    )


def _join_scores(scores: DataFrame, pairs: DataFrame, node_col: str) -> DataFrame:
    """Join each node's ``score`` to the pairs bucketed by ``node_col``. Only the scores are shuffled."""
    replicated_scores = scores.select(
        node_col,
        "score",
        explode(sequence(lit(0), col(f"{node_col}_shards") - 1)).alias("shard"),
    )
    return pairs.join(replicated_scores, [node_col, "shard"])


def propagate_labels(
    requests: DataFrame,
    labels: DataFrame,
    iterations: int = 10,
    shard_size: int = 10_000,
) -> DataFrame:
    """Score every IP by propagating known labels through shared user agents.

    Labelled IPs that are not held out are clamped to 1 (automated) or 0; the others start at 0.5.
    In each iteration, an agent gets the mean score of its IPs, then an IP gets the mean of its agents.
    Hot keys, such as common agents or proxies, are salted into shards of about ``shard_size`` pairs.
    """
    seed_labels = labels.filter(~col("held_out")).select(
        "source_ip", col("is_automated").cast("double").alias("verdict")
    )
    pairs = materialize(
        address_agent_pairs(requests).join(seed_labels, "source_ip", "left")
    )
    num_partitions = max(1, pairs.rdd.getNumPartitions())
    pairs = _with_shard_counts(
        _with_shard_counts(pairs, "source_ip", shard_size), "agent", shard_size
    )
    pairs_by_ip = _materialize_by_node(pairs, "source_ip", num_partitions)
    pairs_by_agent = _materialize_by_node(pairs_by_ip, "agent", num_partitions)

    ip_cols = ["source_ip", "source_ip_shards", "verdict"]
    ip_scores = (
        pairs_by_ip.select(*ip_cols)
        .distinct()
        .withColumn("score", coalesce("verdict", lit(_DEFAULT_SCORE)))
    )
    for _ in range(iterations):
        pairs_with_ip_score = _join_scores(
            materialize(ip_scores), pairs_by_ip, "source_ip"
        )
        agent_scores = pairs_with_ip_score.groupBy("agent", "agent_shards").agg(
            avg("score").alias("score")
        )
        pairs_with_agent_score = _join_scores(agent_scores, pairs_by_agent, "agent")
        ip_scores = pairs_with_agent_score.groupBy(*ip_cols).agg(
            coalesce("verdict", avg("score")).alias("score")
        )
    return ip_scores.select(
        "source_ip",
        col("verdict").isNotNull().alias("reviewed"),
        col("score").alias("automation_score"),
    )
