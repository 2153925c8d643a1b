"""Traffic by network: subnets, network operators, heavy-hitter prefixes and clients behind proxies.

Requests are pre-aggregated by address, so each distinct address is parsed and matched once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    explode_outer,
    inline,
    lit,
    max_by,
    sequence,
    sort_array,
    struct,
    substring_index,
    when,
)

from hitmill.functions.addresses import (
    IPV4_BITS,
    format_cidr,
    ipv4_number,
    ipv6_site,
    network_address,
    parse_cidr,
)
from hitmill.functions.headers import first_header
from hitmill.functions.measures import request_count, sum_columns, total_length
from hitmill.functions.text import first_item, fill_not_defined
from hitmill.model import OTHER
from hitmill.operators.groups import top_n_per_group, with_group_share
from hitmill.session import materialize

_IPV4_SUBNET_LENGTHS = (8, 16, 24)


def _aggregate_by_address(requests: DataFrame) -> DataFrame:
    totals = requests.groupBy("source_ip").agg(request_count(), total_length())
    return totals.withColumn("number", ipv4_number(col("source_ip")))


def _network_agg_exprs() -> list[Column]:
    return [
        *sum_columns("request_count"),
        F.count("source_ip").alias("source_count"),
        *sum_columns("total_length"),
    ]


def aggregate_by_subnet(requests: DataFrame) -> DataFrame:
    """Aggregate traffic by IPv4 /8, /16 and /24 and by IPv6 /48. Invalid addresses are grouped as ``Other``."""
    ip_number = col("number")
    ipv4_subnets = array(
        *(
            format_cidr(network_address(ip_number, lit(n)), lit(n))
            for n in _IPV4_SUBNET_LENGTHS
        )
    )
    non_ipv4_subnets = array(coalesce(ipv6_site(col("source_ip")), lit(OTHER)))
    prefix_length = when(
        col("subnet") != OTHER, substring_index("subnet", "/", -1).cast("int")
    )
    return (
        _aggregate_by_address(requests)
        .withColumn(
            "subnet",
            explode(
                when(ip_number.isNotNull(), ipv4_subnets).otherwise(non_ipv4_subnets)
            ),
        )
        .groupBy("subnet", prefix_length.alias("prefix_length"))
        .agg(*_network_agg_exprs())
    )


def aggregate_by_cidr_block(requests: DataFrame, cidr_blocks: DataFrame) -> DataFrame:
    """Aggregate traffic by most specific IPv4 CIDR block. Unmatched traffic forms one row with null keys.

    Implements longest-prefix matching as an equi-join: each address is looked up once per prefix
    length in use (at most 33). Blocks are deduplicated to the lowest ID; malformed ones are ignored.
    """
    join_keys = ["network", "prefix_length"]
    parsed_blocks = cidr_blocks.withColumn(
        "prefix", parse_cidr(col("block_cidr"))
    ).filter(col("prefix").isNotNull())
    block_lookup = top_n_per_group(
        parsed_blocks.select(*cidr_blocks.columns, "prefix.*"),
        join_keys,
        ["block_id"],
        1,
    )
    block_lookup = block_lookup.select(
        *join_keys, struct("block_id", "block_cidr", "network_name").alias("block")
    )
    prefix_lengths = parsed_blocks.agg(collect_set("prefix.prefix_length")).scalar()
    matched_length = when(col("block").isNotNull(), col("prefix_length"))
    return (
        _aggregate_by_address(requests)
        .withColumn(
            "prefix_length",
            explode_outer(when(col("number").isNotNull(), prefix_lengths)),
        )
        .withColumn("network", network_address(col("number"), col("prefix_length")))
        .join(block_lookup, join_keys, "left")
        .groupBy("source_ip", "request_count", "total_length")
        .agg(max_by("block", matched_length).alias("block"))
        .groupBy("block.block_id", "block.block_cidr", "block.network_name")
        .agg(*_network_agg_exprs())
    )


def find_heavy_hitter_prefixes(requests: DataFrame, min_percent: int = 1) -> DataFrame:
    """Find hierarchical heavy hitters: the most specific prefixes with at least ``min_percent`` of IPv4 traffic.

    A prefix's ``own_count`` excludes the heavy hitters nested inside it. Only prefixes whose total
    reaches the threshold can qualify, which leaves at most ``100 / min_percent`` candidates per
    prefix length. Candidates are then evaluated from longest to shortest.
    """
    ip_counts = materialize(
        _aggregate_by_address(requests).select("number", "request_count")
    )
    ip_counts = ip_counts.filter(col("number").isNotNull())

    def meets_threshold(count: Column) -> Column:
        return 100 * count >= min_percent * col("all_requests")

    def append_if_heavy_hitter(heavy_hitters: Column, prefix: Column) -> Column:
        prefix_length = prefix["prefix_length"]
        descendants = F.filter(
            heavy_hitters,
            lambda x: network_address(x["network"], prefix_length) == prefix["network"],
        )
        own_count = aggregate(
            descendants, prefix["total_count"], lambda acc, x: acc - x["own_count"]
        )
        return when(
            meets_threshold(own_count),
            array_append(heavy_hitters, prefix.withField("own_count", own_count)),
        ).otherwise(heavy_hitters)

    prefix_length = col("prefix_length")
    candidates = (
        ip_counts.withColumn("prefix_length", explode(sequence(lit(0), lit(IPV4_BITS))))
        .groupBy(
            prefix_length,
            network_address(col("number"), prefix_length).alias("network"),
        )
        .agg(F.sum("request_count").alias("total_count"))
        .withColumn("all_requests", ip_counts.agg(F.sum("request_count")).scalar())
        .filter(meets_threshold(col("total_count")))
    )
    sorted_candidates = sort_array(
        collect_list(struct(prefix_length, "network", "total_count")), asc=False
    )
    empty_array = array().cast(
        "array<struct<prefix_length int, network bigint, total_count bigint, own_count bigint>>"
    )
    return (
        candidates.agg(
            sorted_candidates.alias("candidates"),
            F.max("all_requests").alias("all_requests"),
        )
        .select(inline(aggregate("candidates", empty_array, append_if_heavy_hitter)))
        .select(
            format_cidr(col("network"), prefix_length).alias("ip_prefix"),
            prefix_length,
            "own_count",
            "total_count",
        )
    )


def count_forwarded_clients(raw_requests: DataFrame) -> DataFrame:
    """Requests per socket peer and the client that its X-Forwarded-For header claims, if any."""
    peer_ip = fill_not_defined("remote_addr")
    client_ip = coalesce(first_item("forwarded_for", ","), peer_ip)
    counts = (
        raw_requests.withColumn(
            "forwarded_for", first_header("headers", "X-Forwarded-For")
        )
        .select("request_id", peer_ip.alias("source_ip"), client_ip.alias("client_ip"))
        .distinct()
        .groupBy("source_ip", "client_ip")
        .agg(request_count())
    )
    return with_group_share(counts, ["source_ip"], "source_share")
