"""Tests for subnet rollups, heavy-hitter prefixes and connected components against pure Python references."""

from __future__ import annotations

import ipaddress
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from hitmill.operators.graph import connected_components
from hitmill.operators.networks import (
    aggregate_by_cidr_block,
    find_heavy_hitter_prefixes,
)
from hitmill.plans import addresses
from hitmill.sources.dataset import TABLE_SCHEMAS
from tests.support import assert_rows, make_dataframe, request_log, rows, sql_rows


def parse_ipv4(text: str | None) -> ipaddress.IPv4Address | None:
    try:
        return ipaddress.IPv4Address((text or "").removeprefix("::ffff:"))
    except ValueError:
        return None


def reference_subnets(text: str | None) -> list[tuple[str, int | None]]:
    if (address := parse_ipv4(text)) is not None:
        return [
            (str(ipaddress.ip_network((address, length), strict=False)), length)
            for length in (8, 16, 24)
        ]
    try:
        hextets = ipaddress.IPv6Address(
            (text or "").replace(".", "?").replace("%", "?")
        ).exploded.split(":")
    except ValueError:
        return [("Other", None)]
    return [(":".join(f"{int(hextet, 16):x}" for hextet in hextets[:3]) + "::/48", 48)]


def reference_heavy_subnets(source_ips: list[str | None]) -> list[tuple]:
    counts = Counter(
        address for address in map(parse_ipv4, source_ips) if address is not None
    )
    unassigned, heavy_hitters = set(counts), []
    for prefix_length in range(32, -1, -1):
        addresses_by_network = defaultdict(set)
        for address in counts:
            addresses_by_network[
                ipaddress.ip_network((address, prefix_length), strict=False)
            ].add(address)
        for network, members in addresses_by_network.items():
            residual_count = sum(counts[ip] for ip in members & unassigned)
            if residual_count and 100 * residual_count >= counts.total():
                heavy_hitters.append(
                    (
                        str(network),
                        prefix_length,
                        residual_count,
                        sum(counts[ip] for ip in members),
                    )
                )
                unassigned -= members
    return heavy_hitters


def test_subnet_rollup(spark, folder):
    requests_by_subnet = defaultdict(list)
    for address, length in sql_rows(
        "SELECT source_ip, content_length FROM request_log", folder
    ):
        for subnet in reference_subnets(address):
            requests_by_subnet[subnet].append((address, length or 0))
    expected = [
        (
            *subnet,
            len(requests),
            len({ip for ip, _ in requests} - {None}),
            sum(length for _, length in requests),
        )
        for subnet, requests in requests_by_subnet.items()
    ]
    assert_rows(rows(addresses.subnet_rollup(spark, folder)), expected)


def test_heavy_hitter_prefixes(spark, folder):
    source_ips = [
        address for (address,) in sql_rows("SELECT source_ip FROM request_log", folder)
    ]
    assert_rows(
        rows(addresses.heavy_prefixes(spark, folder)),
        reference_heavy_subnets(source_ips),
    )


def test_heavy_hitter_prefixes_with_widely_distributed_sources(spark):
    rng = random.Random(1)
    source_ips = [
        str(ipaddress.IPv4Address(rng.getrandbits(rng.choice([9, 32]))))
        for _ in range(700)
    ]
    actual = find_heavy_hitter_prefixes(
        request_log(spark, [{"source_ip": address} for address in source_ips])
    )
    assert_rows(rows(actual), reference_heavy_subnets(source_ips))


def test_default_route_matches_all_ipv4_addresses_only(spark):
    log = request_log(
        spark,
        [
            {"source_ip": address}
            for address in ("255.0.0.1", "::ffff:0.0.0.0", "::1", None)
        ],
    )
    blocks = make_dataframe(
        spark,
        [(2, "9.9.9.9/0", "late"), (1, "0.0.0.0/0", "all")],
        TABLE_SCHEMAS["network_blocks"],
    )
    assert_rows(
        rows(aggregate_by_cidr_block(log, blocks)),
        [(1, "0.0.0.0/0", "all", 2, 2, 0), (None, None, None, 2, 1, 0)],
    )
    assert rows(aggregate_by_cidr_block(log, blocks.limit(0))) == [
        (None, None, None, 4, 3, 0)
    ]


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    chain = spark.range(100_000).select(
        col("id").alias("a"), (col("id") + 1).alias("b")
    )
    star = [(-9, leaf) for leaf in range(-1000, -9)]
    edges = chain.union(
        make_dataframe(spark, [*star, (1, 0), (0, 1), (-1, -1)], "a bigint, b bigint")
    )
    components = (
        connected_components(edges)
        .groupBy("root")
        .agg(F.min("node"), count("*"))
        .drop("root")
    )
    assert_rows(rows(components), [(0, 100_001), (-1000, 992), (-1, 1)])
