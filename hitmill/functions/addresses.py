"""Column expressions for IPv4 and IPv6 addresses and prefixes. Malformed addresses return null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    conv,
    format_string,
    get,
    lit,
    regexp_count,
    regexp_extract_all,
    repeat,
    replace,
    shiftright,
    split_part,
    struct,
    substring_index,
    when,
)

IPV4_BITS = 32

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_DOTTED_QUAD = rf"{_OCTET}(?:\.{_OCTET}){{3}}"
_IPV4 = rf"\A(?:::ffff:)?{_DOTTED_QUAD}\z"
_CIDR = rf"\A{_DOTTED_QUAD}/(?:3[0-2]|[12]?\d)\z"

_HEXTET = r"\p{XDigit}{1,4}"
_OPTIONAL_HEXTETS = rf"(?:{_HEXTET}(?::{_HEXTET}){{0,6}})?"
_IPV6_FULL = rf"\A{_HEXTET}(?::{_HEXTET}){{7}}\z"
_IPV6_COMPRESSED = rf"\A{_OPTIONAL_HEXTETS}::{_OPTIONAL_HEXTETS}\z"


def _dotted_quad_to_long(dotted_quad: Column) -> Column:
    octets = [
        split_part(dotted_quad, lit("."), lit(i)).cast("bigint") for i in (1, 2, 3, 4)
    ]
    return ((octets[0] * 256 + octets[1]) * 256 + octets[2]) * 256 + octets[3]


def ipv4_number(address: Column) -> Column:
    """Convert ``a.b.c.d`` or ``::ffff:a.b.c.d`` to an integer in the range [0, 2^32)."""
    return when(
        address.rlike(_IPV4), _dotted_quad_to_long(substring_index(address, ":", -1))
    )


def network_address(ip_number: Column, prefix_length: Column) -> Column:
    """Mask an integer IPv4 address to its first ``prefix_length`` bits."""
    block_size = F.pow(lit(2), IPV4_BITS - prefix_length).cast("bigint")
    return ip_number - ip_number % block_size


def parse_cidr(cidr: Column) -> Column:
    """Parse ``a.b.c.d/n`` into a struct of ``network`` and ``prefix_length``."""
    prefix_length = substring_index(cidr, "/", -1).cast("int")
    network = network_address(
        _dotted_quad_to_long(substring_index(cidr, "/", 1)), prefix_length
    )
    return when(
        cidr.rlike(_CIDR),
        struct(network.alias("network"), prefix_length.alias("prefix_length")),
    )


def format_cidr(network: Column, prefix_length: Column) -> Column:
    """Format an IPv4 network as ``a.b.c.d/n``."""
    octets = [shiftright(network, bits) % 256 for bits in (24, 16, 8, 0)]
    return format_string("%d.%d.%d.%d/%d", *octets, prefix_length)


def ipv6_site(address: Column) -> Column:
    """The /48 prefix of an IPv6 address, such as ``2001:db8:0::/48``."""
    is_ipv6 = address.rlike(_IPV6_FULL) | (
        address.rlike(_IPV6_COMPRESSED) & (regexp_count(address, lit(_HEXTET)) < 8)
    )
    zeros = repeat(lit("0:"), 8 - regexp_count(address, lit(_HEXTET)))
    expanded_address = replace(address, lit("::"), concat(lit(":"), zeros))
    hextets = regexp_extract_all(expanded_address, lit(_HEXTET), 0)
    prefix_hextets = [conv(get(hextets, i), 16, 10).cast("int") for i in range(3)]
    return when(is_ipv6, format_string("%x:%x:%x::/48", *prefix_hextets))
