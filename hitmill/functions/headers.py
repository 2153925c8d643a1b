"""Extract values from a request's array of ``(header_name, header_value)`` structs."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, conv, get, octet_length, regexp_extract, when

_SIGN = r"\A\s*([+-]?)"
_HEX_PREFIX = _SIGN + "0[xX]"
# Match at most 16 significant hex digits, since more would overflow 64 bits.
_HEX_DIGITS = _HEX_PREFIX + r"0*(\p{XDigit}{1,16})(?!\p{XDigit})"
_DECIMAL_DIGITS = _SIGN + r"(\d+)"


def first_header(headers: Column | str, name: str) -> Column:
    """Return the value of the first header named ``name`` (ASCII case-insensitive), or null if absent."""

    def matches_name(header: Column) -> Column:
        header_name = header["header_name"]
        return (octet_length(header_name) == len(name)) & header_name.rlike(
            f"(?i){re.escape(name)}"
        )

    return get(F.filter(headers, matches_name), 0)["header_value"]


def leading_integer(text: Column) -> Column:
    """Parse the leading decimal or ``0x`` hexadecimal integer in ``text``, ignoring trailing characters.

    Returns null if there are no leading digits or the value overflows 64 bits.
    """
    digits = when(
        text.rlike(_HEX_PREFIX), conv(regexp_extract(text, _HEX_DIGITS, 2), 16, 10)
    ).otherwise(regexp_extract(text, _DECIMAL_DIGITS, 2))
    return concat(regexp_extract(text, _SIGN, 1), digits).try_cast("bigint")
