"""IPv4 address parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, lit, split, when

from retailflow.functions.columns import ColumnOrName, column

MAX_IPV4_ADDRESS = 2**32 - 1

_OCTET = "(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})"
_ADDRESS = rf"\A{_OCTET}(?:\.{_OCTET}){{3}}\z"


def ipv4_to_long(address: ColumnOrName) -> Column:
    """Convert a dotted-decimal IPv4 address to a bigint; null for IPv6 or malformed input."""
    address = column(address)
    numeric_address = aggregate(
        split(address, r"\."),
        lit(0).cast("bigint"),
        lambda acc, octet: acc * 256 + octet.cast("bigint"),
    )
    return when(address.rlike(_ADDRESS), numeric_address)
