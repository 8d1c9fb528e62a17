"""Column expressions for validating, parsing and converting IPv4 addresses."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, lit, shiftleft, substring_index, when

from zonesift.functions.values import (
    ColumnOrName,
    as_column,
    as_sorted_set,
    split_csv_list,
)

_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_IPV4_PATTERN = rf"\A{_OCTET}(?:\.{_OCTET}){{3}}\z"


def is_address(text: ColumnOrName) -> Column:
    """Check whether the text is a dotted-decimal IPv4 address: four octets from 0 to 255, no leading zeros."""
    return as_column(text).rlike(_IPV4_PATTERN)


def _octets(address: ColumnOrName) -> list[Column]:
    return [
        substring_index(substring_index(address, ".", position), ".", -1)
        for position in (1, 2, 3, 4)
    ]


def ipv4_to_int(address: ColumnOrName) -> Column:
    """Convert an IPv4 address to its unsigned 32-bit integer value, or null if the address is invalid."""
    a, b, c, d = (octet.try_cast("long") for octet in _octets(address))
    return when(
        is_address(address), shiftleft(a, 24) + shiftleft(b, 16) + shiftleft(c, 8) + d
    )


def reverse_dns_name(address: ColumnOrName) -> Column:
    """Return the ``in-addr.arpa`` name used to query an address's PTR records."""
    return concat_ws(".", *reversed(_octets(address)), lit("in-addr.arpa"))


def parse_addresses(address_csv: ColumnOrName) -> Column:
    """Parse a comma-separated list into a sorted array of distinct valid addresses; empty for null input."""
    return as_sorted_set(F.filter(split_csv_list(address_csv), is_address))
