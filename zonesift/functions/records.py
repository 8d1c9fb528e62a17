"""Parse DNS records in zone file format and format them for DNS profiles."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    concat,
    lit,
    lower,
    replace,
    substring_index,
    transform,
    trim,
)

from zonesift.functions.names import host_name, undotted
from zonesift.functions.values import ColumnOrName, last_item


def format_records(records: ColumnOrName) -> Column:
    """Join records with ``', '``, preserving order."""
    return array_join(records, ", ")


def format_hosts(records: ColumnOrName) -> Column:
    """Format hostnames as a comma-separated list, stripping trailing dots and preserving case."""
    return format_records(transform(records, undotted))


def mx_preference(record: ColumnOrName) -> Column:
    """Extract the preference of an MX record as a string."""
    return substring_index(record, " ", 1)


def record_host(record: ColumnOrName) -> Column:
    """Extract the target host of an MX, NS, CNAME or PTR record, or '' for the null MX ``0 .``."""
    return host_name(substring_index(record, " ", -1))


def format_mx(records: ColumnOrName) -> Column:
    """Format MX records as ``10: a.example, 20: b.example``. The null MX becomes ``0:``."""
    pairs = transform(
        records, lambda mx: concat(mx_preference(mx), lit(": "), record_host(mx))
    )
    return trim(format_records(pairs))


def strip_quotes(record: ColumnOrName) -> Column:
    """Strip leading and trailing double quotes from a record."""
    return btrim(record, lit('"'))


def parse_txt_record(record: ColumnOrName) -> Column:
    """Concatenate the strings of a TXT record and remove their enclosing quotes."""
    return strip_quotes(replace(record, lit('" "')))


def last_record_containing(records: ColumnOrName, word: str) -> Column:
    """Return the last TXT record containing ``word`` in any case, unquoted, or null. ``word`` must be lowercase."""
    return strip_quotes(
        last_item(F.filter(records, lambda record: lower(record).contains(word)))
    )
