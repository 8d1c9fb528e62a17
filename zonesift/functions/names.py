"""Column expressions for parsing and normalizing domain names and hostnames."""

from string import ascii_letters, digits

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    rtrim,
    split,
    substring_index,
    transform,
    trim,
)

from zonesift.functions.values import ColumnOrName, as_sorted_set, placeholder_to_null

# Characters are listed individually because the JVM matches them many times faster than a union of ranges.
_INVALID_CHARACTER = f"[^{ascii_letters}{digits}.-]"


def undotted(name: ColumnOrName) -> Column:
    """Strip trailing dots from a name."""
    return rtrim(name, lit("."))


def host_name(name: ColumnOrName) -> Column:
    """Normalize a hostname for comparison by stripping trailing dots and lowercasing."""
    return lower(undotted(name))


def normalize_name(name: ColumnOrName) -> Column:
    """Normalize a raw domain name from the feed for scanning.

    Strip trailing dots, remove everything except ASCII letters, digits, dots and hyphens, then lowercase.
    Non-ASCII letters are removed rather than encoded, and the result may be empty.
    """
    return lower(regexp_replace(undotted(name), _INVALID_CHARACTER, ""))


def last_labels(name: ColumnOrName, count: Column | int) -> Column:
    """Return the last ``count`` labels, the whole name if it has fewer, or '' if ``count`` is zero."""
    return call_function("substring_index", name, lit("."), lit(-count))


def last_label(name: ColumnOrName) -> Column:
    """Return the top-level label, e.g. ``uk`` for ``co.uk``."""
    return substring_index(name, ".", -1)


def first_label(name: ColumnOrName) -> Column:
    """Return the label before the first dot."""
    return substring_index(name, ".", 1)


def label_count(name: ColumnOrName) -> Column:
    """Count the labels in a name, including empty ones."""
    return octet_length(name) - octet_length(replace(name, lit("."))) + 1


def name_servers(hosts_csv: ColumnOrName) -> Column:
    """Parse a comma-separated list into a sorted array of distinct hostnames. Empty for a missing value."""
    hosts = split(placeholder_to_null(hosts_csv), ",")
    return as_sorted_set(transform(hosts, lambda host: host_name(trim(host))))


def email_domain(address: ColumnOrName) -> Column:
    """Extract the domain from an email address, or return null if the address is malformed.

    A valid address has exactly one ``@``, no inner spaces, a non-empty local part and a domain that is not just dots.
    """
    host = regexp_extract(trim(address), r"\A[^@ ]++@([^@ ]++)\z", 1)
    return nullif(host_name(host), lit(""))
