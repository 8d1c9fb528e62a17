"""Column helpers for missing values, arrays and comma-separated strings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    explode,
    get,
    lit,
    nullif,
    sort_array,
    split,
    transform,
    trim,
    try_element_at,
    when,
)

ColumnOrName = Column | str

# Sentinel strings that represent a missing value in a DNS profile.
PLACEHOLDERS = ("", "None", "none", "No Result", "error", "No SPF", "No DMARC")


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def is_true(condition: ColumnOrName) -> Column:
    """Evaluate a condition, treating null as false."""
    return coalesce(condition, lit(False))


def is_present(value: ColumnOrName) -> Column:
    """Check whether a value is neither null nor a placeholder. Never null."""
    return is_true(~as_column(value).isin(*PLACEHOLDERS))


def placeholder_to_null(value: ColumnOrName) -> Column:
    """Replace placeholder values with null."""
    return when(is_present(value), as_column(value))


def or_placeholder(text: ColumnOrName, placeholder: str) -> Column:
    """Replace null or empty strings with ``placeholder``."""
    return coalesce(nullif(text, lit("")), lit(placeholder))


def or_unknown(value: ColumnOrName) -> Column:
    """Replace a null grouping key with ``Unknown`` so that unmatched rows stay visible."""
    return coalesce(value, lit("Unknown"))


def split_csv_list(text: ColumnOrName) -> Column:
    """Split a comma-separated string into trimmed items, keeping empty ones. Null for null input."""
    return transform(split(text, ","), lambda item: trim(item))


def as_sorted_set(items: Column) -> Column:
    """Deduplicate and sort an array, dropping empty strings. Null input becomes an empty array."""
    return coalesce(sort_array(array_distinct(array_remove(items, ""))), array())


def first_item(items: ColumnOrName) -> Column:
    """Return the first element of an array, or null if the array is empty."""
    return get(items, 0)


def last_item(items: ColumnOrName) -> Column:
    """Return the last element of an array, or null if the array is empty."""
    return try_element_at(items, lit(-1))


def with_pushdown_barrier(value: Column) -> Column:
    """Block predicate pushdown through an expensive column expression that is filtered on later.

    Catalyst would otherwise inline the expression into the filter and evaluate it twice. It does not push down
    filters on generator output, and exploding a single-element array yields exactly one row per input row.
    """
    return explode(array(value))
