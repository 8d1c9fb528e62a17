"""Parse and validate domain feed lines: eight ``;``-delimited fields, each unquoted or fully double-quoted.

Spark's CSV reader tolerates stray quotes and only validates the columns that a query selects, so which lines it
keeps would depend on the projection. These expressions validate the whole line.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    get,
    lit,
    nullif,
    regexp_replace,
    replace,
    split,
    trim,
)

from zonesift.functions.values import ColumnOrName, as_column
from zonesift.schemas import FEED_SCHEMA

# Each field has two capture groups (quoted and unquoted), only one of which matches.
# Possessive quantifiers keep matching linear and avoid stack overflows.
_FIELD = '(?:"((?:[^"]++|"")*+)"|([^;"]*+))'
_VALID_LINE = rf"\A{';'.join([_FIELD] * len(FEED_SCHEMA))}\z"
_FIELD_BACKREFERENCES = {
    name: f"${2 * i + 1}${2 * i + 2}" for i, name in enumerate(FEED_SCHEMA.names)
}


def is_blank(line: ColumnOrName) -> Column:
    """Check whether the line is empty or contains only spaces."""
    return trim(line) == ""


def is_valid(line: ColumnOrName) -> Column:
    """Check whether the line consists of exactly eight well-formed fields."""
    return as_column(line).rlike(_VALID_LINE)


def split_fields(line: ColumnOrName, field_names: Sequence[str]) -> Column:
    """Validate a line and extract the named fields in one pass, for use with ``has_fields`` and ``field``.

    A valid line is rewritten with a newline before each selected field, then split. The delimiter is safe
    because lines never contain one. An invalid line yields a single-element array.
    """
    replacement = "".join(f"\n{_FIELD_BACKREFERENCES[name]}" for name in field_names)
    return split(regexp_replace(line, _VALID_LINE, replacement), "\n")


def has_fields(fields: ColumnOrName) -> Column:
    """Check whether a ``split_fields`` result came from a valid line."""
    return array_size(fields) > 1


def field(fields: ColumnOrName, position: int) -> Column:
    """Return the unescaped ``split_fields`` value at a 1-based position; null for an empty field or invalid line."""
    return replace(nullif(get(fields, position), lit("")), lit('""'), lit('"'))
