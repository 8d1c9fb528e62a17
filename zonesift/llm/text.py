"""Column expressions for texts and word arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    get,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    size,
    transform,
)

from zonesift.functions.values import ColumnOrName, as_column

# In JVM regexes, whitespace is only the space character and U+0009 to U+000D.
WORD = r"\S+"


def text_or_empty(text: ColumnOrName) -> Column:
    """Return the text, replacing null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(as_column(text).cast("string")), lit(""))


def split_words(text: Column, word: str = WORD) -> Column:
    """Split a text into an array of words, delimited by ASCII whitespace by default."""
    return regexp_extract_all(text, lit(word), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    A plain column referenced inside a higher-order function may be inlined and recomputed for every element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def map_adjacent_pairs(
    items: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func(item, next_item)`` to each adjacent pair in a precomputed array."""
    next_items = F.slice(items, 2, size(items))
    return transform(
        next_items, lambda next_item, index: func(get(items, index), next_item)
    )
