"""Column expressions for page fetch results: status, truncated text fields and parking label."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    contains,
    lit,
    lower,
    regexp_extract_all,
    replace,
    struct,
    substring,
    when,
)

from zonesift.functions.markup import NO_DESCRIPTION, NO_TITLE
from zonesift.functions.values import ColumnOrName, as_column, or_placeholder

# Status code and title recorded for each kind of fetch error.
FETCH_ERRORS = {
    "connect": (102, "Connection error"),
    "connect_timeout": (103, "Connection timeout"),
    "request": (104, "Request error block"),
    "http_status": (105, "HTTP status error"),
}
DEFAULT_FETCH_ERROR = (101, "Other exception error")

# Case-sensitive phrases that identify parking pages, keyed by label. The first matching label takes precedence.
PARKING_PHRASES = {
    "Parked1": ("The domain name {domain} is for sale",),
    "Parked2": ("window.park",),
    "Parked3": ("{domain} domain name is for sale. Inquire now.",),
    "Parked4": ("This domain {domain} may be for sale!",),
    "Parked5": ("domain for sale", "domain parking"),
}
NOT_PARKED = "Not Parked"

MAX_TITLE_LENGTH = 75
MAX_DESCRIPTION_LENGTH = 200


def describe_fetch_error(error_kind: ColumnOrName) -> Column:
    """Map a fetch error to a struct of ``code`` and ``title``. Null if the fetch returned a page."""

    def build_error(code: int, title: str) -> Column:
        return struct(lit(code).alias("code"), lit(title).alias("title"))

    kind = as_column(error_kind)
    known_errors = (
        when(kind == name, build_error(*values))
        for name, values in FETCH_ERRORS.items()
    )
    return coalesce(
        *known_errors, when(kind.isNotNull(), build_error(*DEFAULT_FETCH_ERROR))
    )


def parking_label(body: ColumnOrName, domain: ColumnOrName) -> Column:
    """Return the first parking label with a phrase in the body. ``{domain}`` phrases never match for a null domain."""

    def has_phrase(phrase: str) -> Column:
        is_template = "{domain}" in phrase
        text = (
            replace(lit(phrase), lit("{domain}"), domain)
            if is_template
            else lit(phrase)
        )
        return contains(body, text)

    labels = (
        when(reduce(or_, map(has_phrase, phrases)), label)
        for label, phrases in PARKING_PHRASES.items()
    )
    return coalesce(*labels, lit(NOT_PARKED))


def _clean_and_truncate(
    text: ColumnOrName, max_length: int, placeholder: str
) -> Column:
    return or_placeholder(
        replace(substring(text, 1, max_length), lit(","), lit(" ")), placeholder
    )


def summary_title(raw_title: ColumnOrName) -> Column:
    """Truncate the title to the summary table's column width and replace commas with spaces."""
    return _clean_and_truncate(raw_title, MAX_TITLE_LENGTH, NO_TITLE)


def summary_description(raw_description: ColumnOrName) -> Column:
    """Truncate the description to the summary table's column width and replace commas with spaces."""
    return _clean_and_truncate(raw_description, MAX_DESCRIPTION_LENGTH, NO_DESCRIPTION)


def page_text(raw_title: ColumnOrName, raw_description: ColumnOrName) -> Column:
    """Build the language service's input text. Null fields become ``none`` to match its stored responses."""
    return lower(array_join(array(raw_title, raw_description), " ", "None"))


def word_tokens(text: ColumnOrName) -> Column:
    """Tokenize text into distinct words (sequences of Unicode letters)."""
    return array_distinct(regexp_extract_all(text, lit(r"\p{L}+"), 0))
