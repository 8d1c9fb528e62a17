"""Extract the title and description from an HTML page.

Title elements and meta tags are extracted in one linear pass over the body. This runs in the JVM, so page
bodies are never serialized to Python; only the short extracted strings are, for entity decoding.
Truncated markup is parsed up to the point of truncation. Self-closing tags have no content, and
tags nested in a title are stripped from its text.
"""

import html
import re
from string import ascii_lowercase

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    lit,
    pandas_udf,
    regexp_extract_all,
    regexp_replace,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StringType

from zonesift.functions.values import ColumnOrName, as_column, first_item

NO_TITLE = "No Title"
NO_DESCRIPTION = "No Description"

# Character classes list single characters only, which the JVM matches faster than unions of classes.
_WHITESPACE = r" \t\n\r\f"
_NAME_BOUNDARY = f"(?=[{_WHITESPACE}/>])"
_UNQUOTED_VALUE = f"[^{_WHITESPACE}>]*+"
_VALUE = f"""(?:"[^"]*+"|'[^']*+'|(?!["']){_UNQUOTED_VALUE})"""
_EQUALS = f"[{_WHITESPACE}]*+=[{_WHITESPACE}]*+"
_REST_OF_TAG = f"(?:[^>=]++|=[{_WHITESPACE}]*+{_VALUE})*+>"
_SELF_CLOSING = "(?<=/>)"
_TITLE_TAG = f"<title{_NAME_BOUNDARY}{_REST_OF_TAG}"
_META_TAG = f"<meta{_NAME_BOUNDARY}{_REST_OF_TAG}"

_TEXT = f"[^<]++|<(?![{ascii_lowercase}!/?])"
_COMMENT = "<!--(?:-?>|.*?--!?>)"
_SCRIPT_OR_STYLE = "|".join(
    f"<{tag}{_NAME_BOUNDARY}{_REST_OF_TAG}(?>{_SELF_CLOSING}|.*?</{tag}{_NAME_BOUNDARY}[^>]*+>?)"
    for tag in ("script", "style")
)
_END_TAG_OR_DECLARATION = "<(?!!--)[!/?][^>]*+>"
_OTHER_TAG = (
    f"<(?!(?:title|meta|script|style){_NAME_BOUNDARY})[{ascii_lowercase}]{_REST_OF_TAG}"
)
_OTHER_MARKUP = "|".join(
    (_END_TAG_OR_DECLARATION, _OTHER_TAG, _COMMENT, _SCRIPT_OR_STYLE)
)
_TITLE_CONTENT = (
    f"(?:(?!</title{_NAME_BOUNDARY})(?:{_TEXT}|{_OTHER_MARKUP}|{_META_TAG}))*+"
)
# Title content is captured in a lookahead so that an unclosed title does not consume later meta tags.
_NEXT_ELEMENT = (
    rf"(?is)\G(?:{_TEXT}|{_OTHER_MARKUP})*+"
    f"(?=({_META_TAG}|{_TITLE_TAG}(?:{_SELF_CLOSING}|{_TITLE_CONTENT})))<{_REST_OF_TAG}"
)

# Eight significant digits already exceed the maximum code point, and Python's int() rejects thousands of digits.
_LONG_DECIMAL_ENTITY = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


def _extract_group(text: Column, pattern: str) -> Column:
    """Return capture group 1 of the first match, or null if there is no match."""
    return first_item(regexp_extract_all(text, lit(pattern), 1))


def _extract_attribute(element: Column, name: str) -> Column:
    """Extract a meta tag attribute. Null if it is absent, '' if it has no value."""
    name_re = f"{name}(?=[{_WHITESPACE}/>=])"
    skip_re = f"[{_WHITESPACE}/]++|(?!{name_re})[^{_WHITESPACE}/>][^{_WHITESPACE}/>=]*+(?:{_EQUALS}{_VALUE})?+"
    value_re = f"""["']?+((?<=")[^"]*+|(?<=')[^']*+|{_UNQUOTED_VALUE})"""
    return _extract_group(
        element, rf"(?i)\A<meta(?:{skip_re})*+{name_re}(?:{_EQUALS}{value_re})?"
    )


def extract_head_elements(body: ColumnOrName) -> Column:
    """Extract title elements and meta tags from anywhere in the page except comments, scripts and styles."""

    def parse_element(element: Column) -> Column:
        title = _extract_group(element, rf"(?is)\A{_TITLE_TAG}(.*)")
        return struct(
            regexp_replace(title, f"(?is){_OTHER_MARKUP}|{_META_TAG}", "").alias(
                "title"
            ),
            _extract_attribute(element, "property").alias("property"),
            _extract_attribute(element, "name").alias("name"),
            _extract_attribute(element, "content").alias("content"),
        )

    return transform(regexp_extract_all(body, lit(_NEXT_ELEMENT), 1), parse_element)


def _matches_encoded_word(value: Column, word: str, any_case: bool) -> Column:
    """Check whether an attribute value equals ``word``, allowing any character to be entity-encoded."""

    def build_pattern(character: str) -> str:
        named_entity = "|&colon;" if character == ":" else ""
        decimal = f"0*+{ord(character)}(?![0-9])"
        hexadecimal = f"(?i:x0*+{ord(character):x}(?![0-9a-f]))"
        return f"{character}|&#(?:{decimal}|{hexadecimal});?+{named_entity}"

    cases = (dict.fromkeys(letter + letter.upper() * any_case) for letter in word)
    return value.rlike(
        r"\A"
        + "".join(f"(?:{'|'.join(map(build_pattern, variants))})" for variants in cases)
        + r"\z"
    )


def _meta_content(meta: Column, default: str) -> Column:
    return when(meta.isNull(), default).otherwise(meta["content"])


def encoded_title(elements: ColumnOrName) -> Column:
    """Return the first title's text, even if empty, falling back to ``og:title`` and then a placeholder."""
    title = first_item(array_compact(as_column(elements)["title"]))
    og_title = first_item(
        F.filter(
            elements,
            lambda meta: _matches_encoded_word(
                meta["property"], "og:title", any_case=False
            ),
        )
    )
    return coalesce(title, _meta_content(og_title, NO_TITLE))


def encoded_description(elements: ColumnOrName) -> Column:
    """Return the highest-priority description tag's content (possibly null), or a placeholder if no tag exists."""

    def find_meta_tag(attribute: str, value: str) -> Column:
        return first_item(
            F.filter(
                elements,
                lambda meta: _matches_encoded_word(
                    meta[attribute], value, any_case=True
                ),
            )
        )

    description_tag = coalesce(
        find_meta_tag("property", "description"),
        find_meta_tag("property", "og:description"),
        find_meta_tag("name", "description"),
    )
    return _meta_content(description_tag, NO_DESCRIPTION)


def unescape(text: str) -> str:
    """Decode HTML entities. Out-of-range numeric entities of any length become U+FFFD."""
    return (
        html.unescape(_LONG_DECIMAL_ENTITY.sub(r"&#\1", text)) if "&" in text else text
    )


@pandas_udf(StringType())
def decode_entities(texts: pd.Series) -> pd.Series:
    """Decode named and numeric HTML entities."""
    return texts.map(unescape, na_action="ignore")
