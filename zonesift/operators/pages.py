"""Home page processing: the raw archive, titles and descriptions, languages and summaries.

A fetch is a row of ``schemas.HTTP_RESPONSES_SCHEMA``. It counts as a page if it has no ``error_kind``, regardless
of HTTP status. Bodies are parsed in the scan stage; only the extracted fields are shuffled.
"""

from collections.abc import Sequence
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    lit,
    when,
)

from zonesift.functions import markup
from zonesift.functions.pages import (
    describe_fetch_error,
    page_text,
    parking_label,
    summary_description,
    summary_title,
)
from zonesift.functions.times import format_timestamp, day_of
from zonesift.functions.values import or_placeholder
from zonesift.operators.dedup import first_per_key, latest_per_key
from zonesift.operators.joins import skew_join
from zonesift.operators.language import UNDETERMINED, with_detected_language
from zonesift.schemas import PAGE_SUMMARIES_SCHEMA, conform_to_schema

FETCH_RECENCY = ("fetched_at", "fetch_id")


def filter_page_fetches(fetches: DataFrame) -> DataFrame:
    """Keep only the fetches that returned a page."""
    return fetches.filter("error_kind IS NULL")


def archived_status() -> Column:
    """Return a fetch's actual HTTP status, or the failure code if it failed before receiving one."""
    error_kind = col("error_kind")
    return when(
        error_kind != "http_status", describe_fetch_error(error_kind)["code"]
    ).otherwise(col("http_status"))


def to_raw_pages(fetches: DataFrame) -> DataFrame:
    """Convert fetches to the archive format: the actual status and full body, or a failure's code and message."""
    status = archived_status()
    html = or_placeholder(expr("IF(error_kind IS NULL, body, error)"), "No HTML")
    return fetches.select(
        "fetch_id",
        "url",
        "domain",
        status.alias("status"),
        html.alias("html"),
        format_timestamp("fetched_at").alias("date"),
    )


@lru_cache(maxsize=1)
def _markup_columns(_context: SparkContext) -> tuple[dict[str, Column], ...]:
    """Build the column expressions for ``parse_markup``. Cached to avoid thousands of JVM calls per batch."""
    body_cols = {
        "_elements": markup.extract_head_elements("body"),
        "parked": parking_label("body", "domain"),
    }
    raw_cols = {
        "raw_title": markup.decode_entities(markup.encoded_title("_elements")),
        "raw_description": markup.decode_entities(
            markup.encoded_description("_elements")
        ),
    }
    derived_cols = {
        "text": page_text("raw_title", "raw_description"),
        "title": summary_title("raw_title"),
        "description": summary_description("raw_description"),
    }
    return body_cols, raw_cols, derived_cols


def parse_markup(fetches: DataFrame) -> DataFrame:
    """Replace ``body`` with the fields parsed from it. Spark prunes any that are not used downstream.

    ``raw_title`` and ``raw_description`` are the page's original values and ``text`` is the page text built from them;
    ``title`` and ``description`` are formatted for summaries; ``parked`` is the parking label.
    """
    body_cols, raw_cols, derived_cols = _markup_columns(
        fetches.sparkSession.sparkContext
    )
    return (
        fetches.withColumns(body_cols)
        .withColumns(raw_cols)
        .withColumns(derived_cols)
        .drop("body", "_elements")
    )


def distinct_pages(fetches: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated pages with ``fetch_id`` and the given columns from the fetch or from ``parse_markup``."""
    return (
        parse_markup(filter_page_fetches(fetches))
        .select("fetch_id", *columns)
        .distinct()
    )


def latest_pages(fetches: DataFrame, *columns: str) -> DataFrame:
    """Return the latest page per domain, with ``domain`` and the given columns from ``parse_markup``."""
    pages = parse_markup(filter_page_fetches(fetches).filter("domain IS NOT NULL"))
    return latest_per_key(pages, ["domain"], *FETCH_RECENCY).select("domain", *columns)


def deduplicate_translations(translations: DataFrame) -> DataFrame:
    """Keep one stored translation per text: the first by language, then translation, ignoring null languages."""
    with_language = translations.filter("language IS NOT NULL").select(
        "text", "language", "translation"
    )
    return first_per_key(
        with_language, ["text"], "language", asc_nulls_last("translation")
    )


def with_translation(
    pages: DataFrame, translations: DataFrame, *fallback_cols: str
) -> DataFrame:
    """Add each ``text``'s language and lowercase English translation from the stored translations.

    English text passes through unchanged. Without a stored translation, the language falls back to the first
    non-null value in ``fallback_cols``, then to undetermined.
    """
    joined = skew_join(pages, deduplicate_translations(translations), "text")
    with_language = joined.withColumn(
        "language", coalesce("language", *fallback_cols, lit(UNDETERMINED))
    )
    return with_language.selectExpr(
        *pages.columns,
        "language",
        "IF(language = 'en', text, lower(translation)) AS translation",
    )


def translation_backlog(fetches: DataFrame, translations: DataFrame) -> DataFrame:
    """Return the distinct page texts that are neither translated nor identified as English in ``translations``."""
    pages_by_text = distinct_pages(fetches, "text", "fetched_at").groupBy("text")
    text_stats = pages_by_text.agg(
        count("*").alias("pages"), F.min("fetched_at").alias("first_fetched_at")
    )
    is_complete = (
        "language IS NOT NULL AND (language = 'en' OR translation IS NOT NULL)"
    )
    translation_status = translations.groupBy("text").agg(
        expr(f"bool_or({is_complete}) AS settled")
    )
    pending = text_stats.join(translation_status, "text", "left").filter(
        "settled IS NOT TRUE"
    )
    return pending.selectExpr(
        "text",
        "pages",
        "length(text) AS characters",
        "first_fetched_at",
        "settled IS NOT NULL AS asked_before",
    )


def describe_fetches(fetches: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Build a partial summary row for each fetch, with the page ``text`` in place of language and translation.

    Every page gets status 200. A failure gets its error code, a fixed title and its message as the description.
    Columns in ``keep`` are appended unchanged.
    """
    is_failure = isnotnull("error_kind")
    parsed = parse_markup(fetches).withColumn(
        "failure", describe_fetch_error("error_kind")
    )
    return parsed.select(
        "fetch_id",
        "domain",
        coalesce("failure.code", lit(200)).cast("string").alias("status"),
        coalesce("failure.title", "title").alias("title"),
        when(is_failure, col("error"))
        .otherwise(col("description"))
        .alias("description"),
        when(~is_failure, col("parked")).alias("parked"),
        when(~is_failure, col("text")).alias("text"),
        day_of("fetched_at").alias("refresh_date"),
        *keep,
    )


def complete_summaries(
    summaries: DataFrame, translations: DataFrame, language_profiles: DataFrame
) -> DataFrame:
    """Complete the summaries from ``describe_fetches``, using the detected language where no translation is stored."""
    detected = with_detected_language(
        summaries.filter("text IS NOT NULL"), language_profiles
    )
    pages = with_translation(detected, translations, "detected")
    failures = summaries.filter("text IS NULL")
    return conform_to_schema(pages, PAGE_SUMMARIES_SCHEMA).union(
        conform_to_schema(failures, PAGE_SUMMARIES_SCHEMA)
    )
