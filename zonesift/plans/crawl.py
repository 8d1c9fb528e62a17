"""Jobs that crawl home pages and archive, summarise and translate the responses."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct, xxhash64
from pyspark.sql.types import StructType

from zonesift.functions.times import month_of
from zonesift.operators import pages
from zonesift.operators.dedup import first_per_key
from zonesift.operators.language import build_language_profiles
from zonesift.operators.network import (
    Fetcher,
    Pace,
    Translator,
    fetch_urls,
    build_home_page_requests,
    prepare_service_requests,
    translate_texts,
)
from zonesift.plans.batches import iter_batches
from zonesift.schemas import (
    DAILY_SUMMARIES_SCHEMA,
    HTTP_RESPONSES_SCHEMA,
    PAGE_SUMMARIES_SCHEMA,
    RAW_PAGES_SCHEMA,
    TRANSLATIONS_SCHEMA,
    extend_schema,
)
from zonesift.sources.parquet import AppendOnlyTable
from zonesift.sources.scratch import materialize, materialize_and_count, scratch_scope

logger = logging.getLogger(__name__)

REQUESTS_PER_SECOND = 40
REQUESTS_PER_BATCH = 100_000
REQUEST_RATE_LIMIT = Pace.of(REQUESTS_PER_SECOND)


def _open_monthly_table(
    spark: SparkSession, path: str, schema: StructType, time_col: str
) -> AppendOnlyTable:
    # Use a composite key: fetch_id may be a hash, which can collide across billions of fetches.
    return AppendOnlyTable(
        spark,
        path,
        extend_schema(schema, "month:date"),
        ["fetch_id", "domain", time_col],
        "month",
    )


def open_raw_page_archive(spark: SparkSession, path: str) -> AppendOnlyTable:
    """Open the raw page archive: one row per fetch, partitioned by fetch ``month``."""
    return _open_monthly_table(spark, path, RAW_PAGES_SCHEMA, "date")


def open_summary_table(spark: SparkSession, path: str) -> AppendOnlyTable:
    """Open the page summary table: one row per fetch, partitioned by fetch ``month``."""
    return _open_monthly_table(spark, path, PAGE_SUMMARIES_SCHEMA, "refresh_date")


def fetch_and_store(
    requests: DataFrame,
    output: str,
    fetcher: Fetcher,
    rate_limit: Pace = REQUEST_RATE_LIMIT,
    batch_size: int | None = REQUESTS_PER_BATCH,
) -> DataFrame:
    """Fetch the ``url`` of each ``domain`` not yet in the output, appending responses and failures after each batch.

    Returns all stored responses.
    """
    responses = AppendOnlyTable(
        requests.sparkSession, output, HTTP_RESPONSES_SCHEMA, ["domain"]
    )
    new_requests, total = materialize_and_count(responses.unseen(requests), "due")
    pending, fetcher = prepare_service_requests(new_requests, fetcher)
    for batch in iter_batches(pending, "domain", batch_size, total):
        fetches = fetch_urls(batch, fetcher, rate_limit)
        rows_written = responses.append(
            fetches.withColumn("fetch_id", xxhash64("url", "fetched_at"))
        )
        logger.info("stored %d responses in %s", rows_written, output)
    return responses.read()


def crawl_home_pages(
    feed: DataFrame,
    output: str,
    fetcher: Fetcher,
    requests_per_second: float = REQUESTS_PER_SECOND,
) -> DataFrame:
    """Fetch the home page of every domain in the feed.

    A restart with the same output fetches only the missing domains; use a new output path for a new crawl.
    """
    return fetch_and_store(
        build_home_page_requests(feed), output, fetcher, Pace.of(requests_per_second)
    )


def archive_pages(fetches: DataFrame, archive: str) -> int:
    """Append new fetches to the raw page archive, skipping existing ones. Returns the number of rows written."""
    table = open_raw_page_archive(fetches.sparkSession, archive)
    rows_written = table.append(
        table.unseen(pages.to_raw_pages(fetches).withColumn("month", month_of("date")))
    )
    logger.info("saved %d raw pages in %s", rows_written, archive)
    return rows_written


def summarize_pages(
    fetches: DataFrame,
    translations: DataFrame,
    summaries: str,
    language_profiles: DataFrame | None = None,
) -> int:
    """Append a summary for each fetch that does not have one yet. Returns the number of rows written.

    The language and English text come from the stored translations. For other texts, the language is detected
    using ``language_profiles``, which defaults to profiles built from those translations.
    """
    table = open_summary_table(fetches.sparkSession, summaries)
    month = month_of("refresh_date")
    partial_summaries = materialize(
        table.unseen(pages.describe_fetches(fetches).withColumn("month", month)),
        "described",
    )
    if language_profiles is None:
        language_profiles = materialize(
            build_language_profiles(translations), "languages"
        )
    complete_summaries = pages.complete_summaries(
        partial_summaries, translations, language_profiles
    )
    rows_written = table.append(complete_summaries.withColumn("month", month))
    logger.info("saved %d page summaries in %s", rows_written, summaries)
    return rows_written


def translate_backlog(
    fetches: DataFrame,
    translations: str,
    translator: Translator,
    requests_per_second: float | None = REQUESTS_PER_SECOND,
    batch_size: int | None = REQUESTS_PER_BATCH,
) -> DataFrame:
    """Translate the page texts not yet resolved by the translations table, and append the responses to it.

    Texts are deduplicated across pages before sending. Responses are written after each batch, so the next run sends
    only unprocessed or failed texts. Returns all stored responses.
    """
    responses = AppendOnlyTable(
        fetches.sparkSession, translations, TRANSLATIONS_SCHEMA, ["text"]
    )
    backlog, translator = prepare_service_requests(
        pages.translation_backlog(fetches, responses.read()).select("text"), translator
    )
    for batch in iter_batches(backlog, "text", batch_size):
        rows_written = responses.append(
            translate_texts(batch, translator, Pace.of(requests_per_second))
        )
        logger.info("stored %d replies in %s", rows_written, translations)
    return responses.read()


def crawl_to_summaries(
    feed: DataFrame,
    summaries: str,
    day: date,
    fetcher: Fetcher,
    translator: Translator,
    requests_per_second: float | None = REQUESTS_PER_SECOND,
    batch_size: int = REQUESTS_PER_BATCH,
) -> DataFrame:
    """Fetch, summarise and translate the home page of every domain in the feed, writing one summary per domain and day.

    Bodies are parsed on arrival and never persisted. A restart fetches only domains with no summary for that day.
    The context of a ``ServiceWithContext`` translator is keyed by domain, since texts are not known in advance; a text
    shared by several domains is sent with the first domain's context columns. Returns the summaries for all days.
    """
    table = AppendOnlyTable(
        feed.sparkSession,
        summaries,
        DAILY_SUMMARIES_SCHEMA,
        ["domain", "refresh_date"],
        "refresh_date",
    )
    date_cols = {"refresh_date": lit(day)}
    rate_limit = Pace.of(requests_per_second)
    # Count while the rows are still narrow, so that the services' context columns are materialized only once.
    new_requests, total = materialize_and_count(
        table.unseen(build_home_page_requests(feed).withColumns(date_cols)).drop(
            *date_cols
        ),
        "due",
    )
    requests, fetcher = prepare_service_requests(new_requests, fetcher)
    pending, translator = prepare_service_requests(requests, translator)
    passthrough_cols = []
    if translator_cols := pending.drop(*requests.columns).columns:
        # Pass these columns through in a struct to avoid name collisions with the summary columns.
        pending, passthrough_cols = pending.withColumn(
            "_hints", struct(*translator_cols)
        ).drop(*translator_cols), ["_hints"]
    for batch in iter_batches(pending, "domain", batch_size, total):
        with scratch_scope():
            fetches = fetch_urls(
                batch, fetcher, rate_limit, passthrough_cols
            ).withColumn("fetch_id", lit(None))
            partial_summaries = (
                pages.describe_fetches(fetches, passthrough_cols)
                .drop("fetch_id")
                .withColumns(date_cols)
            )
            partial_summaries = materialize(partial_summaries, "described")
            fetched, failed = partial_summaries.filter(
                "text IS NOT NULL"
            ), partial_summaries.filter("text IS NULL")
            texts = first_per_key(fetched, ["text"], "domain").select(
                "text", *(f"{name}.*" for name in passthrough_cols)
            )
            translations = materialize(
                translate_texts(texts, translator, rate_limit), "replies"
            )
            rows_written = table.append(
                pages.with_translation(fetched, translations).unionByName(
                    failed, allowMissingColumns=True
                )
            )
        logger.info("saved %d page summaries in %s", rows_written, summaries)
    return table.read()
