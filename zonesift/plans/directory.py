"""The site directory: a single table that combines DNS and crawl data for each domain."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from zonesift.operators.dedup import latest_per_key
from zonesift.operators.feed import filter_nonempty_domains
from zonesift.operators.pages import (
    FETCH_RECENCY,
    archived_status,
    filter_page_fetches,
    parse_markup,
    with_translation,
)
from zonesift.schemas import parse_schema
from zonesift.sources.upserts import UpsertTable

_DNS_COLUMNS = (
    "domain decision_flag is_parked is_mailable mbp isp top_domain_rank refresh_date"
)
SITE_DIRECTORY_SCHEMA = parse_schema(
    f"""{_DNS_COLUMNS} last_status:int last_fetched_at:timestamp
    page_fetched_at:timestamp title description parked language translation"""
)


def get_latest_fetches(fetches: DataFrame) -> DataFrame:
    """Return ``last_status`` and ``last_fetched_at`` for each normalized domain's latest fetch, even if it failed."""
    statuses = filter_nonempty_domains(
        fetches.select("domain", *FETCH_RECENCY, archived_status().alias("last_status"))
    )
    latest = latest_per_key(statuses, ["domain"], *FETCH_RECENCY)
    return latest.select(
        "domain", "last_status", col("fetched_at").alias("last_fetched_at")
    )


def get_latest_page_contents(fetches: DataFrame, translations: DataFrame) -> DataFrame:
    """Return the content and language of the latest HTTP 200 page for each normalized domain.

    Later failures and error pages are ignored. Bodies are parsed at scan time and never shuffled.
    """
    parsed = parse_markup(filter_page_fetches(fetches).filter("http_status = 200"))
    contents = filter_nonempty_domains(
        parsed.select(
            "domain", *FETCH_RECENCY, "title", "description", "parked", "text"
        )
    )
    latest = latest_per_key(contents, ["domain"], *FETCH_RECENCY).withColumnRenamed(
        "fetched_at", "page_fetched_at"
    )
    return with_translation(latest, translations).drop("fetch_id", "text")


def build_site_directory(
    domains: DataFrame, fetches: DataFrame, translations: DataFrame, output: str
) -> DataFrame:
    """Write each domain's decision, home page content and latest fetch status. Returns the site directory.

    The result is a full outer join of the enriched table and the normalized fetched domains, with nulls where either
    side is missing. It is bucketed by domain, and a rerun replaces it atomically.
    """
    crawled = get_latest_fetches(fetches).join(
        get_latest_page_contents(fetches, translations), "domain", "left"
    )
    directory = UpsertTable(
        domains.sparkSession, output, SITE_DIRECTORY_SCHEMA, ["domain"]
    )
    directory.replace(
        domains.select(*_DNS_COLUMNS.split()).join(crawled, "domain", "full")
    )
    return directory.read()
