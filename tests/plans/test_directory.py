"""Tests for the site directory, including a comparison with a row-by-row reference implementation."""

import re

from tests.plain_pages import read_distinct_fetches, read_pages
from tests.support import (
    assert_same_rows,
    make_df,
    at_minute,
    collect_rows,
    fetch_sql_rows,
)
from zonesift.plans.directory import SITE_DIRECTORY_SCHEMA, build_site_directory
from zonesift.queries import domains, pages
from zonesift.schemas import (
    DOMAIN_TABLE_SCHEMA,
    HTTP_RESPONSES_SCHEMA,
    TRANSLATIONS_SCHEMA,
)


def test_failed_fetch_keeps_last_successful_page_and_rerun_overwrites_directory(
    spark, tmp_path
):
    def make_fetch(fetch_id: int, domain: str | None, minute: int, **overrides) -> dict:
        return {
            "fetch_id": fetch_id,
            "domain": domain,
            "fetched_at": at_minute(minute),
            "http_status": 200,
        } | overrides

    fetches = [
        make_fetch(1, "a.test", 0, body="<title>Old</title>"),
        *[
            make_fetch(
                2,
                "A.test.",
                0,
                body="<title>Neu</title>The domain name A.test. is for sale",
            )
        ]
        * 2,
        make_fetch(3, "a.test", 1, http_status=404, body="<title>Not found</title>"),
        make_fetch(4, "a.test", 2, http_status=None, error_kind="connect"),
        make_fetch(5, "crawled.test", 0, http_status=503, error_kind="http_status"),
        make_fetch(6, None, 0),
        make_fetch(7, "?", 0),
    ]
    domains_df = make_df(
        spark,
        DOMAIN_TABLE_SCHEMA,
        [{"domain": name, "decision_flag": True} for name in ("a.test", "A.test.")],
    )
    translations_df = make_df(
        spark, TRANSLATIONS_SCHEMA, [("neu no description", "de", "New")]
    )
    directory_df = build_site_directory(
        domains_df,
        make_df(spark, HTTP_RESPONSES_SCHEMA, fetches),
        translations_df,
        str(tmp_path),
    )
    assert collect_rows(
        directory_df,
        "domain",
        "decision_flag",
        "last_status",
        "page_fetched_at",
        "parked",
        "translation",
    ) == [
        ("A.test.", True, None, None, None, None),
        ("a.test", True, 102, at_minute(0), "Parked1", "new"),
        ("crawled.test", None, 503, None, None, None),
    ]
    assert build_site_directory(
        domains_df.limit(0),
        make_df(spark, HTTP_RESPONSES_SCHEMA, []),
        translations_df,
        str(tmp_path),
    ).isEmpty()


def test_directory_matches_reference_implementation_on_sample_data(spark, odd_folder):
    dns_columns = SITE_DIRECTORY_SCHEMA.names[:8]
    domain_rows = fetch_sql_rows(
        odd_folder,
        f"SELECT {', '.join(dns_columns)} FROM ({domains.ENRICH_DOMAINS_SQL})",
    )
    sites = {row[0]: dict(zip(dns_columns, row, strict=True)) for row in domain_rows}
    statuses = dict(
        fetch_sql_rows(
            odd_folder, f"SELECT fetch_id, status FROM ({pages.RAW_PAGES_SQL})"
        )
    )
    parked_labels = dict(
        fetch_sql_rows(
            odd_folder, f"SELECT fetch_id, parked FROM ({pages.PAGE_PARKED_SQL})"
        )
    )
    pages_by_id = {
        page["fetch_id"]: page
        for page in read_pages(odd_folder)
        if page["http_status"] == 200
    }
    translations = {
        row.fetch_id: row.asDict()
        for row in pages.page_translation(spark, odd_folder).collect()
    }
    for fetch in read_distinct_fetches(odd_folder):
        fetch_id = fetch["fetch_id"]
        fetched_at = fetch["fetched_at"]
        if domain := re.sub(
            "[^a-zA-Z0-9.-]", "", (fetch["domain"] or "").rstrip(".")
        ).lower():
            site = sites.setdefault(domain, {})
            if fetch_id in pages_by_id:
                site |= (
                    pages_by_id[fetch_id]
                    | translations[fetch_id]
                    | {"page_fetched_at": fetched_at, "parked": parked_labels[fetch_id]}
                )
            site |= {
                "domain": domain,
                "last_status": statuses[fetch_id],
                "last_fetched_at": fetched_at,
            }
    expected = [
        tuple(map(site.get, SITE_DIRECTORY_SCHEMA.names)) for site in sites.values()
    ]
    assert_same_rows(pages.build_site_directory(spark, odd_folder), expected)
