"""Test the HTML-parsing queries, which have no SQL equivalent, against a pure Python reference implementation."""

import re
from collections import defaultdict
from itertools import pairwise

import pytest

from tests.plain_pages import read_distinct_fetches, read_pages
from tests.support import (
    assert_same_rows,
    sample_data_dir,
    connect_duckdb,
    read_table_rows,
)
from zonesift.queries import pages as queries
from zonesift.queries import terms

FAILURES = {
    "connect": ("102", "Connection error"),
    "connect_timeout": ("103", "Connection timeout"),
    "request": ("104", "Request error block"),
    "http_status": ("105", "HTTP status error"),
}


@pytest.fixture(scope="module", params=["odd", "sf0.1"])
def folder(request, odd_folder):
    return odd_folder if request.param == "odd" else sample_data_dir(request.param)


@pytest.fixture(scope="module")
def pages(folder):
    labels = dict(
        connect_duckdb(folder)
        .sql(f"SELECT fetch_id, parked FROM ({queries.PAGE_PARKED_SQL})")
        .fetchall()
    )
    return [page | {"parked": labels[page["fetch_id"]]} for page in read_pages(folder)]


@pytest.fixture(scope="module")
def replies(folder):
    return group_rows(read_table_rows(folder, "translations"), "text")


def group_rows(rows: list[dict], key: str) -> dict[str, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        if row[key] is not None:
            groups[row[key]].append(row)
    return groups


def pick_columns(row: dict, columns: str) -> tuple:
    return tuple(row[name] for name in columns.split())


def reference_translation(text: str, replies: list[dict]) -> tuple[str, str | None]:
    candidates = [
        (row["language"], row["translation"] is None, row["translation"])
        for row in replies
        if row["language"]
    ]
    language, _, translation = min(set(candidates), default=("und", True, None))
    return language, text if language == "en" else translation and translation.lower()


@pytest.mark.parametrize(
    "query", [queries.page_title, queries.page_description, queries.clean_page_text]
)
def test_text_extraction_matches_reference(spark, folder, pages, query):
    result_df = query(spark, folder)
    assert_same_rows(
        result_df, [pick_columns(page, " ".join(result_df.columns)) for page in pages]
    )


def test_page_translation_matches_reference(spark, folder, pages, replies):
    page_texts = [pick_columns(page, "fetch_id domain text") for page in pages]
    expected = [
        (*keys, text, *reference_translation(text, replies[text]))
        for *keys, text in page_texts
    ]
    assert_same_rows(queries.page_translation(spark, folder), expected)


def test_translation_backlog_matches_reference(spark, folder, pages, replies):
    def is_complete(reply: dict) -> bool:
        return reply["language"] == "en" or None not in pick_columns(
            reply, "language translation"
        )

    expected = [
        (
            text,
            len(matching_pages),
            len(text),
            matching_pages[0]["fetched_at"],
            bool(replies[text]),
        )
        for text, matching_pages in group_rows(pages, "text").items()
        if not any(map(is_complete, replies[text]))
    ]
    assert_same_rows(queries.translation_backlog(spark, folder), expected)


@pytest.mark.parametrize("query", [queries.page_summary, queries.summarize_pages])
def test_page_summaries_match_reference(spark, folder, pages, replies, query):
    rows = query(spark, folder).collect()
    fetches = read_distinct_fetches(folder)
    fetch_dates = [
        (fetch["fetch_id"], fetch["domain"], fetch["fetched_at"].date())
        for fetch in fetches
    ]
    assert_same_rows(
        [pick_columns(row, "fetch_id domain refresh_date") for row in rows], fetch_dates
    )

    summaries = {
        row.fetch_id: pick_columns(
            row, "status title description parked language translation"
        )
        for row in rows
    }
    for fetch in fetches:
        if fetch["error_kind"]:
            failure = FAILURES.get(
                fetch["error_kind"], ("101", "Other exception error")
            )
            assert summaries[fetch["fetch_id"]] == (
                *failure,
                fetch["error"],
                None,
                None,
                None,
            )
    for page in pages:
        *page_fields, language, translation = summaries[page["fetch_id"]]
        assert page_fields == ["200", *pick_columns(page, "title description parked")]
        stored = reference_translation(page["text"], replies[page["text"]])
        detected = (language or "und", page["text"] if language == "en" else None)
        assert (language, translation) == (detected if stored[0] == "und" else stored)


def test_page_changes_match_reference(spark, folder, pages):
    change_types = {(True, False): "parked", (False, True): "unparked"}
    expected = [
        (
            *pick_columns(new, "fetch_id domain fetched_at"),
            *(
                old["fetch_id"],
                old["title"],
                new["title"],
                old["parked"],
                new["parked"],
            ),
            change_types.get(
                (old["parked"] == "Not Parked", new["parked"] == "Not Parked"), "edited"
            ),
        )
        for history in group_rows(pages, "domain").values()
        for old, new in pairwise(history)
        if pick_columns(old, "title parked") != pick_columns(new, "title parked")
    ]
    assert_same_rows(queries.page_changes(spark, folder), expected)


def test_shared_page_titles_match_reference(spark, folder, pages):
    threats = {
        domain for (domain,) in connect_duckdb(folder).sql(terms.THREATS).fetchall()
    }
    title_by_domain = {
        re.sub("[^A-Za-z0-9.-]", "", (page["domain"] or "").rstrip(".")).lower(): page[
            "raw_title"
        ]
        for page in pages
        if page["http_status"] == 200
    }
    domains_by_title = defaultdict(set)
    for name, title in title_by_domain.items():
        if name and title not in (None, "", "No Title"):
            domains_by_title[title.lower().replace(name, "{domain}")].add(name)
    expected = [
        (text, len(names), len(names & threats), min(names))
        for text, names in domains_by_title.items()
        if len(names) > 2
    ]
    assert_same_rows(queries.shared_page_titles(spark, folder), expected)
