"""Reference page parsing with the standard library's HTML parser, used to validate the Spark expressions."""

import sys
from html.parser import HTMLParser

from tests.support import read_table_rows


class _HeadParser(HTMLParser):
    # Disable RCDATA handling so tags inside <title> are parsed as markup on every Python version.
    RCDATA_CONTENT_ELEMENTS = ()

    def __init__(self):
        super().__init__()
        self.titles = []
        self.metas = []
        self.in_title = False

    def handle_starttag(self, tag, attributes):
        if tag == "title":
            self.titles.append("")
            self.in_title = True
        elif tag == "meta":
            self.metas.append(
                {name: value or "" for name, value in reversed(attributes)}
            )

    def handle_endtag(self, tag):
        self.in_title = self.in_title and tag != "title"

    def handle_data(self, data):
        if self.in_title and not self.cdata_elem:
            self.titles[-1] += data


def parse_title_and_description(body: str | None) -> tuple[str | None, str | None]:
    """Extract the title and description from an HTML response body."""
    parser = _HeadParser()
    original_digit_limit = sys.get_int_max_str_digits()
    sys.set_int_max_str_digits(0)
    parser.feed(body or "")
    parser.close()
    sys.set_int_max_str_digits(original_digit_limit)
    titles = parser.titles + [
        meta.get("content")
        for meta in parser.metas
        if meta.get("property") == "og:title"
    ]
    descriptions = [
        meta.get("content")
        for attribute, value in (
            ("property", "description"),
            ("property", "og:description"),
            ("name", "description"),
        )
        for meta in parser.metas
        if meta.get(attribute, "").lower() == value
    ]
    return [*titles, "No Title"][0], [*descriptions, "No Description"][0]


def read_distinct_fetches(data_dir: str) -> list[dict]:
    """Read the HTTP responses in `data_dir`, deduplicated by fetch ID and sorted by fetch time, then ID."""
    fetches = {
        row["fetch_id"]: row for row in read_table_rows(data_dir, "http_responses")
    }
    return sorted(
        fetches.values(), key=lambda row: (row["fetched_at"], row["fetch_id"])
    )


def read_pages(data_dir: str) -> list[dict]:
    """Read the fetches that have no error and add the parsed title, description and text fields."""
    pages = [
        row for row in read_distinct_fetches(data_dir) if row["error_kind"] is None
    ]
    for page in pages:
        title, description = page["raw_title"], page["raw_description"] = (
            parse_title_and_description(page["body"])
        )
        page["text"] = f"{title} {description}".lower()
        page["title"] = (title or "No Title").replace(",", " ")[:75]
        page["description"] = (description or "No Description").replace(",", " ")[:200]
    return pages
