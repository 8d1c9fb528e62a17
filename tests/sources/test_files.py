"""Tests for the zip archive, CSV, host list and suffix list readers."""

from datetime import date

import pytest
from pyspark.errors import PySparkException

from tests.support import collect_rows, write_archive
from zonesift.schemas import parse_schema
from zonesift.sources.archives import read_zipped_csv, read_zipped_lines
from zonesift.sources.lookup_files import read_host_list, read_csv_with_header
from zonesift.sources.suffix_list import read_suffix_list


@pytest.mark.parametrize("block_bytes", [1, 7, 1 << 20])
def test_zipped_line_numbers_are_independent_of_block_size(
    spark, tmp_path, block_bytes
):
    write_archive(
        tmp_path / "feed_date=2024-01-01" / "a 1%.zip",
        {"x.csv": "\ufeffone\r\n\nmünchen\nlast"},
    )
    write_archive(tmp_path / "feed_date=2024-01-02" / "b.zip", {"y.csv": "only\n"})
    numbered_lines = enumerate(["one", "", "münchen", "last"], 1)
    first_archive_rows = [
        (date(2024, 1, 1), "feed_date=2024-01-01/a 1%", *line)
        for line in numbered_lines
    ]
    lines_df = read_zipped_lines(spark, str(tmp_path), block_bytes=block_bytes)
    assert collect_rows(lines_df) == [
        *first_archive_rows,
        (date(2024, 1, 2), "feed_date=2024-01-02/b", 1, "only"),
    ]


def test_multi_member_archive_requires_member_name(spark, tmp_path):
    archive = write_archive(
        tmp_path / "ranks.zip",
        {"notes.txt": "skip", "ranks.csv": '1,a.test\n\n2,"b,c"\n,\n'},
    )
    ranks_df = read_zipped_csv(
        spark, archive, parse_schema("top_domain_rank domain"), "ranks.csv"
    )
    assert collect_rows(ranks_df) == [(None, None), (1, "a.test"), (2, "b,c")]
    with pytest.raises(PySparkException, match="name the member"):
        read_zipped_lines(spark, archive).collect()


def test_csv_without_ids_is_assigned_ids_in_line_order(spark, tmp_path):
    (tmp_path / "list.csv").write_text(
        'tld1,tld_manager\nxb,"Names, ""Inc."""\nxa,""\nxb,\n'
    )
    entries_df = read_csv_with_header(
        spark, str(tmp_path / "list.csv"), "entry_id"
    ).orderBy("entry_id")
    assert [row[:2] for row in entries_df.collect()] == [
        ("xb", 'Names, "Inc."'),
        ("xa", ""),
        ("xb", None),
    ]


def test_read_host_list_returns_first_column(spark, tmp_path):
    (tmp_path / "hosts.txt").write_text("a.test,family,2024\nb.test\n")
    assert collect_rows(read_host_list(spark, str(tmp_path / "hosts.txt"))) == [
        ("a.test",),
        ("b.test",),
    ]


def test_read_suffix_list_parses_text_format(spark, tmp_path):
    text = "// comment\nxa\n\n*.wild\n!www.wild\nbücher.xa\n// ===BEGIN PRIVATE DOMAINS===\nsites.test note\n"
    (tmp_path / "rules.dat").write_text(text, encoding="utf-8")
    assert collect_rows(read_suffix_list(spark, str(tmp_path / "rules.dat"))) == [
        ("bücher.xa", "exact", False),
        ("sites.test", "exact", True),
        ("wild", "wildcard", False),
        ("www.wild", "exception", False),
        ("xa", "exact", False),
        ("xn--bcher-kva.xa", "exact", False),
    ]
