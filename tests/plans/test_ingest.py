"""Tests for feed ingestion. The feed lines are synthetic, and some are deliberately truncated."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    list_data_files,
    make_df,
    collect_rows,
    settings,
    write_archive,
)
from zonesift.plans import ingest

TRUNCATED_LINE = "cut.test;ns"


def line(domain: str, rank: str = "") -> str:
    return f"{domain};ns;192.0.2.1;XA;server;owner@{domain};{rank};000"


def shard_sizes(directory) -> list[int]:
    return [pq.read_metadata(file).num_rows for file in list_data_files(directory)]


@pytest.fixture
def archives(tmp_path):
    archive_dir = tmp_path / "archives"
    write_archive(
        archive_dir / "whole.zip",
        {"feed.csv": "\n".join([line("a", "1"), " ", line("b"), line("b")])},
    )
    write_archive(
        archive_dir / "faulty.zip",
        {"feed.csv": "\n".join([line("c", "2"), "", TRUNCATED_LINE, TRUNCATED_LINE])},
    )
    return str(archive_dir)


def test_full_feed_skips_malformed_lines_and_rerun_overwrites_output(
    spark, archives, tmp_path
):
    output_dir = tmp_path / "feed"
    for max_rows in (100, 1):
        feed_df = ingest.ingest_full_feed(
            spark, archives, str(output_dir), shard_rows=max_rows
        )
        assert collect_rows(feed_df) == [
            (domain, "ns", "192.0.2.1", "XA") for domain in "abbc"
        ]
    assert max(shard_sizes(output_dir)) == 1


def test_strict_ingest_rejects_only_files_with_malformed_lines(
    spark, archives, tmp_path
):
    output_dir = tmp_path / "feed"
    report_df = ingest.ingest_full_feed_strict(
        spark, archives, str(output_dir), shard_rows=2
    )
    assert collect_rows(report_df) == [
        ("faulty", False, 3, 2, 3, 0, 0),
        ("whole", True, 3, 0, None, 3, 1),
    ]
    assert not {"email", "phone"} & set(
        spark.read.parquet(str(output_dir / "rows")).columns
    )
    assert collect_rows(spark.read.parquet(str(output_dir / "domains" / "*"))) == [
        ("a",),
        ("b",),
        ("b",),
    ]
    assert all(1 <= size <= 2 for size in shard_sizes(output_dir / "domains"))


def test_strict_ingest_validates_each_archive_independently(spark, tmp_path):
    day1_dir, day2_dir = (
        tmp_path / "my archives" / f"feed_date=2024-01-0{day}" for day in (1, 2)
    )
    valid_zip_bytes = Path(
        write_archive(day1_dir / "part.zip", {"feed.csv": line("a\ufffd")})
    ).read_bytes()
    write_archive(day2_dir / "part.zip", {"feed.csv": TRUNCATED_LINE})
    write_archive(day2_dir / "blank.zip", {"feed.csv": ""})
    write_archive(
        day2_dir / "latin.zip",
        {"feed.csv": f"{line('b')}\n{line('é')}".encode("latin-1")},
    )
    (day2_dir / "cut.zip").write_bytes(valid_zip_bytes[:-30])
    (day2_dir / "nothing.zip").touch()
    report_df = ingest.ingest_full_feed_strict(
        spark, str(day1_dir.parent), str(tmp_path / "feed")
    )
    assert collect_rows(report_df) == [
        (f"{day1_dir.name}/part", True, 1, 0, None, 1, 0),
        (f"{day2_dir.name}/blank", True, 0, 0, None, 0, 0),
        (f"{day2_dir.name}/cut", False, 0, 0, None, 0, 0),
        (f"{day2_dir.name}/latin", False, 2, 1, 2, 0, 0),
        (f"{day2_dir.name}/nothing", False, 0, 0, None, 0, 0),
        (f"{day2_dir.name}/part", False, 1, 1, 1, 0, 0),
    ]


def test_daily_reload_without_valid_lines_clears_partition(spark, tmp_path):
    def ingest_days(*daily_contents: str) -> list[tuple]:
        for day, content in enumerate(daily_contents, 1):
            (partition_dir := tmp_path / "files" / f"feed_date=2024-01-0{day}").mkdir(
                parents=True, exist_ok=True
            )
            (partition_dir / "drop.csv").write_text(content)
        return collect_rows(
            ingest.ingest_daily_feed(
                spark, str(tmp_path / "files"), str(tmp_path / "store")
            ),
            "domain",
        )

    assert ingest_days(line("a"), line("b"), line("c")) == [("a",), ("b",), ("c",)]
    assert ingest_days(line("d"), TRUNCATED_LINE, "") == [("d",)]


def test_daily_reload_overwrites_only_target_partition(spark, tmp_path):
    def ingest_day(day: int, *lines: str) -> list[tuple]:
        (tmp_path / "drop.csv").write_text("\n".join(lines))
        feed_df = ingest.ingest_daily_feed(
            spark,
            str(tmp_path / "drop.csv"),
            str(tmp_path / "store"),
            date(2024, 1, day),
        )
        return [
            (feed_date.day, domain)
            for feed_date, domain in collect_rows(feed_df, "feed_date", "domain")
        ]

    assert ingest_day(2, line("a")) == [(2, "a")]
    assert ingest_day(1, line("b"), TRUNCATED_LINE) == [(1, "b"), (2, "a")]
    assert ingest_day(2, line("c")) == [(1, "b"), (2, "c")]
    assert ingest_day(1, TRUNCATED_LINE) == [(2, "c")]
    with pytest.raises(ValueError, match="give the day"):
        ingest.ingest_daily_feed(
            spark, str(tmp_path / "drop.csv"), str(tmp_path / "store")
        )


def test_line_ids_preserve_file_order_across_input_splits(spark, archives, tmp_path):
    table_path = str(tmp_path / "lines")
    daily_lines = [line(f"{i}.test") for i in range(200)]
    (tmp_path / "day.csv").write_text("\n".join(daily_lines))
    ingest.log_feed_lines(spark, archives, "full", date(2024, 1, 1), table_path)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        for _ in range(2):
            lines_df = ingest.log_feed_lines(
                spark, str(tmp_path / "day.csv"), "daily", date(2024, 1, 2), table_path
            )
    rows = lines_df.orderBy("line_id").collect()
    assert [(row.line_id, row.file_name) for row in rows[:8]] == list(
        enumerate(["faulty"] * 4 + ["whole"] * 4, 1)
    )
    assert [(row.kind, row.feed_date.day, row.line) for row in rows[8:]] == [
        ("daily", 2, text) for text in daily_lines
    ]


def test_malformed_lines_are_quarantined_unchanged(spark, tmp_path):
    numbered_lines = enumerate([line("a"), line("A."), TRUNCATED_LINE, ""])
    lines_df = make_df(
        spark, "file_name line_id line", [("f", *pair) for pair in numbered_lines]
    )
    assert collect_rows(ingest.audit_feed(lines_df, str(tmp_path))) == [
        ("f", 4, 1, 1, 2, 0, 1, 1, 0)
    ]
    assert collect_rows(spark.read.parquet(str(tmp_path))) == [("f", 2, TRUNCATED_LINE)]


def test_split_for_scanning_partitions_output_by_slice(spark, tmp_path):
    scans_df = make_df(
        spark,
        "profile_id domain",
        [(profile_id, "same.test") for profile_id in range(8)] * 2,
    )
    assert collect_rows(
        ingest.split_for_scanning(scans_df, str(tmp_path), slices=3)
    ) == [(1, 2), (2, 2), (3, 4)]
    assert collect_rows(
        spark.read.parquet(str(tmp_path / "slice_no=2")), "profile_id"
    ) == [(2,), (3,)]
