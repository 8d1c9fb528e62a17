from datetime import date

import pytest

from tests.support import make_df, at_minute, collect_rows
from zonesift.plans.merge import merge_daily_feed, merge_daily_profiles
from zonesift.schemas import FEED_LINES_SCHEMA

MERGE_ORDERS = [(0, 1), (1, 0, 0)]


@pytest.mark.parametrize("order", MERGE_ORDERS)
def test_older_daily_feed_does_not_overwrite_newer_records(spark, tmp_path, order):
    def make_feed_rows(kind: str, day: int, *domains: str) -> list[tuple]:
        lines = (f"{domain};{kind}{day};;;;;;" for domain in domains)
        return [
            (line_id, "file", kind, date(2024, 1, day), line)
            for line_id, line in enumerate(lines)
        ]

    base_rows = make_feed_rows("full", 2, "a", "b", "c") + make_feed_rows(
        "daily", 1, "early"
    )
    daily_batches = [
        make_feed_rows("daily", 2, "B.", "c"),
        make_feed_rows("daily", 3, "c", "d"),
    ]
    for batch_index in order:
        merged_df = merge_daily_feed(
            make_df(spark, FEED_LINES_SCHEMA, base_rows + daily_batches[batch_index]),
            str(tmp_path),
        )
    assert collect_rows(merged_df, "domain", "ns", "action") == [
        ("a", "full2", "kept"),
        ("b", "daily2", "updated"),
        ("c", "daily3", "updated"),
        ("d", "daily3", "inserted"),
    ]


@pytest.mark.parametrize("order", MERGE_ORDERS)
def test_profile_merge_keeps_latest_scan_regardless_of_shard_order(
    spark, tmp_path, order
):
    columns = "domain profile_id refresh_date"
    base_df = make_df(
        spark, columns, [("a", 1, at_minute(5)), ("b", 2, at_minute(5)), ("c", 3, None)]
    )
    shards = [
        [("b", 4, at_minute(1)), ("c", 5, at_minute(9))],
        [("b", 6, None), ("c", 7, at_minute(8)), ("d", 8, None)],
    ]
    for shard_index in order:
        merged_df = merge_daily_profiles(
            base_df, make_df(spark, columns, shards[shard_index]), str(tmp_path)
        )
    assert collect_rows(merged_df, "domain", "profile_id", "action") == [
        ("a", 1, "kept"),
        ("b", 2, "stale"),
        ("c", 5, "updated"),
        ("d", 8, "inserted"),
    ]
