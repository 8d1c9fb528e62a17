import random
from datetime import timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, make_df, at_minute, collect_rows, settings
from zonesift.operators.dedup import current_profiles, dedup_domains, top_n_per_key
from zonesift.operators.ordered import ChunkedTimelines, number_rows

COLUMNS = "key at:timestamp value:long"


@pytest.fixture(scope="module")
def events() -> list[tuple]:
    """Return events for a hot key, rare keys and the null key, sorted by time within each key."""
    rng = random.Random(1)
    counts = {"hot": 150, "rare": 4, "single": 1, None: 10}
    return [
        (key, at_minute(minute), rng.choice([None, *range(-5, 5)]))
        for key, count in counts.items()
        for minute in sorted(rng.sample(range(300), count))
    ]


def with_history(events: list[tuple]):
    """Yield each event with all values for its key up to and including that event."""
    for _, group in groupby(events, key=lambda event: event[0]):
        timeline = list(group)
        for position, event in enumerate(timeline, 1):
            yield event, [value for _, _, value in timeline[:position]]


def make_timelines(chunk_minutes: int, descending: bool = False) -> ChunkedTimelines:
    return ChunkedTimelines(
        ["key"], ["at"], descending, timedelta(minutes=chunk_minutes)
    )


@pytest.mark.parametrize("backwards", [False, True])
@pytest.mark.parametrize("chunk_width", [1, 7, 1000])
def test_previous_rows_are_found_across_chunks(spark, events, chunk_width, backwards):
    lagged_df = make_timelines(chunk_width, backwards).with_previous(
        make_df(spark, COLUMNS, events), "value"
    )
    histories = with_history(events[::-1] if backwards else events)
    assert_same_rows(
        lagged_df,
        [(*event, tuple(values[-2:-1]) or None) for event, values in histories],
    )


@pytest.mark.parametrize("chunk_width", [1, 7, 1000])
def test_running_aggregates_carry_across_chunks(spark, events, chunk_width):
    aggregates = {
        "total": (F.sum, "value"),
        "least": (F.min, "value"),
        "most": (F.max, "value"),
    }
    expected = []
    for event, values in with_history(events):
        non_null_values = [value for value in values if value is not None]
        expected.append(
            (
                *event,
                *(
                    agg_func(non_null_values) if non_null_values else None
                    for agg_func in (sum, min, max)
                ),
            )
        )
    assert_same_rows(
        make_timelines(chunk_width).with_running(
            make_df(spark, COLUMNS, events), aggregates
        ),
        expected,
    )


def test_row_numbers_are_consecutive_across_partitions(spark):
    values = random.Random(1).sample(range(10_000), 500)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df, row_count = number_rows(
            make_df(spark, "value:long", [*values, None]), ["value"], "number"
        )
    assert row_count == 501
    assert len(numbered_df.inputFiles()) > 1
    assert collect_rows(numbered_df, "number", "value") == list(
        enumerate([None, *sorted(values)], 1)
    )


def test_top_n_per_key_returns_ranked_rows(spark):
    df = make_df(spark, "key value:long", [("a", 3), ("a", 1), ("a", 2), ("b", 9)])
    assert collect_rows(top_n_per_key(df, ["key"], ["value"], 2, "place")) == [
        ("a", 1, 1),
        ("a", 2, 2),
        ("b", 9, 1),
    ]


def test_current_profiles_keeps_latest_and_breaks_ties_by_highest_id(spark):
    scans = [
        ("a", 1, at_minute(2)),
        ("a", 2, at_minute(2)),
        ("a", 3, at_minute(1)),
        ("a", 4, None),
        ("A", 5, None),
    ]
    current_df = current_profiles(
        make_df(spark, "domain profile_id refresh_date", scans * 2)
    )
    assert collect_rows(current_df, "domain", "profile_id") == [("A", 5), ("a", 2)]


def test_deduplication_without_ids_is_independent_of_row_order(spark):
    expected = ("a", "y", at_minute(5), at_minute(0))
    duplicates = [
        ("a", None, at_minute(5), at_minute(0)),
        ("a", "x", at_minute(5), at_minute(1)),
        ("a", "w", at_minute(4), at_minute(-1)),
    ]
    for rows in ([expected, *duplicates], [*duplicates, expected]):
        assert collect_rows(
            dedup_domains(make_df(spark, "domain ns refresh_date create_date", rows))
        ) == [expected]
