import random
from itertools import groupby, pairwise

import pytest

from tests.support import assert_same_rows, make_df
from zonesift.operators.ranges import (
    flatten_ranges,
    join_containing_ranges,
    join_owner_range,
)
from zonesift.schemas import LOOKUP_SCHEMAS

MAX_IPV4 = 2**32 - 1


@pytest.fixture(params=[1, 2, 3])
def ranges(request) -> list[tuple]:
    """Return nested, overlapping, duplicate and empty ranges with bounds near the boundaries of every block size."""
    rng = random.Random(request.param)

    def random_bound() -> int:
        return min(
            MAX_IPV4,
            max(
                0,
                (rng.randrange(20) << rng.randrange(0, 32, 4))
                + rng.choice([-1, 0, 0, 1]),
            ),
        )

    bounds = [(random_bound(), random_bound()) for _ in range(40)] + [
        (start, start + 2) for start in (0, 2**24 - 1, MAX_IPV4 - 2)
    ]
    bounds += [*bounds[:5], (None, 5), (5, None)]
    return [
        (range_id, *pair, f"isp {range_id % 3}", None)
        for range_id, pair in enumerate(bounds)
    ]


def containing_ranges(ranges: list[tuple], ip_int: int | None) -> list[tuple]:
    """Return the ID and attributes of each range containing `ip_int`, with the owner (narrowest, then lowest ID) first."""
    matches = [
        row
        for row in ranges
        if None not in (ip_int, *row[1:3]) and row[1] <= ip_int <= row[2]
    ]
    return [
        (row[0], *row[3:])
        for row in sorted(matches, key=lambda row: (row[2] - row[1], row[0]))
    ]


def boundary_values(ranges: list[tuple]) -> list[int | None]:
    bounds = [bound for row in ranges for bound in row[1:3] if bound is not None]
    return [None, *(bound + offset for bound in bounds for offset in (-1, 0, 1))]


def test_join_owner_range_selects_narrowest_containing_range(spark, ranges):
    ip_ints = boundary_values(ranges)
    joined_df = join_owner_range(
        make_df(spark, "ip_int", ip_ints),
        make_df(spark, LOOKUP_SCHEMAS["asn_ip4"], ranges),
    )
    assert_same_rows(
        joined_df,
        [
            (ip_int, *[*containing_ranges(ranges, ip_int), (None,) * 3][0])
            for ip_int in ip_ints
        ],
    )


def test_join_containing_ranges_returns_each_match_once(spark, ranges):
    ip_ints, expected = boundary_values(ranges), []
    for ip_int in ip_ints:
        matches = [
            (ip_int, *range_row, index == 0)
            for index, range_row in enumerate(containing_ranges(ranges, ip_int))
        ]
        expected += matches or [(ip_int, None, None, None, False)]
    joined_df = join_containing_ranges(
        make_df(spark, "ip_int", ip_ints),
        make_df(spark, LOOKUP_SCHEMAS["asn_ip4"], ranges),
    )
    assert_same_rows(joined_df, expected)


def test_flatten_ranges_merges_adjacent_intervals_with_same_owner(spark, ranges):
    boundaries = sorted(set(boundary_values(ranges)) - {None})
    expected = []
    for owner, group in groupby(
        pairwise(boundaries),
        key=lambda interval: containing_ranges(ranges, interval[0])[:1],
    ):
        intervals = list(group)
        expected += [
            (intervals[0][0], intervals[-1][1] - 1, *attributes) for attributes in owner
        ]
    assert_same_rows(
        flatten_ranges(make_df(spark, LOOKUP_SCHEMAS["asn_ip4"], ranges)), expected
    )
