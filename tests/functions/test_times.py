from datetime import date, datetime

from tests.support import assert_evaluates_to
from zonesift.functions import times

# This local time falls in the daylight saving gap of the session time zone.
DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30)


def test_timestamp_literal_ignores_session_time_zone(spark):
    assert tuple(
        spark.range(1)
        .select(
            times.timestamp_literal(DST_GAP_TIMESTAMP),
            times.timestamp_literal(date(2024, 3, 10)),
        )
        .first()
    ) == (
        DST_GAP_TIMESTAMP,
        datetime(2024, 3, 10),
    )


def test_seconds_between_returns_whole_wall_clock_seconds(spark):
    cases = {
        (datetime(2024, 3, 10, 1), datetime(2024, 3, 10, 4, 0, 0, 999_999)): 3 * 3600
    }
    assert_evaluates_to(
        spark,
        times.seconds_between("start", "end"),
        cases,
        "start:timestamp end:timestamp",
    )


def test_format_timestamp_truncates_fractional_seconds(spark):
    cases = {
        DST_GAP_TIMESTAMP: "2024-03-10 02:30:00",
        datetime(2024, 1, 5, 17, 3, 9, 999_999): "2024-01-05 17:03:09",
    }
    assert_evaluates_to(
        spark, times.format_timestamp("value"), cases, "value:timestamp"
    )
