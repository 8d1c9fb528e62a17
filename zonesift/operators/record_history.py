"""Change detection for DNS answers, computed per day to limit the impact of late-arriving records.

A lookup's value is its case-insensitive set of records. Every lookup except a day's first has its predecessor on the
same day. The first follows the last lookup of an earlier day, so cross-day comparisons need only those two boundaries.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, lower, sort_array, struct

from zonesift.functions.records import format_records
from zonesift.functions.times import day_of
from zonesift.operators.answers import LOOKUP_KEY, LOOKUP_RECENCY, QUESTION_KEY
from zonesift.operators.ordered import ChunkedTimelines
from zonesift.schemas import conform_to_schema, parse_schema

RECORD_CHANGE_SCHEMA = parse_schema(
    "lookup_id qname qtype asked_at old_value new_value"
)
DAY_BOUNDARY_SCHEMA = parse_schema(
    "qname qtype day:date version:long lookup_id asked_at new_value closing_value"
)


def compare_within_days(records: DataFrame) -> DataFrame:
    """Return each lookup with its ``day``, ``new_value`` and the previous same-day lookup's value as ``old_value``."""
    value = format_records(sort_array(collect_set(lower("rdata"))))
    lookups = (
        records.groupBy(*LOOKUP_KEY)
        .agg(value.alias("new_value"))
        .withColumn("day", day_of("asked_at"))
    )
    with_previous = ChunkedTimelines(
        [*QUESTION_KEY, "day"], LOOKUP_RECENCY
    ).with_previous(lookups, "new_value")
    return with_previous.withColumn("old_value", col("previous.new_value")).drop(
        "previous"
    )


def compute_day_boundaries(lookups: DataFrame, version: int) -> DataFrame:
    """Return the first lookup per DNS question and day, with the last lookup's value as ``closing_value``."""
    sort_key = struct(*LOOKUP_RECENCY, "new_value")
    by_day = lookups.groupBy(*QUESTION_KEY, "day")
    boundaries = by_day.agg(
        F.min(sort_key).alias("first"),
        F.max(sort_key)["new_value"].alias("closing_value"),
    )
    return conform_to_schema(
        boundaries.select("*", "first.*", lit(version).alias("version")),
        DAY_BOUNDARY_SCHEMA,
    )


def compare_across_days(boundaries: DataFrame) -> DataFrame:
    """Return an array of cross-day ``changes`` for each DNS question with multiple boundary rows.

    Only the highest ``version`` of each day is used. A group has one entry per day and version, regardless of the
    number of lookups. Supports streaming input.
    """
    entry = struct(
        *(name for name in DAY_BOUNDARY_SCHEMA.names if name not in QUESTION_KEY)
    )
    versions = boundaries.groupBy(*QUESTION_KEY).agg(
        sort_array(collect_set(entry)).alias("versions")
    )
    latest_sql = "filter(versions, (edge, place) -> NOT edge.day <=> get(versions, place + 1).day) AS days"
    transitions_sql = """transform(days, (edge, place) -> struct(edge.lookup_id, qname, qtype, edge.asked_at,
        get(days, place - 1).closing_value AS old_value, edge.new_value))"""
    days = versions.filter("size(versions) > 1").selectExpr(*QUESTION_KEY, latest_sql)
    return days.selectExpr(
        *QUESTION_KEY,
        f"filter({transitions_sql}, step -> step.old_value != step.new_value) AS changes",
    )
