"""Sessionize crawl fetches into retry sessions and measure the latency from feed arrival to fetch."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    expr,
    inline,
    isnotnull,
    lag,
    lit,
    struct,
    when,
)

from zonesift.functions.times import seconds_between, time_bucket
from zonesift.operators.feed import filter_nonempty_domains
from zonesift.operators.ordered import ChunkedTimelines
from zonesift.schemas import extend_schema, parse_schema

SESSION_GAP = timedelta(minutes=30)
CRAWL_DEADLINE = timedelta(hours=48)

SESSIONS_SCHEMA = parse_schema(
    "domain first_at:timestamp last_at:timestamp attempts:long failures:long outcome"
)
SESSION_SLOTS_SCHEMA = extend_schema(SESSIONS_SCHEMA, "last_fetch_id:long slot:long")
CRAWLED_ROWS_SCHEMA = parse_schema(
    "row_id domain fetches:long first_fetch_id:long wait_seconds:long reached:boolean"
)


def _merge_partial_sessions(partial_sessions: DataFrame, group_col: str) -> DataFrame:
    merged = partial_sessions.groupBy("domain", group_col).agg(
        F.min("first_at").alias("first_at"),
        F.sum("attempts").alias("attempts"),
        F.sum("failures").alias("failures"),
        F.max(struct("last_at", "last_fetch_id", "outcome")).alias("last"),
    )
    return merged.select(
        "domain", group_col, "first_at", "attempts", "failures", "last.*"
    )


def aggregate_session_slots(
    fetches: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Aggregate deduplicated batch or streaming fetches by domain and gap-wide ``slot``. A slot never spans sessions."""
    partial_sessions = fetches.withColumn(
        "slot", time_bucket("fetched_at", gap)
    ).selectExpr(
        "domain",
        "slot",
        "fetched_at AS first_at",
        "fetched_at AS last_at",
        "1L AS attempts",
        "bigint(error_kind IS NOT NULL) AS failures",
        "coalesce(error_kind, 'ok') AS outcome",
        "fetch_id AS last_fetch_id",
    )
    return _merge_partial_sessions(partial_sessions, "slot")


def merge_slots_into_sessions(
    slots: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Merge each domain's slots into sessions, starting a new session when inactivity exceeds ``gap``.

    The window processes one row per slot, regardless of how often a domain is fetched.
    """
    window = Window.partitionBy("domain").orderBy("slot")
    with_breaks = slots.withColumn(
        "is_break", col("first_at") > lag("last_at").over(window) + lit(gap)
    )
    sessionized = with_breaks.withColumn("session", count_if("is_break").over(window))
    return _merge_partial_sessions(sessionized, "session").select(
        *SESSIONS_SCHEMA.names
    )


def build_crawl_events(feed: DataFrame, fetches: DataFrame) -> DataFrame:
    """Union feed rows (``row_id``) and fetches (``fetch_id``, ``is_page``) that have a domain, with event time ``at``."""
    feed_events = filter_nonempty_domains(feed).selectExpr(
        "domain", "landed_at AS at", "row_id"
    )
    fetch_events = filter_nonempty_domains(fetches).selectExpr(
        "domain", "fetched_at AS at", "fetch_id", "error_kind IS NULL AS is_page"
    )
    return feed_events.unionByName(fetch_events, allowMissingColumns=True)


def match_fetches(events: DataFrame, deadline: timedelta = CRAWL_DEADLINE) -> DataFrame:
    """For each feed event, summarise its domain's fetches from its arrival to the deadline, inclusive.

    A running fetch count is computed per domain in reverse time order, and each feed row takes the difference between
    its interval's endpoints. Feed rows are never joined to fetches, so a hot key's cost scales with its event count.
    """

    def make_point(at: Column, side: int) -> Column:
        return struct(at.alias("at"), lit(side).alias("side"))

    # For equal timestamps, the reverse order is interval end (side 1), then fetches (0), then interval start (-1).
    endpoints = array(
        make_point(col("at") + lit(deadline), 1), make_point(col("at"), -1)
    )
    points = events.distinct().select(
        "domain",
        coalesce("row_id", "fetch_id").alias("id"),
        "is_page",
        inline(
            when(isnotnull("row_id"), endpoints).otherwise(
                array(make_point(col("at"), 0))
            )
        ),
    )
    running_aggs = {
        "later": (F.sum, expr("int(side = 0)")),
        "later_pages": (F.sum, expr("int(is_page IS TRUE)")),
        "next": (F.min, expr("IF(side = 0, struct(at, id), NULL)")),
    }
    cumulative = ChunkedTimelines(
        ["domain"], ["at", "side", "id"], backwards=True
    ).with_running(points, running_aggs)
    by_row = cumulative.filter("side != 0").groupBy(col("id").alias("row_id"), "domain")
    interval_stats = by_row.agg(
        expr("sum(-side * later) AS fetches"),
        expr("sum(-side * later_pages) > 0 AS reached"),
        expr("IF(sum(-side * later) > 0, min(next), NULL) AS first"),
        expr("min(at) AS landed_at"),
    )
    first_fetch_cols = {
        "first_fetch_id": col("first.id"),
        "wait_seconds": seconds_between("landed_at", "first.at"),
    }
    return interval_stats.withColumns(first_fetch_cols).select(
        *CRAWLED_ROWS_SCHEMA.names
    )
