"""Streaming jobs over the HTTP fetches of a running crawl."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from zonesift.operators import visits
from zonesift.operators.screen import bloom_semi_join
from zonesift.schemas import DOMAIN_FEED_SCHEMA, HTTP_RESPONSES_SCHEMA, parse_schema
from zonesift.sources.history import HistoryTable, expand_days
from zonesift.sources.upserts import UpsertTable
from zonesift.streaming.runtime import read_landing_stream, run_available_now

_FETCH_OUTCOMES_SCHEMA = parse_schema("fetch_id domain fetched_at error_kind")


def track_crawl_sessions(spark: SparkSession, landing: str, folder: str) -> DataFrame:
    """Track each domain's retry sessions (sequences of fetches at most 30 minutes apart) and their outcomes.

    A late fetch can extend a session at either end or merge two sessions. Fetches are therefore aggregated in streaming
    state by domain and 30-minute slot. These aggregates only ever grow, and are stored and then sessionized on read.
    """
    table = UpsertTable(
        spark, f"{folder}/slots", visits.SESSION_SLOTS_SCHEMA, ["domain", "slot"]
    )
    fetches_df = (
        read_landing_stream(spark, landing, _FETCH_OUTCOMES_SCHEMA)
        .filter("domain IS NOT NULL")
        .dropDuplicates()
    )
    run_available_now(
        visits.aggregate_session_slots(fetches_df),
        folder,
        lambda batch_df, _batch_id: table.upsert(batch_df),
    )
    return visits.merge_slots_into_sessions(table.read())


def track_feed_to_fetch(
    spark: SparkSession, feed_landing: str, fetch_landing: str, folder: str
) -> DataFrame:
    """Track whether each feed row's domain was crawled within two days of landing, and with what latency.

    Either stream may arrive first or late. Events are stored by day, and each micro-batch recomputes matches for
    the feed rows that share a domain with it and fall within the affected time range.
    """
    feed_df = read_landing_stream(spark, feed_landing, DOMAIN_FEED_SCHEMA)
    fetches_df = read_landing_stream(spark, fetch_landing, HTTP_RESPONSES_SCHEMA)
    events_df = visits.build_crawl_events(feed_df, fetches_df)
    deadline_days = visits.CRAWL_DEADLINE.days
    table = UpsertTable(
        spark, f"{folder}/matches", visits.CRAWLED_ROWS_SCHEMA, ["domain", "row_id"]
    )
    history = HistoryTable(spark, f"{folder}/events", events_df.schema, "at")

    def update_matches(batch_df: DataFrame, _batch_id: int) -> None:
        if affected_days := history.add(batch_df):
            is_relevant = isnull("row_id") | history.period.isin(
                expand_days(affected_days, deadline_days, 0)
            )
            candidates_df = history.read(
                expand_days(affected_days, deadline_days, deadline_days)
            ).filter(is_relevant)
            table.upsert(
                visits.match_fetches(
                    bloom_semi_join(candidates_df, batch_df.select("domain"))
                )
            )

    run_available_now(events_df, folder, update_matches)
    return table.read()
