"""Incremental merges of daily data into the main tables. Loads are idempotent and may arrive out of order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from zonesift.functions.names import normalize_name
from zonesift.functions.times import day_of
from zonesift.operators.dedup import PROFILE_RECENCY, latest_per_key
from zonesift.operators.enrichment import flag_listed
from zonesift.operators.feed import filter_nonempty_domains, parse_feed
from zonesift.schemas import (
    SCAN_FEED_SCHEMA,
    PROFILE_SCHEMA,
    conform_to_schema,
    extend_schema,
    parse_schema,
)
from zonesift.sources.scratch import materialize
from zonesift.sources.upserts import UpsertTable

MERGED_FEED_SCHEMA = extend_schema(
    SCAN_FEED_SCHEMA, "feed_date line_id is_update:boolean"
)
MAIN_PROFILES_SCHEMA = extend_schema(PROFILE_SCHEMA, "profile_id is_update:boolean")


def _upsert_updates(
    table: UpsertTable, base: DataFrame, updates: DataFrame, recency_cols: Sequence[str]
) -> DataFrame:
    """Initialize the table from ``base`` if it does not exist, then upsert the updates that are newer than its rows.

    Returns the table with an ``action`` column: ``inserted`` if the domain is not in the base, ``updated`` if an
    update replaced its base row, ``stale`` if it had updates but none was newer, and ``kept`` otherwise.
    """

    def with_update_flag(df: DataFrame, is_update: bool) -> DataFrame:
        return conform_to_schema(
            df.withColumn("is_update", lit(is_update)), table.schema
        )

    if not table.exists():
        table.replace(
            latest_per_key(with_update_flag(base, False), table.keys, *recency_cols)
        )
    table.upsert(table.newer(with_update_flag(updates, True), recency_cols))

    flagged = flag_listed(table.read(), in_base=base, in_updates=updates)
    action = (
        when(~col("in_base"), "inserted")
        .when(col("is_update"), "updated")
        .when(col("in_updates"), "stale")
        .otherwise("kept")
    )
    return flagged.select(*table.schema.names, action.alias("action")).drop("is_update")


def merge_daily_feed(lines: DataFrame, table: str) -> DataFrame:
    """Take the earliest full dump in ``lines`` and upsert the daily lines dated on or after it.

    The latest line per domain is kept, and a daily line takes precedence over a dump from the same day. No rows are
    deleted. Returns the merged table with each domain's merge action.
    """

    def parse_matching_lines(condition: Column) -> DataFrame:
        return filter_nonempty_domains(
            parse_feed(
                lines.filter(condition), SCAN_FEED_SCHEMA, ["feed_date", "line_id"]
            )
        )

    is_full = col("kind") == "full"
    feed_date = col("feed_date")
    dump_date = lines.filter(is_full).agg(F.min(feed_date)).first()[0]
    since_dump = feed_date >= dump_date if dump_date else lit(True)
    target = UpsertTable(lines.sparkSession, table, MERGED_FEED_SCHEMA, ["domain"])
    base = parse_matching_lines(is_full & (feed_date == dump_date))
    updates = parse_matching_lines((col("kind") == "daily") & since_dump)
    return _upsert_updates(
        target, base, updates, ("feed_date", "is_update", "line_id")
    ).drop("line_id")


def open_profile_table(spark: SparkSession, path: str) -> UpsertTable:
    """Open the main profile table or its archive."""
    return UpsertTable(spark, path, MAIN_PROFILES_SCHEMA, ["domain"])


def merge_daily_profiles(main: DataFrame, daily: DataFrame, table: str) -> DataFrame:
    """Upsert any number of daily profile shards into the main profile table, replacing rows only with newer scans.

    ``main`` holds the scans used to initialize the table. Returns the table with each domain's merge action.
    """
    return _upsert_updates(
        open_profile_table(main.sparkSession, table), main, daily, PROFILE_RECENCY
    )


def _with_listing_state(
    profiles: DataFrame, lines: DataFrame, feed: DataFrame
) -> DataFrame:
    """Add each domain's ``last_listed`` date and its ``state`` relative to the latest full dump."""
    listings = parse_feed(lines, parse_schema("domain"), ["feed_date"]).unionByName(
        feed.select("feed_date", "domain")
    )
    latest_listings = (
        filter_nonempty_domains(listings)
        .groupBy(expr("domain AS name"))
        .agg(F.max("feed_date").alias("last_listed"))
    )
    dump_date = lit(
        lines.filter("kind = 'full'").agg(F.max("feed_date")).first()[0]
    ).cast("date")
    state = (
        when(dump_date.isNull() | (col("last_listed") >= dump_date), "listed")
        .when(day_of("refresh_date") >= dump_date, "scanned")
        .otherwise("retired")
    )
    joined = profiles.withColumn("name", normalize_name("domain")).join(
        latest_listings, "name", "left"
    )
    return joined.withColumn("state", state).drop("name")


def retire_dropped_domains(
    lines: DataFrame, feed: DataFrame, table: str, archive: str
) -> DataFrame:
    """Move domains dropped from the feed from the main profile table to an archive, and restore any that reappear.

    A domain is dropped if it has not appeared in the raw ``lines``, the parsed ``feed`` or any scan since the date
    of the latest full dump. Rows are upserted into the target before being removed from the source, so an interrupted
    run loses no data and the next run completes the move. Returns the domains of both tables with their states.
    """
    main_table = open_profile_table(lines.sparkSession, table)
    archive_table = open_profile_table(lines.sparkSession, archive)

    def read_with_archive_flag(profile_table: UpsertTable) -> DataFrame:
        return profile_table.read().select(
            "domain",
            "refresh_date",
            lit(profile_table is archive_table).alias("archived"),
        )

    agg_exprs = (
        "max(refresh_date) AS refresh_date",
        "NOT min(archived) AS in_main",
        "max(archived) AS in_archive",
    )
    membership = (
        read_with_archive_flag(main_table)
        .union(read_with_archive_flag(archive_table))
        .groupBy("domain")
        .agg(*map(expr, agg_exprs))
    )
    states = materialize(_with_listing_state(membership, lines, feed), "states")

    for source, target, move_condition in (
        (main_table, archive_table, "in_main AND state = 'retired'"),
        (archive_table, main_table, "in_archive AND state != 'retired'"),
    ):
        domains_to_move = states.filter(move_condition).select("domain")
        if not domains_to_move.isEmpty():
            target.upsert(
                target.newer(source.read_for(domains_to_move), PROFILE_RECENCY)
            )
            source.remove(domains_to_move)

    all_profiles = (
        main_table.read()
        .union(archive_table.read())
        .select("domain", "profile_id", "refresh_date")
    )
    return all_profiles.join(states.select("domain", "last_listed", "state"), "domain")
