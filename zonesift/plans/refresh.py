"""Periodic refresh job: rescan listed domains with stale profiles and republish the full table."""

import logging
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull
from pyspark.sql.types import StructType

from zonesift.functions.times import days_before, timestamp_literal
from zonesift.operators.dedup import current_profiles, latest_per_key
from zonesift.operators.enrichment import enrich_refresh
from zonesift.operators.feed import assign_slices, filter_nonempty_domains, parse_feed
from zonesift.operators.lookups import Lookups
from zonesift.operators.network import Resolver
from zonesift.operators.profiles import REFRESH_LAYOUT, resolve_columns
from zonesift.operators.suffixes import SuffixRules
from zonesift.plans.enrich import conform_with_profile_id
from zonesift.plans.publish import PublishedTable, publish_domains
from zonesift.plans.scan import DOMAINS_PER_BATCH, scan_names
from zonesift.schemas import (
    DOMAIN_TABLE_SCHEMA,
    SCAN_FEED_SCHEMA,
    PROFILE_SCHEMA,
    REFRESH_PROFILE_SCHEMA,
    conform_to_schema,
    extend_schema,
)
from zonesift.sources.files import is_complete
from zonesift.sources.parquet import read_parquet, write_parquet
from zonesift.sources.scratch import scratch_scope
from zonesift.sources.shards import read_shards

logger = logging.getLogger(__name__)

MAX_AGE_DAYS = 90
DOMAINS_PER_SECOND = 80
NUM_SLICES = 10

# A listed domain with its feed values and, unless it is due for a scan, its stored profile.
_LISTED_PROFILE_SCHEMA = extend_schema(
    PROFILE_SCHEMA, "feed_ns ip country_dm is_due:boolean"
)


def get_listed_domains(lines: DataFrame, feed: DataFrame) -> DataFrame:
    """Return one row per normalized domain in the daily ``feed`` or the latest full dump in ``lines``.

    Feed values come from the domain's last daily row, falling back to its last line in the dump.
    """
    dumps = lines.filter("kind = 'full'")
    latest_dump = dumps.filter(
        col("feed_date") == dumps.agg(F.max("feed_date")).scalar()
    )
    dump_rows = parse_feed(latest_dump, SCAN_FEED_SCHEMA, ["line_id"])
    daily_rows = feed.select("row_id", *SCAN_FEED_SCHEMA.names)
    combined = filter_nonempty_domains(
        daily_rows.unionByName(dump_rows, allowMissingColumns=True)
    )
    return latest_per_key(combined, ["domain"], "row_id", "line_id").select(
        *SCAN_FEED_SCHEMA.names
    )


def join_fresh_profiles(
    domains: DataFrame, profiles: DataFrame, day: date, max_age_days: int
) -> DataFrame:
    """Left join each domain to its latest profile within ``max_age_days``, flagging unmatched domains as ``is_due``.

    Only a domain's latest scan is needed, so stale scans can be filtered out before the shuffle.
    """
    fresh_profiles = current_profiles(
        profiles.filter(days_before(day, "refresh_date") <= max_age_days)
    )
    joined = domains.withColumnRenamed("ns", "feed_ns").join(
        fresh_profiles, "domain", "left"
    )
    return joined.withColumn("is_due", isnull("refresh_date"))


def refresh_cycle(
    spark: SparkSession,
    shards: str,
    lines: DataFrame,
    feed: DataFrame,
    suffixes: SuffixRules,
    lookups: Lookups,
    work: str,
    table: PublishedTable,
    day: date,
    resolver: Resolver,
    max_age_days: int = MAX_AGE_DAYS,
    domains_per_second: float | None = DOMAINS_PER_SECOND,
    batch_size: int = DOMAINS_PER_BATCH,
) -> DataFrame:
    """Rescan the listed domains that are due, enrich all listed domains, then republish and return the table.

    ``shards`` are the scanners' raw Parquet files, in any layout and timestamp unit. A domain is listed if it appears
    in the latest dump in ``lines`` or in the daily ``feed``, and due unless it was scanned at most ``max_age_days``
    before ``day``. Due domains are split into ten slices, and their new profiles are written in the refresh layout.

    Each stage is checkpointed in a dated directory under ``work``. A failure stops downstream stages and leaves the
    published table unchanged. A restart reuses completed stages and sends only the DNS queries with no stored response.
    """
    run_dir = f"{work}/{day.isoformat()}"

    def run_stage(
        name: str,
        schema: StructType,
        build: Callable[[], DataFrame],
        *partition_by: str,
    ) -> DataFrame:
        if is_complete(spark, f"{run_dir}/{name}"):
            logger.info("stage %s is already stored", name)
        else:
            with scratch_scope():
                write_parquet(
                    conform_to_schema(build(), schema),
                    f"{run_dir}/{name}",
                    partition_by,
                )
        return read_parquet(spark, f"{run_dir}/{name}", schema)

    def build_listed_profiles() -> DataFrame:
        stored_profiles = conform_with_profile_id(
            read_shards(spark, shards, extend_schema(PROFILE_SCHEMA, "profile_id")),
            PROFILE_SCHEMA,
        )
        return join_fresh_profiles(
            get_listed_domains(lines, feed), stored_profiles, day, max_age_days
        )

    def slice_due_domains() -> DataFrame:
        domains = listed_profiles.filter("is_due").selectExpr(
            "domain", "feed_ns AS ns", "ip", "country_dm"
        )
        return assign_slices(domains, ["domain"], NUM_SLICES)

    def rescan() -> DataFrame:
        domains = due_domains.select("domain")
        passthrough_cols = [*REFRESH_LAYOUT.from_feed, "slice_no"]
        # All slices share one resolver log, so DNS queries are deduplicated across slices.
        scan = scan_names(
            domains,
            f"{run_dir}/answers",
            resolver,
            domains_per_second,
            batch_size,
            REFRESH_LAYOUT,
            keep_answers=True,
        )
        resolved = resolve_columns(
            due_domains,
            scan.log,
            suffixes,
            REFRESH_LAYOUT.resolved_columns,
            REFRESH_LAYOUT,
            passthrough_cols,
            scan.answers,
        )
        return resolved.withColumn("refresh_date", timestamp_literal(day))

    def enrich() -> DataFrame:
        profiles = conform_to_schema(
            listed_profiles.filter("NOT is_due"), PROFILE_SCHEMA
        ).union(conform_to_schema(rescanned, PROFILE_SCHEMA))
        return enrich_refresh(
            conform_with_profile_id(profiles, PROFILE_SCHEMA), lookups, day
        )

    listed_profiles = run_stage("listed", _LISTED_PROFILE_SCHEMA, build_listed_profiles)
    due_domains = run_stage(
        "due",
        extend_schema(SCAN_FEED_SCHEMA, "slice_no"),
        slice_due_domains,
        "slice_no",
    )
    rescanned = run_stage(
        "profiles",
        extend_schema(REFRESH_PROFILE_SCHEMA, "slice_no"),
        rescan,
        "slice_no",
    )
    publish_domains(run_stage("domains", DOMAIN_TABLE_SCHEMA, enrich), table)
    return table.read()
