"""Reports on stored scans and domain changes between scans."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    isnull,
    lag,
    lead,
    max_by,
    min_by,
    months_between,
    row_number,
    struct,
    when,
)

from zonesift.functions.names import name_servers
from zonesift.functions.times import day_of, month_of
from zonesift.functions.values import is_present
from zonesift.operators.dedup import PROFILE_RECENCY, current_profiles, latest_per_key
from zonesift.operators.feed import with_normalized_domain
from zonesift.operators.lookups import earliest_create_dates
from zonesift.operators.ordered import ChunkedTimelines
from zonesift.operators.ranges import join_owner_range


def _filter_dated_profiles(profiles: DataFrame) -> DataFrame:
    return profiles.filter("refresh_date IS NOT NULL")


def summarize_shard_loads(profiles: DataFrame) -> DataFrame:
    """Summarize each shard, including how many of its scans are their domain's latest across all shards."""
    scans = profiles.groupBy("shard", "domain", "profile_id", "refresh_date").count()
    shard_stats = scans.groupBy("shard").agg(
        F.sum("count").alias("stored_rows"),
        count("*").alias("profiles"),
        count_distinct("domain").alias("domains"),
        count_if(isnull("refresh_date")).alias("lost_profiles"),
        F.min("refresh_date").alias("first_refresh"),
        F.max("refresh_date").alias("last_refresh"),
    )
    current_counts = current_profiles(profiles).groupBy("shard").count()
    return shard_stats.join(current_counts, "shard", "left").selectExpr(
        *("shard", "stored_rows", "profiles", "domains", "lost_profiles"),
        "coalesce(count, 0) AS current_profiles",
        *("first_refresh", "last_refresh"),
    )


def _compute_runs_per_chunk(scans: DataFrame) -> DataFrame:
    """Collapse consecutive scans with the same ``state`` into numbered runs per domain and time chunk.

    The last run in each chunk has a null ``valid_to``.
    """
    chunk_window = Window.partitionBy("domain", "_chunk").orderBy("valid_from")
    full_chunk_window = chunk_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    chunked_scans = (
        ChunkedTimelines(["domain"], ["valid_from"])
        .with_chunk(scans)
        .withColumns(
            {
                "before": lag("state").over(chunk_window),
                "remaining": count("*").over(full_chunk_window)
                - row_number().over(chunk_window)
                + 1,
            }
        )
    )
    return chunked_scans.filter("state IS DISTINCT FROM before").select(
        *("domain", "_chunk", "state", "valid_from"),
        row_number().over(chunk_window).alias("run"),
        lead("valid_from").over(chunk_window).alias("valid_to"),
        (col("remaining") - lead("remaining", default=0).over(chunk_window)).alias(
            "scans"
        ),
    )


def domain_history(profiles: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one version per run of scans with the same MX domain and name servers.

    A version is valid from its first scan to the first scan of the next, so periods neither overlap nor leave
    gaps. Reverting to an earlier state creates a new version.
    """
    state = struct(
        "mx_domain", array_join(name_servers("ns"), ",").alias("name_servers")
    )
    scans = latest_per_key(
        _filter_dated_profiles(profiles), ["domain", "refresh_date"], "profile_id"
    )
    runs = _compute_runs_per_chunk(
        scans.select("domain", expr("refresh_date AS valid_from"), state.alias("state"))
    )

    # Only a chunk's first and last runs can cross a chunk boundary, so only those share a window partition
    # across chunks (null "lane"), where they are merged and numbered.
    partitioned_runs = runs.withColumn(
        "lane", expr("IF(run > 1 AND valid_to IS NOT NULL, _chunk, NULL)")
    )
    run_window = Window.partitionBy("domain", "lane").orderBy("valid_from")
    is_continuation = col("state").eqNullSafe(lag("state").over(run_window))
    increment = (
        when(col("run") > 1, col("run") - 1).when(is_continuation, 0).otherwise(1)
    )
    with_increment = partitioned_runs.withColumns(
        {
            "step": increment,
            "valid_to": coalesce("valid_to", lead("valid_from").over(run_window)),
        }
    )
    merge_window = Window.partitionBy("domain", "lane", "number")
    merged_runs = with_increment.withColumn(
        "number", F.sum("step").over(run_window)
    ).withColumns(
        {
            "valid_to": max_by("valid_to", "valid_from").over(merge_window),
            "scans": F.sum("scans").over(merge_window),
        }
    )
    version = (
        min_by("number", "run").over(Window.partitionBy("domain", "_chunk"))
        + col("run")
        - 1
    )
    versioned = merged_runs.withColumn("version", version.cast("int"))
    return versioned.filter("step > 0").select(
        "domain", "version", "state.*", "valid_from", "valid_to", "scans"
    )


def cohort_survival(profiles: DataFrame, create_dates: DataFrame) -> DataFrame:
    """Count scanned domains that still resolve or accept mail, by creation month and age in months."""
    monthly = _filter_dated_profiles(profiles).withColumn(
        "month", month_of("refresh_date")
    )
    scans = latest_per_key(monthly, ["domain", "month"], *PROFILE_RECENCY)
    cohorts = earliest_create_dates(create_dates).select(
        "domain", month_of("create_date").alias("cohort")
    )
    with_age = scans.join(cohorts, "domain").withColumn(
        "age_months", months_between("month", "cohort").cast("int")
    )
    counts = (
        with_age.filter("age_months >= 0")
        .groupBy("cohort", "age_months")
        .agg(
            count("*").alias("scanned"),
            count_if(is_present("a")).alias("resolving"),
            count_if(is_present("mx_domain")).alias("with_mail"),
        )
    )
    return counts.withColumn("resolving_share", expr("resolving / scanned"))


def profile_at_fetch(
    fetches: DataFrame, profiles: DataFrame, ranges: DataFrame
) -> DataFrame:
    """As-of join each fetch to its normalized domain's latest scan at or before the fetch, and add that scan's ISP.

    Scans and fetches are unioned into one timeline and the latest scan is forward-filled, which avoids a
    many-to-many join between a domain's scans and fetches.
    """
    scan_events = _filter_dated_profiles(profiles).selectExpr(
        "domain",
        "refresh_date AS at",
        "struct(refresh_date, profile_id, a, ip_int) AS scan",
    )
    fetch_events = with_normalized_domain(fetches).selectExpr(
        "domain", "fetched_at AS at", "fetch_id", "error_kind IS NOT NULL AS failed"
    )
    events = scan_events.unionByName(fetch_events, allowMissingColumns=True).distinct()
    # A scan has a null fetch_id, so it sorts before a fetch with the same timestamp.
    timelines = ChunkedTimelines(["domain"], ["at", "fetch_id", "scan.profile_id"])
    with_scan = timelines.with_running(events, {"known": (F.max, "scan")}).filter(
        "fetch_id IS NOT NULL"
    )
    return join_owner_range(
        with_scan.select("fetch_id", "domain", "failed", "at", "known.*"), ranges
    ).select(
        *("fetch_id", "domain", "failed", "profile_id", "refresh_date", "a", "isp"),
        datediff(day_of("at"), day_of("refresh_date")).alias("age_days"),
    )
