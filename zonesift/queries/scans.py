"""Queries on DNS profile history."""

from pyspark.sql import DataFrame, SparkSession

from zonesift.plans.merge import merge_daily_profiles
from zonesift.queries import terms
from zonesift.reports import scans
from zonesift.schemas import PROFILE_SCHEMA
from zonesift.sources.scratch import new_scratch_path
from zonesift.sources.tables import Tables


def shard_load_report(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each profile shard, with row counts before and after deduplication."""
    return scans.summarize_shard_loads(Tables(spark, folder).dns_profiles)


SHARD_LOAD_REPORT_SQL = f"""
SELECT shard, count(*) AS stored_rows, count(DISTINCT profile_id) AS profiles, count(DISTINCT domain) AS domains,
    count(DISTINCT profile_id) FILTER (refresh_date IS NULL) AS lost_profiles,
    count(DISTINCT profile_id) FILTER (profile_id IN (SELECT profile_id FROM {terms.CURRENT_PROFILES})) AS current_profiles,
    min(refresh_date) AS first_refresh, max(refresh_date) AS last_refresh
FROM dns_profiles GROUP BY shard"""


def upsert_daily_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the daily profiles into the main profile table, updating a row only if the incoming profile is newer."""
    profiles = Tables(spark, folder).dns_profiles
    main = profiles.filter("layout != 'daily'")
    daily = profiles.filter("layout = 'daily'")
    return merge_daily_profiles(main, daily, new_scratch_path(spark, "profiles"))


UPSERT_DAILY_PROFILES_SQL = f"""
SELECT {", ".join(PROFILE_SCHEMA.names)}, profile_id,
    CASE WHEN domain NOT IN (SELECT domain FROM dns_profiles WHERE layout <> 'daily') THEN 'inserted'
        WHEN layout = 'daily' THEN 'updated'
        WHEN domain IN (SELECT domain FROM dns_profiles WHERE layout = 'daily') THEN 'stale' ELSE 'kept' END AS action
FROM {terms.CURRENT_PROFILES}"""


def domain_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build an SCD Type 2 history of each domain's mail provider and name servers, with validity periods."""
    return scans.domain_history(Tables(spark, folder).dns_profiles)


_DATED = "dns_profiles WHERE refresh_date IS NOT NULL"
DOMAIN_HISTORY_SQL = f"""
WITH scans AS (
    SELECT domain, refresh_date, mx_domain,
        coalesce(array_to_string({terms.name_servers("ns")}, ','), '') AS name_servers
    FROM {terms.first_row_per_key(_DATED, "domain, refresh_date", "profile_id DESC")}),
runs AS (
    SELECT domain, mx_domain, name_servers, min(refresh_date) AS valid_from, count(*) AS scans
    FROM (SELECT *, row_number() OVER (PARTITION BY domain ORDER BY refresh_date)
            - row_number() OVER (PARTITION BY domain, mx_domain, name_servers ORDER BY refresh_date) AS run FROM scans)
    GROUP BY domain, mx_domain, name_servers, run)
SELECT domain, (row_number() OVER w)::INTEGER AS version, mx_domain, name_servers, valid_from,
    lead(valid_from) OVER w AS valid_to, scans
FROM runs WINDOW w AS (PARTITION BY domain ORDER BY valid_from)"""


def cohort_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Count the domains that still resolve or accept mail, by creation month cohort and age in months."""
    tables = Tables(spark, folder)
    return scans.cohort_survival(tables.dns_profiles, tables.create_dates)


COHORT_SURVIVAL_SQL = f"""
SELECT date_trunc('month', create_date)::DATE AS cohort,
    date_diff('month', create_date, refresh_date)::INTEGER AS age_months,
    count(*) AS scanned, count(*) FILTER ({terms.is_present("a")}) AS resolving,
    count(*) FILTER ({terms.is_present("mx_domain")}) AS with_mail, resolving / scanned AS resolving_share
FROM {terms.first_row_per_key(_DATED, "domain, date_trunc('month', refresh_date)", "refresh_date DESC, profile_id DESC")}
JOIN {terms.EARLIEST_CREATE_DATES} USING (domain)
WHERE age_months >= 0 GROUP BY 1, 2"""


def profile_at_fetch(spark: SparkSession, folder: str) -> DataFrame:
    """Join each page fetch to the latest DNS profile as of the fetch time, along with that profile's ISP."""
    tables = Tables(spark, folder)
    return scans.profile_at_fetch(
        tables.http_responses, tables.dns_profiles, tables.asn_ranges
    )


PROFILE_AT_FETCH_SQL = f"""
SELECT fetch_id, {terms.normal("f.domain")} AS domain, error_kind IS NOT NULL AS failed,
    profile_id, refresh_date, a, isp,
    (fetched_at::DATE - refresh_date::DATE)::INTEGER AS age_days
FROM {terms.FETCHES} f
LEFT JOIN dns_profiles p ON p.domain = {terms.normal("f.domain")} AND refresh_date <= fetched_at
LEFT JOIN {terms.match_ip_ranges("SELECT ip_int FROM dns_profiles")} USING (ip_int)
QUALIFY row_number() OVER (PARTITION BY fetch_id ORDER BY refresh_date DESC, profile_id DESC) = 1"""
