"""Queries on the domain feed."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from zonesift.operators.feed import parse_feed
from zonesift.plans.ingest import audit_feed
from zonesift.plans.merge import merge_daily_feed
from zonesift.queries import AS_OF, terms
from zonesift.reports import feed
from zonesift.schemas import FEED_WITHOUT_CONTACTS_SCHEMA
from zonesift.sources.scratch import new_scratch_path
from zonesift.sources.tables import Tables


def scan_feed_checked(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each valid feed line into its eight fields."""
    return parse_feed(Tables(spark, folder).feed_lines, keep=["line_id"])


SCAN_FEED_CHECKED_SQL = (
    f"SELECT * EXCLUDE (file_name, kind, feed_date) FROM {terms.VALID_LINES}"
)


def project_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each valid feed line, excluding the contact columns."""
    return parse_feed(Tables(spark, folder).feed_lines, FEED_WITHOUT_CONTACTS_SCHEMA)


PROJECT_FEED_SQL = f"SELECT domain, ns, ip, country_dm, web_server, alexa_rank FROM {terms.VALID_LINES}"


def feed_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine malformed lines from the landed feed files and count data quality issues per file."""
    return audit_feed(
        Tables(spark, folder).feed_lines, new_scratch_path(spark, "quarantine")
    )


FEED_QUALITY_REPORT_SQL = f"""
SELECT file_name, count(*) AS lines, count(*) FILTER (blank) AS blank_lines,
    count(*) FILTER (NOT blank AND NOT valid) AS bad_lines, count(*) FILTER (valid) AS valid_lines,
    count(*) FILTER (valid AND name IS NULL) AS nameless, count(*) FILTER (name <> domain) AS untidy_names,
    count(name) - count(DISTINCT name) AS repeated_names,
    count(*) FILTER (len([x FOR x IN {terms.items("ip")} IF NOT {terms.is_valid_ipv4("x")}]) > 0) AS bad_addresses
FROM (SELECT *, nullif({terms.normal("domain")}, '') AS name FROM {terms.PARSED_LINES})
GROUP BY file_name"""


def normalize_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Map each raw feed domain to the normalized name used for scanning, reporting collisions and dropped non-ASCII characters."""
    return feed.summarize_domain_spellings(Tables(spark, folder).domain_feed)


NORMALIZE_DOMAINS_SQL = f"""
SELECT spelling, domain, spelling <> domain AS changed, regexp_matches(spelling, '[^[:ascii:]]') AS lost_non_ascii,
    count(DISTINCT row_id) AS feed_rows, count(*) OVER (PARTITION BY domain) AS spellings
FROM (SELECT row_id, domain AS spelling, {terms.normal("domain")} AS domain FROM domain_feed)
WHERE spelling IS NOT NULL GROUP BY spelling, domain"""


def merge_daily_into_full(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert subsequent daily files into the earliest full dump."""
    return merge_daily_feed(
        Tables(spark, folder).feed_lines, new_scratch_path(spark, "feed")
    )


MERGE_DAILY_INTO_FULL_SQL = f"""
WITH dump AS (SELECT min(feed_date) AS day FROM feed_lines WHERE kind = 'full')
SELECT domain, ns, ip, country_dm, feed_date,
    CASE WHEN kind = 'full' THEN 'kept' WHEN bool_or(kind = 'full') OVER (PARTITION BY domain) THEN 'updated'
        ELSE 'inserted' END AS action
FROM {terms.LINES_WITH_DOMAIN}
WHERE kind = 'full' AND feed_date = (FROM dump) OR kind = 'daily' AND coalesce(feed_date >= (FROM dump), true)
QUALIFY row_number() OVER (PARTITION BY domain ORDER BY kind = 'full', feed_date DESC, line_id DESC) = 1"""


def diff_full_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Diff the two latest full dumps to find added domains, dropped domains and name server or IP address changes."""
    return feed.diff_latest_dumps(Tables(spark, folder).feed_lines)


DIFF_FULL_FEEDS_SQL = f"""
WITH days AS (SELECT DISTINCT feed_date FROM feed_lines WHERE kind = 'full'),
dumps AS (
    SELECT *, {terms.name_servers("ns")} AS servers, {terms.addresses("ip")} AS addresses
    FROM {terms.first_row_per_key(f"{terms.LINES_WITH_DOMAIN} WHERE kind = 'full'", "feed_date, domain", "line_id DESC")}),
n AS (FROM dumps WHERE feed_date = (FROM days ORDER BY 1 DESC LIMIT 1)),
o AS (FROM dumps WHERE feed_date = (FROM days ORDER BY 1 DESC LIMIT 1 OFFSET 1))
SELECT coalesce(o.domain, n.domain) AS domain,
    CASE WHEN o.domain IS NULL THEN 'added' WHEN n.domain IS NULL THEN 'dropped' ELSE 'moved' END AS change,
    o.servers <> n.servers AS ns_changed, o.addresses <> n.addresses AS ip_changed,
    o.ns AS old_ns, n.ns AS new_ns, o.ip AS old_ip, n.ip AS new_ip
FROM o FULL JOIN n ON o.domain = n.domain
WHERE coalesce(ns_changed OR ip_changed, true)"""


def rescan_queue(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return feed domains never scanned or last scanned over 90 days ago, batched for the resolver."""
    tables = Tables(spark, folder)
    return feed.build_rescan_queue(tables.feed_lines, tables.dns_profiles, as_of.date())


RESCAN_QUEUE_SQL = f"""
WITH names AS (
    SELECT DISTINCT domain FROM {terms.LINES_WITH_DOMAIN}
    WHERE kind = 'full' AND feed_date = (SELECT max(feed_date) FROM feed_lines WHERE kind = 'full')),
scanned AS (SELECT domain, max(refresh_date) AS last_refresh
    FROM names LEFT JOIN dns_profiles USING (domain) GROUP BY 1)
SELECT *, (queue_no - 1) // 50000 + 1 AS batch_no FROM (
    SELECT domain, CASE WHEN last_refresh IS NULL THEN 'never' ELSE 'stale' END AS reason, last_refresh,
        row_number() OVER (ORDER BY last_refresh NULLS FIRST, domain) AS queue_no
    FROM scanned WHERE last_refresh IS NULL OR {terms.AS_OF_DATE} - last_refresh::DATE > 90)"""


def feed_dns_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each feed row's name servers and IP addresses with the resolved DNS records."""
    tables = Tables(spark, folder)
    return feed.detect_dns_drift(tables.domain_feed, tables.dns_answers)


def _agreement_sql(feed_values: str, dns_records: str) -> str:
    dns_values = f"coalesce(list_sort(list_distinct([{terms.host('r')} FOR r IN {dns_records}])), [])"
    return f"""CASE WHEN len({feed_values}) + len({dns_values}) = 0 THEN 'neither' WHEN len({dns_values}) = 0 THEN 'feed_only'
        WHEN len({feed_values}) = 0 THEN 'dns_only' WHEN {feed_values} = {dns_values} THEN 'same'
        WHEN list_has_any({feed_values}, {dns_values}) THEN 'overlap' ELSE 'different' END"""


FEED_DNS_DRIFT_SQL = f"""
WITH answers AS {terms.ANSWERS}
SELECT row_id, domain, {_agreement_sql("servers", "n.records")} AS ns_state,
    {_agreement_sql("addresses", "a.records")} AS ip_state
FROM (SELECT *, {terms.name_servers("ns")} AS servers, {terms.addresses("ip")} AS addresses FROM {terms.FEED_ROWS_WITH_DOMAIN})
LEFT JOIN answers n ON n.qname = domain AND n.qtype = 'NS'
LEFT JOIN answers a ON a.qname = domain AND a.qtype = 'A'"""
