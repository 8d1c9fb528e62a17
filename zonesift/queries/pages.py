"""Queries on the crawled home pages. SQL cannot parse HTML, so queries that parse it have no SQL equivalent here."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from zonesift.operators import language, pages
from zonesift.operators.enrichment import enrich_domains
from zonesift.plans import crawl, directory
from zonesift.plans.digests import store_language_profiles
from zonesift.queries import AS_OF, terms
from zonesift.queries.domains import CLEAN_PARKED, REFRESH_PARKED
from zonesift.reports import pages as reports
from zonesift.sources.scratch import materialize, new_scratch_path
from zonesift.sources.tables import Tables


def raw_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each HTTP response row to the raw page archive schema."""
    return pages.to_raw_pages(Tables(spark, folder).http_responses)


RAW_PAGES_SQL = """
SELECT fetch_id, url, domain,
    CASE coalesce(error_kind, 'http_status') WHEN 'http_status' THEN http_status WHEN 'connect' THEN 102
        WHEN 'connect_timeout' THEN 103 WHEN 'request' THEN 104 ELSE 101 END AS status,
    coalesce(nullif(CASE WHEN error_kind IS NULL THEN body ELSE error END, ''), 'No HTML') AS html,
    strftime(fetched_at, '%Y-%m-%d %H:%M:%S') AS date
FROM http_responses"""


def page_title(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the raw title from each page's HTML."""
    return pages.distinct_pages(Tables(spark, folder).http_responses, "raw_title")


def page_description(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the raw description from each page's HTML."""
    return pages.distinct_pages(Tables(spark, folder).http_responses, "raw_description")


def clean_page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's cleaned title and description, as used in page summaries."""
    return pages.distinct_pages(
        Tables(spark, folder).http_responses, "title", "description"
    )


def page_parked(spark: SparkSession, folder: str) -> DataFrame:
    """Return the domain parking label for each page."""
    return pages.distinct_pages(
        Tables(spark, folder).http_responses, "domain", "fetched_at", "parked"
    )


PAGE_PARKED_SQL = f"""
SELECT fetch_id, domain, fetched_at,
    CASE WHEN contains(body, 'The domain name ' || domain || ' is for sale') THEN 'Parked1'
        WHEN contains(body, 'window.park') THEN 'Parked2'
        WHEN contains(body, domain || ' domain name is for sale. Inquire now.') THEN 'Parked3'
        WHEN contains(body, 'This domain ' || domain || ' may be for sale!') THEN 'Parked4'
        WHEN contains(body, 'domain for sale') OR contains(body, 'domain parking') THEN 'Parked5'
        ELSE 'Not Parked' END AS parked
FROM {terms.FETCHES} WHERE error_kind IS NULL"""


def page_translation(spark: SparkSession, folder: str) -> DataFrame:
    """Look up each page's language and English text in the stored translation service responses."""
    tables = Tables(spark, folder)
    return pages.with_translation(
        pages.distinct_pages(tables.http_responses, "domain", "text"),
        tables.translations,
    )


def page_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each fetch: status, title, description, parking label, language and English text."""
    tables = Tables(spark, folder)
    language_profiles = language.build_language_profiles(tables.translations)
    parsed_fetches = materialize(
        pages.describe_fetches(tables.http_responses).distinct(), "described"
    )
    return pages.complete_summaries(
        parsed_fetches, tables.translations, language_profiles
    )


def summarize_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Append the summary of each fetch to a new summary table."""
    tables = Tables(spark, folder)
    summaries_path = new_scratch_path(spark, "summaries")
    crawl.summarize_pages(tables.http_responses, tables.translations, summaries_path)
    return crawl.open_summary_table(spark, summaries_path).read().drop("month")


def translation_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct page texts that still need to be sent to the translation service."""
    tables = Tables(spark, folder)
    return pages.translation_backlog(tables.http_responses, tables.translations)


def build_language_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Derive and store per-language token weights from the labelled page texts."""
    return store_language_profiles(
        Tables(spark, folder).translations, new_scratch_path(spark, "languages")
    )


BUILD_LANGUAGE_PROFILES_SQL = r"""
SELECT lang, token, count(*) AS texts,
    (1000000 * count(*) // sum(count(*)) OVER (PARTITION BY token))::BIGINT AS weight
FROM (SELECT DISTINCT text, language AS lang, unnest(regexp_extract_all(text, '\pL+')) AS token
      FROM translations WHERE language IS NOT NULL)
GROUP BY lang, token QUALIFY texts >= 2"""


def crawl_retry_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Return domains whose latest home page fetch failed, with their consecutive failure counts."""
    return reports.build_retry_queue(Tables(spark, folder).http_responses)


CRAWL_RETRY_QUEUE_SQL = f"""
SELECT domain, count(*) AS attempts, count(*) FILTER (failing) AS failures_in_a_row,
    min(fetched_at) FILTER (failing) AS failing_since,
    last(error_kind ORDER BY fetched_at, fetch_id) AS last_error_kind,
    max(fetched_at) AS last_attempt_at, max(fetched_at) FILTER (error_kind IS NULL) AS last_success_at
FROM (SELECT *, bool_and(error_kind IS NOT NULL)
    OVER (PARTITION BY domain ORDER BY fetched_at DESC, fetch_id DESC) AS failing
      FROM {terms.FETCHES} WHERE domain IS NOT NULL)
GROUP BY domain HAVING bool_or(failing)"""


def parking_signal_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the two DNS-based parking rule sets with the home page parking labels."""
    tables = Tables(spark, folder)
    return reports.compare_parking_labels(
        tables.current_profiles, tables.mx_status, tables.http_responses
    )


PARKING_SIGNAL_AGREEMENT_SQL = f"""
SELECT {CLEAN_PARKED} AS clean_rules, {REFRESH_PARKED} AS refresh_rules, coalesce(parked, 'No Page') AS page_label,
    count(*) AS domains
FROM {terms.CURRENT_PROFILES} LEFT JOIN {terms.PROVIDERS} m ON mx_key = mx_domain
LEFT JOIN {terms.first_row_per_key(f"({PAGE_PARKED_SQL})", "domain", "fetched_at DESC, fetch_id DESC")} USING (domain)
GROUP BY 1, 2, 3"""


def parking_rule_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Find DNS operators and IP addresses that mostly serve parking pages but are missed by the parking rules."""
    tables = Tables(spark, folder)
    return reports.find_parking_rule_candidates(
        tables.current_profiles, tables.http_responses, tables.suffixes
    )


PARKING_RULE_CANDIDATES_SQL = f"""
WITH profiles AS (
    SELECT *, {CLEAN_PARKED} OR {REFRESH_PARKED} AS flagged
    FROM (SELECT *, NULL AS mx_status_flag FROM {terms.CURRENT_PROFILES}) m),
labels AS {terms.first_row_per_key(f"({PAGE_PARKED_SQL} AND http_status = 200)", "domain", "fetched_at DESC, fetch_id DESC")},
servers AS (SELECT domain, unnest({terms.name_servers("ns")}) AS host FROM profiles),
uses AS (
    SELECT domain, 'a' AS "column", unnest({terms.addresses("a")}) AS value FROM profiles
    UNION SELECT domain, 'ns', registered_domain
    FROM servers JOIN {terms.split_hosts("SELECT host FROM servers")} USING (host) WHERE registered_domain <> '')
FROM (
    SELECT "column", value, count(*) AS domains, count(*) FILTER (NOT flagged) AS unflagged, count(parked) AS crawled,
        count(*) FILTER (parked <> 'Not Parked') AS parked
    FROM uses JOIN profiles USING (domain) LEFT JOIN labels USING (domain) GROUP BY 1, 2)
WHERE unflagged > 0 AND parked >= 3 AND parked >= crawled / 2"""


def shared_page_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Find page titles shared by many domains, which reveal parking templates and phishing kits."""
    tables = Tables(spark, folder)
    return reports.find_shared_titles(tables.http_responses, tables.threats)


def page_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Detect home pages whose title or parking label changed between crawls."""
    return reports.detect_page_changes(Tables(spark, folder).http_responses)


def build_site_directory(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Write each domain's decision, home page summary and reachability to a single table."""
    tables = Tables(spark, folder)
    output_path = new_scratch_path(spark, "directory")
    domains = enrich_domains(tables.dns_profiles, tables.lookups, as_of.date())
    return directory.build_site_directory(
        domains, tables.http_responses, tables.translations, output_path
    )
