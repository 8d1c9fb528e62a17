"""Queries that build, publish and serve the domain table, and evaluate its rules individually."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession

from zonesift.functions import flags
from zonesift.operators import dedup, enrichment, serving
from zonesift.plans import chain, publish
from zonesift.plans.enrich import build_domain_table, store_by_domain
from zonesift.queries import AS_OF, terms
from zonesift.queries.dns import DNS_PROFILE_CLEAN_SQL
from zonesift.queries.lookups import OVERRIDDEN_ATTRIBUTES
from zonesift.reports import decisions
from zonesift.schemas import (
    DOMAIN_TABLE_SCHEMA,
    PROFILE_SCHEMA,
    SERVING_COLUMNS,
    conform_to_schema,
)
from zonesift.sources.scratch import create_scratch_dir, new_scratch_path
from zonesift.sources.tables import Tables

CLEAN_PARKED = """coalesce(m.mx_status_flag = 'Parked Domain' OR www_cname LIKE '%parking%'
    OR regexp_matches(ptr, 'parked|parking') OR regexp_matches(ns, 'park|sedo|bodis'), false)"""
REFRESH_PARKED = """coalesce(m.mx_status_flag = 'Parked Domain' OR www_cname LIKE '%park%'
    OR regexp_matches(ns, 'cashparking[.]com|sedo|bodis')
    OR contains(a, '3.33.130.190') OR contains(a, '13.248.213.45'), false)"""
_BAD_STATUS = f"mx_status_flag IN {flags.REJECTING_STATUSES}"


def domain_table_sql(
    profiles: str = terms.CURRENT_PROFILES,
    parked: str = CLEAN_PARKED,
    with_threats: bool = True,
) -> str:
    """Build the domain table SQL from a ``profiles`` subquery, which must return one row per domain."""
    return f"""
    WITH profiles AS {profiles},
    joined AS (
        SELECT p.*, tld_country, tld_manager, isp, isp_country, {OVERRIDDEN_ATTRIBUTES}, wm_country, wm_group,
            mx_domain IS NOT NULL OR mail_mx_domain IS NOT NULL OR ptr IS NOT NULL AS is_mailable,
            coalesce(m.is_disposable, 0) <> 0 AS is_disposable, coalesce(m.is_known_mbp, 0) <> 0 AS is_known_mbp,
            {with_threats} AND p.domain IN {terms.PHISHING} AS is_phishing,
            {with_threats} AND p.domain IN {terms.MALWARE} AS is_malware,
            coalesce(w.is_webmail, 0) <> 0 AS is_webmail, r.top_domain_rank, create_date,
            nullif(coalesce(spf, ''), 'None') = 'v=spf1 -all' AS is_spf_block, {parked} AS is_parked,
            coalesce({terms.AS_OF_DATE} - create_date::DATE < 31, false) AS is_new_domain
        FROM profiles p
        LEFT JOIN {terms.EARLIEST_CREATE_DATES} USING (domain)
        LEFT JOIN {terms.TOP_RANKS} r USING (domain)
        LEFT JOIN {terms.WEBMAIL} w USING (domain)
        LEFT JOIN {terms.PROVIDERS} m ON m.mx_key = mx_domain
        LEFT JOIN {terms.MX_SUFFIX_OVERRIDES} o ON o.mx_key = mx_suffix
        LEFT JOIN {terms.TLDS} ON tld1 = suffix
        LEFT JOIN {terms.match_ip_ranges("SELECT ip_int FROM profiles")} USING (ip_int))
    SELECT {", ".join(DOMAIN_TABLE_SCHEMA.names[:-1])},
        ({_BAD_STATUS} OR {" OR ".join(flags.REJECTING_FLAGS)}) IS NOT TRUE AS decision_flag
    FROM joined"""


def enrich_domains(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Build and write the 44-column domain table: profiles enriched from nine lookups, with flags and a decision."""
    tables = Tables(spark, folder)
    return build_domain_table(
        tables.dns_profiles,
        tables.lookups,
        new_scratch_path(spark, "domains"),
        as_of.date(),
    )


ENRICH_DOMAINS_SQL = domain_table_sql()


def _build_domain_table(tables: Tables, as_of: datetime) -> DataFrame:
    return enrichment.enrich_domains(tables.dns_profiles, tables.lookups, as_of.date())


def _build_decisions(tables: Tables) -> DataFrame:
    """Build only the part of the domain table needed for the decision, to avoid reading the other lookups."""
    return enrichment.with_decision_flag(
        tables.current_profiles, tables.decision_lookups
    )


def refresh_shards(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Build the domain table from refresh scans only, with corrected suffixes and the refresh parking rules."""
    tables = Tables(spark, folder)
    return enrichment.enrich_refresh(
        tables.dns_profiles.filter("layout = 'refresh'"), tables.lookups, as_of.date()
    )


_REFRESH_SCANS = f"""(
    SELECT * REPLACE ({terms.last_label("suffix")} AS suffix) FROM dns_profiles WHERE layout = 'refresh')"""
REFRESH_SHARDS_SQL = domain_table_sql(terms.current(_REFRESH_SCANS), REFRESH_PARKED)


def feed_to_decision(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run the end-to-end pipeline, from feed domains and DNS answers to published accept/reject decisions."""
    tables = Tables(spark, folder)
    work_dir = create_scratch_dir(spark, "chain")
    published_table = publish.stored_domain_table(spark, f"{work_dir}/published")
    return chain.run_pipeline(
        tables.domain_feed,
        tables.dns_answers,
        tables.suffixes,
        tables.lookups,
        work_dir,
        published_table,
        as_of,
    )


FEED_TO_DECISION_SQL = domain_table_sql(f"({DNS_PROFILE_CLEAN_SQL})")


def lookup_domains(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Look up each listed domain in the stored domain table, returning its record or marking it as not found."""
    requests_df = Tables(spark, folder).domain_lists.select("entry_id", "domain")
    published_table = publish.stored_domain_table(
        spark, new_scratch_path(spark, "published")
    )
    published_table.replace(enrich_domains(spark, folder, as_of))
    return publish.look_up(published_table, names=requests_df)


_JSON_STAMPS = ", ".join(
    f"strftime({name}, '%Y-%m-%dT%H:%M:%S.%f') AS {name}"
    for name in ("create_date", "refresh_date")
)
LOOKUP_DOMAINS_SQL = f"""
WITH published AS ({ENRICH_DOMAINS_SQL}),
records AS (SELECT domain, to_json(t)::VARCHAR AS record FROM (SELECT * REPLACE ({_JSON_STAMPS}) FROM published) t)
SELECT entry_id, domain, record IS NOT NULL AS found, decision_flag, mbp, isp, refresh_date, record
FROM domain_lists LEFT JOIN published USING (domain) LEFT JOIN records USING (domain)"""


def serving_view(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Project the domain table onto the lookup service's 41-column schema."""
    return serving.serving_view(_build_domain_table(Tables(spark, folder), as_of))


SERVING_VIEW_SQL = f"""
SELECT {", ".join(SERVING_COLUMNS)} FROM (
    SELECT *, is_mailable AS mailable, is_disposable AS disposable, is_known_mbp AS known_mbp,
        is_phishing AS phishing, is_spf_block AS spf_block, is_new_domain AS age_flag, is_parked AS parked_flag,
        {terms.is_present("mx")} AS mx_present, {terms.is_present("spf")} AS spf_present,
        {terms.is_present("dmarc")} AS dmarc_present
    FROM ({ENRICH_DOMAINS_SQL}))"""


def screen_contact_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each contact email in the feed against the domain table's decision for its domain."""
    tables = Tables(spark, folder)
    decisions_df = enrichment.fill_null_flags(
        enrichment.join_webmail(_build_decisions(tables), tables.webmail)
    )
    emails_df = (
        tables.domain_feed.filter("email IS NOT NULL")
        .select("row_id", "email")
        .distinct()
    )
    return serving.validate_emails(emails_df, decisions_df)


SCREEN_CONTACT_EMAILS_SQL = f"""
WITH parts AS (SELECT DISTINCT row_id, email, string_split(trim(email, ' '), '@') AS p
    FROM domain_feed WHERE email IS NOT NULL),
parsed AS (
    SELECT row_id, email, CASE WHEN len(p) = 2 AND NOT contains(trim(email, ' '), ' ') AND p[1] <> ''
        THEN nullif({terms.host("p[2]")}, '') END AS email_domain
    FROM parts)
SELECT parsed.*, CASE WHEN email_domain IS NULL THEN 'malformed' WHEN domain IS NULL THEN 'unknown'
    WHEN decision_flag THEN 'accept' ELSE 'reject' END AS verdict, is_mailable, is_webmail, is_disposable
FROM parsed LEFT JOIN ({ENRICH_DOMAINS_SQL}) ON domain = email_domain"""


def rejection_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Count the domains rejected by each rule, and those for which it is the only rejection reason."""
    tables = Tables(spark, folder)
    return decisions.count_rejection_reasons(
        enrichment.join_top_rank(_build_decisions(tables), tables.top_1m)
    )


REJECTION_REASONS_SQL = f"""
WITH published AS ({ENRICH_DOMAINS_SQL}),
reasons AS (
    SELECT domain, top_domain_rank, 'status: ' || mx_status_flag AS reason FROM published WHERE {_BAD_STATUS}
    {" ".join(f"UNION ALL SELECT domain, top_domain_rank, '{flag[3:]}' FROM published WHERE {flag}"
        for flag in flags.REJECTING_FLAGS)})
SELECT reason, count(*) AS domains, count(*) FILTER (n = 1) AS sole_domains, count(top_domain_rank) AS ranked_domains,
    count(*) / (SELECT count(*) FROM published WHERE NOT decision_flag) AS share
FROM (SELECT *, count(*) OVER (PARTITION BY domain) AS n FROM reasons) GROUP BY reason"""


def decision_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the domains whose decision changed in the latest scan, with the reasons."""
    tables = Tables(spark, folder)
    return decisions.find_decision_changes(tables.dns_profiles, tables.decision_lookups)


def _scan_decisions_sql(place: int) -> str:
    scans_sql = f"""(
        FROM (SELECT DISTINCT * FROM dns_profiles WHERE refresh_date IS NOT NULL)
        QUALIFY row_number() OVER (PARTITION BY domain ORDER BY refresh_date DESC, profile_id DESC) = {place})"""
    flag_reasons_sql = ", ".join(
        f"CASE WHEN {flag} THEN '{flag[3:]}' END" for flag in flags.REJECTING_FLAGS
    )
    status_reason_sql = f"CASE WHEN {_BAD_STATUS} THEN 'status: ' || mx_status_flag END"
    return f"(SELECT *, concat_ws(', ', {flag_reasons_sql}, {status_reason_sql}) AS reasons FROM ({domain_table_sql(scans_sql)}))"


DECISION_CHANGES_SQL = f"""
SELECT domain, o.refresh_date AS previous_refresh, n.refresh_date, o.decision_flag AS old_decision,
    n.decision_flag AS new_decision, o.reasons || n.reasons AS reasons
FROM {_scan_decisions_sql(2)} o JOIN {_scan_decisions_sql(1)} n USING (domain) WHERE old_decision <> new_decision"""


def _select_flag(df: DataFrame, name: str, flag: Column) -> DataFrame:
    return df.select("domain", flag.alias(name))


def flag_spf_block(spark: SparkSession, folder: str) -> DataFrame:
    """Flag domains whose SPF record rejects all senders."""
    return _select_flag(
        Tables(spark, folder).current_profiles, "is_spf_block", flags.is_spf_block()
    )


FLAG_SPF_BLOCK_SQL = f"SELECT domain, is_spf_block FROM ({ENRICH_DOMAINS_SQL})"


def _compute_parked_flag(tables: Tables, rules: flags.ParkingRules) -> DataFrame:
    enriched_df = enrichment.join_mx_status(tables.current_profiles, tables.mx_status)
    return _select_flag(enriched_df, "is_parked", flags.is_parked(rules))


def flag_parked(spark: SparkSession, folder: str) -> DataFrame:
    """Flag parked domains using the full-scan rules."""
    return _compute_parked_flag(Tables(spark, folder), flags.CLEAN_PARKING)


FLAG_PARKED_SQL = f"SELECT domain, is_parked FROM ({ENRICH_DOMAINS_SQL})"


def flag_parked_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Flag parked domains using the refresh-scan rules."""
    return _compute_parked_flag(Tables(spark, folder), flags.REFRESH_PARKING)


FLAG_PARKED_REFRESH_SQL = (
    f"SELECT domain, is_parked FROM ({domain_table_sql(parked=REFRESH_PARKED)})"
)


def flag_new_domain(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Flag domains created within the last month."""
    tables = Tables(spark, folder)
    enriched_df = enrichment.join_create_date(
        tables.current_profiles, tables.create_dates
    )
    return _select_flag(enriched_df, "is_new_domain", flags.is_new_domain(as_of.date()))


FLAG_NEW_DOMAIN_SQL = f"SELECT domain, is_new_domain FROM ({ENRICH_DOMAINS_SQL})"


def flag_mailable(spark: SparkSession, folder: str) -> DataFrame:
    """Flag domains that are considered mailable."""
    return _select_flag(
        Tables(spark, folder).current_profiles, "is_mailable", flags.is_mailable()
    )


FLAG_MAILABLE_SQL = f"SELECT domain, is_mailable FROM ({ENRICH_DOMAINS_SQL})"


def flag_decision(spark: SparkSession, folder: str) -> DataFrame:
    """Return each domain's decision flag, which is true if the domain is accepted."""
    return _build_decisions(Tables(spark, folder)).select("domain", "decision_flag")


FLAG_DECISION_SQL = f"SELECT domain, decision_flag FROM ({ENRICH_DOMAINS_SQL})"


def dedup_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the batches in a bucketed table to one full 23-column profile per domain, breaking ties by column values."""
    scans_df = Tables(spark, folder).dns_profiles
    table_path = new_scratch_path(spark, "scans")
    for batch_filter in ("layout != 'daily'", "layout = 'daily'"):
        bucketed_df = store_by_domain(
            conform_to_schema(scans_df.filter(batch_filter), PROFILE_SCHEMA), table_path
        )
    return dedup.dedup_domains(bucketed_df)


DEDUP_DOMAINS_SQL = f"""
SELECT {", ".join(PROFILE_SCHEMA.names)}
FROM {terms.first_row_per_key("dns_profiles", "domain", f"refresh_date DESC NULLS LAST, {', '.join(PROFILE_SCHEMA.names)}")}"""
