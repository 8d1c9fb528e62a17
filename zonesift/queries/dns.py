"""Queries that derive DNS questions, profile columns and full profiles from the resolver log."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from zonesift.functions import records
from zonesift.operators.answers import answers_of_type, latest_answers
from zonesift.operators.feed import distinct_domains
from zonesift.operators.profiles import (
    CLEAN_LAYOUT,
    DAILY_LAYOUT,
    REFRESH_LAYOUT,
    ScanLayout,
    attach_profiles,
    profile_domains,
    resolve_columns,
)
from zonesift.operators.questions import build_scan_questions
from zonesift.plans.scan import LayoutName, build_profiles
from zonesift.queries import AS_OF, terms
from zonesift.sources.scratch import new_scratch_path
from zonesift.sources.tables import Tables

_MAIL_COLUMNS = (
    "mail_a",
    "mail_mx",
    "mail_mx_domain",
    "mail_mx_suffix",
    "mail_spf",
    "mail_dmarc",
    "mail_ptr",
)


def _mx_list_sql(records_expr: str) -> str:
    entry_sql = "split_part(r, ' ', 1) || ': ' || rtrim(split_part(r, ' ', 2), '.')"
    return f"trim(lower(array_to_string([{entry_sql} FOR r IN {records_expr}], ', ')), ' ')"


def _resolved_profiles_sql(
    columns: Sequence[str], no_spf: str = "None", no_dmarc: str = "None"
) -> str:
    """Build SQL that resolves profile columns for the feed domains, using one left join per DNS question."""

    def join_sql(alias: str, qtype: str, qname: str) -> str:
        return f"LEFT JOIN answers {alias} ON {alias}.qtype = '{qtype}' AND {alias}.qname = {qname}"

    def hosts_sql(alias: str) -> str:
        return f"array_to_string([rtrim(r, '.') FOR r IN {alias}.records], ', ')"

    def addresses_sql(alias: str) -> str:
        return f"coalesce(array_to_string({alias}.records, ', '), 'None')"

    def ptr_sql(alias: str, condition: str) -> str:
        return f"CASE WHEN {alias}.qname IS NULL THEN 'None' WHEN {condition} THEN rtrim(p{alias}.records[-1], '.') END"

    def policy_sql(alias: str, mx_alias: str, keyword: str, default: str) -> str:
        last_match = f"""trim([r FOR r IN {alias}.records IF contains(lower(r), '{keyword}')][-1], '"')"""
        is_unanswered = f"{mx_alias}.qname IS NULL OR {alias}.qname IS NULL"
        return f"CASE WHEN {is_unanswered} THEN 'None' ELSE coalesce({last_match}, '{default}') END"

    return f"""
    WITH answers AS {terms.ANSWERS}, names AS {terms.NAMES},
    parts AS {terms.split_hosts("FROM names UNION SELECT lower(split_part(records[1], ' ', 2)) FROM answers")}
    SELECT domain, {", ".join(columns)} FROM (
        SELECT domain, coalesce({hosts_sql("n")}, 'No Result') AS ns, coalesce({hosts_sql("n")}, 'error') AS ns1,
            {terms.last_label("own.public_suffix")} AS suffix, own.public_suffix AS whole_suffix,
            {addresses_sql("d")} AS a, {terms.address_number("d.records[1]")} AS ip_int, {ptr_sql("d", "true")} AS ptr,
            coalesce(lower({hosts_sql("c")}), 'none') AS cname, coalesce({_mx_list_sql("x.records")}, 'None') AS mx,
            xp.registered_domain AS mx_domain, xp.public_suffix AS mx_suffix,
            {policy_sql("t", "x", "spf", no_spf)} AS spf, {policy_sql("dm", "x", "dmarc", no_dmarc)} AS dmarc,
            coalesce(CASE WHEN x.qname IS NOT NULL THEN b.records[-1] END, 'None') AS bimi,
            {addresses_sql("w")} AS www, {ptr_sql("w", "len(w.records) = 1")} AS www_ptr,
            coalesce(lower({hosts_sql("wc")}), 'none') AS www_cname,
            {addresses_sql("m")} AS mail_a, coalesce({_mx_list_sql("mm.records")}, 'None') AS mail_mx,
            mp.registered_domain AS mail_mx_domain, mp.public_suffix AS mail_mx_suffix,
            {policy_sql("mt", "mm", "spf", no_spf)} AS mail_spf, {policy_sql("md", "mm", "dmarc", no_dmarc)} AS mail_dmarc,
            {ptr_sql("m", "len(m.records) = 1")} AS mail_ptr
        FROM names
        {join_sql("n", "NS", "domain")} {join_sql("d", "A", "domain")} {join_sql("c", "CNAME", "domain")}
        {join_sql("x", "MX", "domain")} {join_sql("t", "TXT", "domain")} {join_sql("dm", "TXT", "'_dmarc.' || domain")}
        {join_sql("b", "TXT", "'default._bimi.' || domain")}
        {join_sql("w", "A", "'www.' || domain")} {join_sql("wc", "CNAME", "'www.' || domain")}
        {join_sql("m", "A", "'mail.' || domain")} {join_sql("mm", "MX", "'mail.' || domain")}
        {join_sql("mt", "TXT", "'mail.' || domain")} {join_sql("md", "TXT", "'_dmarc.mail.' || domain")}
        {" ".join(join_sql(f"p{alias}", "PTR", terms.reverse_dns_name(f"{alias}.records[1]")) for alias in "dwm")}
        LEFT JOIN parts own ON own.host = domain
        LEFT JOIN parts xp ON xp.host = lower(string_split(x.records[1], ' ')[2])
        LEFT JOIN parts mp ON mp.host = lower(string_split(mm.records[1], ' ')[2]))"""


def _feed_layout_sql(layout: ScanLayout, profiles_sql: str) -> str:
    return f"""
    SELECT row_id, {", ".join(layout.schema.names)} FROM {terms.FEED_ROWS}
    LEFT JOIN (SELECT *, {terms.AS_OF_TIMESTAMP} AS refresh_date FROM ({profiles_sql})) USING (domain)"""


def _build_stored_profiles(
    spark: SparkSession, folder: str, as_of: datetime, layout: LayoutName
) -> DataFrame:
    tables = Tables(spark, folder)
    output_path = new_scratch_path(spark, "profiles")
    return build_profiles(
        tables.domain_feed,
        tables.dns_answers,
        tables.suffixes,
        output_path,
        as_of,
        layout,
    )


def dns_profile_clean(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Build and write the 23-column DNS profile for each domain in the feed."""
    return _build_stored_profiles(spark, folder, as_of, "clean")


DNS_PROFILE_CLEAN_SQL = _resolved_profiles_sql(
    [*CLEAN_LAYOUT.resolved_columns, f"{terms.AS_OF_TIMESTAMP} AS refresh_date"]
)


def dns_profile_daily(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Write each feed row with its DNS profile, keeping both the feed's name servers and the resolved ones."""
    return _build_stored_profiles(spark, folder, as_of, "daily")


DNS_PROFILE_DAILY_SQL = _feed_layout_sql(
    DAILY_LAYOUT,
    _resolved_profiles_sql(
        [
            "whole_suffix AS suffix" if name == "suffix" else name
            for name in DAILY_LAYOUT.resolved_columns
        ]
    ),
)


def dns_profile_refresh(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Write each feed row in the refresh layout, which adds BIMI and distinguishes missing policies from failed lookups."""
    return _build_stored_profiles(spark, folder, as_of, "refresh")


DNS_PROFILE_REFRESH_SQL = _feed_layout_sql(
    REFRESH_LAYOUT,
    _resolved_profiles_sql(REFRESH_LAYOUT.resolved_columns, "No SPF", "No DMARC"),
)


def dns_profile(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """Return the rows of ``dns_profile_clean`` without writing them, for use in downstream queries."""
    tables = Tables(spark, folder)
    return profile_domains(
        tables.domain_feed, tables.dns_answers, tables.suffixes, as_of
    )


DNS_PROFILE_SQL = DNS_PROFILE_CLEAN_SQL


def _resolve_profile_columns(
    spark: SparkSession, folder: str, *columns: str
) -> DataFrame:
    tables = Tables(spark, folder)
    return resolve_columns(
        distinct_domains(tables.domain_feed),
        tables.dns_answers,
        tables.suffixes,
        columns,
    )


def dns_a(spark: SparkSession, folder: str) -> DataFrame:
    """Return each domain's A records and its first IP address as an integer."""
    return _resolve_profile_columns(spark, folder, "a", "ip_int")


DNS_A_SQL = _resolved_profiles_sql(["a", "ip_int"])


def dns_ns(spark: SparkSession, folder: str) -> DataFrame:
    """Return each domain's name servers, preserving case."""
    return _resolve_profile_columns(spark, folder, "ns")


DNS_NS_SQL = _resolved_profiles_sql(["ns"])


def dns_cname(spark: SparkSession, folder: str) -> DataFrame:
    """Return each domain's CNAME target."""
    return _resolve_profile_columns(spark, folder, "cname")


DNS_CNAME_SQL = _resolved_profiles_sql(["cname"])


def dns_mx(spark: SparkSession, folder: str) -> DataFrame:
    """Return each domain's MX records, with the registered domain and public suffix of the first listed host."""
    return _resolve_profile_columns(spark, folder, "mx", "mx_domain", "mx_suffix")


DNS_MX_SQL = _resolved_profiles_sql(["mx", "mx_domain", "mx_suffix"])


def dns_ptr(spark: SparkSession, folder: str) -> DataFrame:
    """Return the PTR record for each domain's first IP address."""
    return _resolve_profile_columns(spark, folder, "ptr")


DNS_PTR_SQL = _resolved_profiles_sql(["ptr"])


def dns_spf(spark: SparkSession, folder: str) -> DataFrame:
    """Return the SPF record for each domain that has an MX record."""
    return _resolve_profile_columns(spark, folder, "spf")


DNS_SPF_SQL = _resolved_profiles_sql(["spf"])


def dns_dmarc(spark: SparkSession, folder: str) -> DataFrame:
    """Return the DMARC record for each domain that has an MX record."""
    return _resolve_profile_columns(spark, folder, "dmarc")


DNS_DMARC_SQL = _resolved_profiles_sql(["dmarc"])


def dns_bimi(spark: SparkSession, folder: str) -> DataFrame:
    """Return the BIMI record for each domain that has an MX record."""
    return _resolve_profile_columns(spark, folder, "bimi")


DNS_BIMI_SQL = _resolved_profiles_sql(["bimi"])


def dns_www(spark: SparkSession, folder: str) -> DataFrame:
    """Return the A, PTR and CNAME records for each domain's ``www.`` host."""
    return _resolve_profile_columns(spark, folder, "www", "www_ptr", "www_cname")


DNS_WWW_SQL = _resolved_profiles_sql(["www", "www_ptr", "www_cname"])


def dns_mail(spark: SparkSession, folder: str) -> DataFrame:
    """Return the seven profile columns for each domain's ``mail.`` host."""
    return _resolve_profile_columns(spark, folder, *_MAIL_COLUMNS)


DNS_MAIL_SQL = _resolved_profiles_sql(_MAIL_COLUMNS)


def dns_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct DNS questions needed to scan the feed, with follow-ups only where first-round answers require them."""
    tables = Tables(spark, folder)
    return build_scan_questions(
        distinct_domains(tables.domain_feed), tables.dns_answers
    )


OPENING_QUESTIONS = f"""(
    SELECT domain, domain AS qname, unnest(['NS', 'A', 'CNAME', 'MX']) AS qtype FROM {terms.NAMES}
    UNION ALL SELECT domain, 'www.' || domain, unnest(['A', 'CNAME']) FROM {terms.NAMES}
    UNION ALL SELECT domain, 'mail.' || domain, unnest(['A', 'MX']) FROM {terms.NAMES})"""

DNS_QUESTIONS_SQL = f"""
WITH answers AS {terms.ANSWERS}, opening AS {OPENING_QUESTIONS},
answered AS (FROM opening JOIN answers USING (qname, qtype)),
asked AS (
    SELECT *, 1 AS round_no FROM opening
    UNION ALL SELECT domain, {terms.reverse_dns_name("records[1]")}, 'PTR', 2 FROM answered
        WHERE qtype = 'A' AND (qname = domain OR len(records) = 1)
    UNION ALL SELECT domain, unnest([qname, '_dmarc.' || qname]), 'TXT', 2 FROM answered WHERE qtype = 'MX')
SELECT qname, qtype, round_no, count(DISTINCT domain) AS domains, bool_or(records IS NOT NULL) AS answered
FROM asked LEFT JOIN answers USING (qname, qtype) GROUP BY qname, qtype, round_no"""


def format_records(spark: SparkSession, folder: str) -> DataFrame:
    """Format the records of each DNS answer as a comma-separated string."""
    return latest_answers(Tables(spark, folder).dns_answers).withColumn(
        "records", records.format_records("records")
    )


FORMAT_RECORDS_SQL = f"SELECT qname, qtype, array_to_string(records, ', ') AS records FROM {terms.ANSWERS}"


def format_mx(spark: SparkSession, folder: str) -> DataFrame:
    """Format each MX answer as a comma-separated string of ``preference: host`` pairs."""
    mx_answers_df = answers_of_type(Tables(spark, folder).dns_answers, "MX")
    return mx_answers_df.select("qname", records.format_mx("records").alias("mx"))


FORMAT_MX_SQL = f"SELECT qname, {_mx_list_sql('records')} AS mx FROM {terms.ANSWERS} WHERE qtype = 'MX'"


def join_feed_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Left join each feed row to the latest stored profile on the normalized domain."""
    tables = Tables(spark, folder)
    profiles_df = tables.current_profiles.select(
        "domain", "profile_id", "a", "mx", "refresh_date"
    )
    return attach_profiles(
        tables.domain_feed.select("domain", "row_id", "ns", "ip"), profiles_df
    )


JOIN_FEED_PROFILE_SQL = f"""
SELECT {terms.normal("f.domain")} AS domain, row_id, f.ns, f.ip, profile_id, a, mx, refresh_date
FROM domain_feed f LEFT JOIN {terms.CURRENT_PROFILES} p ON p.domain = {terms.normal("f.domain")}"""
