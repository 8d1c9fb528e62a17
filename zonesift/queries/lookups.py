"""Queries that build and validate the lookup tables and join them to the DNS profiles."""

from pyspark.sql import DataFrame, SparkSession

from zonesift.operators import enrichment, ranges
from zonesift.operators.dedup import PROFILE_RECENCY
from zonesift.operators.lookups import cast_to_lookup_schema
from zonesift.plans.enrich import store_by_domain
from zonesift.plans.lookups import write_create_dates
from zonesift.queries import terms
from zonesift.reports import lookups as reports
from zonesift.sources.scratch import new_scratch_path
from zonesift.sources.tables import Tables


def build_phishing(spark: SparkSession, folder: str) -> DataFrame:
    """Return the registered domains that the phishing list flags at the domain level."""
    return Tables(spark, folder).phishing_domains


BUILD_PHISHING_SQL = f"SELECT domain, true AS is_phishing FROM {terms.PHISHING}"


def build_malware(spark: SparkSession, folder: str) -> DataFrame:
    """Return the registered domains that the malware list flags at the domain level."""
    return Tables(spark, folder).malware_domains


BUILD_MALWARE_SQL = f"SELECT domain, true AS is_malware FROM {terms.MALWARE}"


def _usage_count_sql(profile_column: str, key: str) -> str:
    return f"(SELECT count(*) FROM {terms.CURRENT_PROFILES} WHERE {profile_column} = {key}) AS domains"


def build_mx_status(spark: SparkSession, folder: str) -> DataFrame:
    """Build the mail provider lookup with boolean flags and a count of matching domains per entry."""
    tables = Tables(spark, folder)
    return reports.with_usage_count(
        tables.mx_status, "mx_domain", tables.current_profiles, "mx_domain"
    )


_PROVIDER_FLAGS = ", ".join(
    f"{flag} <> 0 AS {flag}"
    for flag in ("is_mailable", "is_disposable", "is_known_mbp")
)
BUILD_MX_STATUS_SQL = f"""
SELECT entry_id, mx_key AS mx_domain, mbp, type, country, mx_status_flag, {_PROVIDER_FLAGS},
    {_usage_count_sql("mx_domain", "mx_key")}
FROM mx_lookup WHERE kind = 'provider'"""


def build_mx_suffix(spark: SparkSession, folder: str) -> DataFrame:
    """Build the lookup of provider attributes by MX suffix, with a count of matching domains per entry."""
    tables = Tables(spark, folder)
    return reports.with_usage_count(
        tables.mx_suffix, "suffix", tables.current_profiles, "mx_suffix"
    )


BUILD_MX_SUFFIX_SQL = f"""
SELECT entry_id, mx_key AS suffix, mbp, type, country, mx_status_flag, {_usage_count_sql("mx_suffix", "mx_key")}
FROM mx_lookup WHERE kind = 'suffix'"""


def build_webmail(spark: SparkSession, folder: str) -> DataFrame:
    """Build the webmail lookup with a boolean ``is_webmail`` flag."""
    return Tables(spark, folder).webmail


BUILD_WEBMAIL_SQL = """
SELECT entry_id, domain, wm_country, wm_group, is_webmail <> 0 AS is_webmail
FROM domain_lists WHERE list_name = 'webmail'"""


def build_asn_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Build the ASN range lookup with each range's ISP and the number of domains assigned to it by IP address."""
    tables = Tables(spark, folder)
    profile_ranges = ranges.join_owner_range(tables.current_profiles, tables.asn_ranges)
    return reports.with_usage_count(
        cast_to_lookup_schema(tables.asn_ranges, "asn_ip4"),
        "range_id",
        profile_ranges,
        "range_id",
    )


BUILD_ASN_RANGES_SQL = f"""
SELECT r.*, count(domain) AS domains FROM asn_ranges r
LEFT JOIN {terms.match_ip_ranges("SELECT ip_int FROM dns_profiles")} USING (range_id) LEFT JOIN {terms.CURRENT_PROFILES} USING (ip_int)
GROUP BY ALL"""


def build_tld(spark: SparkSession, folder: str) -> DataFrame:
    """Build the TLD lookup with the country, manager and count of matching domains per entry."""
    tables = Tables(spark, folder)
    return reports.with_usage_count(
        cast_to_lookup_schema(tables.tld_lookup, "tld_lookup"),
        "tld1",
        tables.current_profiles,
        "suffix",
    )


BUILD_TLD_SQL = f"SELECT entry_id, tld1, tld_country, tld_manager, {_usage_count_sql('suffix', 'tld1')} FROM tld_lookup"


def build_top_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Build the domain popularity rank lookup."""
    return Tables(spark, folder).top_1m


BUILD_TOP_RANKS_SQL = (
    "SELECT top_domain_rank, domain FROM domain_lists WHERE list_name = 'top'"
)


def build_create_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the earliest known creation date for each domain."""
    return Tables(spark, folder).create_date


BUILD_CREATE_DATES_SQL = f"SELECT * FROM {terms.EARLIEST_CREATE_DATES}"


def lookup_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate lookup keys, which would cause join fan-out or make enrichment ambiguous."""
    tables = Tables(spark, folder)

    def get_mx_entries(kind: str) -> DataFrame:
        return tables.mx_lookup.filter(tables.mx_lookup.kind == kind).drop(
            "entry_id", "kind"
        )

    lookups = {
        "tld_lookup": (tables.tld_lookup.drop("entry_id"), "suffix"),
        "mx_status": (get_mx_entries("provider"), "mx_domain"),
        "mx_suffix": (get_mx_entries("suffix"), "mx_suffix"),
        "webmail": (
            tables.listed("webmail").select(
                "domain", "wm_country", "wm_group", "is_webmail"
            ),
            "domain",
        ),
        "top_1m": (tables.listed("top").select("domain", "top_domain_rank"), "domain"),
        "create_date": (tables.create_dates, "domain"),
    }
    return reports.lookup_conflicts(lookups, tables.current_profiles)


_MAIL_VALUES = (
    "mbp, type, country, mx_status_flag, is_mailable, is_disposable, is_known_mbp"
)
LOOKUP_CONFLICTS_SQL = f"WITH profiles AS {terms.CURRENT_PROFILES} " + " UNION ALL ".join(
    f"""SELECT '{name}' AS lookup, *, (SELECT count(*) FROM profiles WHERE {column} = lookup_key) AS domains_affected
    FROM (SELECT {key} AS lookup_key, count(*) AS entries, count(DISTINCT row({values})) AS variants
          FROM {source} GROUP BY 1)
    WHERE lookup_key IS NOT NULL AND entries > 1"""
    for name, source, key, values, column in [
        ("tld_lookup", "tld_lookup", "tld1", "tld_country, tld_manager", "suffix"),
        (
            "mx_status",
            "mx_lookup WHERE kind = 'provider'",
            "mx_key",
            _MAIL_VALUES,
            "mx_domain",
        ),
        (
            "mx_suffix",
            "mx_lookup WHERE kind = 'suffix'",
            "mx_key",
            _MAIL_VALUES,
            "mx_suffix",
        ),
        (
            "webmail",
            "domain_lists WHERE list_name = 'webmail'",
            "domain",
            "wm_country, wm_group, is_webmail",
            "domain",
        ),
        (
            "top_1m",
            "domain_lists WHERE list_name = 'top'",
            "domain",
            "top_domain_rank",
            "domain",
        ),
        ("create_date", "create_dates", "domain", "create_date", "domain"),
    ]
)


def join_tld(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each domain with the country and manager of its suffix."""
    tables = Tables(spark, folder)
    return enrichment.join_tld(
        tables.current_profiles.select("suffix", "domain"), tables.tld_lookup
    )


JOIN_TLD_SQL = f"""
SELECT suffix, domain, tld_country, tld_manager FROM {terms.CURRENT_PROFILES} LEFT JOIN {terms.TLDS} ON tld1 = suffix"""


def match_longest_tld(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each domain with the country and manager of its longest suffix match in the TLD lookup."""
    tables = Tables(spark, folder)
    matched = enrichment.join_longest_tld(tables.current_profiles, tables.tld_lookup)
    return matched.select(
        "domain", "suffix", "matched_tld", "tld_country", "tld_manager"
    )


MATCH_LONGEST_TLD_SQL = f"""
SELECT domain, suffix, tld1 AS matched_tld, tld_country, tld_manager
FROM {terms.CURRENT_PROFILES} LEFT JOIN tld_lookup ON tld1 <> '' AND ends_with('.' || suffix, '.' || tld1)
QUALIFY row_number() OVER (PARTITION BY domain ORDER BY length(tld1) DESC, entry_id) = 1"""


def join_mx_status(spark: SparkSession, folder: str) -> DataFrame:
    """Left join each domain to the mail provider lookup on its MX domain."""
    tables = Tables(spark, folder)
    return enrichment.join_mx_status(
        tables.current_profiles.select("mx_domain", "domain"), tables.mx_status
    )


JOIN_MX_STATUS_SQL = f"""
SELECT mx_domain, domain, mbp, type, country, mx_status_flag, {_PROVIDER_FLAGS}
FROM {terms.CURRENT_PROFILES} LEFT JOIN {terms.PROVIDERS} ON mx_key = mx_domain"""


def default_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``join_mx_status`` result with flags defaulted to false for unmatched providers."""
    return enrichment.fill_null_flags(join_mx_status(spark, folder))


DEFAULT_FLAGS_SQL = f"""
SELECT * REPLACE (is_mailable IS TRUE AS is_mailable, is_disposable IS TRUE AS is_disposable,
    is_known_mbp IS TRUE AS is_known_mbp)
FROM ({JOIN_MX_STATUS_SQL})"""


def override_mx_suffix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each domain's provider attributes after applying MX suffix overrides."""
    tables = Tables(spark, folder)
    with_provider = enrichment.join_mx_status(tables.current_profiles, tables.mx_status)
    overridden = enrichment.override_by_mx_suffix(with_provider, tables.mx_suffix)
    return overridden.select("domain", *enrichment.PROVIDER_ATTRIBUTES)


OVERRIDDEN_ATTRIBUTES = ", ".join(
    f"CASE WHEN o.entry_id IS NULL THEN m.{name} ELSE o.{name} END AS {name}"
    for name in ("mx_status_flag", "mbp", "type", "country")
)
OVERRIDE_MX_SUFFIX_SQL = f"""
SELECT domain, {OVERRIDDEN_ATTRIBUTES} FROM {terms.CURRENT_PROFILES}
LEFT JOIN {terms.PROVIDERS} m ON m.mx_key = mx_domain LEFT JOIN {terms.MX_SUFFIX_OVERRIDES} o ON o.mx_key = mx_suffix"""


def _domains(tables: Tables) -> DataFrame:
    return tables.dns_profiles.select("domain").distinct()


_DOMAINS = "(SELECT DISTINCT domain FROM dns_profiles)"


def join_phishing(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each profiled domain is on the phishing list."""
    tables = Tables(spark, folder)
    return enrichment.flag_listed(_domains(tables), is_phishing=tables.phishing_domains)


JOIN_PHISHING_SQL = (
    f"SELECT domain, domain IN {terms.PHISHING} AS is_phishing FROM {_DOMAINS}"
)


def join_malware(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each profiled domain is on the malware list."""
    tables = Tables(spark, folder)
    return enrichment.flag_listed(_domains(tables), is_malware=tables.malware_domains)


JOIN_MALWARE_SQL = (
    f"SELECT domain, domain IN {terms.MALWARE} AS is_malware FROM {_DOMAINS}"
)


def join_webmail(spark: SparkSession, folder: str) -> DataFrame:
    """Left join each profiled domain to the webmail lookup."""
    tables = Tables(spark, folder)
    return enrichment.join_webmail(_domains(tables), tables.webmail)


JOIN_WEBMAIL_SQL = f"""
SELECT domain, wm_country, wm_group, is_webmail <> 0 AS is_webmail
FROM {_DOMAINS} LEFT JOIN {terms.WEBMAIL} USING (domain)"""


def join_top_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each profiled domain with its best popularity rank."""
    tables = Tables(spark, folder)
    return enrichment.join_top_rank(_domains(tables), tables.top_1m)


JOIN_TOP_RANK_SQL = (
    f"SELECT * FROM {_DOMAINS} LEFT JOIN {terms.TOP_RANKS} USING (domain)"
)


def join_create_date(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each profiled domain with its earliest creation date by writing and joining bucketed tables."""
    tables = Tables(spark, folder)
    scans = store_by_domain(
        tables.dns_profiles.select("domain", *PROFILE_RECENCY),
        new_scratch_path(spark, "scans"),
    )
    dates = write_create_dates(tables.create_date, new_scratch_path(spark, "dates"))
    return enrichment.join_create_date(scans.select("domain"), dates.read())


JOIN_CREATE_DATE_SQL = (
    f"SELECT * FROM {_DOMAINS} LEFT JOIN {terms.EARLIEST_CREATE_DATES} USING (domain)"
)


def join_asn_range(spark: SparkSession, folder: str) -> DataFrame:
    """Left join each DNS profile to the narrowest ASN range containing its IP address."""
    tables = Tables(spark, folder)
    return ranges.join_owner_range(
        tables.dns_profiles.select("profile_id", "ip_int"), tables.asn_ranges
    )


JOIN_ASN_RANGE_SQL = f"""
SELECT profile_id, ip_int, range_id, isp, isp_country
FROM dns_profiles LEFT JOIN {terms.match_ip_ranges("SELECT ip_int FROM dns_profiles")} USING (ip_int)"""


def match_address_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Left join each DNS profile to every ASN range containing its IP address, including overlapping ranges."""
    tables = Tables(spark, folder)
    profiles = tables.dns_profiles.select("profile_id", "domain", "ip_int").distinct()
    matches = ranges.join_containing_ranges(profiles, tables.asn_ranges)
    return matches.select(
        "profile_id", "range_id", "domain", "ip_int", "isp", "isp_country", "is_owner"
    )


MATCH_ADDRESS_RANGES_SQL = """
SELECT profile_id, range_id, domain, ip_int, isp, isp_country, range_id IS NOT NULL
    AND row_number() OVER (PARTITION BY profile_id ORDER BY end_int - start_int, range_id) = 1 AS is_owner
FROM (SELECT DISTINCT profile_id, domain, ip_int FROM dns_profiles)
LEFT JOIN asn_ranges ON ip_int BETWEEN start_int AND end_int"""


def flatten_address_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten overlapping ASN ranges into disjoint intervals so that each IP address maps to one ISP."""
    return ranges.flatten_ranges(Tables(spark, folder).asn_ranges)


FLATTEN_ADDRESS_RANGES_SQL = f"""
WITH borders AS (SELECT DISTINCT unnest([start_int, end_int + 1]) AS ip_int FROM asn_ranges WHERE start_int <= end_int),
turns AS (
    FROM borders LEFT JOIN {terms.match_ip_ranges("FROM borders")} USING (ip_int)
    QUALIFY range_id IS DISTINCT FROM lag(range_id) OVER (ORDER BY ip_int))
SELECT ip_int AS start_int, lead(ip_int) OVER (ORDER BY ip_int) - 1 AS end_int, range_id, isp, isp_country
FROM turns QUALIFY range_id IS NOT NULL"""
