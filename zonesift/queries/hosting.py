"""Queries on networks, DNS operators and the providers that domains depend on."""

from pyspark.sql import DataFrame, SparkSession

from zonesift.queries import terms
from zonesift.reports import hosting
from zonesift.sources.tables import Tables


def hosting_by_isp(spark: SparkSession, folder: str) -> DataFrame:
    """Count hosted domains, IP addresses and threat domains by country and ISP, with rollup subtotals."""
    tables = Tables(spark, folder)
    return hosting.hosting_by_isp(
        tables.current_profiles, tables.asn_ranges, tables.threats
    )


HOSTING_BY_ISP_SQL = f"""
SELECT ['isp', 'country', '', 'all'][grouping(isp_country, isp) + 1] AS level, isp_country, isp, count(*) AS domains,
    count(DISTINCT ip_int) AS addresses, max(sharing) AS busiest_address_domains,
    count(*) FILTER (domain IN {terms.THREATS}) AS threat_domains
FROM (
    SELECT domain, ip_int, coalesce(isp_country, 'Unknown') AS isp_country, coalesce(isp, 'Unknown') AS isp,
        count(*) OVER (PARTITION BY ip_int) AS sharing
    FROM {terms.CURRENT_PROFILES} LEFT JOIN {terms.match_ip_ranges("SELECT ip_int FROM dns_profiles")} USING (ip_int)
    WHERE ip_int IS NOT NULL)
GROUP BY ROLLUP (isp_country, isp) HAVING count(*) > 0"""


def name_server_threat_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the fraction of each DNS operator's domains that appear on the threat lists."""
    tables = Tables(spark, folder)
    return hosting.name_server_threat_rates(
        tables.current_profiles, tables.threats, tables.suffixes
    )


NAME_SERVER_THREAT_RATES_SQL = f"""
WITH servers AS (SELECT domain, unnest({terms.name_servers("ns")}) AS host FROM {terms.CURRENT_PROFILES}),
customers AS (
    SELECT DISTINCT domain, domain IN {terms.THREATS} AS threat, registered_domain AS operator
    FROM servers JOIN {terms.split_hosts("SELECT host FROM servers")} USING (host) WHERE registered_domain <> ''),
overall AS (SELECT nullif(count(DISTINCT domain) FILTER (threat), 0) / count(DISTINCT domain) FROM customers)
SELECT operator, count(*) AS domains, count(*) FILTER (threat) AS threat_domains,
    threat_domains / domains AS threat_rate, threat_rate / (FROM overall) AS lift
FROM customers GROUP BY operator"""


def resolve_alias_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each CNAME chain to its final target, detecting loops and dangling targets."""
    return hosting.resolve_cname_chains(Tables(spark, folder).dns_answers)


RESOLVE_ALIAS_CHAINS_SQL = f"""
WITH RECURSIVE answers AS {terms.ANSWERS},
aliases AS (SELECT qname, {terms.host("records[1]")} AS target FROM answers WHERE qtype = 'CNAME'),
walks AS (
    SELECT qname, target, [qname] AS seen FROM aliases
    UNION ALL
    SELECT w.qname, a.target, list_append(seen, a.qname) FROM walks w JOIN aliases a ON a.qname = w.target
    WHERE NOT list_contains(seen, a.qname)),
ends AS (SELECT qname, target AS final_name, len(seen)::INTEGER AS hops
    FROM walks WHERE target NOT IN (SELECT qname FROM aliases))
SELECT aliases.qname, final_name, hops, records[1] AS address,
    CASE WHEN final_name IS NULL THEN 'loop' WHEN records IS NOT NULL THEN 'resolved'
        WHEN final_name IN (SELECT qname FROM dns_answers WHERE status = 'nxdomain') THEN 'dangling'
        ELSE 'unknown' END AS outcome
FROM aliases LEFT JOIN ends USING (qname) LEFT JOIN answers ON answers.qname = final_name AND qtype = 'A'"""


def provider_dependency_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank DNS, mail and content providers by how much of the namespace depends on them, directly or transitively."""
    tables = Tables(spark, folder)
    return hosting.rank_provider_dependencies(tables.dns_answers, tables.suffixes)


# Edge list of the dependency graph used to rank providers.
PROVIDER_DEPENDENCIES_SQL = f"""
WITH uses AS (
    SELECT qname, {terms.host("string_split(unnest(records), ' ')[-1]")} AS used
    FROM {terms.ANSWERS} WHERE qtype IN ('NS', 'MX', 'CNAME')),
parts AS (FROM {terms.split_hosts("SELECT unnest([qname, used]) FROM uses")} WHERE registered_domain <> '')
SELECT DISTINCT s.registered_domain AS src, d.registered_domain AS dst
FROM uses JOIN parts s ON s.host = qname JOIN parts d ON d.host = used WHERE src <> dst"""
