"""Queries for lookalike domains and domains linked to known threats."""

from pyspark.sql import DataFrame, SparkSession

from zonesift.queries import terms
from zonesift.reports import threats
from zonesift.sources.tables import Tables


def lookalike_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Find feed domains that are one typo away from a popular or webmail domain."""
    tables = Tables(spark, folder)
    return threats.find_lookalike_domains(
        tables.domain_feed, tables.listed("top", "webmail")
    )


LOOKALIKE_DOMAINS_SQL = f"""
WITH targets AS (
    SELECT DISTINCT {terms.normal("domain")} AS target, split_part(target, '.', 1) AS meant
    FROM domain_lists WHERE list_name IN ('top', 'webmail') AND length(meant) >= 5),
candidates AS (
    SELECT domain, split_part(domain, '.', 1) AS typed FROM {terms.NAMES}
    WHERE length(typed) >= 5 AND domain NOT IN (SELECT target FROM targets)),
-- One slip in five or more characters leaves the first or the last two as they are.
alike AS (
    FROM candidates JOIN targets ON typed[:2] = meant[:2]
    UNION FROM candidates JOIN targets ON typed[-2:] = meant[-2:])
SELECT domain, target, CASE WHEN typed = meant THEN 'ending' WHEN length(typed) > length(meant) THEN 'insertion'
    WHEN length(typed) < length(meant) THEN 'deletion' WHEN levenshtein(typed, meant) = 1 THEN 'substitution'
    ELSE 'swap' END AS slip
FROM alike WHERE damerau_levenshtein(typed, meant) <= 1"""


def owner_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster feed domains by shared contact details and count the threats in each cluster."""
    tables = Tables(spark, folder)
    return threats.cluster_domains_by_owner(tables.domain_feed, tables.threats)


OWNER_CLUSTERS_SQL = f"""
WITH RECURSIVE contacts AS (
    FROM (SELECT domain, 'email ' || nullif(lower(trim(email, ' ')), '') AS contact FROM {terms.FEED_ROWS_WITH_DOMAIN}
          UNION SELECT domain, 'phone ' || nullif(trim(phone, ' '), '') FROM {terms.FEED_ROWS_WITH_DOMAIN})
    WHERE contact IS NOT NULL QUALIFY count(*) OVER (PARTITION BY contact) <= 100),
linked AS (
    SELECT domain, domain AS lesser FROM {terms.NAMES}
    UNION
    SELECT b.domain, lesser FROM linked JOIN contacts a USING (domain) JOIN contacts b USING (contact)
    WHERE lesser < b.domain)
SELECT domain, cluster, count(*) OVER (PARTITION BY cluster) AS cluster_size,
    count(*) FILTER (threat) OVER (PARTITION BY cluster) AS cluster_threats
FROM (SELECT domain, min(lesser) AS cluster, domain IN {terms.THREATS} AS threat FROM linked GROUP BY domain)"""


def threat_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Find domains within a few hops of a listed threat domain, where each hop is a shared IP address."""
    tables = Tables(spark, folder)
    return threats.compute_threat_distance(tables.current_profiles, tables.threats)


THREAT_DISTANCE_SQL = f"""
WITH RECURSIVE profiles AS {terms.CURRENT_PROFILES},
machines AS (
    FROM (SELECT DISTINCT domain, unnest({" || ".join(map(terms.addresses, ("a", "www", "mail_a")))}) AS address
          FROM profiles)
    QUALIFY count(*) OVER (PARTITION BY address) <= 20),
walks AS (
    SELECT domain, 0 AS distance, domain AS nearest_threat FROM profiles WHERE domain IN {terms.THREATS}
    UNION
    SELECT b.domain, distance + 1, nearest_threat
    FROM walks JOIN machines a USING (domain) JOIN machines b USING (address) WHERE distance < 5)
FROM {terms.first_row_per_key("walks", "domain", "distance, nearest_threat")}"""
