"""Queries that demonstrate the column functions for domain names, IP addresses and timestamps."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from zonesift.functions.addresses import ipv4_to_int
from zonesift.functions.names import last_label, normalize_name
from zonesift.functions.times import format_timestamp, day_of, timestamp_literal
from zonesift.functions.values import split_csv_list
from zonesift.queries import AS_OF, terms
from zonesift.sources.tables import Tables


def normalize_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize the domain name in each feed row."""
    return Tables(spark, folder).domain_feed.select(
        "row_id", normalize_name("domain").alias("domain")
    )


NORMALIZE_DOMAIN_SQL = (
    f"SELECT row_id, {terms.normal('domain')} AS domain FROM domain_feed"
)


def split_host_names(spark: SparkSession, folder: str) -> DataFrame:
    """Split each hostname in the domain lists into its public suffix, registered domain and TLD."""
    tables = Tables(spark, folder)
    hosts = (
        tables.domain_lists.selectExpr("domain AS host")
        .filter("host IS NOT NULL")
        .distinct()
    )
    return tables.suffixes.split(hosts, "host").withColumn(
        "top_label", last_label("public_suffix")
    )


SPLIT_HOST_NAMES_SQL = f"""
SELECT *, {terms.last_label("public_suffix")} AS top_label
FROM {terms.split_hosts("SELECT domain FROM domain_lists")}"""


def public_suffix(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the public suffix from each feed row's unnormalized domain name."""
    tables = Tables(spark, folder)
    return tables.suffixes.split(tables.domain_feed, "domain").select(
        "row_id", "domain", "public_suffix"
    )


PUBLIC_SUFFIX_SQL = f"""
SELECT row_id, domain, public_suffix
FROM domain_feed LEFT JOIN {terms.split_hosts("SELECT domain FROM domain_feed")} ON host = domain"""


def registered_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the registered domain from each distinct DNS query name."""
    tables = Tables(spark, folder)
    return tables.suffixes.split(
        tables.dns_answers.select("qname").distinct(), "qname"
    ).drop("public_suffix")


REGISTERED_DOMAIN_SQL = f"""
SELECT host AS qname, registered_domain FROM {terms.split_hosts("SELECT qname FROM dns_answers")}"""


def top_level_label(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the TLD (the last label) from each DNS profile's suffix."""
    return Tables(spark, folder).dns_profiles.select(
        "profile_id", "suffix", last_label("suffix").alias("tld")
    )


TOP_LEVEL_LABEL_SQL = (
    f"SELECT profile_id, suffix, {terms.last_label('suffix')} AS tld FROM dns_profiles"
)


def ip_to_int(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each IPv4 address in the feed to an integer, or null if the address is invalid."""
    addresses = Tables(spark, folder).domain_feed.select(
        "row_id", explode(split_csv_list("ip")).alias("address")
    )
    return addresses.withColumn("ip_int", ipv4_to_int("address"))


IP_TO_INT_SQL = f"""
SELECT *, {terms.address_number("address")} AS ip_int
FROM (SELECT row_id, unnest({terms.items("ip")}) AS address FROM domain_feed)"""


def stamp_refresh(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Add the processing time to each feed row in the three formats the tables use: timestamp, date and string."""
    refresh_ts = timestamp_literal(as_of)
    refresh_columns = {
        "refresh_date": refresh_ts,
        "refresh_day": day_of(refresh_ts),
        "refresh_text": format_timestamp(refresh_ts),
    }
    return (
        Tables(spark, folder)
        .domain_feed.select("row_id", "domain")
        .withColumns(refresh_columns)
    )


STAMP_REFRESH_SQL = f"""
SELECT row_id, domain, {terms.AS_OF_TIMESTAMP} AS refresh_date, {terms.AS_OF_DATE} AS refresh_day,
    strftime({terms.AS_OF_TIMESTAMP}, '%Y-%m-%d %H:%M:%S') AS refresh_text
FROM domain_feed"""
