"""Approximate and machine learning queries, validated by error bounds or holdout metrics."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from zonesift.learning.language import learn_page_language
from zonesift.learning.risk import learn_parking, learn_threats
from zonesift.learning.segments import hosting_segments
from zonesift.operators.lookups import THREAT_LISTS
from zonesift.plans.digests import (
    screen_feed,
    store_name_summaries,
    store_threat_screen,
)
from zonesift.queries import AS_OF
from zonesift.reports import sketches
from zonesift.sources.scratch import new_scratch_path
from zonesift.sources.tables import Tables


def approx_domains_per_isp(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct domain and IP address counts per ISP over the full resolver log."""
    tables = Tables(spark, folder)
    return sketches.estimate_domains_per_isp(tables.dns_answers, tables.asn_ranges)


def approx_rolling_names(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily, trailing-week and cumulative distinct counts of resolved names from stored sketches."""
    name_sketches = store_name_summaries(
        Tables(spark, folder).dns_answers, new_scratch_path(spark, "summaries")
    )
    return sketches.estimate_rolling_name_counts(name_sketches)


def approx_frequent_records(spark: SparkSession, folder: str) -> DataFrame:
    """Find the most frequent IP addresses, name servers and MX hosts in the log, as candidates for parking rules."""
    return sketches.find_frequent_records(Tables(spark, folder).dns_answers)


def approx_domain_age_quantiles(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Estimate domain age quantiles for each TLD."""
    return sketches.estimate_domain_age_quantiles(
        Tables(spark, folder).create_dates, as_of.date()
    )


def approx_threat_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Write a compact approximate membership filter of threat domains, then check the feed domains against it."""
    tables = Tables(spark, folder)
    threat_filter = store_threat_screen(
        tables.listed(*THREAT_LISTS), tables.suffixes, new_scratch_path(spark, "screen")
    )
    return screen_feed(tables.domain_feed, threat_filter)


def page_language(spark: SparkSession, folder: str) -> DataFrame:
    """Train a language classifier on past translation service responses and label each home page without calling the service."""
    tables = Tables(spark, folder)
    return learn_page_language(
        tables.http_responses, tables.translations, new_scratch_path(spark, "language")
    )


def learn_parked_from_dns(spark: SparkSession, folder: str) -> DataFrame:
    """Train a parking classifier on DNS profiles labeled from crawled pages, and score both crawled and uncrawled domains."""
    tables = Tables(spark, folder)
    return learn_parking(
        tables.dns_profiles, tables.http_responses, new_scratch_path(spark, "parking")
    )


def learn_threat_from_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Score newly listed domains for phishing or malware risk using only their names and feed fields."""
    tables = Tables(spark, folder)
    return learn_threats(
        tables.domain_feed,
        tables.listed(*THREAT_LISTS),
        tables.suffixes,
        new_scratch_path(spark, "risk"),
    )


def learn_hosting_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster domains by DNS configuration to find parking and bulk-hosting services not covered by existing rules."""
    tables = Tables(spark, folder)
    return hosting_segments(tables.current_profiles, tables.asn_ranges)
