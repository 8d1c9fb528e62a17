"""Compact digests of large tables, persisted so that consumers do not need the source tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from zonesift.operators.feed import distinct_domains
from zonesift.operators.language import build_language_profiles
from zonesift.operators.lookups import extract_threat_domains
from zonesift.operators.screen import apply_bloom_filter, build_bloom_filter
from zonesift.operators.suffixes import SuffixRules
from zonesift.reports.sketches import build_daily_sketches, merge_daily_sketches
from zonesift.sources.parquet import (
    read_parquet_or_empty,
    replace_partitions,
    write_parquet,
)
from zonesift.sources.scratch import materialize_and_count


def store_threat_screen(
    hosts: DataFrame, suffixes: SuffixRules, output: str
) -> DataFrame:
    """Overwrite the output with a Bloom filter of the threat domains in ``hosts``, for distribution to scanners."""
    threats, count = materialize_and_count(
        extract_threat_domains(hosts, suffixes), "threats"
    )
    return write_parquet(build_bloom_filter(threats, count), output)


def screen_feed(feed: DataFrame, screen: DataFrame) -> DataFrame:
    """Flag suspect domains in the feed using only the stored Bloom filter of threat domains."""
    return apply_bloom_filter(distinct_domains(feed), screen)


def store_language_profiles(translations: DataFrame, output: str) -> DataFrame:
    """Overwrite the output with token weights derived from the stored language service responses."""
    return write_parquet(build_language_profiles(translations), output)


def store_name_summaries(
    answers: DataFrame, output: str, load: str | None = None
) -> DataFrame:
    """Add daily sketches of the answered names in a DNS log to the output. Returns one merged summary per day.

    Logs that cover the same day are merged, and reloading the same rows is idempotent. For a log that is still
    growing, pass a ``load`` name: each run then overwrites that load's partitions for the days in the log.
    """
    sketches = build_daily_sketches(answers).withColumn(
        "load", lit(load) if load else col("load")
    )
    replace_partitions(sketches, output, ["scan_day", "load"])
    return merge_daily_sketches(
        read_parquet_or_empty(answers.sparkSession, output, sketches.schema)
    )
