"""Approximate aggregations using mergeable sketches, which keep shuffle size per task independent of input size."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    unix_date,
    xxhash64,
)

from zonesift.functions.addresses import ipv4_to_int
from zonesift.functions.names import host_name, last_label
from zonesift.functions.times import day_of, days_before
from zonesift.functions.values import with_pushdown_barrier, or_unknown
from zonesift.operators.answers import LOOKUP_KEY, filter_record_rows
from zonesift.operators.feed import filter_nonempty_domains
from zonesift.operators.lookups import earliest_create_dates
from zonesift.operators.ranges import join_owner_range

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
_HLL_PRECISION = 14
# Counts are underestimated by less than 0.05% of the total row count.
_MAX_TRACKED_ITEMS = 10_000
# The relative rank error is at most 0.1%.
_QUANTILE_ACCURACY = 1000
_AGE_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def _build_hll_sketch(column: str) -> Column:
    return hll_sketch_agg(column, _HLL_PRECISION)


def estimate_domains_per_isp(log: DataFrame, ip_ranges: DataFrame) -> DataFrame:
    """Estimate the distinct domain and IP address counts per ISP across all logged A records."""
    a_records = filter_record_rows(log, "A").select(
        "qname", with_pushdown_barrier(ipv4_to_int("rdata")).alias("ip_int")
    )
    with_isp = join_owner_range(a_records.filter("ip_int IS NOT NULL"), ip_ranges)
    return with_isp.groupBy(or_unknown("isp").alias("isp")).agg(
        count("*").alias("log_rows"),
        hll_sketch_estimate(_build_hll_sketch("qname")).alias("approx_names"),
        hll_sketch_estimate(_build_hll_sketch("ip_int")).alias("approx_addresses"),
    )


def build_daily_sketches(log: DataFrame) -> DataFrame:
    """Aggregate successful answers by day into a row count, an HLL sketch (``names``) and a checksum (``load``)."""
    by_day = log.filter("status = 'ok'").groupBy(day_of("asked_at").alias("scan_day"))
    checksum = F.sum(xxhash64(*LOOKUP_KEY, "pos").cast("decimal(20)")).cast("string")
    return by_day.agg(
        count("*").alias("log_rows"),
        _build_hll_sketch("qname").alias("names"),
        checksum.alias("load"),
    )


def merge_daily_sketches(daily_sketches: DataFrame) -> DataFrame:
    """Merge the sketches and row counts from multiple loads into one row per day."""
    by_day = daily_sketches.groupBy("scan_day")
    return by_day.agg(
        F.sum("log_rows").alias("log_rows"), hll_union_agg("names").alias("names")
    )


def estimate_rolling_name_counts(daily_sketches: DataFrame) -> DataFrame:
    """Estimate daily, rolling 7-day and cumulative distinct counts of resolved names.

    Reads only the daily sketches (one small row per day), without scanning the log.
    """
    day_window = Window.orderBy(unix_date("scan_day"))

    def estimate_distinct_since(start: int) -> Column:
        return hll_sketch_estimate(
            hll_union_agg("names").over(day_window.rangeBetween(start, 0))
        )

    return daily_sketches.select(
        "scan_day",
        "log_rows",
        hll_sketch_estimate("names").alias("approx_day"),
        estimate_distinct_since(-6).alias("approx_week"),
        estimate_distinct_since(Window.unboundedPreceding).alias("approx_to_date"),
    )


def find_frequent_records(log: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find values accounting for at least ``min_share`` of their record type. May include values slightly below it."""
    threshold = 0.9 * min_share
    values = filter_record_rows(log).select("qtype", host_name("rdata").alias("value"))
    top_k = values.groupBy("qtype").agg(
        count("*").alias("type_rows"),
        expr(
            f"approx_top_k(value, {int(1 / threshold) + 1}, {_MAX_TRACKED_ITEMS}) AS top"
        ),
    )
    value_counts = top_k.selectExpr(
        "qtype", "type_rows", "inline(top) AS (value, approx_rows)"
    )
    frequent = value_counts.filter(col("approx_rows") >= threshold * col("type_rows"))
    return frequent.select("qtype", "value", "type_rows", "approx_rows")


def estimate_domain_age_quantiles(create_dates: DataFrame, as_of: date) -> DataFrame:
    """Estimate quantiles of domain age in days for each TLD."""
    ages = percentile_approx(
        days_before(as_of, "create_date"),
        list(_AGE_QUANTILES.values()),
        _QUANTILE_ACCURACY,
    )
    earliest = earliest_create_dates(
        filter_nonempty_domains(create_dates.filter("create_date IS NOT NULL"))
    )
    by_tld = earliest.groupBy(last_label("domain").alias("tld")).agg(
        count("*").alias("domains"), ages.alias("ages")
    )
    return by_tld.select(
        "tld",
        "domains",
        *(get("ages", i).alias(name) for i, name in enumerate(_AGE_QUANTILES)),
    )
