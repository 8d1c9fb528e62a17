"""Reports on domain rejection reasons and decision changes between scans."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, desc, expr, when

from zonesift.functions import flags
from zonesift.operators.dedup import PROFILE_RECENCY, top_n_per_key
from zonesift.operators.enrichment import with_decision_flag
from zonesift.operators.lookups import DecisionLookups


def count_rejection_reasons(table: DataFrame) -> DataFrame:
    """Count rejected domains per reason, in total and as the sole reason, with the share of all rejected domains."""
    reasons = table.select(
        "top_domain_rank", flags.rejection_reasons().alias("reasons")
    )
    exploded = reasons.selectExpr(
        "top_domain_rank",
        "size(reasons) AS reasons",
        "posexplode(reasons) AS (at, reason)",
    )
    counts = exploded.groupBy("reason").agg(
        expr("count(*) AS domains"),
        expr("count_if(reasons = 1) AS sole_domains"),
        expr("count(top_domain_rank) AS ranked_domains"),
        expr("count_if(at = 0) AS led"),
    )
    # Each rejected domain has exactly one first reason, so summing "led" gives the number of rejected domains.
    # The unpartitioned window only processes one row per rule.
    return counts.withColumn(
        "share", col("domains") / F.sum("led").over(Window.partitionBy())
    ).drop("led")


def find_decision_changes(profiles: DataFrame, lookups: DecisionLookups) -> DataFrame:
    """Find domains whose decision changed between their two latest scans.

    Both scans are evaluated against the same lookups, so any change comes from the domain itself. ``reasons``
    lists the rejection reasons added or removed. Scans without a ``refresh_date`` have no results and are excluded.
    """

    def get_scan_value(rank: int, column: str) -> Column:
        return F.max(when(col("place") == rank, col(column)))

    rule_columns = (
        "ns",
        "ptr",
        "www_cname",
        "spf",
        "mx_domain",
        "mx_suffix",
        "mail_mx_domain",
    )
    scans = (
        profiles.filter("refresh_date IS NOT NULL")
        .select("domain", *PROFILE_RECENCY, *rule_columns)
        .distinct()
    )
    last_two = top_n_per_key(
        scans, ["domain"], [desc(column) for column in PROFILE_RECENCY], 2, "place"
    )
    decisions = with_decision_flag(last_two, lookups).withColumn(
        "reasons", array_join(flags.rejection_reasons(), ", ")
    )
    compared = decisions.groupBy("domain").agg(
        get_scan_value(2, "refresh_date").alias("previous_refresh"),
        get_scan_value(1, "refresh_date").alias("refresh_date"),
        get_scan_value(2, "decision_flag").alias("old_decision"),
        get_scan_value(1, "decision_flag").alias("new_decision"),
        F.max("reasons").alias("reasons"),
    )
    return compared.filter("old_decision != new_decision")
