"""Cluster domains by DNS setup similarity to find services that existing rules do not cover.

Uses mode seeking (quick shift; Vedaldi and Soatto, 2008) over categorical attributes. Each distinct setup points
to the most frequent setup that differs in at most one attribute, and setups that lead to the same peak form a
segment. The number of clusters need not be chosen up front, so small services are not forced into large
clusters. The result is deterministic.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    desc,
    explode,
    expr,
    lit,
    struct,
    to_json,
)

from zonesift.functions.flags import matches_any_parking_rule
from zonesift.learning.features import hosting_attributes
from zonesift.operators.dedup import first_per_key
from zonesift.operators.graphs import follow_pointers
from zonesift.operators.joins import skew_join
from zonesift.operators.ranges import join_owner_range
from zonesift.sources.scratch import materialize


def find_density_peaks(setups: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Map each non-peak ``setup`` to its ``peak``. Requires the attribute columns and a ``domains`` count.

    Neighbours are matched on leave-one-out blocking keys, which avoids pairwise comparisons.
    """
    keys = (
        to_json(struct(lit(omitted), *(a for a in attributes if a != omitted)))
        for omitted in attributes
    )
    keyed = materialize(
        setups.select("setup", "domains", explode(array(*keys)).alias("key")),
        "neighbours",
    )
    by_frequency = (desc("domains"), "target")
    top_per_key = first_per_key(
        keyed.withColumnRenamed("setup", "target"), ["key"], *by_frequency
    )
    candidates = skew_join(keyed.selectExpr("setup AS node", "key"), top_per_key, "key")
    parent_edges = first_per_key(candidates, ["node"], *by_frequency).filter(
        "node != target"
    )
    return follow_pointers(parent_edges).selectExpr("node AS setup", "end AS peak")


def hosting_segments(latest_profiles: DataFrame, ip_ranges: DataFrame) -> DataFrame:
    """Assign each domain a ``segment``, identified by its peak setup, and attach segment-level statistics.

    High ``domains_per_address`` and ``typical_share`` (the fraction of domains with exactly the peak setup) indicate
    parking or bulk hosting. If ``rule_share`` is also low, the parking rules do not cover the service.
    """
    attributes = hosting_attributes()
    enriched = join_owner_range(latest_profiles, ip_ranges).select(
        "domain",
        "ip_int",
        matches_any_parking_rule().alias("matches_rule"),
        *(value.alias(name) for name, value in attributes.items()),
    )
    domains = materialize(
        enriched.withColumn("setup", to_json(struct(*attributes))), "domains"
    )
    setups = domains.groupBy("setup", *attributes).agg(count("*").alias("domains"))
    with_peaks = skew_join(
        domains, find_density_peaks(setups, list(attributes)), "setup"
    )
    members = with_peaks.withColumn("segment", coalesce("peak", "setup"))
    segment_stats = members.groupBy("segment").agg(
        expr("count(*) AS segment_domains"),
        expr(
            "try_divide(count(ip_int), count(DISTINCT ip_int)) AS domains_per_address"
        ),
        expr("avg(int(setup = segment)) AS typical_share"),
        expr("avg(int(matches_rule)) AS rule_share"),
    )
    return skew_join(members, segment_stats, "segment").select(
        "domain", *segment_stats.columns
    )
