"""Reports on mail providers: lookup coverage, market share, migrations and top customers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, desc, lit, lower, rank

from zonesift.functions.times import month_of
from zonesift.functions.values import or_unknown
from zonesift.operators.dedup import PROFILE_RECENCY, top_n_per_key
from zonesift.operators.enrichment import (
    join_mx_status,
    join_tld,
    override_by_mx_suffix,
)
from zonesift.operators.joins import skew_join
from zonesift.operators.lookups import best_ranks
from zonesift.operators.ordered import ChunkedTimelines


def find_unknown_providers(current: DataFrame, mx_status: DataFrame) -> DataFrame:
    """Find MX domains missing from the provider lookup, ranked by how many other domains use them."""
    by_provider = current.filter("mx_domain != '' AND mx_domain != domain").groupBy(
        "mx_domain"
    )
    providers = by_provider.agg(
        F.count("*").alias("domains"), F.min("domain").alias("example_domain")
    )
    unknown_providers = providers.join(mx_status, "mx_domain", "left_anti")

    # Rank only the distinct counts to keep the unpartitioned window small: n domains yield at most sqrt(2n) of them.
    preceding_window = Window.orderBy(desc("domains")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    priority = coalesce(F.sum("count").over(preceding_window), lit(0)) + 1
    priorities = (
        unknown_providers.groupBy("domains")
        .count()
        .select("domains", priority.alias("priority"))
    )

    lowercase_keys = mx_status.select(
        lower("mx_domain").alias("folded"), lit(True).alias("listed")
    ).distinct()
    joined = unknown_providers.withColumn("folded", lower("mx_domain")).join(
        lowercase_keys, "folded", "left"
    )
    return skew_join(joined, priorities, "domains").selectExpr(
        "mx_domain",
        "domains",
        "example_domain",
        "listed IS NOT NULL AS case_mismatch",
        "priority",
    )


def compute_provider_share(
    current: DataFrame,
    mx_status: DataFrame,
    mx_suffix: DataFrame,
    tld_lookup: DataFrame,
) -> DataFrame:
    """Compute each mailbox provider's share of mail-enabled domains and its rank within each TLD country."""
    with_mail = current.filter("mx_domain != ''")
    enriched = override_by_mx_suffix(
        join_mx_status(join_tld(with_mail, tld_lookup), mx_status), mx_suffix
    )
    grouped = enriched.groupBy(
        *(or_unknown(key).alias(key) for key in ("tld_country", "mbp"))
    )
    country_window = Window.partitionBy("tld_country")
    return grouped.agg(F.count("*").alias("domains")).withColumns(
        {
            "share": col("domains") / F.sum("domains").over(country_window),
            "place": rank().over(country_window.orderBy(desc("domains"))).cast("long"),
        }
    )


def count_provider_migrations(profiles: DataFrame) -> DataFrame:
    """Count mail provider changes between consecutive scans of a domain, by month and provider pair."""
    provider = "CASE coalesce(mx_domain, '') WHEN '' THEN '(none)' WHEN domain THEN '(self)' ELSE mx_domain END"
    scans = profiles.filter("refresh_date IS NOT NULL").selectExpr(
        "domain", *PROFILE_RECENCY, f"{provider} AS provider"
    )
    timelines = ChunkedTimelines(["domain"], PROFILE_RECENCY)
    migrations = timelines.with_previous(scans.distinct(), "provider").filter(
        "previous.provider != provider"
    )
    return migrations.groupBy(
        month_of("refresh_date").alias("move_month"),
        col("previous.provider").alias("from_provider"),
        col("provider").alias("to_provider"),
    ).agg(F.count("*").alias("moves"), count_distinct("domain").alias("domains"))


def get_top_customers(
    current: DataFrame, top_1m: DataFrame, count: int = 10
) -> DataFrame:
    """Return each mail provider's most popular customer domains and its total number of ranked domains."""
    ranked = current.filter("mx_domain != ''").join(best_ranks(top_1m), "domain")
    top_n = top_n_per_key(
        ranked, ["mx_domain"], ["top_domain_rank", "domain"], count, "place"
    )
    totals = ranked.groupBy("mx_domain").agg(F.count("*").alias("ranked_domains"))
    return top_n.join(totals, "mx_domain").select(
        "mx_domain", "place", "domain", "top_domain_rank", "ranked_domains"
    )
