"""Build the domain table from DNS profiles by joining lookups and deriving flags, including ``decision_flag``.

Each lookup is deduplicated on its join key, so joins never add or drop rows. Keys must match exactly and
nulls never match. Lookups keyed by domain grow with the data and reuse the partitioning of the profiles;
the others are broadcast as long as their files are small. As a result, the wide profile rows are shuffled
only once.
"""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    sequence,
    struct,
)

from zonesift.functions import flags
from zonesift.functions.flags import CLEAN_PARKING, REFRESH_PARKING, ParkingRules
from zonesift.functions.names import label_count, last_label, last_labels
from zonesift.operators.dedup import current_profiles, first_per_key
from zonesift.operators.joins import broadcast_if_small, skew_join
from zonesift.operators.lookups import (
    DecisionLookups,
    Lookups,
    best_ranks,
    earliest_create_dates,
)
from zonesift.operators.ranges import join_owner_range
from zonesift.schemas import DOMAIN_TABLE_SCHEMA

# Mail provider columns from mx_status that an mx_suffix entry can override.
PROVIDER_ATTRIBUTES = ("mx_status_flag", "mbp", "type", "country")

# Flags populated from lookups. They default to false when there is no match.
LOOKUP_FLAGS = (
    "is_mailable",
    "is_disposable",
    "is_known_mbp",
    "is_phishing",
    "is_malware",
    "is_webmail",
)


def _deduplicate_entries(lookup: DataFrame, key: str) -> DataFrame:
    return first_per_key(lookup.filter(isnotnull(key)), [key], "entry_id").drop(
        "entry_id"
    )


def _join_curated_list(
    df: DataFrame, join_key: str, lookup: DataFrame, lookup_key: str
) -> DataFrame:
    deduped = _deduplicate_entries(lookup, lookup_key).withColumnRenamed(
        lookup_key, join_key
    )
    return skew_join(df, broadcast_if_small(deduped, lookup), join_key)


def join_tld(df: DataFrame, tld_lookup: DataFrame) -> DataFrame:
    """Add ``tld_country`` and ``tld_manager`` by exact match on ``suffix``."""
    return _join_curated_list(df, "suffix", tld_lookup, "tld1")


def join_longest_tld(df: DataFrame, tld_lookup: DataFrame) -> DataFrame:
    """Add ``matched_tld`` and its country and manager by longest-suffix match on ``suffix``.

    Matching respects label boundaries and runs once per distinct suffix rather than once per row.
    """
    candidates = (
        df.select("suffix")
        .distinct()
        .withColumn("labels", explode(sequence(lit(1), label_count("suffix"))))
        .withColumn("matched_tld", last_labels("suffix", col("labels")))
    )
    tlds = _deduplicate_entries(
        tld_lookup.filter("tld1 != ''"), "tld1"
    ).withColumnRenamed("tld1", "matched_tld")
    matches = skew_join(
        candidates, broadcast_if_small(tlds, tld_lookup), "matched_tld", how="inner"
    )
    return skew_join(
        df, first_per_key(matches, ["suffix"], desc("labels")).drop("labels"), "suffix"
    )


def join_mx_status(df: DataFrame, mx_status: DataFrame) -> DataFrame:
    """Add mail provider attributes and flags by joining on ``mx_domain``."""
    return _join_curated_list(df, "mx_domain", mx_status, "mx_domain")


def override_by_mx_suffix(df: DataFrame, mx_suffix: DataFrame) -> DataFrame:
    """Overwrite all four provider attributes where ``mx_suffix`` matches, even if the new value is null."""
    overrides = mx_suffix.select(
        "entry_id", "suffix", struct(*PROVIDER_ATTRIBUTES).alias("_override")
    )
    updates = {
        name: expr(f"IF(_override IS NULL, {name}, _override.{name})")
        for name in PROVIDER_ATTRIBUTES
    }
    return (
        _join_curated_list(df, "mx_suffix", overrides, "suffix")
        .withColumns(updates)
        .drop("_override")
    )


def flag_listed(df: DataFrame, **domain_lists: DataFrame) -> DataFrame:
    """Add a non-null flag per list, named after its keyword, that is true if the list contains ``domain``.

    All lists share one join.
    """
    tagged_lists = (
        domains.selectExpr("domain", f"'{flag}' AS flag")
        for flag, domains in domain_lists.items()
    )
    flag_exprs = (expr(f"bool_or(flag = '{flag}') AS {flag}") for flag in domain_lists)
    domain_flags = (
        reduce(DataFrame.union, tagged_lists).groupBy("domain").agg(*flag_exprs)
    )
    return df.join(domain_flags, "domain", "left").fillna(False, list(domain_lists))


def flag_threats(
    df: DataFrame, phishing_domains: DataFrame, malware_domains: DataFrame
) -> DataFrame:
    """Add ``is_phishing`` and ``is_malware``."""
    return flag_listed(df, is_phishing=phishing_domains, is_malware=malware_domains)


def join_webmail(df: DataFrame, webmail: DataFrame) -> DataFrame:
    """Add ``wm_country``, ``wm_group`` and ``is_webmail`` from the domain's first webmail entry."""
    return df.join(_deduplicate_entries(webmail, "domain"), "domain", "left")


def join_top_rank(df: DataFrame, top_1m: DataFrame) -> DataFrame:
    """Add the domain's best ``top_domain_rank``, or null if it is unranked."""
    return df.join(best_ranks(top_1m), "domain", "left")


def join_create_date(df: DataFrame, create_dates: DataFrame) -> DataFrame:
    """Add the domain's earliest ``create_date``, or null if it is unknown."""
    return df.join(earliest_create_dates(create_dates), "domain", "left")


def fill_null_flags(df: DataFrame) -> DataFrame:
    """Replace nulls with false in any lookup flag columns present."""
    return df.fillna(False, [flag for flag in LOOKUP_FLAGS if flag in df.columns])


def with_decision_flag(
    profiles: DataFrame,
    lookups: DecisionLookups,
    parking_rules: ParkingRules = CLEAN_PARKING,
) -> DataFrame:
    """Add ``decision_flag`` and the columns it depends on.

    ``is_parked`` uses the provider status before the suffix override; ``decision_flag`` uses the status after it.
    """
    with_threats = flag_threats(
        profiles, lookups.phishing_domains, lookups.malware_domains
    )
    with_provider = fill_null_flags(join_mx_status(with_threats, lookups.mx_status))
    flagged = with_provider.withColumns(
        {
            "is_spf_block": flags.is_spf_block(),
            "is_parked": flags.is_parked(parking_rules),
            "is_mailable": flags.is_mailable(),
        }
    )
    return override_by_mx_suffix(flagged, lookups.mx_suffix).withColumn(
        "decision_flag", flags.is_accepted()
    )


def enrich_current_profiles(
    profiles: DataFrame,
    lookups: Lookups,
    as_of: date,
    parking_rules: ParkingRules = CLEAN_PARKING,
) -> DataFrame:
    """Add all domain table columns to ``profiles``, which must have one row per domain."""
    enriched = join_create_date(profiles, lookups.create_date)
    enriched = join_top_rank(enriched, lookups.top_1m)
    enriched = join_webmail(enriched, lookups.webmail)
    enriched = with_decision_flag(enriched, lookups, parking_rules)
    enriched = join_tld(enriched, lookups.tld_lookup)
    enriched = join_owner_range(enriched, lookups.asn_ip4, pieces=lookups.asn_pieces)
    return enriched.withColumn("is_new_domain", flags.is_new_domain(as_of))


def enrich_domains(
    profiles: DataFrame,
    lookups: Lookups,
    as_of: date,
    parking_rules: ParkingRules = CLEAN_PARKING,
) -> DataFrame:
    """Build the 44-column domain table, with one row per domain based on its latest profile."""
    return enrich_current_profiles(
        current_profiles(profiles), lookups, as_of, parking_rules
    ).selectExpr(*DOMAIN_TABLE_SCHEMA.names)


def enrich_refresh(profiles: DataFrame, lookups: Lookups, as_of: date) -> DataFrame:
    """Run ``enrich_domains`` with the refresh scan parking rules and ``suffix`` truncated to its last label."""
    return enrich_domains(
        profiles.withColumn("suffix", last_label("suffix")),
        lookups,
        as_of,
        REFRESH_PARKING,
    )
