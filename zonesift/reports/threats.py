"""Reports on typosquatting domains and domains that share contacts or IP addresses with known threats."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, count_if, explode, length

from zonesift.functions.addresses import parse_addresses
from zonesift.functions.names import first_label
from zonesift.operators.enrichment import flag_listed
from zonesift.operators.feed import distinct_domains, filter_nonempty_domains
from zonesift.operators.graphs import connected_components, nearest_sources
from zonesift.operators.joins import skew_join

# SQL for each typo type, given a stem split into head and tail at the edit position; null if the edit does not apply.
# A question mark is the single-character wildcard, since it cannot appear in a valid domain name.
_TYPO_EXPRESSIONS = {
    "ending": "IF(tail = '', head, NULL)",
    "substitution": "IF(tail != '', head || '?' || substr(tail, 2), NULL)",
    "insertion": "head || '?' || tail",
    "deletion": "IF(tail != '', head || substr(tail, 2), NULL)",
    "swap": "IF(length(tail) > 1, head || reverse(left(tail, 2)) || substr(tail, 3), NULL)",
}


def _generate_typo_patterns(domains: DataFrame, typo_types: Iterable[str]) -> DataFrame:
    """Generate a ``pattern`` for each distinct ``stem``, typo type (``slip``) and applicable edit position."""
    positions = (
        domains.select("stem")
        .distinct()
        .selectExpr("stem", "explode(sequence(0, length(stem))) AS cut")
    )
    split_stems = positions.selectExpr(
        "stem", "left(stem, cut) AS head", "substr(stem, cut + 1) AS tail"
    )
    typo_structs = ", ".join(
        f"struct('{typo}' AS slip, {_TYPO_EXPRESSIONS[typo]} AS pattern)"
        for typo in typo_types
    )
    return split_stems.selectExpr("stem", f"inline(array({typo_structs}))").filter(
        "pattern IS NOT NULL"
    )


def find_lookalike_domains(
    feed: DataFrame, target_domains: DataFrame, min_stem_length: int = 5
) -> DataFrame:
    """Pair each feed domain with every ``target`` whose first label is identical or one edit (``slip``) away.

    The single-edit patterns of each target stem are equi-joined to the exact and wildcard patterns of each
    feed stem, so stems with a larger edit distance are never compared.
    """
    if min_stem_length < 2:
        raise ValueError("a stem needs two characters to allow a swap")

    def with_stem(df: DataFrame) -> DataFrame:
        domains = distinct_domains(df).withColumn("stem", first_label("domain"))
        return domains.filter(length("stem") >= min_stem_length)

    targets = with_stem(target_domains)
    candidates = with_stem(feed).join(targets, "domain", "left_anti")

    target_patterns = _generate_typo_patterns(
        targets, _TYPO_EXPRESSIONS
    ).withColumnRenamed("stem", "target_stem")
    candidate_patterns = _generate_typo_patterns(
        candidates, ["ending", "substitution"]
    ).drop("slip")
    # Force a sort-merge join: each target explodes to about 50 patterns, which Spark's broadcast estimate ignores.
    matches = candidate_patterns.join(target_patterns.hint("merge"), "pattern")
    stem_pairs = (
        matches.filter("(slip = 'ending') = (stem = target_stem)")
        .drop("pattern")
        .distinct()
    )

    lookalikes = skew_join(candidates, stem_pairs, "stem", how="inner")
    return lookalikes.join(targets.toDF("target", "target_stem"), "target_stem").select(
        "domain", "target", "slip"
    )


def cluster_domains_by_owner(
    feed: DataFrame, threats: DataFrame, max_names_per_contact: int = 100
) -> DataFrame:
    """Cluster domains transitively linked by shared emails or phones, with each cluster's size and threat count.

    Contacts used by more domains than the limit are treated as privacy services, which do not indicate ownership.
    Each remaining contact links its domains to its minimum domain, connecting them without generating all pairs.
    """
    contacts_expr = "array('email ' || nullif(lower(trim(email)), ''), 'phone ' || nullif(trim(phone), ''))"
    contacts = filter_nonempty_domains(feed).selectExpr(
        "domain", f"explode({contacts_expr}) AS contact"
    )
    domain_contacts = contacts.filter("contact IS NOT NULL").distinct()
    contact_stats = domain_contacts.groupBy("contact").agg(
        count("*").alias("names"), F.min("domain").alias("dst")
    )
    shared_contacts = contact_stats.filter(
        col("names").between(2, max_names_per_contact)
    )
    edges = skew_join(
        domain_contacts, shared_contacts, "contact", how="inner"
    ).selectExpr("domain AS src", "dst")

    components = flag_listed(
        connected_components(edges).toDF("domain", "component"), is_threat=threats
    )
    cluster_stats = components.groupBy("component").agg(
        F.min("domain").alias("cluster"),
        count("*").alias("cluster_size"),
        count_if("is_threat").alias("cluster_threats"),
    )
    clustered = skew_join(components.drop("is_threat"), cluster_stats, "component")
    domains = flag_listed(distinct_domains(feed), is_threat=threats)
    return domains.join(clustered, "domain", "left").selectExpr(
        "domain",
        "coalesce(cluster, domain) AS cluster",
        "coalesce(cluster_size, 1) AS cluster_size",
        "coalesce(cluster_threats, bigint(is_threat)) AS cluster_threats",
    )


def compute_threat_distance(
    profiles: DataFrame,
    threats: DataFrame,
    max_domains_per_address: int = 20,
    max_distance: int = 5,
) -> DataFrame:
    """Return domains within ``max_distance`` shared-IP hops of a threat, with the distance and nearest threat.

    Addresses used by more domains than the limit are treated as shared hosting, which implies no relationship.
    """
    addresses = parse_addresses(concat_ws(",", "a", "www", "mail_a"))
    domain_ips = profiles.select(
        col("domain").alias("node"), explode(addresses).alias("hub")
    )
    shared_ips = (
        domain_ips.groupBy("hub")
        .count()
        .filter(col("count").between(2, max_domains_per_address))
    )
    memberships = skew_join(
        domain_ips, shared_ips.select("hub"), "hub", how="left_semi"
    )
    sources = threats.join(profiles, "domain", "left_semi").toDF("node")
    return nearest_sources(memberships, sources, max_distance).toDF(
        "domain", "distance", "nearest_threat"
    )
