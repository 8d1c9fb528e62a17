"""Reports on mail configuration: MX health, reverse DNS and email authentication."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    array_remove,
    array_size,
    coalesce,
    col,
    count_if,
    exists,
    explode,
    explode_outer,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    transform,
    when,
)

from zonesift.functions import flags, mail_policies
from zonesift.functions.addresses import reverse_dns_name
from zonesift.functions.names import host_name, last_label
from zonesift.functions.records import mx_preference, record_host
from zonesift.functions.values import (
    as_sorted_set,
    first_item,
    is_present,
    split_csv_list,
)
from zonesift.operators.answers import answers_of_type, filter_record_rows
from zonesift.operators.enrichment import join_top_rank
from zonesift.operators.graphs import reachability
from zonesift.operators.joins import skew_join
from zonesift.operators.suffixes import SuffixRules

# Maximum number of DNS lookups allowed per SPF evaluation (RFC 7208).
SPF_LOOKUP_LIMIT = 10


def classify_mailability(current: DataFrame) -> DataFrame:
    """Classify whether each domain is mailable based on actual records or only on a placeholder value."""
    return current.select(
        "domain",
        flags.is_mailable().alias("is_mailable"),
        flags.is_mailable(strict=True).alias("is_mailable_strict"),
        flags.mail_evidence().alias("evidence"),
        col("mx").eqNullSafe(flags.NULL_MX).alias("null_mx"),
    )


def preferred_mx_health(log: DataFrame, suffixes: SuffixRules) -> DataFrame:
    """Find each name's preferred MX host and check whether its MX hosts resolve.

    The provider domain is reported for both the preferred host and the first host in the answer.
    """

    def build_sort_key(record: Column) -> Column:
        return struct(
            mx_preference(record).try_cast("long"), record_host(record).alias("host")
        )

    hosts = answers_of_type(log, "MX").select(
        "qname",
        array_min(transform("records", build_sort_key))["host"].alias("preferred_host"),
        record_host(first_item("records")).alias("first_host"),
        as_sorted_set(transform("records", record_host)).alias("host"),
    )
    resolving = (
        filter_record_rows(log, "A")
        .selectExpr("qname AS host")
        .distinct()
        .withColumn("resolves", lit(True))
    )
    host_checks = skew_join(
        hosts.withColumn("host", explode_outer("host")), resolving, "host"
    )
    health = host_checks.groupBy("qname", "preferred_host", "first_host").agg(
        F.count("host").cast("int").alias("hosts"),
        F.count("resolves").cast("int").alias("resolving_hosts"),
        expr("bool_or(resolves AND host = preferred_host) AS preferred_resolves"),
    )
    state = (
        when(col("hosts") == 0, "null_mx")
        .when(col("preferred_resolves"), "ok")
        .when(col("resolving_hosts") > 0, "backup_only")
        .otherwise("unresolved")
    )
    health = suffixes.split(health, "preferred_host", domain="preferred_domain")
    health = suffixes.split(health, "first_host", domain="first_domain")
    return health.select(
        "qname",
        "preferred_host",
        "preferred_domain",
        "first_domain",
        "hosts",
        "resolving_hosts",
        state.alias("state"),
    )


def mail_reverse_dns(log: DataFrame) -> DataFrame:
    """Check forward-confirmed reverse DNS (FCrDNS) for the address of each ``mail.`` host.

    The check runs once per address, regardless of how many mail hosts share it.
    """
    addresses = answers_of_type(log, "A")
    ptr_records = answers_of_type(log, "PTR").select(
        col("qname").alias("reverse"),
        explode(array_distinct(transform("records", host_name))).alias("qname"),
    )
    is_confirmed = exists(
        "records", lambda address: reverse_dns_name(address) == col("reverse")
    )
    checks = (
        skew_join(ptr_records, addresses, "qname")
        .groupBy("reverse")
        .agg(
            F.count("*").alias("ptr_hosts"),
            F.min(when(is_confirmed, col("qname"))).alias("confirmed_host"),
            F.count("records").alias("forward_hosts"),
        )
    )
    mail_hosts = addresses.filter("startswith(qname, 'mail.')").select(
        "qname", first_item("records").alias("address")
    )
    state = (
        when(isnull("ptr_hosts"), "no_ptr")
        .when(isnotnull("confirmed_host"), "confirmed")
        .when(col("forward_hosts") > 0, "mismatch")
        .otherwise("no_forward")
    )
    return skew_join(
        mail_hosts.withColumn("reverse", reverse_dns_name("address")), checks, "reverse"
    ).select(
        "qname",
        "address",
        expr("int(coalesce(ptr_hosts, 0)) AS ptr_hosts"),
        "confirmed_host",
        state.alias("state"),
    )


def _get_first_txt_records(
    log: DataFrame, extract_texts: Callable[[str], Column]
) -> DataFrame:
    """Return the ``count`` and first ``text`` of the TXT records selected by ``extract_texts`` for each name.

    Names with no matching records are dropped.
    """
    matches = answers_of_type(log, "TXT").select(
        "qname", extract_texts("records").alias("texts")
    )
    return matches.selectExpr(
        "qname", "size(texts) AS count", "explode(slice(texts, 1, 1)) AS text"
    )


def parse_spf_policies(log: DataFrame) -> DataFrame:
    """Parse each name's first SPF record into its default policy and include, network and direct lookup counts."""
    count_terms = mail_policies.count_spf_terms
    return _get_first_txt_records(log, mail_policies.spf_texts).select(
        "qname",
        col("count").alias("spf_records"),
        mail_policies.spf_default_policy("text").alias("policy"),
        count_terms("text", "include").alias("includes"),
        count_terms("text", "ip4", "ip6").alias("networks"),
        count_terms("text", "include", "a", "mx", "ptr", "exists", "redirect").alias(
            "lookups"
        ),
        mail_policies.spf_blocks_all("text").alias("blocks_all"),
    )


def compute_spf_include_closure(log: DataFrame) -> DataFrame:
    """Compute the transitive closure of each SPF policy's includes and redirects.

    The result reports cycles, broken references and policies that exceed the lookup limit.
    """
    policies = _get_first_txt_records(log, mail_policies.spf_texts)
    targets = policies.select(
        col("qname").alias("node"), mail_policies.spf_targets("text").alias("targets")
    )
    return reachability(targets).selectExpr(
        "node AS qname",
        "reached",
        "depth",
        "dead_ends AS broken",
        "in_loop",
        f"reached > {SPF_LOOKUP_LIMIT} AS over_limit",
    )


def parse_dmarc_policies(log: DataFrame) -> DataFrame:
    """Parse each domain's first DMARC record.

    A policy is enforced if it is the domain's only DMARC record and quarantines or rejects all failing mail.
    """
    policy = mail_policies.dmarc_disposition("text", "p")
    report_targets = array_remove(
        split_csv_list(mail_policies.dmarc_tag("text", "rua")), ""
    )
    parsed = _get_first_txt_records(
        log.filter("startswith(qname, '_dmarc.')"), mail_policies.dmarc_texts
    ).select(
        expr("substr(qname, length('_dmarc.') + 1) AS domain"),
        col("count").alias("dmarc_records"),
        policy.alias("policy"),
        coalesce(mail_policies.dmarc_disposition("text", "sp"), policy).alias(
            "subdomain_policy"
        ),
        mail_policies.dmarc_percentage("text").alias("pct"),
        array_size(report_targets).alias("report_targets"),
    )
    is_enforced = "(dmarc_records = 1 AND policy IN ('quarantine', 'reject') AND pct = 100) IS TRUE"
    return parsed.withColumn("enforced", expr(is_enforced))


def summarize_auth_adoption(current: DataFrame, top_1m: DataFrame) -> DataFrame:
    """Summarize SPF, DMARC and BIMI adoption among domains that accept mail, by TLD and popularity, with subtotals."""
    with_mail = join_top_rank(
        current.filter(is_present("mx") & (col("mx") != flags.NULL_MX)), top_1m
    )
    counts = {
        "domains": F.count("*"),
        "with_spf": count_if(is_present("spf")),
        "with_dmarc": count_if(is_present("dmarc")),
        "with_bimi": count_if(is_present("bimi")),
        "with_both": count_if(is_present("spf") & is_present("dmarc")),
    }
    group_counts = with_mail.groupBy(
        coalesce(last_label("suffix"), lit("")).alias("tld"),
        isnotnull("top_domain_rank").alias("ranked"),
    ).agg(*(count.alias(name) for name, count in counts.items()))
    level = expr("array('both', 'tld', 'ranked', 'all')[int(grouping_id())] AS level")
    totals = group_counts.cube("tld", "ranked").agg(
        level, *(F.sum(name).alias(name) for name in counts)
    )
    return totals.selectExpr(
        "level", "tld", "ranked", *counts, "with_both / domains AS protected_share"
    )
