"""Reports on hosting providers and DNS dependencies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    try_divide,
    when,
)

from zonesift.functions.names import host_name, name_servers
from zonesift.functions.records import record_host
from zonesift.functions.values import first_item, or_unknown
from zonesift.operators.answers import answers_of_type, latest_answers
from zonesift.operators.enrichment import flag_listed
from zonesift.operators.graphs import follow_pointers, page_rank
from zonesift.operators.joins import skew_join
from zonesift.operators.ranges import join_owner_range
from zonesift.operators.suffixes import SuffixRules
from zonesift.sources.scratch import materialize


def hosting_by_isp(
    current: DataFrame, ranges: DataFrame, threats: DataFrame
) -> DataFrame:
    """Count domains, IP addresses and threats per ISP, per country and overall.

    Each address belongs to one ISP, so per-address counts roll up to every level without a distinct count.
    """
    hosted = flag_listed(current.filter("ip_int IS NOT NULL"), is_threat=threats)
    ip_counts = hosted.groupBy("ip_int").agg(
        count("*").alias("domains"), count_if("is_threat").alias("threats")
    )
    with_isp = join_owner_range(ip_counts, ranges).withColumns(
        {key: or_unknown(key) for key in ("isp_country", "isp")}
    )
    totals = with_isp.rollup("isp_country", "isp").agg(
        F.sum("domains").alias("domains"),
        count("*").alias("addresses"),
        F.max("domains").alias("busiest_address_domains"),
        F.sum("threats").alias("threat_domains"),
    )
    level = (
        when(isnull("isp_country"), "all")
        .when(isnull("isp"), "country")
        .otherwise("isp")
    )
    return totals.select(level.alias("level"), "*")


def name_server_threat_rates(
    current: DataFrame, threats: DataFrame, suffixes: SuffixRules
) -> DataFrame:
    """Compute the threat rate of each DNS operator's domains and its ``lift`` over the rate across all operators.

    Most domains share their name server list with many others, so each distinct list is parsed only once.
    """
    by_ns = flag_listed(current, is_threat=threats).groupBy("ns")
    ns_counts = materialize(
        by_ns.agg(count("*").alias("domains"), count_if("is_threat").alias("threats")),
        "lists",
    )
    servers = ns_counts.withColumn("server", explode(name_servers("ns")))
    with_operator = suffixes.split(servers, "server", domain="operator").filter(
        "operator != ''"
    )
    ns_operators = with_operator.select(*ns_counts.columns, "operator").distinct()

    rate = expr("sum(threats) / sum(domains) AS threat_rate")
    rates = ns_operators.groupBy("operator").agg(
        F.sum("domains").alias("domains"),
        F.sum("threats").alias("threat_domains"),
        rate,
    )
    return rates.withColumn(
        "lift",
        try_divide(
            "threat_rate", ns_operators.drop("operator").distinct().agg(rate).scalar()
        ),
    )


def rank_provider_dependencies(
    log: DataFrame, suffixes: SuffixRules, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Run PageRank over registered domains, with edges to the domains of their NS, MX and CNAME targets."""
    answers = suffixes.split(
        latest_answers(log, "NS", "MX", "CNAME"), "qname", domain="src"
    )
    records = answers.select("src", explode("records").alias("record"))
    edges = suffixes.split(records, record_host("record"), domain="dst").select(
        "src", "dst"
    )
    ranks = page_rank(
        edges.filter("src != '' AND dst != '' AND src != dst").distinct(),
        iterations,
        damping,
    )
    return ranks.toDF("domain", "dependents", "score")


def resolve_cname_chains(log: DataFrame) -> DataFrame:
    """Follow each CNAME chain and classify its outcome as resolved, dangling (NXDOMAIN), loop or unknown."""
    aliases = (
        answers_of_type(log, "CNAME")
        .select("qname", host_name(first_item("records")))
        .toDF("node", "target")
    )
    chains = follow_pointers(aliases).selectExpr(
        "node AS qname", "end AS final_name", "int(hops) AS hops"
    )
    addresses = answers_of_type(log, "A").select(
        "qname", first_item("records").alias("address")
    )
    nxdomains = (
        log.filter("status = 'nxdomain'")
        .select("qname")
        .distinct()
        .withColumn("is_gone", lit(True))
    )
    resolutions = addresses.join(nxdomains, "qname", "full").withColumnRenamed(
        "qname", "final_name"
    )
    outcome = (
        when(isnull("final_name"), "loop")
        .when(isnotnull("address"), "resolved")
        .when(col("is_gone"), "dangling")
        .otherwise("unknown")
    )
    return skew_join(chains, resolutions, "final_name").select(
        "qname", "final_name", "hops", "address", outcome.alias("outcome")
    )
