"""Reports on crawled home pages: fetch failures, parking, shared titles and changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    explode_outer,
    expr,
    lit,
    lower,
    replace,
    struct,
    when,
)

from zonesift.functions.addresses import parse_addresses
from zonesift.functions.flags import (
    CLEAN_PARKING,
    REFRESH_PARKING,
    is_parked,
    matches_any_parking_rule,
)
from zonesift.functions.markup import NO_TITLE
from zonesift.functions.names import name_servers
from zonesift.functions.pages import NOT_PARKED
from zonesift.operators.enrichment import flag_listed, join_mx_status
from zonesift.operators.feed import filter_nonempty_domains
from zonesift.operators.joins import skew_join
from zonesift.operators.ordered import ChunkedTimelines
from zonesift.operators.pages import FETCH_RECENCY, distinct_pages, latest_pages
from zonesift.operators.suffixes import SuffixRules


def build_retry_queue(fetches: DataFrame) -> DataFrame:
    """Find domains whose latest fetch failed and count their consecutive failures since the last success."""
    attempts = (
        fetches.filter("domain IS NOT NULL")
        .select("domain", *FETCH_RECENCY, "error_kind")
        .distinct()
    )
    attempts = attempts.withColumn("attempt", struct(*FETCH_RECENCY, "error_kind"))
    successes = attempts.filter("error_kind IS NULL").groupBy("domain")
    successes = successes.agg(
        F.max("attempt").alias("success"), count("*").alias("successes")
    )
    failures = skew_join(attempts.filter("error_kind IS NOT NULL"), successes, "domain")
    failure_stats = (
        failures.withColumn("is_open", expr("success IS NULL OR attempt > success"))
        .groupBy("domain")
        .agg(
            expr("count(*) + coalesce(max(successes), 0) AS attempts"),
            expr("count_if(is_open) AS failures_in_a_row"),
            expr("min(IF(is_open, fetched_at, NULL)) AS failing_since"),
            expr("max(attempt).error_kind AS last_error_kind"),
            expr("max(fetched_at) AS last_attempt_at"),
            expr("max(success.fetched_at) AS last_success_at"),
        )
    )
    return failure_stats.filter("failures_in_a_row > 0")


def compare_parking_labels(
    current: DataFrame, mx_status: DataFrame, fetches: DataFrame
) -> DataFrame:
    """Count domains by the results of both DNS parking rule sets and the parking label of their latest page."""
    labelled = join_mx_status(
        current.join(latest_pages(fetches, "parked"), "domain", "left"), mx_status
    )
    return labelled.groupBy(
        is_parked(CLEAN_PARKING).alias("clean_rules"),
        is_parked(REFRESH_PARKING).alias("refresh_rules"),
        coalesce("parked", lit("No Page")).alias("page_label"),
    ).agg(count("*").alias("domains"))


def find_parking_rule_candidates(
    current: DataFrame,
    fetches: DataFrame,
    suffixes: SuffixRules,
    min_parked: int = 3,
    min_share: float = 0.5,
) -> DataFrame:
    """Find DNS operators and IP addresses whose crawled domains are mostly parked but that the parking rules miss.

    Each row is a candidate rule: a profile ``column`` and a ``value`` to match in it. ``parked`` counts the
    ``crawled`` domains that show a parking page, and ``unflagged`` counts the ``domains`` that match no existing rule.
    """
    is_flagged = matches_any_parking_rule().alias("is_flagged")
    labelled = current.join(
        latest_pages(fetches.filter("http_status = 200"), "parked"), "domain", "left"
    )
    indicators = explode(
        create_map(lit("ns"), name_servers("ns"), lit("a"), parse_addresses("a"))
    )
    indicator_lists = labelled.select(
        "domain", "parked", is_flagged, indicators.alias("column", "items")
    )
    exploded = suffixes.split(
        indicator_lists.withColumn("item", explode_outer("items")), "item"
    )
    value = expr("IF(column = 'ns', registered_domain, item) AS value")
    domain_values = (
        exploded.select("domain", "parked", "is_flagged", "column", value)
        .filter("value != ''")
        .distinct()
    )
    counts = domain_values.groupBy("column", "value").agg(
        count("*").alias("domains"),
        count_if(~col("is_flagged")).alias("unflagged"),
        count("parked").alias("crawled"),
        count_if(col("parked") != NOT_PARKED).alias("parked"),
    )
    return counts.filter(
        f"unflagged > 0 AND parked >= greatest({min_parked}, {min_share} * crawled)"
    )


def find_shared_titles(
    fetches: DataFrame, threats: DataFrame, min_domains: int = 3
) -> DataFrame:
    """Find page titles shared by at least ``min_domains`` domains after masking each domain's own name.

    Shared titles indicate parking templates and phishing kits.
    """
    titles = latest_pages(
        filter_nonempty_domains(fetches.filter("http_status = 200")), "raw_title"
    )
    flagged = flag_listed(
        titles.filter(~col("raw_title").isin("", NO_TITLE)), is_threat=threats
    )
    templates = flagged.groupBy(
        replace(lower("raw_title"), "domain", lit("{domain}")).alias("template")
    ).agg(
        count("*").alias("domains"),
        count_if("is_threat").alias("threat_domains"),
        F.min("domain").alias("example_domain"),
    )
    return templates.filter(col("domains") >= min_domains)


def detect_page_changes(fetches: DataFrame) -> DataFrame:
    """Find pages whose title or parking label changed since the domain's previous page."""
    pages = distinct_pages(
        fetches.filter("domain IS NOT NULL"), "domain", "fetched_at", "title", "parked"
    )
    timelines = ChunkedTimelines(["domain"], FETCH_RECENCY)
    paired = timelines.with_previous(pages, "fetch_id", "title", "parked")
    was_parked = col("previous.parked") != NOT_PARKED
    now_parked = col("parked") != NOT_PARKED
    change = (
        when(was_parked == now_parked, "edited")
        .when(now_parked, "parked")
        .otherwise("unparked")
    )
    return (
        paired.filter("title != previous.title OR parked != previous.parked")
        .withColumn("change", change)
        .selectExpr(
            *("fetch_id", "domain", "fetched_at"),
            "previous.fetch_id AS previous_fetch_id",
            "previous.title AS old_title",
            "title AS new_title",
            "previous.parked AS old_parked",
            "parked AS new_parked",
            "change",
        )
    )
