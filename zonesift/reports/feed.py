"""Reports on feed data quality, changes between dumps and domains due for scanning."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    arrays_overlap,
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    exists,
    expr,
    isnotnull,
    isnull,
    lit,
    max_by,
    nullif,
    sort_array,
    struct,
    transform,
    when,
)

from zonesift.functions.addresses import parse_addresses, is_address
from zonesift.functions.names import host_name, name_servers, normalize_name
from zonesift.functions.times import days_before
from zonesift.functions.values import split_csv_list
from zonesift.operators.answers import LOOKUP_RECENCY, answered_lookups
from zonesift.operators.feed import (
    distinct_domains,
    classify_lines,
    filter_nonempty_domains,
    parse_feed,
)
from zonesift.operators.joins import skew_join
from zonesift.operators.ordered import number_rows
from zonesift.schemas import parse_schema


def summarize_feed_quality(lines: DataFrame) -> DataFrame:
    """Count blank, malformed and valid lines per file, plus domain and IP address issues in the valid lines."""
    classified = classify_lines(lines, parse_schema("domain ip"), ["file_name"])
    normalized = classified.withColumn(
        "name", nullif(normalize_name("domain"), lit(""))
    )
    return normalized.groupBy("file_name").agg(
        expr("count(*) AS lines"),
        expr("count_if(state = 'blank') AS blank_lines"),
        expr("count_if(state = 'bad') AS bad_lines"),
        expr("count_if(state = 'valid') AS valid_lines"),
        expr("count_if(state = 'valid' AND name IS NULL) AS nameless"),
        expr("count_if(name != domain) AS untidy_names"),
        expr("count(name) - count(DISTINCT name) AS repeated_names"),
        count_if(exists(split_csv_list("ip"), lambda item: ~is_address(item))).alias(
            "bad_addresses"
        ),
    )


def summarize_domain_spellings(feed: DataFrame) -> DataFrame:
    """Map each raw spelling to its normalized domain and count the spellings that normalize to that domain."""
    by_spelling = feed.filter("domain IS NOT NULL").groupBy(
        col("domain").alias("spelling")
    )
    spellings = by_spelling.agg(count_distinct("row_id").alias("feed_rows")).withColumn(
        "domain", normalize_name("spelling")
    )
    collisions = (
        spellings.groupBy("domain")
        .agg(F.count("*").alias("spellings"))
        .filter("spellings > 1")
    )
    return skew_join(spellings, collisions, "domain").selectExpr(
        "spelling",
        "domain",
        "domain != spelling AS changed",
        "octet_length(spelling) > length(spelling) AS lost_non_ascii",
        "feed_rows",
        "coalesce(spellings, 1) AS spellings",
    )


def _get_latest_dumps(lines: DataFrame, count: int) -> tuple[DataFrame, list[date]]:
    """Return the lines of the latest ``count`` full dumps and a list of their dates, newest first."""
    full_dumps = lines.filter("kind = 'full'")
    dates = [
        row.feed_date
        for row in full_dumps.select("feed_date")
        .distinct()
        .orderBy(desc("feed_date"))
        .take(count)
    ]
    return full_dumps.filter(col("feed_date").isin(dates)), dates


def diff_latest_dumps(lines: DataFrame) -> DataFrame:
    """Find domains added, dropped or moved between the two latest dumps.

    A domain has moved if its set of name servers or IP addresses changed. If a domain appears more than once
    in a dump, its last line is used.
    """
    dumps, dates = _get_latest_dumps(lines, 2)
    rows = parse_feed(dumps, parse_schema("domain ns ip"), ["feed_date", "line_id"])
    is_latest = col("feed_date").isin(dates[:1])
    versions = (
        filter_nonempty_domains(rows)
        .groupBy("domain")
        .agg(
            max_by(struct("ns", "ip"), when(~is_latest, col("line_id"))).alias("old"),
            max_by(struct("ns", "ip"), when(is_latest, col("line_id"))).alias("new"),
        )
    )
    in_both = isnotnull("old") & isnotnull("new")
    compared = versions.filter("old IS DISTINCT FROM new").select(
        "domain",
        when(in_both, "moved")
        .when(isnull("old"), "added")
        .otherwise("dropped")
        .alias("change"),
        when(in_both, name_servers("old.ns") != name_servers("new.ns")).alias(
            "ns_changed"
        ),
        when(in_both, parse_addresses("old.ip") != parse_addresses("new.ip")).alias(
            "ip_changed"
        ),
        *(
            col(f"{side}.{field}").alias(f"{side}_{field}")
            for field in ("ns", "ip")
            for side in ("old", "new")
        ),
    )
    return compared.filter("change != 'moved' OR ns_changed OR ip_changed")


def build_rescan_queue(
    lines: DataFrame,
    profiles: DataFrame,
    as_of: date,
    max_age_days: int = 90,
    batch_size: int = 50_000,
) -> DataFrame:
    """Queue the latest dump's unscanned and stale domains in batches, unscanned first, then by oldest last scan."""
    last_scans = profiles.groupBy("domain").agg(
        F.max("refresh_date").alias("last_refresh")
    )
    dump, _ = _get_latest_dumps(lines, 1)
    domains = distinct_domains(parse_feed(dump, parse_schema("domain"))).join(
        last_scans, "domain", "left"
    )
    due_domains = domains.filter(
        isnull("last_refresh") | (days_before(as_of, "last_refresh") > max_age_days)
    )
    queue, _ = number_rows(due_domains, ["last_refresh", "domain"], "queue_no")
    return queue.selectExpr(
        "domain",
        "IF(last_refresh IS NULL, 'never', 'stale') AS reason",
        "last_refresh",
        "queue_no",
        f"(queue_no - 1) DIV {batch_size} + 1 AS batch_no",
    )


def _compare_sets(feed_column: str, dns_column: str) -> Column:
    """Classify the overlap between two sorted, deduplicated array columns, treating null as empty."""
    in_feed, in_dns = (
        coalesce(array_size(column), lit(0)) > 0 for column in (feed_column, dns_column)
    )
    return (
        when(~in_feed & ~in_dns, "neither")
        .when(~in_dns, "feed_only")
        .when(~in_feed, "dns_only")
        .when(col(feed_column) == col(dns_column), "same")
        .when(arrays_overlap(feed_column, dns_column), "overlap")
        .otherwise("different")
    )


def detect_dns_drift(feed: DataFrame, log: DataFrame) -> DataFrame:
    """For each feed row with a domain, compare its name servers and IP addresses with the latest DNS answers."""

    def get_latest_records(qtype: str) -> Column:
        records = max_by(
            "records", when(col("qtype") == qtype, struct(*LOOKUP_RECENCY))
        )
        return sort_array(array_distinct(transform(records, host_name)))

    by_domain = answered_lookups(log, "NS", "A").groupBy(col("qname").alias("domain"))
    answers = by_domain.agg(
        get_latest_records("NS").alias("dns_ns"),
        get_latest_records("A").alias("dns_ip"),
    )
    joined = skew_join(
        filter_nonempty_domains(feed).select("row_id", "domain", "ns", "ip").distinct(),
        answers,
        "domain",
    )
    return joined.withColumns(
        {"ns": name_servers("ns"), "ip": parse_addresses("ip")}
    ).select(
        "row_id",
        "domain",
        _compare_sets("ns", "dns_ns").alias("ns_state"),
        _compare_sets("ip", "dns_ip").alias("ip_state"),
    )
