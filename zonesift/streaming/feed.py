"""Streaming jobs over daily deliveries of the domain feed."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    date_sub,
    explode,
    expr,
    flatten,
    greatest,
    lit,
    nullif,
    raise_error,
    regexp_extract,
    transform,
    unix_date,
    xxhash64,
)
from pyspark.sql.types import StructType

from zonesift.functions.flags import is_new_domain
from zonesift.functions.names import name_servers
from zonesift.functions.times import timestamp_literal
from zonesift.operators.enrichment import join_create_date
from zonesift.operators.feed import (
    filter_nonempty_domains,
    parse_feed,
    with_normalized_domain,
)
from zonesift.operators.joins import skew_join
from zonesift.operators.lookups import THREAT_LISTS
from zonesift.operators.network import Resolver
from zonesift.operators.profiles import (
    DAILY_LAYOUT,
    filter_log_for_feed,
    profile_feed_rows,
)
from zonesift.operators.suffixes import SuffixRules
from zonesift.plans.scan import DOMAINS_PER_BATCH, DOMAINS_PER_SECOND, scan_domains
from zonesift.schemas import (
    DAILY_PROFILE_SCHEMA,
    DOMAIN_FEED_SCHEMA,
    conform_to_schema,
    parse_schema,
)
from zonesift.sources.feed_files import FEED_DATE_PARTITION_PATTERN, read_text_lines
from zonesift.sources.history import HistoryTable, to_epoch_day, expand_days
from zonesift.sources.parquet import (
    AppendOnlyTable,
    read_parquet_or_empty,
    replace_partitions,
)
from zonesift.sources.scratch import materialize
from zonesift.sources.upserts import UpsertTable
from zonesift.streaming.runtime import (
    write_to_landing,
    create_landing_reader,
    read_landing_stream,
    run_available_now,
)

DATED_PROFILES = StructType([*parse_schema("row_id feed_date"), *DAILY_PROFILE_SCHEMA])
REGISTER = parse_schema(
    "domain first_feed_date:date last_feed_date:date days_listed:int create_date"
)
ALERTS = parse_schema(
    "row_id list_name domain feed_date listed_itself:boolean listed_subdomains:long"
)
SERVER_COUNTS = parse_schema("name_server window_start:date domains:long")

BURST_WINDOW_DAYS = 3

# row_id alone is not a safe key: it may be a hash, which can collide across billions of rows.
_FEED_ROW_KEY = ["row_id", "feed_date", "domain"]


def land_daily_feed(
    spark: SparkSession, files: str, landing: str, day: date, landed_at: datetime
) -> None:
    """Parse one day's feed files and atomically write the valid rows to the landing folder.

    ``row_id`` is a content hash, so the streaming jobs deduplicate repeated deliveries that have the same
    ``landed_at``.
    """
    metadata_cols = {"feed_date": lit(day), "landed_at": timestamp_literal(landed_at)}
    feed_df = parse_feed(read_text_lines(spark, files), keep=["line"]).withColumns(
        metadata_cols
    )
    keyed_df = feed_df.withColumn("row_id", xxhash64(*metadata_cols, "line"))
    write_to_landing(
        conform_to_schema(keyed_df, DOMAIN_FEED_SCHEMA), landing, day.isoformat()
    )


def profile_daily_drops(
    spark: SparkSession,
    landing: str,
    answers: DataFrame,
    suffixes: SuffixRules,
    folder: str,
) -> DataFrame:
    """Profile each incoming feed row once and append the result to a table partitioned by feed date.

    Each profile uses its feed row's ``landed_at`` as its timestamp. Returns the full table.
    """
    table = AppendOnlyTable(
        spark, f"{folder}/profiles", DATED_PROFILES, _FEED_ROW_KEY, "feed_date"
    )

    def append_profiles(batch_df: DataFrame, _batch_id: int) -> None:
        new_rows_df = table.unseen(
            with_normalized_domain(batch_df.withColumn("spelling", col("domain")))
        )
        feed_df = materialize(
            new_rows_df.drop("domain").withColumnRenamed("spelling", "domain"), "drop"
        )
        log_df = filter_log_for_feed(answers, feed_df)
        table.append(
            profile_feed_rows(
                feed_df,
                log_df,
                suffixes,
                DAILY_LAYOUT,
                col("landed_at"),
                ["row_id", "feed_date"],
            )
        )

    required_cols = (
        "row_id",
        "feed_date",
        "landed_at",
        "domain",
        *DAILY_LAYOUT.from_feed,
    )
    run_available_now(
        read_landing_stream(spark, landing, DOMAIN_FEED_SCHEMA).select(*required_cols),
        folder,
        append_profiles,
    )
    return table.read()


def scan_daily_files(
    spark: SparkSession,
    landing: str,
    suffixes: SuffixRules,
    folder: str,
    resolver: Resolver,
    domains_per_second: float | None = DOMAINS_PER_SECOND,
    batch_size: int = DOMAINS_PER_BATCH,
) -> DataFrame:
    """Run the daily job end to end: ingest new feed files, scan their domains, and write the profiles.

    Text files land in ``feed_date=...`` folders and are tracked by path, so redelivered files are ignored.
    ``folder`` holds ``feed`` and ``profiles``, both partitioned by day, and each scan's ``answers``, which are
    reused on restart. Returns all profiles: one per valid line, timestamped with its feed date.
    """

    def write_batch(df: DataFrame, table_name: str, batch_id: int) -> None:
        replace_partitions(
            df.withColumn("batch", lit(batch_id)),
            f"{folder}/{table_name}",
            ["feed_date", "batch"],
        )

    def load_and_scan(batch_df: DataFrame, batch_id: int) -> None:
        feed_df = materialize(parse_feed(batch_df, keep=["feed_date"]), "rows")
        write_batch(feed_df, "feed", batch_id)
        log_df = scan_domains(
            feed_df,
            f"{folder}/answers/batch={batch_id}",
            resolver,
            domains_per_second,
            batch_size,
        )
        feed_timestamp = col("feed_date").cast("timestamp_ntz")
        write_batch(
            profile_feed_rows(
                feed_df, log_df, suffixes, DAILY_LAYOUT, feed_timestamp, ["feed_date"]
            ),
            "profiles",
            batch_id,
        )

    partition_value = nullif(
        regexp_extract("_metadata.file_path", FEED_DATE_PARTITION_PATTERN, 1), lit("")
    )
    feed_date = coalesce(
        partition_value, raise_error("a feed file lies in no feed_date=... folder")
    ).cast("date")
    lines_df = (
        create_landing_reader(spark)
        .text(landing)
        .select(col("value").alias("line"), feed_date.alias("feed_date"))
    )
    run_available_now(lines_df, folder, load_and_scan)
    return read_parquet_or_empty(spark, f"{folder}/profiles", DATED_PROFILES).drop(
        "row_id"
    )


def register_first_seen(
    spark: SparkSession, landing: str, create_dates: DataFrame, folder: str, as_of: date
) -> DataFrame:
    """Maintain a table of each domain's first and last feed dates, and return it with new domains flagged.

    A domain must exist by its first feed date, so that date is used when the creation date is later or unknown.
    """
    table = UpsertTable(spark, f"{folder}/register", REGISTER, ["domain"])

    def update_first_seen(batch_df: DataFrame, _batch_id: int) -> None:
        date_ranges_df = join_create_date(batch_df, create_dates).selectExpr(
            "domain",
            "array_min(days) AS first_feed_date",
            "array_max(days) AS last_feed_date",
            "size(days) AS days_listed",
            "least(create_date, CAST(array_min(days) AS TIMESTAMP_NTZ)) AS create_date",
        )
        table.upsert(date_ranges_df)

    feed_df = filter_nonempty_domains(
        read_landing_stream(spark, landing, DOMAIN_FEED_SCHEMA)
    )
    run_available_now(
        feed_df.groupBy("domain").agg(collect_set("feed_date").alias("days")),
        folder,
        update_first_seen,
    )
    return table.read().withColumn("is_new_domain", is_new_domain(as_of))


def alert_on_threats(
    spark: SparkSession,
    landing: str,
    domain_lists: DataFrame,
    suffixes: SuffixRules,
    folder: str,
) -> DataFrame:
    """Append one alert per feed row and threat list that contains the row's domain or any of its subdomains."""
    table = AppendOnlyTable(
        spark, f"{folder}/alerts", ALERTS, [*_FEED_ROW_KEY, "list_name"], "feed_date"
    )
    hosts_df = filter_nonempty_domains(
        domain_lists.filter(col("list_name").isin(*THREAT_LISTS))
    )
    hosts_df = suffixes.split(
        hosts_df.selectExpr("list_name", "domain AS host").distinct(),
        "host",
        domain="domain",
    )
    threats_df = (
        hosts_df.filter("domain != ''")
        .groupBy("list_name", "domain")
        .agg(
            expr("bool_or(host = domain) AS listed_itself"),
            expr("count_if(host != domain) AS listed_subdomains"),
        )
    )

    def append_alerts(batch_df: DataFrame, _batch_id: int) -> None:
        table.append(
            table.unseen(
                skew_join(batch_df.distinct(), threats_df, "domain", how="inner")
            )
        )

    feed_df = filter_nonempty_domains(
        read_landing_stream(spark, landing, DOMAIN_FEED_SCHEMA)
    ).select("row_id", "domain", "feed_date")
    run_available_now(feed_df, folder, append_alerts)
    return table.read()


def _window_starts(day: Column) -> Column:
    """Return the start dates of all sliding windows that contain ``day``."""
    return array(*(date_sub(day, offset) for offset in range(BURST_WINDOW_DAYS)))


def detect_name_server_bursts(
    spark: SparkSession,
    landing: str,
    folder: str,
    min_domains: int = 5,
    min_growth: float = 3,
) -> DataFrame:
    """Count distinct domains per name server in sliding three-day windows, and return the bursts.

    A burst is a window whose count is at least ``min_domains`` and at least ``min_growth`` times that of the previous
    three days. Bursts are computed on read from the stored counts, since late data can create or retract one.
    """
    ns_domains_df = filter_nonempty_domains(
        read_landing_stream(spark, landing, DOMAIN_FEED_SCHEMA)
    ).select(explode(name_servers("ns")).alias("name_server"), "domain", "feed_date")
    history = HistoryTable(spark, f"{folder}/served", ns_domains_df.schema, "feed_date")
    overlap_days = BURST_WINDOW_DAYS - 1

    def update_window_counts(batch_df: DataFrame, _batch_id: int) -> None:
        if affected_days := history.add(batch_df, distinct=False):
            # Deduplicate each group's days with collect_set before expanding each day into three windows.
            history_df = history.read(
                expand_days(affected_days, overlap_days, overlap_days)
            )
            pairs_df = history_df.groupBy("domain", "name_server").agg(
                collect_set("feed_date").alias("days")
            )
            start_dates = array_distinct(flatten(transform("days", _window_starts)))
            windowed_df = pairs_df.select(
                "name_server", explode(start_dates).alias("window_start")
            )
            affected_df = windowed_df.filter(
                to_epoch_day("window_start").isin(
                    expand_days(affected_days, overlap_days, 0)
                )
            )
            counts_df = affected_df.groupBy("name_server", "window_start").agg(
                count("*").alias("domains")
            )
            replace_partitions(
                counts_df.hint("rebalance", "window_start"),
                f"{folder}/counts",
                ["window_start"],
            )

    run_available_now(ns_domains_df, folder, update_window_counts)

    window_spec = Window.partitionBy("name_server").orderBy(unix_date("window_start"))
    previous_count = F.sum("domains").over(
        window_spec.rangeBetween(-BURST_WINDOW_DAYS, -BURST_WINDOW_DAYS)
    )
    stored_counts_df = read_parquet_or_empty(spark, f"{folder}/counts", SERVER_COUNTS)
    comparison_df = stored_counts_df.withColumn(
        "previous_domains", coalesce(previous_count, lit(0))
    )
    threshold = greatest(lit(min_domains), min_growth * col("previous_domains"))
    return comparison_df.filter(col("domains") >= threshold)
