"""Ingestion jobs for the domain feed."""

import logging
from datetime import date
from typing import Literal

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, count

from zonesift.functions import feed_lines
from zonesift.operators.feed import assign_slices, classify_lines, parse_feed
from zonesift.operators.ordered import number_rows
from zonesift.reports.feed import summarize_feed_quality
from zonesift.schemas import (
    DATED_FEED_SCHEMA,
    SCAN_FEED_SCHEMA,
    FEED_LINES_SCHEMA,
    FEED_WITHOUT_CONTACTS_SCHEMA,
)
from zonesift.sources.archives import list_archives, read_zipped_lines
from zonesift.sources.feed_files import list_feed_dates, read_text_lines
from zonesift.sources.parquet import (
    MAX_ROWS_PER_FILE,
    count_rows,
    read_parquet_or_empty,
    replace_partitions,
    write_daily_snapshot,
    write_parquet,
)
from zonesift.sources.scratch import materialize

logger = logging.getLogger(__name__)

FeedKind = Literal["full", "daily"]


def ingest_full_feed(
    spark: SparkSession,
    archives: str,
    output: str,
    shard_rows: int = MAX_ROWS_PER_FILE,
    member: str | None = None,
) -> DataFrame:
    """Load zipped full feed files into Parquet shards with the four columns required for scanning.

    Blank and malformed lines are skipped. Rows from archives under ``feed_date=...`` directories keep that
    partition column. Existing shards are overwritten. Returns the stored rows.
    """
    lines = read_zipped_lines(spark, archives, member)
    passthrough_cols = ["feed_date"] if "feed_date" in lines.columns else []
    return write_parquet(
        parse_feed(lines, SCAN_FEED_SCHEMA, passthrough_cols),
        output,
        max_rows_per_file=shard_rows,
    )


def ingest_full_feed_strict(
    spark: SparkSession,
    archives: str,
    output: str,
    shard_rows: int = MAX_ROWS_PER_FILE,
    member: str | None = None,
) -> DataFrame:
    """Load only the zipped full feed files that are entirely valid, and return a per-file validation report.

    A malformed or badly encoded line, or a corrupt archive, rejects that whole file without affecting the others.
    Accepted rows are written to ``output/rows`` without contact details, and their domains to size-limited shards
    under ``output/domains``, partitioned by file. The report identifies each file by its path relative to
    ``archives``, and ``first_bad_line_no`` is 1-based.
    """
    lines = read_zipped_lines(spark, archives, member, with_faults=True)
    parsed = classify_lines(
        lines, FEED_WITHOUT_CONTACTS_SCHEMA, ["file_name", "line_id", "is_faulty"]
    )
    # A file must be read in full to be validated. Materialize the parsed lines to avoid decompressing it twice.
    classified = materialize(
        parsed.withColumn("state", F.expr("IF(is_faulty, 'bad', state)")), "judged"
    )
    validation_stats = classified.groupBy("file_name").agg(
        F.expr("count_if(state = 'bad') = 0 AS accepted"),
        F.expr("count(line_id) FILTER (WHERE state != 'blank') AS lines"),
        F.expr("count(line_id) FILTER (WHERE state = 'bad') AS bad_lines"),
        F.expr("min(IF(state = 'bad', line_id, NULL)) AS first_bad_line_no"),
    )
    rejected = classified.filter("state = 'bad'").select("file_name").distinct()
    accepted = classified.filter("state = 'valid'").join(
        materialize(rejected, "refused"), "file_name", "left_anti"
    )
    stored = write_parquet(
        accepted.select(*FEED_WITHOUT_CONTACTS_SCHEMA.names, "file_name"),
        f"{output}/rows",
    )
    # A partitioned write creates a file only when it has a row to write, so no shard is empty.
    write_parquet(
        stored.select("domain", "file_name"),
        f"{output}/domains",
        ["file_name"],
        shard_rows,
    )

    count_exprs = {"rows_stored": count("*"), "ranked_rows": count("alexa_rank")}
    counts = stored.groupBy("file_name").agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    report = (
        list_archives(spark, archives)
        .join(validation_stats, "file_name", "left")
        .join(counts, "file_name", "left")
    )
    final_report = report.withColumn(
        "accepted", coalesce("accepted", "has_bytes")
    ).drop("has_bytes")
    return final_report.fillna(0, ["lines", "bad_lines", *count_exprs])


def ingest_daily_feed(
    spark: SparkSession, files: str, store: str, day: date | None = None
) -> DataFrame:
    """Write the valid lines of daily feed files as a daily snapshot, overwriting only that day's partition.

    If ``day`` is omitted, the files must be in ``feed_date=...`` directories, and all dates are loaded in one job.
    Returns the full snapshot table.
    """
    lines = read_text_lines(spark, files)
    if day is not None:
        write_daily_snapshot(parse_feed(lines), store, day)
    elif "feed_date" in lines.columns:
        parsed = parse_feed(lines, keep=["feed_date"])
        observation = Observation()
        dates_metric = collect_set(col("feed_date").cast("string")).alias("days")
        replace_partitions(
            parsed.observe(observation, dates_metric), store, ["feed_date"]
        )
        for empty_date in list_feed_dates(lines) - set(
            map(date.fromisoformat, observation.get["days"])
        ):
            write_daily_snapshot(parsed.limit(0), store, empty_date)
    elif lines.inputFiles():
        raise ValueError(
            f"give the day: the files in {files} do not lie in feed_date=... folders"
        )
    return read_parquet_or_empty(spark, store, DATED_FEED_SCHEMA)


def log_feed_lines(
    spark: SparkSession, files: str, kind: FeedKind, day: date, table: str
) -> DataFrame:
    """Write every raw line of a zipped full dump, or of a day's text files, to the table used by audits and merges.

    Line IDs are assigned in input order, continuing from the table's highest ID. Reloading a kind and day
    overwrites that partition. Returns the full table.
    """
    if kind == "full":
        lines = read_zipped_lines(spark, files).withColumnRenamed("line_id", "position")
    else:
        lines = read_text_lines(spark, files)
    max_line_id = (
        read_parquet_or_empty(spark, table, FEED_LINES_SCHEMA)
        .agg(F.max("line_id"))
        .first()[0]
        or 0
    )
    # Row numbering samples its input first, so materialize it to avoid decompressing the archives twice.
    materialized = materialize(lines.select("file_name", "position", "line"), "lines")
    numbered, _ = number_rows(materialized, ["file_name", "position"], "number")
    lines_with_ids = numbered.select(
        (col("number") + max_line_id).alias("line_id"), "file_name", "line"
    )
    write_daily_snapshot(lines_with_ids, f"{table}/kind={kind}", day)
    return read_parquet_or_empty(spark, table, FEED_LINES_SCHEMA)


def audit_feed(lines: DataFrame, quarantine: str) -> DataFrame:
    """Copy malformed feed lines unchanged to the quarantine path, and return data quality counts per file."""
    malformed = lines.filter(
        ~feed_lines.is_blank("line") & ~feed_lines.is_valid("line")
    )
    write_parquet(malformed.select("file_name", "line_id", "line"), quarantine)
    return summarize_feed_quality(lines)


def split_for_scanning(
    rows: DataFrame, output: str, order_by: str = "profile_id", slices: int = 10
) -> DataFrame:
    """Split a domain list into contiguous slices, writing one partition per scanning machine.

    Rows are deduplicated first. Returns the row count of each non-empty slice.
    """
    columns = list(dict.fromkeys([order_by, "domain"]))
    stored = write_parquet(
        assign_slices(rows.select(*columns).distinct(), columns, slices),
        output,
        ["slice_no"],
    )
    slice_counts = count_rows(stored, "slice_no")
    logger.info("rows by slice in %s: %s", output, dict(sorted(slice_counts.collect())))
    return slice_counts
