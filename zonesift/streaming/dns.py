"""Streaming jobs over the DNS answer log of a running scan."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, inline, lit, window
from pyspark.sql.types import ArrayType

from zonesift.functions.times import day_of
from zonesift.operators import record_history
from zonesift.operators.answers import QUESTION_KEY, filter_record_rows
from zonesift.operators.record_history import DAY_BOUNDARY_SCHEMA, RECORD_CHANGE_SCHEMA
from zonesift.operators.screen import bloom_semi_join
from zonesift.schemas import DNS_ANSWERS_SCHEMA, extend_schema, parse_schema
from zonesift.sources.files import exists
from zonesift.sources.history import HistoryTable
from zonesift.sources.scratch import materialize
from zonesift.sources.upserts import UpsertTable
from zonesift.streaming.runtime import (
    write_to_landing,
    read_landing_stream,
    run_available_now,
)

_OUTCOME_CONDITIONS = {
    "lookups": "true",
    "answered": "status = 'ok'",
    "negative": "status IN ('noanswer', 'nxdomain')",
    "failed": "status NOT IN ('ok', 'noanswer', 'nxdomain')",
}
HOURLY_HEALTH_SCHEMA = parse_schema(
    "window_start:timestamp qtype lookups:long answered:long negative:long failed:long"
)
_LOOKUP_OUTCOMES_SCHEMA = parse_schema("lookup_id qtype status asked_at")
_RECORDS_SCHEMA = parse_schema("lookup_id qname qtype asked_at rdata")
_STORED_RECORDS_SCHEMA = extend_schema(_RECORDS_SCHEMA, "batch:long")
_CHANGES_BY_QUESTION_SCHEMA = parse_schema("qname qtype").add(
    "changes", ArrayType(RECORD_CHANGE_SCHEMA)
)

MONITORED_RECORD_TYPES = ("A", "NS", "MX")


def watch_failures(spark: SparkSession, landing: str, folder: str) -> DataFrame:
    """Count DNS lookups by outcome for each hour and record type. A lookup with multiple rows is counted once.

    Lookups are stored in a history table, and each micro-batch recomputes the counts for the affected hours.
    """
    # One bucket is enough: the table has only a few rows per hour, regardless of log size.
    health_table = UpsertTable(
        spark,
        f"{folder}/health",
        HOURLY_HEALTH_SCHEMA,
        ["window_start", "qtype"],
        buckets=1,
    )
    history = HistoryTable(
        spark, f"{folder}/lookups", _LOOKUP_OUTCOMES_SCHEMA, "asked_at", hourly=True
    )

    def update_hourly_counts(batch_df: DataFrame, _batch_id: int) -> None:
        if affected_hours := history.add(batch_df):
            grouped = (
                history.read(affected_hours)
                .distinct()
                .groupBy(window("asked_at", "1 hour"), "qtype")
            )
            count_exprs = (
                expr(f"count_if({condition}) AS {name}")
                for name, condition in _OUTCOME_CONDITIONS.items()
            )
            health_table.upsert(
                grouped.agg(*count_exprs).withColumn(
                    "window_start", col("window.start")
                )
            )

    run_available_now(
        read_landing_stream(spark, landing, _LOOKUP_OUTCOMES_SCHEMA),
        folder,
        update_hourly_counts,
    )
    return health_table.read().withColumn("failure_rate", expr("failed / lookups"))


def track_record_changes(spark: SparkSession, landing: str, folder: str) -> DataFrame:
    """Maintain change tables for each name's A, NS and MX records, and return all changes.

    Late data can add, modify or retract a change, so records are stored by day and each micro-batch recomputes changes
    for the affected DNS questions and days. The first and last lookup of each such day feed a second stream, which
    keeps them in state per question and detects changes across days. A micro-batch never reads records from
    unaffected days.
    """
    history = HistoryTable(
        spark, f"{folder}/records", _STORED_RECORDS_SCHEMA, "asked_at"
    )
    boundaries_path = f"{folder}/edges"
    intraday_table = UpsertTable(
        spark,
        f"{folder}/within_days",
        RECORD_CHANGE_SCHEMA,
        [*QUESTION_KEY, "lookup_id"],
    )
    cross_day_table = UpsertTable(
        spark, f"{folder}/across_days", _CHANGES_BY_QUESTION_SCHEMA, QUESTION_KEY
    )

    def update_intraday_changes(batch_df: DataFrame, batch_id: int) -> None:
        existing_days = history.days()
        if affected_days := set(
            history.add(batch_df.withColumn("batch", lit(batch_id)))
        ):
            day = day_of("asked_at").alias("day")
            # New days contain only this batch's records, so compare every record with a non-null question key.
            affected_df = (
                history.read(affected_days - existing_days)
                .dropna(subset=QUESTION_KEY)
                .select("*", day)
            )
            if updated_days := affected_days & existing_days:
                stored_df = history.read(updated_days).select("*", day)
                # Each file holds a single batch, so file statistics let this filter skip the other batches.
                affected_keys_df = stored_df.filter(col("batch") == batch_id).select(
                    *QUESTION_KEY, "day"
                )
                affected_df = affected_df.union(
                    bloom_semi_join(stored_df, affected_keys_df)
                )
            lookups_df = materialize(
                record_history.compare_within_days(affected_df), "lookups"
            )
            intraday_table.upsert(lookups_df.filter("old_value IS NOT NULL"))
            write_to_landing(
                record_history.compute_day_boundaries(lookups_df, version=batch_id),
                boundaries_path,
                "edges",
            )

    records_df = filter_record_rows(
        read_landing_stream(spark, landing, DNS_ANSWERS_SCHEMA), *MONITORED_RECORD_TYPES
    )
    run_available_now(
        records_df.select(*_RECORDS_SCHEMA.names), folder, update_intraday_changes
    )
    if exists(spark, boundaries_path):
        cross_day_df = record_history.compare_across_days(
            read_landing_stream(spark, boundaries_path, DAY_BOUNDARY_SCHEMA)
        )
        run_available_now(
            cross_day_df,
            cross_day_table.path,
            lambda batch_df, _batch_id: cross_day_table.upsert(batch_df),
        )
    return (
        intraday_table.read()
        .filter("old_value != new_value")
        .union(cross_day_table.read().select(inline("changes")))
    )
