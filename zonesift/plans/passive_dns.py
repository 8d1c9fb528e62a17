"""Passive DNS: a register of every record returned by any DNS lookup."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from zonesift.functions.times import day_of
from zonesift.operators.answers import (
    QUESTION_KEY,
    OBSERVATION_SCHEMA,
    OBSERVATION_STATS_SCHEMA,
    flag_current_values,
    extract_observations,
    aggregate_observations,
)
from zonesift.operators.screen import bloom_semi_join
from zonesift.schemas import extend_schema
from zonesift.sources.parquet import AppendOnlyTable
from zonesift.sources.upserts import UpsertTable
from zonesift.streaming.runtime import read_landing_stream, run_available_now


def _open_record_counts_table(spark: SparkSession, folder: str) -> UpsertTable:
    return UpsertTable(
        spark, f"{folder}/register", OBSERVATION_STATS_SCHEMA, [*QUESTION_KEY, "value"]
    )


def fold_into_register(answers: DataFrame, folder: str) -> DataFrame:
    """Merge a resolver log into the passive DNS register, and return the register.

    Observations are partitioned by day, and a log is deduplicated only against the partitions it covers. New
    observations are appended, and a stateful streaming aggregation over that table counts each exactly once. Logs
    may therefore arrive out of order, be split arbitrarily or be replayed, and the cost of a load does not grow with
    the history. Do not rewrite the observation files: the stream would count them again.
    """
    spark = answers.sparkSession
    counts_table = _open_record_counts_table(answers.sparkSession, folder)
    observations = AppendOnlyTable(
        spark,
        f"{folder}/sightings",
        extend_schema(OBSERVATION_SCHEMA, "day:date"),
        OBSERVATION_SCHEMA.names,
        "day",
    )
    observations.append(
        observations.unseen(
            extract_observations(answers).withColumn("day", day_of("asked_at"))
        ).hint("rebalance", "day")
    )
    counts_stream = aggregate_observations(
        read_landing_stream(spark, observations.path, OBSERVATION_SCHEMA)
    )
    run_available_now(
        counts_stream, folder, lambda batch_df, _batch_id: counts_table.upsert(batch_df)
    )
    return flag_current_values(counts_table.read())


def search_register(
    spark: SparkSession, folder: str, name: str | None = None, value: str | None = None
) -> DataFrame:
    """Find the values a name has resolved to, or the names that have resolved to a value such as an address or host."""
    if (name is None) == (value is None):
        raise ValueError("give either a name or a value")
    records = _open_record_counts_table(spark, folder).read()
    if name is not None:
        return flag_current_values(records.filter(col("qname") == name))
    matches_value = col("value") == value
    return flag_current_values(
        bloom_semi_join(records, records.filter(matches_value).select(*QUESTION_KEY))
    ).filter(matches_value)
