"""Table maintenance jobs to run between loads."""

from pyspark.sql import SparkSession

from zonesift.sources.files import list_child_names
from zonesift.sources.generations import GenerationStore
from zonesift.sources.parquet import (
    STAGING_DIR_GLOB,
    compact_fragmented_partitions,
    compact_partition,
)
from zonesift.sources.upserts import UpsertTable


def compact(spark: SparkSession, table: str, partition: str | None = None) -> None:
    """Compact an upsert table, or partitions of an append-only table, into a few large files.

    Specify ``partition`` by its directory name, e.g. ``month=2024-01-01``. If omitted, all partitions made up of small
    files are compacted. No other job may write to the table concurrently. An interrupted run is safe to retry.
    """
    if partition is not None:
        compact_partition(spark, table, partition)
    elif upsert_table := UpsertTable.open(spark, table):
        upsert_table.compact()
    elif list_child_names(spark, table, "*=*") or list_child_names(
        spark, table, STAGING_DIR_GLOB
    ):
        compact_fragmented_partitions(spark, table)
    else:
        raise ValueError(
            f"{table} is no upserted table, and has no partition to rewrite"
        )


def list_superseded(spark: SparkSession, table: str) -> str:
    """List the superseded generations of a table, which can be deleted once all their readers have finished."""
    return "\n".join(GenerationStore(spark, table).superseded())
