"""Read, write and compact plain Parquet directories."""

import secrets
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, expr, lit, nullif
from pyspark.sql.types import StructType

from zonesift.schemas import conform_to_schema
from zonesift.sources.buckets import BucketedTable
from zonesift.sources.files import (
    list_child_names,
    exists,
    is_complete,
    get_total_bytes,
    write_text,
)

MAX_ROWS_PER_FILE = 27_000_000
# Compaction has little benefit once a partition's average file size reaches this threshold.
SMALL_FILE_THRESHOLD_BYTES = 8 << 20
# Matches the staging directories that Spark creates for a dynamic partition overwrite.
STAGING_DIR_GLOB = ".spark-staging-*"

# Spark's partition value for nulls and empty strings.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Marks a staging directory left by a killed job as needing no further recovery.
_COMMIT_MARKER = "_SETTLED"


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognises as empty."""
    return conform_to_schema(spark.range(1), schema).limit(0)


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet file, directory or glob with the given schema, matching columns by name.

    Files may have different columns; missing columns are read as null.
    """
    return (
        spark.read.schema(schema)
        .parquet(path)
        .selectExpr(*(f"`{name}`" for name in schema.names))
    )


def read_parquet_or_empty(
    spark: SparkSession, directory: str, schema: StructType
) -> DataFrame:
    """Like ``read_parquet``, but return an empty DataFrame if the directory does not exist."""
    return (
        read_parquet(spark, directory, schema)
        if exists(spark, directory)
        else empty_table(spark, schema)
    )


def write_parquet(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    max_rows_per_file: int | None = None,
) -> DataFrame:
    """Overwrite the directory with the rows, and return a DataFrame over the written files."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if max_rows_per_file is not None:
        if max_rows_per_file < 1:
            raise ValueError("a file must be allowed at least one row")
        writer = writer.option("maxRecordsPerFile", max_rows_per_file)
    writer.partitionBy(*partition_by).parquet(path)
    return read_parquet(rows.sparkSession, path, rows.schema)


def count_rows(rows: DataFrame, *group_by: str) -> DataFrame:
    """Count the rows per group, or in total if no grouping columns are given, into a ``rows`` column."""
    return rows.groupBy(*group_by).agg(count("*").alias("rows"))


def write_daily_snapshot(rows: DataFrame, root: str, day: date) -> None:
    """Overwrite one day's snapshot partition, even if ``rows`` is empty. Other days are unchanged."""
    write_parquet(rows.drop("feed_date"), f"{root}/feed_date={day.isoformat()}")


def replace_partitions(rows: DataFrame, root: str, partition_by: Sequence[str]) -> None:
    """Overwrite only the partitions present in ``rows``."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_by).parquet(root)


def _parse_partition_value(dir_name: str) -> str | None:
    value = unquote(dir_name.partition("=")[2])
    return None if value == _NULL_PARTITION else value


def _validate_leaf_partitions(
    spark: SparkSession, root: str, partitions: Sequence[str]
) -> None:
    if BucketedTable.open(spark, root):
        raise ValueError(
            f"{root} is bucketed, and a plain rewrite would lose its buckets"
        )
    for partition in partitions:
        if "=" not in partition or list_child_names(
            spark, f"{root}/{partition}", "*=*"
        ):
            raise ValueError(
                f"{partition} must be named as column=value, and must not be partitioned further"
            )


def _rewrite_partition(
    spark: SparkSession, source: str, root: str, partition: str
) -> None:
    column = partition.partition("=")[0]
    value = lit(_parse_partition_value(partition)).cast("string")
    rows = (
        spark.read.option("mergeSchema", True)
        .parquet(f"{source}/{partition}")
        .hint("rebalance")
    )
    replace_partitions(rows.withColumn(column, value), root, [column])


def recover_interrupted_compaction(spark: SparkSession, root: str) -> None:
    """Restore any partition of an append-only table whose compaction was killed during the file swap.

    Spark deletes the old files just before moving the staged ones in. Because the table is append-only, a complete
    staged copy with more rows than its partition proves that the job failed between those steps. With no staging
    directories, this costs a single listing.
    """

    def count_partition_rows(directory: str) -> int:
        return (
            spark.read.parquet(directory).count()
            if list_child_names(spark, directory, "*.parquet")
            else 0
        )

    for staging_dir in (
        f"{root}/{name}" for name in list_child_names(spark, root, STAGING_DIR_GLOB)
    ):
        if is_complete(spark, staging_dir) and not exists(
            spark, f"{staging_dir}/{_COMMIT_MARKER}"
        ):
            for partition in list_child_names(spark, staging_dir, "*=*"):
                if count_partition_rows(
                    f"{staging_dir}/{partition}"
                ) > count_partition_rows(f"{root}/{partition}"):
                    _rewrite_partition(spark, staging_dir, root, partition)
            write_text(spark, f"{staging_dir}/{_COMMIT_MARKER}", "")


def compact_partition(spark: SparkSession, root: str, partition: str) -> None:
    """Compact one partition, given as ``column=value``, into as few files as its size allows.

    This is a dynamic partition overwrite: Spark stages the new files and swaps them in only once all are written.
    The partition must not be read or appended to concurrently. An interrupted run is safe to retry.
    """
    _validate_leaf_partitions(spark, root, [partition])
    recover_interrupted_compaction(spark, root)
    _rewrite_partition(spark, root, root, partition)


def compact_fragmented_partitions(
    spark: SparkSession, root: str, file_bytes: int = SMALL_FILE_THRESHOLD_BYTES
) -> list[str]:
    """Compact the partitions that have multiple files averaging less than ``file_bytes``, and return their names.

    Other partitions are not read, so the cost of a nightly run scales with the partitions written that day.
    """

    def is_fragmented(partition: str) -> bool:
        file_count = len(list_child_names(spark, f"{root}/{partition}", "*.parquet"))
        return (
            file_count > 1
            and get_total_bytes(spark, [f"{root}/{partition}"])
            < file_count * file_bytes
        )

    _validate_leaf_partitions(spark, root, list_child_names(spark, root, "*=*"))
    recover_interrupted_compaction(spark, root)
    fragmented = [*filter(is_fragmented, list_child_names(spark, root, "*=*"))]
    for partition in fragmented:
        _rewrite_partition(spark, root, root, partition)
    return fragmented


@dataclass(frozen=True)
class AppendOnlyTable:
    """An append-only Parquet table whose own contents track which keys have been loaded.

    Appending only ``unseen`` rows is idempotent: each key is added once, however often a batch is replayed. With a
    ``partition`` column (a day or record type, which must be determined by the keys), that check lists and reads only
    the batch's partitions, and completed partitions can be compacted. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    partition: str | None = None

    def read(self) -> DataFrame:
        """Read all rows, or return an empty DataFrame if the table does not exist yet."""
        return read_parquet_or_empty(self.spark, self.path, self.schema)

    def unseen(
        self, rows: DataFrame, partition_values: set[str] | None = None
    ) -> DataFrame:
        """Return one row per key not yet in the table. Rows with equal keys (null-safe) must be exact duplicates.

        Pass ``partition_values`` covering all the rows to skip the scan that would otherwise collect them.
        """
        deduplicated_df = rows.dropDuplicates(list(self.keys))
        if not exists(self.spark, self.path):
            return deduplicated_df
        recover_interrupted_compaction(self.spark, self.path)
        existing_df = (
            self._partitions_of(rows, partition_values)
            if self.partition
            else self.read()
        )
        if existing_df is None:
            return deduplicated_df
        join_condition = expr(
            " AND ".join(f"offered.`{key}` <=> stored.`{key}`" for key in self.keys)
        )
        return deduplicated_df.alias("offered").join(
            existing_df.alias("stored"), join_condition, "left_anti"
        )

    def append(self, rows: DataFrame) -> int:
        """Append the rows, creating the table if needed, and return the number of rows written."""
        recover_interrupted_compaction(self.spark, self.path)
        observation = Observation()
        writer = (
            conform_to_schema(rows, self.schema)
            .observe(observation, count("*").alias("rows"))
            .write.mode("append")
        )
        # Stage each load under its own attempt ID, so that a later load never commits files left by a killed job.
        writer.option("mapreduce.job.application.attempt.id", secrets.randbits(31))
        writer.partitionBy([self.partition] if self.partition else []).parquet(
            self.path
        )
        return observation.get["rows"]

    def compact(self, *partition_values: object) -> None:
        """Compact the given partitions, or all partitions if none are given. The data is unchanged."""
        if not self.partition:
            raise ValueError("only a partitioned table can be compacted")
        recover_interrupted_compaction(self.spark, self.path)
        for name in self._partition_names(
            {*map(str, partition_values)} if partition_values else None
        ):
            compact_partition(self.spark, self.path, name)

    def _partition_names(self, values: set[str | None] | None) -> list[str]:
        names = list_child_names(self.spark, self.path, f"{self.partition}=*")
        return [
            name
            for name in names
            if values is None or _parse_partition_value(name) in values
        ]

    def _partitions_of(
        self, rows: DataFrame, values: set[str] | None
    ) -> DataFrame | None:
        if values is None:
            value_rows = (
                rows.select(nullif(col(self.partition).cast("string"), lit("")))
                .distinct()
                .collect()
            )
            values = {value for (value,) in value_rows}
        partition_dirs = [
            f"{self.path}/{name}" for name in self._partition_names(values)
        ]
        if not partition_dirs:
            return None
        return (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*partition_dirs)
        )
