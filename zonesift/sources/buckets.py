"""Bucketed, sorted Spark tables that can be joined, grouped and deduplicated by their keys without a shuffle."""

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from zonesift.schemas import conform_to_schema
from zonesift.sources.catalog import (
    sql_column_definitions,
    sql_name,
    sql_string_literal,
)
from zonesift.sources.files import list_child_names, qualify_path, read_text, write_text

BATCH_COLUMN = "batch"

_TABLE_METADATA_FILE = "_table.json"


@dataclass(frozen=True)
class BucketedTable:
    """An external Parquet table that is bucketed and sorted by its ``keys``, with one partition per batch.

    Spark keeps bucketing metadata only in its catalog, which may not outlive the session. The table definition is
    therefore stored alongside the data files and registered in the catalog of each session that uses the table.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    keys: Sequence[str]
    buckets: int

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        keys: Sequence[str],
        buckets: int | None = None,
    ) -> Self:
        """Create an empty table. The bucket count defaults to the number of shuffle partitions.

        Two tables can be joined without a shuffle if they have the same keys and bucket count.
        """
        buckets = (
            int(spark.conf.get("spark.sql.shuffle.partitions"))
            if buckets is None
            else buckets
        )
        if (
            buckets < 1
            or not keys
            or not set(keys) <= set(schema.names)
            or BATCH_COLUMN in schema.names
        ):
            raise ValueError(
                f"a table needs a bucket and keys among its columns, none of which may be named {BATCH_COLUMN}"
            )
        metadata = {"schema": schema.jsonValue(), "keys": [*keys], "buckets": buckets}
        write_text(spark, f"{folder}/{_TABLE_METADATA_FILE}", json.dumps(metadata))
        return cls(spark, folder, schema, keys, buckets)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Self | None:
        """Open the table stored in a folder, or return None if it does not exist."""
        if not list_child_names(spark, folder, _TABLE_METADATA_FILE):
            return None
        metadata = json.loads(read_text(spark, f"{folder}/{_TABLE_METADATA_FILE}"))
        return cls(
            spark,
            folder,
            StructType.fromJson(metadata["schema"]),
            metadata["keys"],
            metadata["buckets"],
        )

    def batches(self) -> list[int]:
        """Return the sorted IDs of all non-empty batches. IDs start at 1."""
        return sorted(
            int(name.partition("=")[2])
            for name in list_child_names(self.spark, self.folder, f"{BATCH_COLUMN}=*")
        )

    def batch_folder(self, batch_id: int) -> str:
        """Return a batch's partition directory, for readers that are not bucket-aware."""
        return f"{self.folder}/{BATCH_COLUMN}={batch_id}"

    def read(self, with_batch: bool = False) -> DataFrame:
        """Read a snapshot of all batches, unaffected by later appends. Filtering on the only key scans one bucket."""
        table_name = self._catalog_name()
        latest_batch_id = max(self.batches(), default=0)
        self.spark.catalog.recoverPartitions(table_name)
        df = self.spark.table(table_name).filter(col(BATCH_COLUMN) <= latest_batch_id)
        return df if with_batch else df.drop(BATCH_COLUMN)

    def count(self) -> int:
        """Return the total row count across all batches."""
        return self.read().count()

    def append(self, df: DataFrame) -> None:
        """Atomically append a batch, writing at most one file per bucket.

        Each bucket is written and read by a single task, so reduce key skew first. Input that already matches the
        table's bucketing is not shuffled again.
        """
        batch_id = max(self.batches(), default=0) + 1
        repartitioned = conform_to_schema(df, self.schema).repartition(
            self.buckets, *self.keys
        )
        repartitioned.withColumn(BATCH_COLUMN, lit(batch_id)).write.insertInto(
            self._catalog_name(), overwrite=True
        )

    def _catalog_name(self) -> str:
        keys = ", ".join(map(sql_name, self.keys))
        # Dynamic partition overwrite affects only the new partition, which is staged and then moved into place.
        definition = f"""({sql_column_definitions(self.schema)}, {BATCH_COLUMN} int)
            USING parquet OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY ({BATCH_COLUMN})
            CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {self.buckets:d} BUCKETS
            LOCATION {sql_string_literal(qualify_path(self.spark, self.folder))}"""
        table_name = f"zonesift_{uuid.uuid5(uuid.NAMESPACE_URL, definition).hex}"
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {table_name} {definition}")
        return table_name
