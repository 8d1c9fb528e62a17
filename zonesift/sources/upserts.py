"""Merge-on-read upserts on a plain Spark table: each batch adds a partition, and reads keep the latest row per key."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, struct
from pyspark.sql.types import StructType

from zonesift.operators.dedup import latest_per_key
from zonesift.sources.buckets import BATCH_COLUMN, BucketedTable
from zonesift.sources.generations import GenerationStore
from zonesift.sources.parquet import empty_table


@dataclass(frozen=True)
class UpsertTable:
    """A table with one row per key. Keys must be unique within each write.

    The table is bucketed by its keys, so deduplicating or joining on them does not shuffle it. Upserts do not read or
    rewrite existing rows. ``replace``, ``remove`` and ``compact`` write a new generation with ``buckets`` buckets
    (default: one per shuffle partition). A failed write leaves the table unchanged. Concurrent writers are unsupported.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    buckets: int | None = None

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self | None:
        """Open the table at ``path`` with its stored schema, keys and bucket count, or return None if it is missing."""
        table = cls(spark, path, StructType(), [])._stored()
        return table and cls(spark, path, table.schema, table.keys, table.buckets)

    def exists(self) -> bool:
        """Return whether at least one write has been committed."""
        return self._stored() is not None

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later writes do not affect the returned DataFrame."""
        table = self._stored()
        if table is None:
            return empty_table(self.spark, self.schema)
        if len(table.batches()) <= 1:
            return table.read()
        return latest_per_key(
            table.read(with_batch=True), self.keys, BATCH_COLUMN
        ).drop(BATCH_COLUMN)

    def read_key(self, value: object) -> DataFrame:
        """Return rows whose first key column equals ``value``. With a single key column, only one bucket is scanned."""
        return self.read().filter(col(self.keys[0]) == value)

    def read_for(self, keys_df: DataFrame) -> DataFrame:
        """Return rows whose keys appear in ``keys_df``. Only the distinct requested keys are shuffled."""
        return self.read().join(
            keys_df.select(*self.keys).distinct(), list(self.keys), "left_semi"
        )

    def newer(self, df: DataFrame, recency_cols: Sequence[str]) -> DataFrame:
        """Return the latest row per key in ``df``, if the key is new or the row is newer than the stored one.

        Rows are ordered by ``recency_cols``, with nulls lowest. Upserting only these rows makes loads
        idempotent and order-independent.
        """
        existing_df = self.read().select(
            *self.keys, struct(*recency_cols).alias("_stored")
        )
        joined_df = latest_per_key(df, self.keys, *recency_cols).join(
            existing_df, list(self.keys), "left"
        )
        return joined_df.filter(
            isnull("_stored") | (struct(*recency_cols) > col("_stored"))
        ).drop("_stored")

    def upsert(self, df: DataFrame) -> None:
        """Insert or overwrite rows by key, creating the table if needed."""
        if table := self._stored():
            table.append(df)
        else:
            self.replace(df)

    @contextmanager
    def staged(self, df: DataFrame) -> Iterator[BucketedTable]:
        """Stage ``df`` in a generation hidden from readers, which replaces the table if the block succeeds."""
        with GenerationStore(self.spark, self.path).writing() as staging_path:
            table = BucketedTable.create(
                self.spark, staging_path, self.schema, self.keys, self.buckets
            )
            table.append(df)
            yield table

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, creating it if needed."""
        with self.staged(df):
            pass

    def remove(self, keys_df: DataFrame) -> None:
        """Rewrite the table without the rows whose keys appear in ``keys_df``."""
        self.replace(
            self.read().join(
                keys_df.select(*self.keys).distinct(), list(self.keys), "left_anti"
            )
        )

    def compact(self) -> None:
        """Rewrite the table as a single batch, dropping superseded rows."""
        self.replace(self.read())

    def _stored(self) -> BucketedTable | None:
        generation_path = GenerationStore(self.spark, self.path).current()
        return generation_path and BucketedTable.open(self.spark, generation_path)
