"""Jobs that build the domain table from stored profiles."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from zonesift.operators.dedup import current_profiles
from zonesift.operators.enrichment import enrich_domains, enrich_refresh
from zonesift.operators.lookups import Lookups
from zonesift.schemas import (
    PROFILE_SCHEMA,
    REFRESH_SHARD_SCHEMA,
    conform_to_schema,
    extend_schema,
)
from zonesift.sources.buckets import BATCH_COLUMN, BucketedTable
from zonesift.sources.parquet import write_parquet
from zonesift.sources.shards import read_shards


def conform_with_profile_id(profiles: DataFrame, schema: StructType) -> DataFrame:
    """Conform profiles to a schema by column name, filling a missing ``profile_id`` with a content hash to break ties."""
    conformed = conform_to_schema(profiles, extend_schema(schema, "profile_id"))
    return conformed.withColumn(
        "profile_id", expr(f"coalesce(profile_id, xxhash64({', '.join(schema.names)}))")
    )


def store_by_domain(
    profiles: DataFrame, table: str, buckets: int | None = None
) -> DataFrame:
    """Append a batch of scans to a table bucketed and sorted by domain. Returns the scans from all batches.

    Each batch is deduplicated to the current scan per domain, so frequently scanned domains do not skew the buckets.
    This is the last shuffle of these wide rows: deduplicating across batches, joining the stored creation dates and
    enriching all run per bucket. The first batch sets the schema and the bucket count. Reloading a batch appends
    duplicates, which the cross-batch deduplication removes.

    To compact the table without a shuffle, pass it as ``profiles`` for a new table with the same bucket count.
    """
    spark = profiles.sparkSession
    schema = profiles.drop(BATCH_COLUMN).schema
    bucketed_table = BucketedTable.open(spark, table) or BucketedTable.create(
        spark, table, schema, ["domain"], buckets
    )
    bucketed_table.append(current_profiles(profiles))
    return bucketed_table.read()


def build_domain_table(
    profiles: DataFrame, lookups: Lookups, output: str, as_of: date
) -> DataFrame:
    """Enrich every profiled domain and add its flags and decision, overwriting the output. Returns the written table."""
    return write_parquet(
        enrich_domains(
            conform_with_profile_id(profiles, PROFILE_SCHEMA), lookups, as_of
        ),
        output,
    )


def process_refresh_shards(
    spark: SparkSession, shards: str, lookups: Lookups, output: str, as_of: date
) -> DataFrame:
    """Enrich all refresh shards in a directory in one job, overwriting the output. Returns the written table.

    Scans are deduplicated across shards, so the output has one row per domain.
    """
    profiles = conform_with_profile_id(
        read_shards(spark, shards, extend_schema(REFRESH_SHARD_SCHEMA, "profile_id")),
        REFRESH_SHARD_SCHEMA,
    )
    return write_parquet(enrich_refresh(profiles, lookups, as_of), output)
