"""Queries that read, reshape or write whole tables. Queries that write return the rows read back from storage."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from zonesift import schemas
from zonesift.functions.times import month_of
from zonesift.plans.ingest import split_for_scanning
from zonesift.plans.scan import convert_arrow_shards, export_arrow_shards
from zonesift.queries import terms
from zonesift.sources import parquet
from zonesift.sources.arrow import read_arrow_shards
from zonesift.sources.catalog import replace_table
from zonesift.sources.scratch import create_scratch_dir, new_scratch_path
from zonesift.sources.tables import Tables


def scan_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Read the feed's domain column, pruning all other columns from the scan."""
    return parquet.read_parquet(
        spark, f"{folder}/domain_feed.parquet", schemas.parse_schema("domain")
    )


SCAN_PARQUET_SQL = "SELECT domain FROM domain_feed"


def conform_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Conform DNS profiles of every layout to the fixed 23-column schema that enrichment expects."""
    return schemas.conform_to_schema(
        Tables(spark, folder).dns_profiles, schemas.PROFILE_SCHEMA
    )


CONFORM_SCHEMA_SQL = (
    f"SELECT {', '.join(schemas.PROFILE_SCHEMA.names)} FROM dns_profiles"
)


def sink_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Export each domain's current profile to Parquet."""
    return parquet.write_parquet(
        Tables(spark, folder).current_profiles, new_scratch_path(spark, "export")
    )


SINK_PARQUET_SQL = f"SELECT * FROM {terms.CURRENT_PROFILES}"


def sink_daily_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Write the daily feed snapshots, partitioned by feed date."""
    snapshots_path = new_scratch_path(spark, "snapshots")
    parquet.replace_partitions(
        Tables(spark, folder).domain_feed, snapshots_path, ["feed_date"]
    )
    return parquet.read_parquet(spark, snapshots_path, schemas.DOMAIN_FEED_SCHEMA)


SINK_DAILY_SNAPSHOT_SQL = "SELECT * FROM domain_feed"


def sink_capped_shards(
    spark: SparkSession, folder: str, shard_rows: int = parquet.MAX_ROWS_PER_FILE
) -> DataFrame:
    """Write the feed columns used for scanning to shards of at most ``shard_rows`` rows."""
    scan_feed = schemas.conform_to_schema(
        Tables(spark, folder).domain_feed, schemas.SCAN_FEED_SCHEMA
    )
    return parquet.write_parquet(
        scan_feed, new_scratch_path(spark, "shards"), max_rows_per_file=shard_rows
    )


SINK_CAPPED_SHARDS_SQL = "SELECT domain, ns, ip, country_dm FROM domain_feed"


def sink_replace_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write each domain's earliest creation date and point a catalog table at the new data."""
    table_name = f"create_date_{uuid.uuid4().hex}"
    return replace_table(
        Tables(spark, folder).create_date, table_name, new_scratch_path(spark, "table")
    )


SINK_REPLACE_TABLE_SQL = f"SELECT * FROM {terms.EARLIEST_CREATE_DATES}"


def sink_append_table(spark: SparkSession, folder: str) -> DataFrame:
    """Append deduplicated fetches to a table created on first write, then compact its monthly partitions."""
    schema = schemas.extend_schema(schemas.HTTP_RESPONSES_SCHEMA, "month:date")
    table = parquet.AppendOnlyTable(
        spark, new_scratch_path(spark, "fetches"), schema, ["fetch_id"], "month"
    )
    table.append(
        table.unseen(
            Tables(spark, folder).http_responses.withColumn(
                "month", month_of("fetched_at")
            )
        )
    )
    table.compact()
    return table.read().drop("month")


SINK_APPEND_TABLE_SQL = f"SELECT * FROM {terms.FETCHES}"


def sink_arrow(spark: SparkSession, folder: str) -> DataFrame:
    """Write the DNS profiles as Arrow stream files in the daily layout."""
    arrow_path = new_scratch_path(spark, "arrow")
    export_arrow_shards(Tables(spark, folder).dns_profiles, arrow_path, "daily")
    return read_arrow_shards(spark, arrow_path, schemas.DAILY_PROFILE_SCHEMA)


SINK_ARROW_SQL = (
    f"SELECT shard, {', '.join(schemas.DAILY_PROFILE_SCHEMA.names)} FROM dns_profiles"
)


def convert_profile_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the profile shards as Arrow stream files and convert them losslessly to Parquet."""
    scratch_dir = create_scratch_dir(spark, "convert")
    export_arrow_shards(Tables(spark, folder).dns_profiles, f"{scratch_dir}/arrow")
    return convert_arrow_shards(spark, f"{scratch_dir}/arrow", f"{scratch_dir}/parquet")


CONVERT_PROFILE_FILES_SQL = (
    f"SELECT shard, {', '.join(schemas.PROFILE_SCHEMA.names)} FROM dns_profiles"
)


def split_refresh_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Split the stored domain list into ten contiguous shards, one per scanner node."""
    shards_path = new_scratch_path(spark, "slices")
    split_for_scanning(Tables(spark, folder).dns_profiles, shards_path)
    return parquet.read_parquet(
        spark, shards_path, schemas.parse_schema("profile_id domain slice_no")
    )


def _slices_sql(table: str, key: str) -> str:
    return f"""
    SELECT {key}, domain, CASE WHEN before < 9 * size THEN before // size + 1 ELSE 10 END::INTEGER AS slice_no
    FROM (SELECT *, row_number() OVER (ORDER BY {key}) - 1 AS before, count(*) OVER () // 10 AS size
          FROM (SELECT DISTINCT {key}, domain FROM {table}))"""


SPLIT_REFRESH_SHARDS_SQL = _slices_sql("dns_profiles", "profile_id")


def split_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Split the daily feed into ten contiguous shards and return the row count per shard."""
    return split_for_scanning(
        Tables(spark, folder).domain_feed, new_scratch_path(spark, "slices"), "row_id"
    )


SPLIT_SHARDS_SQL = f'SELECT slice_no, count(*) AS "rows" FROM ({_slices_sql("domain_feed", "row_id")}) GROUP BY 1'


def count_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows loaded from each profile shard."""
    return parquet.count_rows(Tables(spark, folder).dns_profiles, "layout", "shard")


COUNT_ROWS_SQL = (
    'SELECT layout, shard, count(*) AS "rows" FROM dns_profiles GROUP BY ALL'
)
