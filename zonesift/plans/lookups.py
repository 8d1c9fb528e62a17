"""Jobs that rebuild the lookup tables."""

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from zonesift.operators.lookups import (
    STORED_SCHEMAS,
    THREAT_LISTS,
    Lookups,
    earliest_create_dates,
    build_threat_lookup,
    cast_to_lookup_schema,
)
from zonesift.operators.ranges import build_owner_intervals
from zonesift.operators.suffixes import SuffixRules
from zonesift.schemas import LOOKUP_SCHEMAS, conform_to_schema
from zonesift.sources.archives import read_zipped_csv
from zonesift.sources.buckets import BucketedTable
from zonesift.sources.catalog import switch_views_atomically
from zonesift.sources.files import qualify_path
from zonesift.sources.generations import GenerationStore
from zonesift.sources.lookup_files import read_host_list, read_csv_with_header
from zonesift.sources.parquet import read_parquet_or_empty
from zonesift.sources.shards import read_shards

MANUAL_LOOKUP_NAMES = ("mx_status", "mx_suffix", "webmail", "asn_ip4", "tld_lookup")


def read_raw_lists(
    spark: SparkSession, input_dir: str, suffixes: SuffixRules
) -> Lookups:
    """Build the lookups from the raw lists in a directory. Each entry below is a file or a directory of such files.

    - ``mx_status.csv``, ``mx_suffix.csv``, ``webmail.csv``, ``asn_ip4.csv``, ``tld_lookup.csv``: with headers
    - ``phishing.txt``, ``malware.txt``: headerless, with a host in the first column
    - ``top_1m.zip``: a zipped headerless CSV of rank and domain
    - ``create_date.parquet``: any previous output with ``domain`` and ``create_date`` columns
    """

    def read_manual_lookup(name: str) -> DataFrame:
        return cast_to_lookup_schema(
            read_csv_with_header(
                spark, f"{input_dir}/{name}.csv", LOOKUP_SCHEMAS[name].names[0]
            ),
            name,
        )

    def read_threat_lookup(name: str) -> DataFrame:
        return build_threat_lookup(
            read_host_list(spark, f"{input_dir}/{name}.txt"), suffixes, name
        )

    create_dates = read_shards(
        spark, f"{input_dir}/create_date.parquet", LOOKUP_SCHEMAS["create_date"]
    )
    return Lookups(
        **{name: read_manual_lookup(name) for name in MANUAL_LOOKUP_NAMES},
        **{f"{name}_domains": read_threat_lookup(name) for name in THREAT_LISTS},
        top_1m=read_zipped_csv(
            spark, f"{input_dir}/top_1m.zip", LOOKUP_SCHEMAS["top_1m"]
        ),
        create_date=earliest_create_dates(create_dates),
    )


def write_create_dates(
    create_dates: DataFrame, path: str, buckets: int | None = None
) -> BucketedTable:
    """Write one creation date per domain to a new table, bucketed by domain to avoid shuffling it in joins."""
    table = BucketedTable.create(
        create_dates.sparkSession,
        path,
        LOOKUP_SCHEMAS["create_date"],
        ["domain"],
        buckets,
    )
    table.append(create_dates)
    return table


def _validate_row_counts(
    previous: Lookups, staged: Mapping[str, DataFrame], min_share: float
) -> None:
    counts = {
        name: (getattr(previous, name).count(), df.count())
        for name, df in staged.items()
    }
    if violations := [
        f"{name} from {old} to {new} rows"
        for name, (old, new) in counts.items()
        if new < min_share * old
    ]:
        raise ValueError(
            f"the lookups were not switched, because that would shrink {', '.join(violations)}"
        )


def write_lookups(
    spark: SparkSession,
    lookups: Lookups,
    output: str,
    database: str | None = None,
    buckets: int | None = None,
    min_share: float = 0.0,
) -> Lookups:
    """Write the nine tables as a new generation under ``output``, committed only after all writes succeed.

    The creation date table has one row per domain and is bucketed by domain. If a catalog ``database`` is given, the
    nine views named after the tables are switched to the new generation atomically. If any table falls below
    ``min_share`` of its previous row count, a ``ValueError`` is raised and no table is switched.
    """
    if not 0 <= min_share <= 1:
        raise ValueError("the least share must lie between 0 and 1")
    previous = (
        Lookups.load(spark, output)
        if min_share and GenerationStore(spark, output).current()
        else None
    )
    lookups = replace(lookups, asn_pieces=build_owner_intervals(lookups.asn_ip4))

    @inheritable_thread_target(spark)
    def write_table(name: str) -> str:
        df = conform_to_schema(getattr(lookups, name), STORED_SCHEMAS[name])
        path = f"{generation}/{name}"
        if name == "create_date":
            return write_create_dates(df, path, buckets).batch_folder(1)
        df.write.parquet(path)
        return path

    # Most of the tables are too small to saturate a cluster, so write them concurrently.
    with GenerationStore(spark, output).writing() as generation, ThreadPoolExecutor(
        len(STORED_SCHEMAS)
    ) as pool:
        paths = dict(
            zip(STORED_SCHEMAS, pool.map(write_table, STORED_SCHEMAS), strict=True)
        )
        if previous:
            staged = {
                name: read_parquet_or_empty(spark, paths[name], schema)
                for name, schema in LOOKUP_SCHEMAS.items()
            }
            _validate_row_counts(previous, staged, min_share)
    if database:
        tables = {
            name: (schema, paths[name]) for name, schema in LOOKUP_SCHEMAS.items()
        }
        switch_views_atomically(
            spark, database, "lookups", qualify_path(spark, generation), tables
        )
    return Lookups.load(spark, output)


def refresh_lookups(
    spark: SparkSession,
    raw_lists: str,
    suffixes: SuffixRules,
    output: str,
    database: str | None = None,
    buckets: int | None = None,
    min_share: float = 0.0,
) -> Lookups:
    """Rebuild all nine lookup tables from a directory of raw lists, and switch to them atomically.

    On failure, readers still see the previous tables. Set ``buckets`` to the bucket count of the stored profiles.

    A truncated download is still a valid list, and an empty threat list would unflag every domain. To guard against
    this, set ``min_share`` to the fraction of its previous row count that each table must retain.
    """
    return write_lookups(
        spark,
        read_raw_lists(spark, raw_lists, suffixes),
        output,
        database,
        buckets,
        min_share,
    )
