"""Read Parquet shards from multiple writers as one table, using Spark's native reader.

Scanner hosts write with pandas and PyArrow, which use nanosecond timestamps. Spark does not support that unit, but it
can read those columns as longs. Files are therefore grouped by footer schema, each group is read as a regular scan
with the usual splitting and pruning, and a SQL expression converts the longs to timestamps.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from functools import partial, reduce
from threading import Lock
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from zonesift.schemas import conform_to_schema
from zonesift.sources.catalog import sql_name
from zonesift.sources.files import list_files
from zonesift.sources.footers import Footer, group_files_by_footer
from zonesift.sources.parquet import empty_table

_NANOS_AS_LONG_KEY = "spark.sql.legacy.parquet.nanosAsLong"
_MAX_FOOTERS_PROBED = 64

_conf_lock = Lock()


@contextmanager
def _override_nanos_as_long(spark: SparkSession, nanos_as_long: bool) -> Iterator[None]:
    """Temporarily override ``nanosAsLong`` for schema inference. Scans with an explicit schema do not depend on it."""
    with _conf_lock:
        previous_value = spark.conf.get(_NANOS_AS_LONG_KEY)
        spark.conf.set(_NANOS_AS_LONG_KEY, nanos_as_long)
        try:
            yield
        finally:
            spark.conf.set(_NANOS_AS_LONG_KEY, previous_value)


def _nanos_to_timestamp(name: str, is_utc: bool) -> Column:
    """Convert a column of epoch nanoseconds to a timestamp floored to microseconds, with no time zone conversion."""
    micros = f"({sql_name(name)} - pmod({sql_name(name)}, 1000)) DIV 1000"
    if is_utc:
        return expr(f"timestamp_micros({micros})")
    return expr(f"TIMESTAMP_NTZ '1970-01-01' + INTERVAL '0.000001' SECOND * ({micros})")


def _read_file_group(
    spark: SparkSession,
    files: list[str],
    footer: Footer,
    partition_schema: StructType,
    base_path: str | None,
) -> DataFrame:
    """Read files that share a footer schema and the same ``base_path`` for partition discovery."""
    escaped_paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file) for file in files]
    with _override_nanos_as_long(spark, nanos_as_long=True):
        file_schema = spark.read.parquet(escaped_paths[0]).schema
    typed_fields = [
        field
        for field in file_schema
        if field.name not in (*footer.untyped, *partition_schema.names)
    ]
    reader = spark.read.schema(StructType([*typed_fields, *partition_schema]))
    rows = (reader.option("basePath", base_path) if base_path else reader).parquet(
        *escaped_paths
    )
    timestamp_columns = {
        name: _nanos_to_timestamp(name, is_utc)
        for name, is_utc in footer.in_nanoseconds
    }
    return rows.withColumns(
        timestamp_columns | dict.fromkeys(footer.untyped, lit(None))
    )


def _read_files_by_schema(
    spark: SparkSession, path: str, files: list[str], partition_schema: StructType
) -> list[DataFrame]:
    sampled_files = files[:: len(files) // _MAX_FOOTERS_PROBED + 1]
    sampled_footers = group_files_by_footer(spark, sampled_files)
    file_groups = defaultdict(list)
    if not any(footer.in_nanoseconds for footer in sampled_footers):
        # Schema merging checks every footer in a Spark job. Fall back to grouping only if units or types conflict.
        with suppress(PySparkException, Py4JJavaError), _override_nanos_as_long(
            spark, nanos_as_long=False
        ):
            return [spark.read.option("mergeSchema", True).parquet(path)]
    for footer, group in (
        sampled_footers
        if sampled_files == files
        else group_files_by_footer(spark, files)
    ).items():
        for file in group:
            file_groups[
                footer,
                (
                    file.rsplit("/", len(partition_schema) + 1)[0]
                    if len(partition_schema)
                    else None
                ),
            ].append(file)
    return [
        _read_file_group(spark, group, footer, partition_schema, base_path)
        for (footer, base_path), group in file_groups.items()
    ]


def _normalize_column_names(rows: DataFrame) -> DataFrame:
    """Replace ``-`` with ``_`` in column names and coalesce the variants. At most one variant is non-null per row."""
    variants = defaultdict(list)
    for name in rows.columns:
        variants[name.replace("-", "_")].append(sql_name(name))
    return rows.selectExpr(
        *(
            f"coalesce({', '.join(old)}) AS {sql_name(new)}"
            for new, old in variants.items()
        )
    )


def read_shards(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a Parquet file, directory or glob as one table, even if the files differ in columns or timestamp units.

    Columns are matched by name, with ``-`` normalized to ``_``, and missing columns are null. The result has the
    columns of ``schema`` if given, otherwise the union of all columns. Nanoseconds are floored to microseconds. No data
    is copied and no rows pass through Python. An empty directory yields an empty DataFrame if ``schema`` is given.
    """
    files_df = list_files(spark, path, "*")
    if not (files := sorted(map(unquote, files_df.inputFiles()))):
        if schema is None:
            raise FileNotFoundError(f"{path} holds no files")
        return empty_table(spark, schema)
    scans = map(
        _normalize_column_names,
        _read_files_by_schema(spark, path, files, files_df.drop("path").schema),
    )
    if schema is not None:
        return reduce(
            DataFrame.union, (conform_to_schema(rows, schema) for rows in scans)
        )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), scans)
