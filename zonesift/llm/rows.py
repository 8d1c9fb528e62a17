"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from zonesift.functions.values import ColumnOrName, as_column

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_REPEAT_CHUNK_SIZE = 10_000


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark clean up shuffle files as each step finishes. Use for steps that materialize all their output."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def unnest_row(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Flatten the ``row`` struct into columns and append ``extra_cols``, which replace fields of the same name.

    Nesting the input in that struct avoids name collisions between input columns and an operator's own columns.
    """
    fields = (
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_cols
    )
    return df.select(*(col("row")[name].alias(name) for name in fields), *extra_cols)


def salt_bucket_count(row_count: ColumnOrName, rows_per_bucket: int) -> Column:
    """Return the number of salt buckets a group needs so that each task gets about ``rows_per_bucket`` rows."""
    return ceil(as_column(row_count) / rows_per_bucket)


def salt_bucket(num_buckets: ColumnOrName, *hash_cols: ColumnOrName) -> Column:
    """Assign a row to a salt bucket deterministically by hashing ``hash_cols``."""
    return pmod(xxhash64(*hash_cols), num_buckets)


def explode_salt_buckets(num_buckets: ColumnOrName) -> Column:
    """Return a generator column that replicates a row once per salt bucket."""
    return explode(sequence(lit(0).cast("long"), as_column(num_buckets) - 1))


def repeat_rows(df: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times in constant memory, numbering the copies from 0 in ``index_col``."""
    starts = sequence(lit(0), col(count_col) - 1, lit(_REPEAT_CHUNK_SIZE))
    chunk = sequence(
        index_col, least(col(index_col) + _REPEAT_CHUNK_SIZE, count_col) - 1
    )
    return (
        df.filter(col(count_col) > 0)
        .withColumn(index_col, explode(starts))
        .withColumn(index_col, explode(chunk))
    )


def deduplicate_by_key(df: DataFrame, keys: list[str], count_col: str) -> DataFrame:
    """Keep the row that sorts first as JSON for each key.

    ``count_col`` holds the key's row count, so that only keys with duplicates are shuffled.
    """
    is_unique = col(count_col) == 1
    row_struct = struct(*df.columns)
    deduplicated = (
        df.filter(~is_unique)
        .groupBy(keys)
        .agg(min_by(row_struct, to_json(row_struct)).alias("first"))
    )
    return df.filter(is_unique).unionByName(deduplicated.select("first.*"))
