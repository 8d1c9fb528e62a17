"""Readers for the lookup tables' raw source files, whether downloaded or manually maintained."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from zonesift.sources.archives import CSV_OPTIONS


def read_csv_with_header(
    spark: SparkSession, path: str, order_column: str
) -> DataFrame:
    """Read a CSV file as string columns named by its header.

    If ``order_column`` is missing, it is added with values that follow the file's line order.
    """
    df = spark.read.csv(
        path, header=True, multiLine=True, enforceSchema=False, **CSV_OPTIONS
    )
    if order_column in df.columns:
        return df
    return df.withColumn(order_column, monotonically_increasing_id())


def read_host_list(spark: SparkSession, path: str) -> DataFrame:
    """Read the first column of a headerless CSV file as ``domain``."""
    return spark.read.csv(path, schema="domain string", **CSV_OPTIONS)
