"""Read a table from a path, detecting its storage layout."""

from posixpath import split

from pyspark.sql import DataFrame, SparkSession

from zonesift.sources.buckets import BucketedTable
from zonesift.sources.files import exists
from zonesift.sources.generations import GenerationStore
from zonesift.sources.shards import read_shards
from zonesift.sources.upserts import UpsertTable


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """Read the current rows of an upsert, bucketed or generation-based table, or any Parquet file, directory or glob.

    Tables that share a generation, such as lookups, are addressed as ``<root>/<name>``, omitting the generation.
    """
    root, name = split(path.rstrip("/"))
    if (
        root
        and not exists(spark, path)
        and (generation_dir := GenerationStore(spark, root).current())
    ):
        path = f"{generation_dir}/{name}"
    table = UpsertTable.open(spark, path) or BucketedTable.open(spark, path)
    return (
        table.read()
        if table
        else read_shards(spark, GenerationStore(spark, path).current() or path)
    )
