"""Spark catalog views that are repointed from one generation of files to the next."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from zonesift.sources.files import qualify_path
from zonesift.sources.generations import GenerationStore


def sql_string_literal(text: str) -> str:
    """Escape and quote text as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_name(name: str) -> str:
    """Escape and quote a name as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_column_definitions(schema: StructType) -> str:
    """Return the column definitions for a ``CREATE TABLE`` statement."""
    return ", ".join(
        f"{sql_name(field.name)} {field.dataType.simpleString()}" for field in schema
    )


def _create_or_alter_view(spark: SparkSession, name: str, query: str) -> None:
    # CREATE OR REPLACE drops the view first, which would leave it briefly unavailable.
    spark.sql(
        f"{'ALTER' if spark.catalog.tableExists(name) else 'CREATE'} VIEW {name} AS {query}"
    )


def replace_table(df: DataFrame, name: str, root: str) -> DataFrame:
    """Write ``df`` as a new generation under ``root``, point the view ``name`` at it, and return the view.

    Readers see the old data until the switch, so ``df`` may be derived from it. The schema may change.
    """
    spark = df.sparkSession
    with GenerationStore(spark, root).writing() as generation_dir:
        df.write.parquet(generation_dir)
    _create_or_alter_view(
        spark,
        name,
        f"SELECT * FROM parquet.{sql_name(qualify_path(spark, generation_dir))}",
    )
    return spark.table(name)


def switch_views_atomically(
    spark: SparkSession,
    database: str,
    group: str,
    generation: str,
    tables: Mapping[str, tuple[StructType, str]],
) -> None:
    """Atomically switch several views to the Parquet directories of a new ``generation``.

    ``tables`` maps each view name to its schema and new directory. Each view is backed by a ``<name>_generations``
    table partitioned by generation. All views filter on the single-row pointer view ``<group>_generation``, which is
    the only view altered. A query therefore never mixes generations and scans the files of only one.
    """
    pointer_view = f"{database}.{group}_generation"
    generation_literal = sql_string_literal(generation)
    for name, (schema, directory) in tables.items():
        backing_table = f"{database}.{name}_generations"
        spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {backing_table} ({sql_column_definitions(schema)}, generation string)
            USING parquet PARTITIONED BY (generation) LOCATION {sql_string_literal(qualify_path(spark, directory))}"""
        )
        spark.sql(
            f"""ALTER TABLE {backing_table} ADD IF NOT EXISTS PARTITION (generation = {generation_literal})
            LOCATION {sql_string_literal(qualify_path(spark, directory))}"""
        )
    _create_or_alter_view(
        spark, pointer_view, f"SELECT {generation_literal} AS generation"
    )
    for name, (schema, _) in tables.items():
        spark.sql(
            f"""CREATE VIEW IF NOT EXISTS {database}.{name} AS SELECT {", ".join(map(sql_name, schema.names))}
            FROM {database}.{name}_generations WHERE generation = (SELECT generation FROM {pointer_view})"""
        )
