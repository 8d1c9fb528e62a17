"""Tests for JDBC table loads and reads, using an in-memory Derby database embedded in the Spark JVM."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from tests.support import (
    assert_same_rows,
    fail_first_attempt,
    make_df,
    measuring,
    collect_rows,
)
from zonesift.sources.jdbc import MAX_KEY_LENGTH, JdbcTable


@pytest.fixture
def table(spark, tmp_path):
    return JdbcTable(
        spark,
        f"jdbc:derby:memory:{tmp_path.name};create=true",
        "app.names",
        connections=4,
        batch_rows=10,
    )


def make_sequential_df(spark, num_rows: int, first: int = 0):
    return spark.range(first, first + num_rows).selectExpr(
        """"o'" || id AS domain""", "id AS value"
    )


def list_database_tables(table: JdbcTable) -> list[tuple]:
    catalog_df = table.spark.read.jdbc(table.url, "SYS.SYSTABLES")
    return collect_rows(catalog_df.filter("TABLETYPE = 'T'"), "TABLENAME")


def test_readers_see_old_rows_until_table_swap(spark, table):
    assert not table.exists()
    table.replace(make_sequential_df(spark, 3))
    with table.staged(
        fail_first_attempt(make_sequential_df(spark, 5, first=10))
    ) as staging_table:
        assert (table.count(), staging_table.count()) == (3, 5)
    assert_same_rows(table.read(), make_sequential_df(spark, 5, first=10))
    assert list_database_tables(table) == [("NAMES",)]


def test_failed_load_preserves_target_and_drops_staging_table(spark, table):
    table.replace(make_sequential_df(spark, 3))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            make_sequential_df(spark, 100).withColumn(
                "value", expr("IF(value = 99, raise_error('stopped'), 0)")
            )
        )
    assert_same_rows(table.read(), make_sequential_df(spark, 3))
    assert list_database_tables(table) == [("NAMES",)]


def test_swap_rolls_back_on_failure_after_drop(spark, table, monkeypatch):
    table.replace(make_sequential_df(spark, 3))
    original_execute = JdbcTable._execute

    def fail_on_rename(self, *statements: str) -> None:
        original_execute(
            self, *(statement.replace("RENAME", "BROKEN") for statement in statements)
        )

    monkeypatch.setattr(JdbcTable, "_execute", fail_on_rename)
    with pytest.raises(Exception, match="BROKEN"):
        table.replace(make_sequential_df(spark, 5))
    assert_same_rows(table.read(), make_sequential_df(spark, 3))
    assert list_database_tables(table) == [("NAMES",)]


def test_read_is_partitioned_evenly_across_connections(spark, table):
    df = make_sequential_df(spark, 998).union(
        make_df(spark, "domain value:long", [("", -1), ("o'5", -2)])
    )
    table.replace(df)
    partition_sizes = [
        row["count"]
        for row in table.read().groupBy(spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == 4 and max(partition_sizes) <= 252
    assert_same_rows(table.read(), df)
    assert_same_rows(replace(table, connections=1).read(), df)


def test_key_lookup_is_pushed_down_to_database(spark, table):
    table.replace(make_sequential_df(spark, 5000))
    unmatched_df = make_df(
        spark, "domain", ["absent", None, "x" * (MAX_KEY_LENGTH + 1)]
    )
    with measuring(spark) as metrics:
        result_df = table.read_for(
            make_sequential_df(spark, 50)
            .union(make_sequential_df(spark, 50))
            .select("domain")
            .union(unmatched_df)
        )
    assert metrics["rows_read"] < 200
    assert_same_rows(result_df, make_sequential_df(spark, 50))
    assert list_database_tables(table) == [("NAMES",)]


def test_empty_load_creates_empty_table(spark, table):
    table.replace(make_sequential_df(spark, 0))
    assert (
        table.read().isEmpty()
        and table.read_for(make_sequential_df(spark, 0)).isEmpty()
    )
