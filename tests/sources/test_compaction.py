"""Tests for compaction of append-only tables: partition selection, validation and crash recovery."""

import shutil
from pathlib import Path

import pytest

from tests.support import list_data_files, make_df, collect_rows, corrupt_files
from zonesift.plans.maintenance import compact
from zonesift.schemas import parse_schema
from zonesift.sources.buckets import BucketedTable
from zonesift.sources.parquet import AppendOnlyTable, compact_fragmented_partitions

LOG_SCHEMA = parse_schema("qname qtype")
ROWS = [(f"{i}.test", "A") for i in range(3)]


@pytest.fixture
def table(spark, tmp_path) -> AppendOnlyTable:
    """Create a single-partition table with one file per row."""
    table = AppendOnlyTable(spark, str(tmp_path), LOG_SCHEMA, LOG_SCHEMA.names, "qtype")
    for row in ROWS:
        table.append(make_df(spark, LOG_SCHEMA, [row]))
    return table


def stage_copy(table: AppendOnlyTable) -> Path:
    """Simulate the staging directory of a dynamic partition overwrite just before it deletes the old files."""
    staging_dir = Path(table.path) / ".spark-staging-killed"
    table.read().coalesce(1).write.partitionBy("qtype").parquet(str(staging_dir))
    return staging_dir


def test_only_partitions_with_small_files_are_rewritten(spark, tmp_path, table):
    table.append(make_df(spark, LOG_SCHEMA, [("0.test", "MX")]))
    corrupt_files(tmp_path / "qtype=MX")
    assert compact_fragmented_partitions(spark, table.path, file_bytes=10) == []
    compact(spark, table.path)
    assert len(list_data_files(tmp_path / "qtype=A")) == 1
    assert collect_rows(table.read().filter("qtype = 'A'")) == ROWS
    assert compact_fragmented_partitions(spark, table.path) == []


@pytest.mark.parametrize("removed", [0, 1, 3])
def test_next_load_recovers_compaction_interrupted_while_deleting_old_files(
    spark, tmp_path, table, removed
):
    stage_copy(table)
    for file in sorted(list_data_files(tmp_path / "qtype=A"))[:removed]:
        file.unlink()
    assert (
        table.append(
            table.unseen(make_df(spark, LOG_SCHEMA, [ROWS[0], ("new.test", "A")]))
        )
        == 1
    )
    assert collect_rows(table.read()) == [*ROWS, ("new.test", "A")]


@pytest.mark.parametrize("partition", [None, "qtype=A"])
def test_interrupted_compaction_is_retryable_and_does_not_undo_later_deletes(
    spark, tmp_path, table, partition
):
    stage_copy(table)
    shutil.rmtree(tmp_path / "qtype=A")
    compact(spark, table.path, partition)
    assert collect_rows(table.read()) == ROWS
    shutil.rmtree(tmp_path / "qtype=A")
    table.compact()
    assert table.read().isEmpty()


def test_incomplete_staging_directory_is_ignored(tmp_path, table):
    staging_dir = stage_copy(table)
    (staging_dir / "_SUCCESS").unlink()
    corrupt_files(staging_dir)
    table.compact()
    assert collect_rows(table.read()) == ROWS


def test_partition_compaction_rejects_bucketed_table(spark, tmp_path):
    bucketed_table = BucketedTable.create(
        spark, str(tmp_path), LOG_SCHEMA, ["qname"], buckets=4
    )
    bucketed_table.append(make_df(spark, LOG_SCHEMA, ROWS))
    with pytest.raises(ValueError, match="is bucketed"):
        compact(spark, str(tmp_path), "batch=1")
    assert collect_rows(bucketed_table.read().filter("qname = '1.test'")) == [ROWS[1]]
