"""Tests for table storage: overwrites, appends, upserts and scratch tables."""

from datetime import date
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from tests.support import (
    NO_AUTO_BROADCAST,
    list_data_files,
    fail_first_attempt,
    make_df,
    at_minute,
    get_physical_plan,
    collect_rows,
    settings,
    get_shuffled_columns,
    corrupt_files,
)
from zonesift.plans.maintenance import compact, list_superseded
from zonesift.schemas import conform_to_schema, parse_schema
from zonesift.sources import parquet, scratch
from zonesift.sources.catalog import replace_table
from zonesift.sources.files import exists
from zonesift.sources.generations import GenerationStore
from zonesift.sources.stored import read_stored
from zonesift.sources.upserts import UpsertTable

ENTRY_SCHEMA = parse_schema("domain refresh_date value:long")


def make_entries_df(spark, **values):
    return make_df(
        spark,
        ENTRY_SCHEMA,
        [{"domain": domain, "value": value} for domain, value in values.items()],
    )


def collect_as_dict(df) -> dict:
    pairs = collect_rows(df, "domain", "value")
    assert len(pairs) == len(dict(pairs))
    return dict(pairs)


def with_injected_failure(df):
    return df.withColumn(
        "value", expr("IF(domain = 'b', raise_error('stopped'), value)")
    )


@pytest.fixture
def keyed(spark, tmp_path):
    return UpsertTable(spark, str(tmp_path / "table"), ENTRY_SCHEMA, ["domain"])


def test_conform_to_schema_matches_columns_by_name(spark):
    conformed_df = conform_to_schema(
        make_df(spark, "value extra domain", [("7", "dropped", "a")]), ENTRY_SCHEMA
    )
    assert (conformed_df.columns, collect_rows(conformed_df)) == (
        ENTRY_SCHEMA.names,
        [("a", None, 7)],
    )


def test_write_parquet_respects_max_rows_per_file_and_overwrites_existing_data(
    spark, tmp_path
):
    parquet.write_parquet(spark.range(100, 103), str(tmp_path))
    stored_df = parquet.write_parquet(
        spark.range(25, numPartitions=1), str(tmp_path), max_rows_per_file=10
    )
    assert sorted(
        pq.read_metadata(file).num_rows for file in list_data_files(tmp_path)
    ) == [5, 10, 10]
    assert collect_rows(stored_df) == [(i,) for i in range(25)]


def test_replace_table_accepts_input_derived_from_same_table(spark, tmp_path):
    root = str(tmp_path / "it's `here`")
    original_df = replace_table(make_entries_df(spark, a=1), "replaced", root)
    replace_table(
        spark.table("replaced").selectExpr(
            "domain", "value + 1 AS value", "true AS added"
        ),
        "replaced",
        root,
    )
    assert (
        collect_rows(spark.table("replaced"))
        == collect_rows(read_stored(spark, root))
        == [("a", 2, True)]
    )
    assert collect_as_dict(original_df) == {"a": 1}


def test_failed_replace_table_preserves_existing_rows(spark, tmp_path):
    replace_table(make_entries_df(spark, a=1), "kept", str(tmp_path))
    with pytest.raises(Exception, match="stopped"):
        replace_table(
            with_injected_failure(make_entries_df(spark, a=2, b=2).repartition(2)),
            "kept",
            str(tmp_path),
        )
    assert (
        collect_as_dict(spark.table("kept"))
        == collect_as_dict(read_stored(spark, str(tmp_path)))
        == {"a": 1}
    )
    assert GenerationStore(spark, str(tmp_path)).superseded() == []

    assert (
        replace_table(make_entries_df(spark), "kept", str(tmp_path)).columns
        == ENTRY_SCHEMA.names
    )
    superseded = list_superseded(spark, str(tmp_path)).splitlines()
    assert superseded and not any(
        folder in file
        for folder in superseded
        for file in spark.table("kept").inputFiles()
    )


def test_append_only_table_deduplicates_by_key(spark, tmp_path):
    schema = parse_schema("row_id feed_date")
    table = parquet.AppendOnlyTable(
        spark, str(tmp_path / "table"), schema, ["row_id"], "feed_date"
    )
    rows = [(1, date(2024, 1, 1)), (2, date(2024, 1, 2)), (3, date(2024, 1, 1))]
    assert table.read().isEmpty()
    batches = (rows[:2] * 2, rows, rows, [])
    assert [
        table.append(table.unseen(make_df(spark, schema, batch))) for batch in batches
    ] == [2, 1, 0, 0]
    assert collect_rows(table.read()) == rows


def test_append_tolerates_task_retries_and_previous_failure(spark, tmp_path):
    table = parquet.AppendOnlyTable(spark, str(tmp_path), ENTRY_SCHEMA, ["domain"])
    with pytest.raises(Exception, match="stopped"):
        table.append(
            with_injected_failure(fail_first_attempt(make_entries_df(spark, a=0, b=0)))
        )
    assert table.append(fail_first_attempt(make_entries_df(spark, a=1, b=2))) == 2
    assert collect_as_dict(table.read()) == {"a": 1, "b": 2}


def test_append_does_not_commit_orphaned_files_from_killed_job(spark, tmp_path):
    table = parquet.AppendOnlyTable(spark, str(tmp_path), ENTRY_SCHEMA, ["domain"])
    make_entries_df(spark, killed=0).write.parquet(
        str(tmp_path / "_temporary" / "0" / "task_1_0001_m_000000")
    )
    table.append(make_entries_df(spark, a=1))
    assert collect_as_dict(table.read()) == {"a": 1}


def test_deduplication_reads_only_matching_partitions_including_null(spark, tmp_path):
    schema = parse_schema("row_id kind")
    table = parquet.AppendOnlyTable(spark, str(tmp_path), schema, ["row_id"], "kind")
    table.append(make_df(spark, schema, [(1, "a/b %"), (2, None), (3, "other")]))
    corrupt_files(tmp_path / "kind=other")
    incoming_df = make_df(
        spark, schema, [(1, "a/b %"), (2, None), (4, None), (5, "new")]
    )
    assert collect_rows(table.unseen(incoming_df), "row_id") == [(4,), (5,)]


def test_many_appends_compact_to_one_file_and_replay_is_idempotent(spark, tmp_path):
    closed_day = date(2024, 1, 1)
    current_day = date(2024, 1, 2)
    table = parquet.AppendOnlyTable(
        spark, str(tmp_path), parse_schema("row_id feed_date"), ["row_id"], "feed_date"
    )

    def make_batch(row_id: int, day: date):
        return spark.sql(f"SELECT {row_id}L AS row_id, DATE '{day}' AS feed_date")

    rows = [(row_id, closed_day) for row_id in range(200)] + [
        (200, current_day),
        (201, current_day),
    ]
    for row_id, day in rows:
        table.append(make_batch(row_id, day))
    current_day_files = list_data_files(tmp_path / f"feed_date={current_day}")
    assert len(list_data_files(tmp_path)) == 202

    table.compact(closed_day)
    assert len(
        list_data_files(tmp_path) - current_day_files
    ) == 1 and current_day_files < list_data_files(tmp_path)
    assert [
        table.append(table.unseen(make_batch(row_id, closed_day)))
        for row_id in (7, 202)
    ] == [0, 1]
    assert collect_rows(table.read()) == [*rows, (202, closed_day)]


def test_failed_compaction_leaves_partition_unchanged(spark, tmp_path):
    table = parquet.AppendOnlyTable(
        spark, str(tmp_path), ENTRY_SCHEMA, ["domain"], "value"
    )
    for domain in "ab":
        table.append(make_entries_df(spark, **{domain: None}))
    (partition_dir,) = tmp_path.glob("value=*")
    (partition_dir / "broken.parquet").write_text("corrupt on purpose")
    files_before = list_data_files(tmp_path)
    with pytest.raises(Exception, match="broken.parquet"):
        table.compact()
    assert list_data_files(tmp_path) == files_before

    (partition_dir / "broken.parquet").unlink()
    compact(spark, str(tmp_path), partition_dir.name)
    assert len(list_data_files(tmp_path)) == 1 and collect_as_dict(table.read()) == {
        "a": None,
        "b": None,
    }


def test_compact_rejects_incomplete_partition_spec(spark, tmp_path):
    parquet.write_parquet(
        make_entries_df(spark, a=1), str(tmp_path), ["domain", "value"]
    )
    for partition in (None, "domain", "domain=a"):
        with pytest.raises(ValueError):
            compact(spark, str(tmp_path), partition)


def test_upsert_table_inserts_updates_and_deletes(spark, keyed):
    assert not keyed.exists() and keyed.read().isEmpty()
    keyed.upsert(make_entries_df(spark, a=1, b=1, c=1))
    snapshot_df = keyed.read()
    keyed.upsert(make_entries_df(spark, b=2, d=2))
    keyed.upsert(fail_first_attempt(make_entries_df(spark, a=3)))
    keyed.remove(make_entries_df(spark, c=0, d=0, absent=0))
    assert collect_as_dict(keyed.read()) == {"a": 3, "b": 2}
    assert collect_as_dict(snapshot_df) == {"a": 1, "b": 1, "c": 1}


def test_upsert_table_can_be_opened_by_path(spark, keyed):
    assert UpsertTable.open(spark, keyed.path) is None
    keyed.upsert(make_entries_df(spark, a=1, b=1))
    keyed.upsert(make_entries_df(spark, b=2))
    reopened_table = UpsertTable.open(spark, keyed.path)
    assert (reopened_table.keys, collect_as_dict(reopened_table.read())) == (
        ["domain"],
        {"a": 1, "b": 2},
    )


def test_small_upserts_do_not_rewrite_files_until_compaction(spark, keyed, tmp_path):
    keyed.replace(spark.range(20_000).selectExpr("md5(string(id)) AS domain"))
    base_files = list_data_files(tmp_path)
    for value in range(5):
        keyed.upsert(make_entries_df(spark, same=value))
    assert base_files < list_data_files(tmp_path)
    assert [
        pq.read_metadata(file).num_rows
        for file in list_data_files(tmp_path) - base_files
    ] == [1] * 5

    compact(spark, keyed.path)
    assert (
        sum(pq.read_metadata(file).num_rows for file in keyed.read().inputFiles())
        == 20_001
    )
    assert collect_as_dict(keyed.read().filter("length(domain) < 32")) == {"same": 4}


def test_point_lookup_reads_one_bucket_and_bulk_lookup_does_not_shuffle_table(
    spark, keyed
):
    with settings(spark, {"spark.sql.shuffle.partitions": "8"}):
        keyed.replace(
            spark.range(200).selectExpr("string(id) AS domain", "id AS value")
        )
    keyed.upsert(
        spark.range(0, 200, 2).selectExpr("string(id) AS domain", "-id AS value")
    )
    for domain, expected in (("7", {"7": 7}), ("8", {"8": -8}), ("absent", {})):
        assert collect_as_dict(keyed.read_key(domain)) == expected
        assert "SelectedBucketsCount: 1 out of 8" in get_physical_plan(
            keyed.read_key(domain)
        )
    with settings(spark, NO_AUTO_BROADCAST):
        result_df = keyed.read_for(
            make_df(spark, "domain", ["7", "8", "8", "absent", None])
        )
        assert collect_as_dict(result_df) == {"7": 7, "8": -8}
        assert not any(
            "value" in columns for columns in get_shuffled_columns(result_df)
        )


def test_empty_table_preserves_columns(spark, keyed):
    keyed.replace(make_entries_df(spark))
    assert UpsertTable.open(spark, keyed.path).read().columns == ENTRY_SCHEMA.names


def test_failed_write_leaves_table_unchanged(spark, keyed):
    keyed.replace(make_entries_df(spark, a=1))
    for write in (keyed.replace, keyed.upsert):
        with pytest.raises(Exception, match="stopped"):
            write(
                with_injected_failure(make_entries_df(spark, a=2, b=2).repartition(2))
            )
    assert collect_as_dict(keyed.read()) == {"a": 1}


def test_newer_returns_only_new_keys_and_more_recent_rows(spark, keyed):
    keyed.replace(
        make_df(
            spark,
            ENTRY_SCHEMA,
            [("a", at_minute(1), 0), ("b", at_minute(1), 0), ("c", None, 0)],
        )
    )
    incoming = [
        ("a", at_minute(1), 1),
        ("b", None, 1),
        ("c", at_minute(0), 1),
        ("c", at_minute(2), 2),
        ("d", None, 1),
    ]
    assert collect_as_dict(
        keyed.newer(make_df(spark, ENTRY_SCHEMA, incoming), ["refresh_date"])
    ) == {"c": 2, "d": 1}


def test_scratch_tables_use_checkpoint_dir_and_tolerate_task_retries(spark):
    materialized_df, row_count = scratch.materialize_and_count(
        fail_first_attempt(spark.range(10)), "numbers"
    )
    assert row_count == materialized_df.count() == 10
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )


def test_scratch_scope_cleans_up_only_its_own_directories(spark):
    outer_dir = scratch.create_scratch_dir(spark, "outer")
    with scratch.scratch_scope():
        inner_dir = scratch.create_scratch_dir(spark, "inner")
    assert (exists(spark, outer_dir), exists(spark, inner_dir)) == (True, False)


def test_scratch_dir_requires_checkpoint_dir_on_cluster(spark):
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    conf = {"spark.sql.warehouse.dir": "file:/warehouse"}
    cluster_session = SimpleNamespace(
        sparkContext=mock_context, conf=conf, _jvm=spark._jvm, _jsc=spark._jsc
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.create_scratch_dir(cluster_session, "anything")
