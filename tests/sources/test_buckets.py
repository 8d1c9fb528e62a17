"""Tests that bucketed profile and creation date tables give the same results without shuffling on domain."""

import shutil

import pyarrow.parquet as pq
import pytest

from tests.support import (
    AS_OF,
    NO_AUTO_BROADCAST,
    assert_same_rows,
    list_data_files,
    make_df,
    measuring,
    get_physical_plan,
    collect_rows,
    settings,
    get_shuffled_columns,
)
from zonesift.operators.dedup import current_profiles, dedup_domains
from zonesift.operators.enrichment import enrich_domains, join_create_date
from zonesift.plans.enrich import conform_with_profile_id, store_by_domain
from zonesift.plans.lookups import write_lookups
from zonesift.schemas import PROFILE_SCHEMA, conform_to_schema, parse_schema
from zonesift.sources.buckets import BucketedTable
from zonesift.sources.stored import read_stored
from zonesift.sources.tables import Tables

NUM_BUCKETS = 8


@pytest.fixture(scope="module")
def tables(spark, odd_folder):
    return Tables(spark, odd_folder)


@pytest.fixture(scope="module")
def scans(tables):
    return conform_to_schema(tables.dns_profiles, PROFILE_SCHEMA)


@pytest.fixture(scope="module")
def folder(scans, tmp_path_factory):
    table_dir = tmp_path_factory.mktemp("bucketed")
    for parity in (0, 1):
        store_by_domain(
            scans.filter(f"pmod(hash(refresh_date), 2) = {parity}"),
            str(table_dir),
            NUM_BUCKETS,
        )
    return table_dir


@pytest.fixture(scope="module")
def lookups(spark, tables, tmp_path_factory):
    return write_lookups(
        spark,
        tables.lookups,
        str(tmp_path_factory.mktemp("lookups")),
        buckets=NUM_BUCKETS,
    )


def test_dedup_and_create_date_join_require_no_shuffle(
    spark, tables, scans, folder, lookups
):
    with settings(spark, NO_AUTO_BROADCAST):
        joined_df = join_create_date(
            dedup_domains(read_stored(spark, str(folder))), lookups.create_date
        )
        assert_same_rows(
            joined_df, join_create_date(dedup_domains(scans), tables.create_dates)
        )
    assert "SortMergeJoin" in get_physical_plan(
        joined_df
    ) and "Exchange" not in get_physical_plan(joined_df)


def test_enrichment_does_not_shuffle_profiles_or_create_dates(
    spark, tables, folder, lookups
):
    stored_df = conform_with_profile_id(read_stored(spark, str(folder)), PROFILE_SCHEMA)
    with settings(spark, NO_AUTO_BROADCAST):
        enriched_df = enrich_domains(stored_df, lookups, AS_OF.date())
        assert not any(
            columns & {"mail_dmarc", "create_date"}
            for columns in get_shuffled_columns(enriched_df)
        )
        assert_same_rows(
            enriched_df,
            enrich_domains(stored_df.repartition(3), tables.lookups, AS_OF.date()),
        )


def test_domain_filter_prunes_to_one_bucket(spark, scans, folder):
    stored_df = read_stored(spark, str(folder))
    domain = scans.filter("domain LIKE 'm%'").first().domain
    filtered_df = dedup_domains(stored_df).filter(stored_df.domain == domain)
    with measuring(spark) as metrics:
        assert [row.domain for row in filtered_df.collect()] == [domain]
    assert f"SelectedBucketsCount: 1 out of {NUM_BUCKETS}" in get_physical_plan(
        filtered_df
    )
    assert metrics["rows_read"] < 2 * stored_df.count() / NUM_BUCKETS


def test_each_batch_writes_one_sorted_file_per_bucket(folder):
    assert len(list_data_files(folder)) == 2 * NUM_BUCKETS
    for file in list_data_files(folder):
        domains = pq.ParquetFile(file).read(["domain"])["domain"].to_pylist()
        assert domains == sorted(set(domains))


def test_batches_are_compacted_into_new_table_without_shuffle(
    spark, scans, folder, tmp_path
):
    with measuring(spark) as metrics:
        compacted_df = store_by_domain(
            read_stored(spark, str(folder)), str(tmp_path), NUM_BUCKETS
        )
    assert metrics["rows_shuffled"] == 0
    assert len(list_data_files(tmp_path)) == NUM_BUCKETS
    assert_same_rows(compacted_df, current_profiles(scans))


def test_skewed_key_is_deduplicated_before_shuffle(spark, tmp_path):
    scans = spark.range(30_000).selectExpr(
        "IF(id % 3 = 0, 'hot', string(id % 99)) AS domain", "id AS profile_id"
    )
    with measuring(spark) as metrics:
        stored_df = store_by_domain(
            conform_to_schema(scans, parse_schema("domain profile_id refresh_date")),
            str(tmp_path),
        )
    assert metrics["rows_shuffled"] < 300
    assert collect_rows(stored_df.filter("domain = 'hot'"), "profile_id") == [(29_997,)]


def test_batch_column_in_input_is_ignored(spark, tmp_path):
    stored_df = store_by_domain(
        make_df(spark, "domain refresh_date batch:int", [("a.test", None, 7)]),
        str(tmp_path),
    )
    assert collect_rows(stored_df) == [("a.test", None)]


def test_copied_table_directory_preserves_rows_and_bucketing(spark, folder, tmp_path):
    copied_dir = shutil.copytree(folder, tmp_path / "it's 100% moved")
    assert_same_rows(
        read_stored(spark, str(copied_dir)), read_stored(spark, str(folder))
    )
    assert "Exchange" not in get_physical_plan(
        dedup_domains(read_stored(spark, str(copied_dir)))
    )


def test_appends_are_visible_to_other_sessions_and_empty_append_is_noop(
    spark, tmp_path
):
    table = BucketedTable.create(
        spark, str(tmp_path), parse_schema("domain"), ["domain"]
    )
    other_session_table = BucketedTable.open(spark.newSession(), str(tmp_path))
    assert other_session_table.count() == 0
    for domains in (["a"], [], ["b", None]):
        table.append(make_df(spark, "domain", domains))
    assert collect_rows(other_session_table.read(with_batch=True)) == [
        (None, 2),
        ("a", 1),
        ("b", 2),
    ]


@pytest.mark.parametrize(
    ("columns", "keys", "buckets"), [("a", ["b"], 1), ("a", [], 1), ("a", ["a"], 0)]
)
def test_create_rejects_invalid_bucket_spec(spark, tmp_path, columns, keys, buckets):
    with pytest.raises(ValueError):
        BucketedTable.create(spark, str(tmp_path), parse_schema(columns), keys, buckets)
