"""Tests for jobs that build a persisted table incrementally or from multiple shards."""

from datetime import date, datetime

from tests.support import (
    AS_OF,
    list_data_files,
    make_df,
    make_resolver_log,
    make_lookups,
    measuring,
    at_minute,
    collect_rows,
    stopping_after,
)
from zonesift.plans import digests, enrich, merge, passive_dns, scan
from zonesift.reports.sketches import estimate_rolling_name_counts
from zonesift.schemas import DOMAIN_FEED_SCHEMA
from zonesift.sources.parquet import AppendOnlyTable
from zonesift.sources.upserts import UpsertTable


def test_partial_day_summaries_accumulate_and_reloads_are_idempotent(spark, tmp_path):
    log_df = make_resolver_log(
        spark, *((f"{i % 10}.test", "A", ["192.0.2.1"]) for i in range(30))
    )

    def load_batch(predicate: str, **options) -> list[tuple]:
        summaries_df = digests.store_name_summaries(
            log_df.filter(predicate), str(tmp_path), **options
        )
        return collect_rows(
            estimate_rolling_name_counts(summaries_df), "log_rows", "approx_day"
        )

    assert load_batch("lookup_id < 19") == [(19, 10)]
    assert load_batch("lookup_id = 19") == load_batch("lookup_id < 19") == [(20, 10)]
    assert load_batch("lookup_id = 20", load="growing") == [(21, 10)]
    assert load_batch("lookup_id >= 20", load="growing") == [(30, 10)]


def test_passive_dns_counts_each_lookup_once_across_split_interrupted_and_repeated_loads(
    spark, tmp_path, monkeypatch
):
    register_dir = str(tmp_path)
    log_df = make_resolver_log(
        spark,
        ("a.test", "MX", ["10 Old.test.", "20 old.test."]),
        ("a.test", "MX", ["10 old.test.", "20 new.test."]),
        ("a.test", "MX", ["10 new.test.", "0 ."]),
        ("a.test", "MX", "timeout"),
        ("b.test", "TXT", ['"One" " two"']),
    )
    for failure_point in ((AppendOnlyTable, "append"), (UpsertTable, "upsert")):
        with stopping_after(monkeypatch, *failure_point):
            passive_dns.fold_into_register(log_df.filter("pos = 0"), register_dir)
    for predicate in ("pos = 1 OR lookup_id = 0", "pos = 0"):
        passive_dns.fold_into_register(log_df.filter(predicate), register_dir)
    assert collect_rows(
        passive_dns.search_register(spark, register_dir, name="a.test").drop(
            "qname", "qtype"
        )
    ) == [
        ("", at_minute(2), at_minute(2), 1, True),
        ("new.test", at_minute(1), at_minute(2), 2, True),
        ("old.test", at_minute(0), at_minute(1), 2, False),
    ]
    assert collect_rows(
        passive_dns.search_register(spark, register_dir, value="One two"), "qname"
    ) == [("b.test",)]


def test_passive_dns_incremental_load_cost_does_not_grow_with_history(spark, tmp_path):
    def load_days(start_day: int, num_days: int = 1):
        log_df = spark.range(
            1000 * start_day, 1000 * (start_day + num_days)
        ).selectExpr(
            *("id AS lookup_id", "string(id % 1000) AS qname", "'A' AS qtype"),
            *("'192.0.2.1' AS rdata", "'ok' AS status"),
            "TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(int(id DIV 1000)) AS asked_at",
        )
        return passive_dns.fold_into_register(log_df, str(tmp_path))

    load_days(0)
    with measuring(spark) as baseline_metrics:
        load_days(1)
    load_days(2, num_days=28)
    with measuring(spark) as final_metrics:
        register_df = load_days(30)
    assert (
        0 < final_metrics["rows_read"] <= baseline_metrics["rows_read"]
        and final_metrics["rows_shuffled"] <= baseline_metrics["rows_shuffled"]
    )
    assert collect_rows(
        register_df.drop("qname")
        .groupBy("first_seen", "last_seen", "lookups", "is_current")
        .count()
    ) == [(datetime(2024, 1, 1), datetime(2024, 1, 31), 31, True, 1000)]


def test_interrupted_retirement_resumes_without_duplicates_and_restores_relisted_domains(
    spark, tmp_path, monkeypatch
):
    main_table, archive_table = (
        merge.open_profile_table(spark, str(tmp_path / name))
        for name in ("main", "archive")
    )
    snapshot_date = date(2024, 1, 1)
    previous_snapshot_date = date(2023, 12, 31)
    refresh_dates = {
        "scanned.test": datetime(2024, 1, 1),
        "gone.test": datetime(2023, 12, 31, 23),
    }
    refresh_dates |= {"Listed.test.": None, "": None}
    main_table.replace(
        make_df(
            spark,
            "domain refresh_date ns",
            [(*item, "kept") for item in refresh_dates.items()],
        )
    )
    snapshot_rows = [
        ("full", snapshot_date, "listed.test;;;;;;;"),
        ("full", previous_snapshot_date, "gone.test;;;;;;;"),
    ]
    lines_df = make_df(spark, "kind feed_date line", snapshot_rows)

    def run_retirement(*listed_domains: str):
        feed_df = make_df(
            spark,
            DOMAIN_FEED_SCHEMA,
            [
                {"domain": domain, "feed_date": snapshot_date}
                for domain in listed_domains
            ],
        )
        return merge.retire_dropped_domains(
            lines_df, feed_df, main_table.path, archive_table.path
        )

    with stopping_after(monkeypatch, UpsertTable, "upsert"):
        run_retirement()
    assert collect_rows(run_retirement(), "domain", "last_listed", "state") == [
        ("", None, "retired"),
        ("Listed.test.", snapshot_date, "listed"),
        ("gone.test", previous_snapshot_date, "retired"),
        ("scanned.test", None, "scanned"),
    ]
    assert collect_rows(archive_table.read(), "domain", "ns") == [
        ("", "kept"),
        ("gone.test", "kept"),
    ]
    files_before_rerun = list_data_files(tmp_path)
    run_retirement()
    assert list_data_files(tmp_path) == files_before_rerun
    assert run_retirement("gone.test").count() == 4
    assert collect_rows(archive_table.read(), "domain") == [("",)]


def test_process_refresh_shards_deduplicates_domains_and_applies_refresh_rules(
    spark, tmp_path
):
    columns = "profile_id domain refresh_date suffix a ns"
    shards = [
        [
            (1, "a.co.xa", at_minute(5), "co.xa", None, None),
            (2, "b.xa", at_minute(1), None, None, "ns.parking.test"),
        ],
        [
            (3, "a.co.xa", at_minute(5), "co.xa", "243.33.130.190", None),
            (4, "b.xa", None, "xa", None, "sedo"),
        ],
    ]
    for rows in shards:
        make_df(spark, columns, rows).write.mode("append").parquet(
            str(tmp_path / "shards")
        )
    lookups = make_lookups(
        spark, tld_lookup=[(1, "co.xa", "Whole", None), (2, "xa", "Last", None)]
    )
    enriched_df = enrich.process_refresh_shards(
        spark, str(tmp_path / "shards"), lookups, str(tmp_path / "out"), AS_OF.date()
    )
    assert collect_rows(
        enriched_df, "domain", "suffix", "tld_country", "is_parked", "decision_flag"
    ) == [
        ("a.co.xa", "xa", "Last", True, False),
        ("b.xa", None, None, False, True),
    ]


def test_unify_profile_shards_merges_schemas_and_converts_sentinels_to_null(
    spark, tmp_path
):
    clean_rows = [
        (1, "clean", "a.co.xa", "co.xa", "No Result", "192.0.2.2, 192.0.2.1", "None")
    ] * 2
    daily_rows = [(2, "daily", "b.test", "feed.test", "B.test., a.test", "v=spf1")]
    for columns, rows in (("suffix ns a spf", clean_rows), ("ns ns1 spf", daily_rows)):
        make_df(spark, f"profile_id layout domain {columns}", rows).write.mode(
            "append"
        ).parquet(str(tmp_path / "shards"))
    unified_df = scan.unify_profile_shards(
        spark, str(tmp_path / "shards"), str(tmp_path / "unified")
    )
    assert collect_rows(
        unified_df, "profile_id", "tld", "name_servers", "addresses", "spf"
    ) == [
        (1, "xa", [], ["192.0.2.1", "192.0.2.2"], None),
        (2, None, ["a.test", "b.test"], [], "v=spf1"),
    ]
