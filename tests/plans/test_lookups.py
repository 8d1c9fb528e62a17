from datetime import datetime

import pytest

from tests.support import get_physical_plan, collect_rows, corrupt_files
from zonesift.operators.lookups import Lookups
from zonesift.plans.lookups import refresh_lookups
from zonesift.schemas import LOOKUP_SCHEMAS
from zonesift.sources.stored import read_stored


def test_refresh_rebuilds_all_lookups_and_is_idempotent(
    spark, suffixes, raw_lists, tmp_path
):
    expected = {
        "phishing_domains": [("bad.test", True)],
        "malware_domains": [("worse.test", True)],
        "mx_status": [
            (0, "mail.test", "Mail, Ltd.", "Hosted", "XA", "OK", True, False, None)
        ],
        "mx_suffix": [(0, "co.xa", "State", "Public", "XA", None)],
        "webmail": [(0, "good.test", "XA", "Good", True)],
        "asn_ip4": [(0, 0, 2**32 - 1, "Everyone", "XA")],
        "tld_lookup": [(0, "test", "First", None), (1, "test", "Second", None)],
        "top_1m": [(1, "good.test")],
        "create_date": [("good.test", datetime(2010, 1, 1))],
    }
    lookups = refresh_lookups(
        spark, str(raw_lists), suffixes, str(tmp_path / "lookups")
    )
    assert {
        name: collect_rows(getattr(lookups, name)) for name in LOOKUP_SCHEMAS
    } == expected

    refresh_lookups(
        spark, str(raw_lists), suffixes, str(tmp_path / "lookups"), database="default"
    )
    assert {
        name: collect_rows(spark.table(name)) for name in LOOKUP_SCHEMAS
    } == expected
    assert {name: spark.table(name).schema for name in LOOKUP_SCHEMAS} == LOOKUP_SCHEMAS


def test_source_with_missing_column_is_rejected_before_any_write(
    spark, suffixes, raw_lists, tmp_path
):
    (raw_lists / "webmail.csv").write_text("domain,wm_country,is_webmail\n")
    with pytest.raises(ValueError, match="webmail lacks the columns wm_group"):
        refresh_lookups(spark, str(raw_lists), suffixes, str(tmp_path / "lookups"))
    assert not (tmp_path / "lookups").exists()


def test_readers_see_previous_version_of_all_tables_after_partial_failure(
    spark, suffixes, raw_lists, tmp_path
):
    output_dir = tmp_path / "lookups"
    spark.sql("CREATE DATABASE switched")

    def run_refresh() -> Lookups:
        return refresh_lookups(
            spark, str(raw_lists), suffixes, str(output_dir), database="switched"
        )

    def read_snapshot() -> dict:
        rows_by_table = {
            name: collect_rows(getattr(Lookups.load(spark, str(output_dir)), name))
            for name in LOOKUP_SCHEMAS
        }
        assert rows_by_table == {
            name: collect_rows(spark.table(f"switched.{name}"))
            for name in LOOKUP_SCHEMAS
        }
        return rows_by_table

    initial_lookups = run_refresh()
    initial_snapshot = read_snapshot()
    (raw_lists / "phishing.txt").write_text("new.test\n")
    valid_zip_bytes = (raw_lists / "top_1m.zip").read_bytes()
    (raw_lists / "top_1m.zip").write_bytes(b"corrupt on purpose")
    with pytest.raises(Exception, match="BadZipFile"):
        run_refresh()
    assert len([*output_dir.glob("*/phishing_domains/_SUCCESS")]) == 2
    assert read_snapshot() == initial_snapshot

    (raw_lists / "top_1m.zip").write_bytes(valid_zip_bytes)
    run_refresh()
    assert (
        collect_rows(initial_lookups.phishing_domains)
        == initial_snapshot["phishing_domains"]
    )
    corrupt_files(min(output_dir.iterdir()))
    assert read_snapshot() == initial_snapshot | {
        "phishing_domains": [("new.test", True)]
    }
    for name in ("phishing_domains", "create_date"):
        assert collect_rows(read_stored(spark, str(output_dir / name))) == collect_rows(
            spark.table(f"switched.{name}")
        )
    assert "Subquery" not in get_physical_plan(spark.table("switched.phishing_domains"))


def test_empty_source_fails_row_count_check_and_leaves_all_tables_unchanged(
    spark, suffixes, raw_lists, tmp_path
):
    output_dir = str(tmp_path / "lookups")
    refresh_lookups(spark, str(raw_lists), suffixes, output_dir, min_share=0.5)
    (raw_lists / "malware.txt").write_text("new.test\n")
    (raw_lists / "phishing.txt").write_text("")
    with pytest.raises(
        ValueError, match="would shrink phishing_domains from 1 to 0 rows$"
    ):
        refresh_lookups(spark, str(raw_lists), suffixes, output_dir, min_share=0.5)
    current_lookups = Lookups.load(spark, output_dir)
    assert collect_rows(
        current_lookups.phishing_domains.union(current_lookups.malware_domains),
        "domain",
    ) == [("bad.test",), ("worse.test",)]

    (raw_lists / "phishing.txt").write_text("other.test\n")
    refreshed_lookups = refresh_lookups(
        spark, str(raw_lists), suffixes, output_dir, min_share=1.0
    )
    assert collect_rows(refreshed_lookups.malware_domains, "domain") == [("new.test",)]


def test_load_raises_when_no_refresh_has_completed(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Lookups.load(spark, str(tmp_path))
