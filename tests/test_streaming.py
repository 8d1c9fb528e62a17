"""Tests for the streaming jobs covering late data, duplicate deliveries, crashes and restarts."""

from datetime import date, datetime
from functools import partial
from itertools import pairwise
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    AS_OF,
    list_data_files,
    make_df,
    make_resolver_log,
    make_lookups,
    measuring,
    at_minute,
    collect_rows,
    corrupt_files,
)
from zonesift.schemas import (
    DNS_ANSWERS_SCHEMA,
    DOMAIN_FEED_SCHEMA,
    HTTP_RESPONSES_SCHEMA,
    parse_schema,
)
from zonesift.sources.history import HistoryTable
from zonesift.sources.parquet import AppendOnlyTable
from zonesift.sources.upserts import UpsertTable
from zonesift.streaming import crawl, decisions, dns, feed
from zonesift.streaming.runtime import write_to_landing

MINUTES_PER_DAY = 24 * 60


@pytest.fixture
def folders(spark, tmp_path) -> dict:
    """Return the keyword arguments shared by most streaming jobs."""
    return {
        "spark": spark,
        "landing": str(tmp_path / "landing"),
        "folder": str(tmp_path / "job"),
    }


@pytest.fixture
def deliver(spark, folders):
    def write_rows(schema, *rows, landing: str = folders["landing"]) -> None:
        write_to_landing(make_df(spark, schema, rows), landing, "drop")

    return write_rows


@pytest.fixture
def after_crash(monkeypatch):
    """Return a runner that crashes a job between its batch write and checkpoint commit, then restarts it."""

    def inject_failure(write):
        def write_then_fail(*args, **kwargs):
            write(*args, **kwargs)
            raise InterruptedError("crashed")

        return write_then_fail

    def crash_and_restart(job):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="crashed"
        ):
            patch.setattr(UpsertTable, "upsert", inject_failure(UpsertTable.upsert))
            patch.setattr(
                AppendOnlyTable, "append", inject_failure(AppendOnlyTable.append)
            )
            patch.setattr(
                feed, "replace_partitions", inject_failure(feed.replace_partitions)
            )
            job()
        return job()

    return crash_and_restart


def listed(
    row_id: int, domain: str | None, day: int = 10, ns: str | None = None
) -> dict:
    return {
        "row_id": row_id,
        "domain": domain,
        "feed_date": date(2024, 1, day),
        "landed_at": at_minute(row_id),
        "ns": ns,
    }


def make_log_row(
    lookup_id: int,
    minute: float,
    status: str = "ok",
    rdata: str | None = None,
    pos: int = 0,
) -> tuple:
    return lookup_id, "a.test", "NS", pos, rdata, status, at_minute(minute)


def make_fetch_row(
    fetch_id: int,
    minute: float,
    error_kind: str | None = None,
    domain: str | None = "a.test",
) -> dict:
    return {
        "fetch_id": fetch_id,
        "domain": domain,
        "fetched_at": at_minute(minute),
        "error_kind": error_kind,
    }


def test_each_landed_row_is_profiled_once(
    spark, suffixes, tmp_path, folders, deliver, after_crash
):
    answers = make_resolver_log(spark, ("a.test", "A", ["192.0.2.1"]))
    job = partial(
        feed.profile_daily_drops, answers=answers, suffixes=suffixes, **folders
    )
    deliver(DOMAIN_FEED_SCHEMA, listed(1, "A.test."), listed(2, None, day=11))
    job()
    deliver(DOMAIN_FEED_SCHEMA, listed(1, "A.test."), listed(3, "late.test"))
    assert collect_rows(
        after_crash(job), "row_id", "feed_date", "a", "refresh_date"
    ) == [
        (1, date(2024, 1, 10), "192.0.2.1", at_minute(1)),
        (2, date(2024, 1, 11), None, None),
        (3, date(2024, 1, 10), "None", at_minute(3)),
    ]

    files_before = list_data_files(tmp_path / "job")
    make_df(spark, DOMAIN_FEED_SCHEMA, [listed(4, "landing.test")]).write.parquet(
        f"{folders['landing']}/_still-landing"
    )
    assert job().count() == 3
    assert list_data_files(tmp_path / "job") == files_before


def test_redelivered_feed_file_is_profiled_once(spark, suffixes, tmp_path, folders):
    # Synthetic feed lines; the last one is deliberately truncated.
    (tmp_path / "day.csv").write_text("a.test;ns1;;;;;;\na.test;;ns1;;;;;\ncut.test;")
    for _ in range(2):
        feed.land_daily_feed(
            spark,
            str(tmp_path / "day.csv"),
            folders["landing"],
            date(2024, 1, 9),
            at_minute(0),
        )
    profiles = feed.profile_daily_drops(
        answers=make_resolver_log(spark), suffixes=suffixes, **folders
    )
    assert collect_rows(profiles, "domain", "ns", "feed_date", "refresh_date") == [
        ("a.test", ns, date(2024, 1, 9), at_minute(0)) for ns in (None, "ns1")
    ]


def test_distinct_rows_with_colliding_ids_are_all_profiled(
    spark, suffixes, folders, deliver
):
    deliver(
        DOMAIN_FEED_SCHEMA,
        listed(1, "a.test"),
        listed(1, "b.test"),
        listed(1, None),
        listed(1, None),
    )
    profiles = feed.profile_daily_drops(
        answers=make_resolver_log(spark), suffixes=suffixes, **folders
    )
    assert collect_rows(profiles, "domain") == [(None,), ("a.test",), ("b.test",)]


def test_late_feed_file_backdates_first_seen(spark, folders, deliver, after_crash):
    dates = make_df(
        spark,
        "domain create_date",
        [("old.test", datetime(2001, 1, 1)), ("a.test", datetime(2024, 1, 25))],
    )
    job = partial(
        feed.register_first_seen, create_dates=dates, as_of=AS_OF.date(), **folders
    )
    deliver(
        DOMAIN_FEED_SCHEMA, listed(1, "a.test", day=20), listed(2, "old.test", day=20)
    )
    job()
    deliver(
        DOMAIN_FEED_SCHEMA,
        listed(3, "A.test", day=5),
        listed(4, "a.test", day=20),
        listed(5, ""),
    )
    assert collect_rows(after_crash(job)) == [
        ("a.test", date(2024, 1, 5), date(2024, 1, 20), 2, datetime(2024, 1, 5), True),
        (
            "old.test",
            date(2024, 1, 20),
            date(2024, 1, 20),
            1,
            datetime(2001, 1, 1),
            False,
        ),
    ]


def test_emits_one_alert_per_row_and_threat_list(
    spark, suffixes, folders, deliver, after_crash
):
    hosts = [
        ("phishing", "Bad.test"),
        ("phishing", "a.bad.test"),
        ("malware", "b.bad.test"),
        ("top", "good.test"),
    ]
    job = partial(
        feed.alert_on_threats,
        domain_lists=make_df(spark, "list_name domain", hosts),
        suffixes=suffixes,
        **folders,
    )
    deliver(
        DOMAIN_FEED_SCHEMA,
        listed(1, "bad.test"),
        listed(2, "good.test"),
        listed(3, "a.bad.test"),
    )
    job()
    deliver(DOMAIN_FEED_SCHEMA, listed(1, "bad.test"), listed(4, "BAD.test."))
    assert collect_rows(
        after_crash(job), "row_id", "list_name", "listed_itself", "listed_subdomains"
    ) == [
        (row_id, *alert)
        for row_id in (1, 4)
        for alert in [("malware", False, 1), ("phishing", True, 1)]
    ]


def test_late_row_can_retract_a_burst(folders, deliver, after_crash):
    job = partial(
        feed.detect_name_server_bursts, min_domains=2, min_growth=3, **folders
    )
    deliver(
        DOMAIN_FEED_SCHEMA,
        listed(1, "a.test", ns="ns.test"),
        listed(2, "b.test", ns="NS.test., other.test"),
    )
    assert collect_rows(job()) == [
        ("ns.test", date(2024, 1, day), 2, 0) for day in (8, 9, 10)
    ]
    deliver(
        DOMAIN_FEED_SCHEMA,
        listed(3, "A.test", ns="ns.test"),
        listed(4, "c.test", day=6, ns="ns.test"),
    )
    assert collect_rows(after_crash(job)) == [("ns.test", date(2024, 1, 10), 2, 0)]


def test_bursts_count_distinct_domains_per_window(folders, deliver):
    job = partial(
        feed.detect_name_server_bursts, min_domains=1, min_growth=0, **folders
    )
    repeated_rows = [
        listed(day, "a.test", day, "ns.test,NS.test.") for day in (10, 11, 15)
    ]
    invalid_rows = [
        listed(1, None, ns="ns.test"),
        listed(2, "..", ns="ns.test"),
        listed(3, "c.test"),
        listed(4, "d", ns=" ,"),
    ]
    deliver(DOMAIN_FEED_SCHEMA, *invalid_rows)
    assert job().isEmpty()
    deliver(
        DOMAIN_FEED_SCHEMA,
        *repeated_rows,
        *repeated_rows,
        *invalid_rows,
        listed(10, "b.test", 11, "ns.test"),
    )
    expected = [
        (8, 1, 0),
        (9, 2, 0),
        (10, 2, 0),
        (11, 2, 1),
        (13, 1, 2),
        (14, 1, 2),
        (15, 1, 0),
    ]
    assert collect_rows(job()) == [
        ("ns.test", date(2024, 1, day), *counts) for day, *counts in expected
    ]


def test_feed_rows_are_shuffled_once_for_write_and_once_for_aggregation(
    spark, folders, deliver
):
    num_domains = 1000
    deliver(
        DOMAIN_FEED_SCHEMA,
        *(listed(i, f"{i}.test", ns="ns.test") for i in range(num_domains)),
    )
    with measuring(spark) as metrics:
        bursts = feed.detect_name_server_bursts(**folders)
    assert metrics["rows_shuffled"] < 2.5 * num_domains
    assert collect_rows(bursts, "domains") == [(num_domains,)] * 3


def test_late_stale_scan_does_not_overwrite_decision(
    spark, folders, deliver, after_crash
):
    def make_scan_row(profile_id: int, domain: str, minute: int, ns: str) -> dict:
        return {
            "profile_id": profile_id,
            "domain": domain,
            "refresh_date": at_minute(minute),
            "ns": ns,
        }

    job = partial(
        decisions.keep_current_decisions,
        lookups=make_lookups(spark),
        as_of=AS_OF.date(),
        **folders,
    )
    deliver(
        decisions.INCOMING_PROFILES_SCHEMA,
        make_scan_row(1, "a", 5, "host.test"),
        make_scan_row(2, "b", 5, "host.test"),
    )
    job()
    deliver(
        decisions.INCOMING_PROFILES_SCHEMA,
        make_scan_row(3, "a", 4, "parking.test"),
        make_scan_row(4, "b", 5, "parking.test"),
    )
    assert collect_rows(after_crash(job), "domain", "profile_id", "decision_flag") == [
        ("a", 1, True),
        ("b", 4, False),
    ]


def test_lookups_are_deduplicated_across_batches(folders, deliver, after_crash):
    job = partial(dns.watch_failures, **folders)
    deliver(
        DNS_ANSWERS_SCHEMA,
        make_log_row(1, 0),
        make_log_row(2, 59.99, "nxdomain"),
        make_log_row(3, 90 * MINUTES_PER_DAY, "timeout"),
    )
    job()
    deliver(
        DNS_ANSWERS_SCHEMA,
        make_log_row(1, 0, pos=1),
        make_log_row(4, 1, "servfail"),
        make_log_row(5, 2, "noanswer"),
        make_log_row(6, 60),
    )
    assert collect_rows(after_crash(job)) == [
        (at_minute(0), "NS", 4, 1, 2, 1, 0.25),
        (at_minute(60), "NS", 1, 1, 0, 0, 0.0),
        (at_minute(90 * MINUTES_PER_DAY), "NS", 1, 0, 0, 1, 1.0),
    ]


def test_batch_reads_only_affected_day_partitions(tmp_path, folders, deliver):
    job = partial(dns.watch_failures, **folders)
    deliver(
        DNS_ANSWERS_SCHEMA, make_log_row(1, 0), make_log_row(2, 400 * MINUTES_PER_DAY)
    )
    job()
    corrupt_files(max((tmp_path / "job" / "lookups").glob("day=*")))
    deliver(DNS_ANSWERS_SCHEMA, make_log_row(1, 0), make_log_row(2, 1))
    assert collect_rows(job(), "window_start", "lookups") == [
        (at_minute(0), 2),
        (at_minute(400 * MINUTES_PER_DAY), 1),
    ]


def test_batch_recomputes_only_affected_hourly_windows(spark, folders, deliver):
    job = partial(dns.watch_failures, **folders)
    deliver(DNS_ANSWERS_SCHEMA, *(make_log_row(i, i) for i in range(MINUTES_PER_DAY)))
    job()
    deliver(DNS_ANSWERS_SCHEMA, make_log_row(MINUTES_PER_DAY, 0))
    with measuring(spark) as metrics:
        hourly_stats = job()
    assert metrics["rows_shuffled"] < 2 * 60
    assert collect_rows(hourly_stats, "lookups") == [(60,)] * 23 + [(61,)]


def test_detects_cross_day_changes_without_reading_other_day_partitions(
    tmp_path, folders, deliver
):
    job = partial(dns.track_record_changes, **folders)
    deliver(
        DNS_ANSWERS_SCHEMA,
        make_log_row(0, 0, rdata="old."),
        make_log_row(2, 20 * MINUTES_PER_DAY, rdata="old."),
    )
    assert job().isEmpty()
    corrupt_files(tmp_path / "job" / "records")
    deliver(DNS_ANSWERS_SCHEMA, make_log_row(1, 10 * MINUTES_PER_DAY, rdata="new."))
    assert collect_rows(job(), "lookup_id", "old_value", "new_value") == [
        (1, "old.", "new."),
        (2, "new.", "old."),
    ]


def test_input_lookups_are_read_once_for_new_and_existing_partitions(spark, folders):
    failures = [make_log_row(i, 0, "timeout") for i in range(2, 1000)]
    for i, rdata in enumerate(["old.", "new."]):
        batch_df = make_df(
            spark, DNS_ANSWERS_SCHEMA, [make_log_row(i, i, rdata=rdata), *failures]
        )
        # Write a single file so that Parquet statistics cannot be used to skip the failed lookups.
        write_to_landing(batch_df.coalesce(1), folders["landing"], "drop")
        with measuring(spark) as metrics:
            changes = dns.track_record_changes(**folders)
        assert metrics["rows_read"] < 1.5 * len(failures)
    assert collect_rows(changes, "lookup_id", "old_value", "new_value") == [
        (1, "old.", "new.")
    ]


def test_batch_can_span_new_partition_and_existing_one_without_batch_ids(
    spark, folders, deliver
):
    schema = parse_schema("lookup_id qname qtype asked_at rdata")
    history_table = HistoryTable(
        spark, f"{folders['folder']}/records", schema, "asked_at"
    )
    history_table.add(
        make_df(spark, DNS_ANSWERS_SCHEMA, [make_log_row(1, 0, rdata="a.")])
    )
    new_rows = [
        make_log_row(2, 1, rdata="b."),
        make_log_row(3, 2),
        make_log_row(4, MINUTES_PER_DAY, rdata=""),
        make_log_row(5, MINUTES_PER_DAY + 1, rdata="B."),
    ]
    deliver(DNS_ANSWERS_SCHEMA, *new_rows, *new_rows)
    changes = dns.track_record_changes(**folders)
    assert collect_rows(changes, "lookup_id", "old_value", "new_value") == [
        (2, "a.", "b."),
        (4, "b.", ""),
        (5, "", "b."),
    ]


def test_lookups_with_null_name_or_timestamp_produce_no_changes(folders, deliver):
    null_name_rows = [(i, None, "NS", 0, f"{i}.", "ok", at_minute(i)) for i in (1, 2)]
    null_timestamp_rows = [(i, "a.test", "NS", 0, f"{i}.", "ok", None) for i in (3, 4)]
    for _ in range(2):
        deliver(DNS_ANSWERS_SCHEMA, *null_name_rows, *null_timestamp_rows)
        assert dns.track_record_changes(**folders).isEmpty()


def test_incremental_changes_match_full_recompute(folders, deliver):
    rng = Random(7)
    lookups = [
        (lookup_id, f"{lookup_id % 4}.test", at_minute(rng.randrange(12) * 500))
        for lookup_id in range(60)
    ]
    records = {
        lookup: rng.sample(["a.", "b."], rng.randint(1, 2)) for lookup in lookups
    }
    log = [
        (lookup_id, name, "NS", pos, rdata, "ok", asked_at)
        for (lookup_id, name, asked_at), answer in records.items()
        for pos, rdata in enumerate(answer)
    ]
    rng.shuffle(log)
    for batch_index in range(3):
        deliver(DNS_ANSWERS_SCHEMA, *log[batch_index::3])
        changes = dns.track_record_changes(**folders)

    sorted_lookups = sorted(
        (
            name,
            asked_at,
            lookup_id,
            ", ".join(sorted(records[lookup_id, name, asked_at])),
        )
        for lookup_id, name, asked_at in lookups
    )
    expected = [
        (new[2], old[3], new[3])
        for old, new in pairwise(sorted_lookups)
        if old[0] == new[0] and old[3] != new[3]
    ]
    assert collect_rows(changes, "lookup_id", "old_value", "new_value") == sorted(
        expected
    )


def test_decisions_and_sessions_are_updated_without_reading_their_tables(
    spark, tmp_path, folders, deliver
):
    def run_decisions_job(folder: str):
        return decisions.keep_current_decisions(
            spark, folders["landing"], make_lookups(spark), folder, AS_OF.date()
        )

    jobs = {
        "decisions": run_decisions_job,
        "slots": partial(crawl.track_crawl_sessions, spark, folders["landing"]),
    }
    for i in (1, 2):
        deliver(
            "domain profile_id refresh_date fetch_id fetched_at",
            ("a.test", *(i, at_minute(i)) * 2),
        )
        for table, job in jobs.items():
            job(str(tmp_path / table))
            if i == 1:
                corrupt_files(tmp_path / table / table)
    (decisions_path,), (slots_path,) = (
        tmp_path.glob(f"{table}/{table}/*/batch=2") for table in jobs
    )
    assert collect_rows(spark.read.parquet(str(decisions_path)), "profile_id") == [(2,)]
    assert collect_rows(spark.read.parquet(str(slots_path)), "attempts") == [(2,)]


def test_late_records_add_and_retract_changes(folders, deliver, after_crash):
    job = partial(dns.track_record_changes, **folders)
    initial_records = [
        make_log_row(1, 0, rdata="b."),
        make_log_row(1, 0, rdata="a.", pos=1),
    ]
    deliver(
        DNS_ANSWERS_SCHEMA,
        *initial_records,
        make_log_row(2, 100, "timeout"),
        make_log_row(3, 200, rdata="A."),
    )
    assert collect_rows(job(), "lookup_id", "old_value", "new_value") == [
        (3, "a., b.", "a.")
    ]
    deliver(
        DNS_ANSWERS_SCHEMA,
        make_log_row(3, 200, rdata="b.", pos=1),
        make_log_row(4, -100, rdata="c."),
    )
    assert collect_rows(after_crash(job), "lookup_id", "old_value", "new_value") == [
        (1, "c.", "a., b.")
    ]


def test_late_fetch_merges_two_sessions(folders, deliver, after_crash):
    job = partial(crawl.track_crawl_sessions, **folders)
    deliver(
        HTTP_RESPONSES_SCHEMA,
        make_fetch_row(1, 0, "connect"),
        make_fetch_row(2, 60),
        make_fetch_row(3, 90.01, "other"),
    )
    assert job().count() == 3
    deliver(
        HTTP_RESPONSES_SCHEMA,
        make_fetch_row(4, 30, "request"),
        make_fetch_row(2, 60),
        make_fetch_row(5, 75, domain=None),
    )
    assert collect_rows(after_crash(job)) == [
        ("a.test", at_minute(0), at_minute(60), 3, 2, "ok"),
        ("a.test", at_minute(90.01), at_minute(90.01), 1, 1, "other"),
    ]


def test_feed_rows_and_fetches_join_regardless_of_arrival_order(
    spark, tmp_path, folders, deliver, after_crash
):
    fetch_landing = str(tmp_path / "fetches")
    deadline = 2 * MINUTES_PER_DAY
    job = partial(
        crawl.track_feed_to_fetch,
        spark,
        folders["landing"],
        fetch_landing,
        folders["folder"],
    )
    deliver(DOMAIN_FEED_SCHEMA, listed(0, "A.test"), listed(1, "never.test"))
    deliver(
        HTTP_RESPONSES_SCHEMA,
        make_fetch_row(1, 3.01, "connect", "b.test"),
        landing=fetch_landing,
    )
    assert collect_rows(job(), "row_id", "fetches") == [(0, 0), (1, 0)]

    deliver(DOMAIN_FEED_SCHEMA, listed(2, "b.test"))
    boundary_fetches = [
        make_fetch_row(2, -0.01),
        make_fetch_row(3, 0, "connect"),
        make_fetch_row(4, deadline),
        make_fetch_row(5, deadline + 0.01),
    ]
    deliver(
        HTTP_RESPONSES_SCHEMA,
        *boundary_fetches,
        *boundary_fetches,
        landing=fetch_landing,
    )
    assert collect_rows(after_crash(job)) == [
        (0, "a.test", 2, 3, 0, True),
        (1, "never.test", 0, None, None, False),
        (2, "b.test", 1, 1, 60, False),
    ]
