"""Tests for the periodic refresh, using a fake resolver that logs every DNS query to a file."""

from datetime import date, datetime
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import (
    AS_OF,
    list_data_files,
    make_df,
    make_resolver_log,
    make_lookups,
    measuring,
    collect_rows,
    stopping_after,
)
from zonesift.operators.answers import with_logged_outcomes
from zonesift.operators.network import ServiceWithContext
from zonesift.plans import refresh
from zonesift.plans.publish import stored_domain_table
from zonesift.schemas import DOMAIN_FEED_SCHEMA, REFRESH_PROFILE_SCHEMA
from zonesift.sources.parquet import AppendOnlyTable

NINETY_DAYS_OLD = datetime(2023, 11, 3)
A_MOMENT_OLDER = datetime(2023, 11, 2, 23, 59, 59)
ZONE = {
    ("stale.test", "A"): ["192.0.2.1"],
    ("new.co.xa", "A"): ["192.0.2.1"],
    ("stale.test", "MX"): ["10 mx.mail.test."],
    ("stale.test", "TXT"): ['"nothing about senders"'],
    ("default._bimi.stale.test", "TXT"): ['"v=BIMI1"'],
}


@pytest.fixture
def job(spark, suffixes, tmp_path):
    scans_by_time_unit = {
        "ns": [
            (1, "fresh.test", "first", NINETY_DAYS_OLD),
            (2, "stale.test", "old", A_MOMENT_OLDER),
        ],
        "us": [
            (3, "fresh.test", "second", NINETY_DAYS_OLD),
            (4, "unlisted.test", "", AS_OF),
        ],
        "ms": [(5, "New.co.xa", "", AS_OF)],
    }
    (tmp_path / "shards").mkdir()
    for unit, rows in scans_by_time_unit.items():
        column_types = {
            "profile_id": pa.int64(),
            "domain": pa.string(),
            "ns": pa.string(),
            "refresh_date": pa.timestamp(unit),
        }
        pq.write_table(
            pa.table([*zip(*rows)], pa.schema(column_types)),
            tmp_path / "shards" / f"{unit}.parquet",
        )

    snapshot_date = date(2024, 1, 1)
    previous_snapshot_date = date(2023, 12, 1)
    feed_lines = [
        (1, "full", previous_snapshot_date, "unlisted.test;;;;;;;"),
        (2, "daily", snapshot_date, "unlisted.test;;;;;;;"),
        (3, "full", snapshot_date, "fresh.test;dumped;;;;;;"),
        (4, "full", snapshot_date, "stale.test;dumped;;;;;;"),
        (5, "full", snapshot_date, "Stale.test.;ns.sedo.test;;;;;;"),
        (6, "full", snapshot_date, "new.co.xa;dumped;;;;;;"),
    ]

    def fake_resolver(query: dict) -> list[str]:
        with (tmp_path / "asked.txt").open("a") as log_file:
            log_file.write(f"{query['qname']} {query['qtype']}\n")
        return ZONE[query["qname"], query["qtype"]]

    return partial(
        refresh.refresh_cycle,
        spark,
        shards=str(tmp_path / "shards"),
        lines=make_df(spark, "line_id kind feed_date line", feed_lines),
        feed=make_df(
            spark,
            DOMAIN_FEED_SCHEMA,
            [{"row_id": 1, "domain": "NEW.co.xa"}, {"row_id": 2, "domain": "?"}],
        ),
        suffixes=suffixes,
        lookups=make_lookups(spark),
        work=str(tmp_path / "work"),
        table=stored_domain_table(spark, str(tmp_path / "published")),
        day=AS_OF.date(),
        resolver=fake_resolver,
    )


def test_interrupted_refresh_resumes_rescans_only_due_domains_and_publishes_all(
    spark, job, tmp_path, monkeypatch
):
    with stopping_after(monkeypatch, AppendOnlyTable, "append"):
        job(batch_size=1)
    assert not job.keywords["table"].exists()
    checkpoint_files = list_data_files(tmp_path / "work")

    assert collect_rows(
        job(), "domain", "ns", "suffix", "spf", "refresh_date", "is_parked"
    ) == [
        ("fresh.test", "second", None, None, NINETY_DAYS_OLD, False),
        ("new.co.xa", None, "xa", "None", AS_OF, False),
        ("stale.test", "ns.sedo.test", "test", "No SPF", AS_OF, True),
    ]
    assert checkpoint_files < list_data_files(tmp_path / "work")
    profiles_df = spark.read.parquet(str(tmp_path / "work" / "2024-02-01" / "profiles"))
    assert profiles_df.columns == [*REFRESH_PROFILE_SCHEMA.names, "slice_no"]
    assert collect_rows(profiles_df, "bimi") == [('"v=BIMI1"',), ("None",)]

    checkpoint_files = list_data_files(tmp_path / "work")
    assert job().count() == 3
    assert list_data_files(tmp_path / "work") == checkpoint_files
    queries = (tmp_path / "asked.txt").read_text().splitlines()
    assert len(queries) == len(set(queries)) == 2 * 7 + 3 + 1
    assert not [query for query in queries if "fresh" in query or query.endswith(" NS")]


def test_due_domains_are_partitioned_into_ten_contiguous_slices(spark, job, tmp_path):
    # The last domain keeps its trailing dot after normalization, so it is not a duplicate of the first.
    domains = [*(f"{i:02d}.test" for i in range(19)), "00.test. "]
    feed_df = make_df(
        spark,
        DOMAIN_FEED_SCHEMA,
        [{"row_id": row_id, "domain": domain} for row_id, domain in enumerate(domains)],
    )
    assert job(feed=feed_df, max_age_days=0, domains_per_second=None).count() == 23
    profiles_df = spark.read.parquet(str(tmp_path / "work" / "2024-02-01" / "profiles"))
    slice_numbers = [
        slice_no for _, slice_no in collect_rows(profiles_df, "domain", "slice_no")
    ]
    assert slice_numbers == sorted([*range(1, 11)] * 2 + [10] * 3)


def test_refresh_reads_log_once_and_does_not_recount_queries(spark, job):
    num_domains = 500
    feed_df = make_df(
        spark,
        DOMAIN_FEED_SCHEMA,
        [{"row_id": i, "domain": f"{i}.test"} for i in range(num_domains)],
    )
    resolver = ServiceWithContext(
        lambda query: query["records"] or ["192.0.2.1"] * (query["qtype"] == "A"),
        partial(
            with_logged_outcomes,
            log=make_resolver_log(spark, ("0.test", "A", ["192.0.2.9"])),
        ),
    )
    with measuring(spark) as metrics:
        published_df = job(feed=feed_df, resolver=resolver, domains_per_second=None)
    # An extra scan of the seven DNS queries per domain, or of five of their responses, would exceed this limit.
    assert metrics["rows_read"] < 47 * num_domains
    assert collect_rows(published_df.groupBy("a").count()) == [
        (None, 1),
        ("192.0.2.1", num_domains + 1),
        ("192.0.2.9", 1),
    ]


def test_refresh_of_dirty_feed_resumes_after_follow_ups_without_repeating_queries(
    spark, job, tmp_path, monkeypatch
):
    rows = [
        (1, None, "ns"),
        (2, "", "ns"),
        (3, "stale.test", "first"),
        *[(4, "STALE.test", None)] * 2,
    ]
    feed_df = make_df(
        spark,
        DOMAIN_FEED_SCHEMA,
        [dict(zip(("row_id", "domain", "ns"), row), ip="192.0.2.7") for row in rows],
    )
    with stopping_after(monkeypatch, AppendOnlyTable, "append", calls=2):
        job(feed=feed_df)
    query_log = (tmp_path / "asked.txt").read_text()
    assert " TXT" in query_log and " PTR" in query_log

    assert collect_rows(job(feed=feed_df), "domain", "ns", "a", "mx_domain", "spf") == [
        ("fresh.test", "second", None, None, None),
        ("new.co.xa", "dumped", "192.0.2.1", None, "None"),
        ("stale.test", None, "192.0.2.1", "mail.test", "No SPF"),
    ]
    assert (tmp_path / "asked.txt").read_text() == query_log
    profiles_df = spark.read.parquet(str(tmp_path / "work" / "2024-02-01" / "profiles"))
    assert collect_rows(profiles_df, "domain", "ip", "slice_no") == [
        ("new.co.xa", None, 10),
        ("stale.test", "192.0.2.7", 10),
    ]


def test_profiles_are_refreshed_even_when_all_queries_fail(job):
    published_df = job(resolver=lambda _query: [])
    assert (
        collect_rows(
            published_df.filter("domain != 'fresh.test'"), "a", "mx", "refresh_date"
        )
        == [("None", "None", AS_OF)] * 2
    )
