"""Tests for the report queries, using small synthetic inputs and hand-computed expected results."""

from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.odd_tables import write_empty_tables
from tests.support import assert_same_rows, sample_data_dir, at_minute
from zonesift.queries.catalog import get_all_queries

QUERIES = get_all_queries()
_ID_COLUMNS = ("profile_id", "entry_id", "range_id", "row_id", "fetch_id", "line_id")


def rows(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def answers(*lookups: tuple[str, str, list[str] | str]) -> list[dict]:
    """Build a resolver log from (qname, qtype, records or error status) tuples, spaced one minute apart."""
    return [
        {
            "lookup_id": i,
            "qname": qname,
            "qtype": qtype,
            "pos": pos,
            "rdata": record,
            "asked_at": at_minute(i),
        }
        | {"status": "ok" if record else outcome}
        for i, (qname, qtype, outcome) in enumerate(lookups)
        for pos, record in enumerate([None] if isinstance(outcome, str) else outcome)
    ]


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on the given tables. Omitted IDs auto-increment; other columns default to null, tables to empty."""

    def run_query(name: str, **tables: list[dict]):
        data_dir = write_empty_tables(sample_data_dir("sf0.001"), tmp_path)
        for table, input_rows in (
            {"suffix_rules": rows("rule kind", ("test", "exact"))} | tables
        ).items():
            path = f"{data_dir}/{table}.parquet"
            rows_with_ids = [
                dict.fromkeys(_ID_COLUMNS, i) | row
                for i, row in enumerate(input_rows, 1)
            ]
            pq.write_table(
                pa.Table.from_pylist(rows_with_ids, pq.read_schema(path)), path
            )
        return QUERIES[name](spark, data_dir)

    return run_query


def test_cohort_survival(run):
    december = datetime(2023, 12, 31, 23, 59)
    january = datetime(2024, 1, 1)
    scans = rows(
        "domain refresh_date a mx_domain",
        *[
            ("a", datetime(2023, 11, 30), "x", "x"),
            ("a", december, "x", None),
            ("a", january, "x", "x"),
        ],
        *[
            ("b", january, "x", "x"),
            ("b", january, "None", ""),
            ("b", None, "x", "x"),
            ("undated", january, "x", "x"),
        ],
    )
    create_dates = rows(
        "domain create_date",
        ("a", december),
        ("a", january),
        ("b", december),
        ("undated", None),
    )
    expected = [
        (date(2023, 12, 1), 0, 1, 1, 0, 1.0),
        (date(2023, 12, 1), 1, 2, 1, 1, 0.5),
    ]
    assert_same_rows(
        run("cohort_survival", dns_profiles=scans, create_dates=create_dates), expected
    )


def test_crawl_retry_queue(run):
    fetches = rows(
        "fetch_id domain fetched_at error_kind",
        *[
            (1, "a", at_minute(0), "other"),
            (2, "a", at_minute(1), None),
            (3, "a", at_minute(1), "connect"),
        ],
        *[(4, "a", at_minute(2), "request")] * 2,
        *[
            (5, "A", at_minute(0), "connect"),
            (6, "b", at_minute(0), "other"),
            (7, "b", at_minute(0), None),
        ],
        (8, None, at_minute(0), "other"),
    )
    expected = [("a", 4, 2, at_minute(1), "request", at_minute(2), at_minute(1))]
    expected += [("A", 1, 1, at_minute(0), "connect", at_minute(0), None)]
    assert_same_rows(run("crawl_retry_queue", http_responses=fetches), expected)


def test_diff_full_feeds(run):
    snapshots = {
        1: ["ancient;;"],
        2: ["same;N1,n2;1.1.1.1", "moved;n1;1.1.1.1", "dropped;n1;"],
        3: [
            "Same.;n2, n1.;1.1.1.1,bad",
            "moved;n2;",
            "moved;n1;2.2.2.2",
            "added;;",
            ";nameless;",
            "dropped;cut",
        ],
    }
    lines = [
        ("full", date(2024, month, 1), f"{line};;;;;")
        for month, snapshot in snapshots.items()
        for line in snapshot
    ]
    assert_same_rows(
        run(
            "diff_full_feeds",
            feed_lines=rows(
                "kind feed_date line", *lines, ("daily", date(2024, 4, 1), "x;;;;;;;")
            ),
        ),
        [
            ("added", "added", None, None, None, None, None, None),
            ("dropped", "dropped", None, None, "n1", None, None, None),
            ("moved", "moved", False, True, "n1", "n1", "1.1.1.1", "2.2.2.2"),
        ],
    )


def test_feed_dns_drift(run):
    feed = rows(
        "domain ns ip",
        ("A.", "n2,N1", "1.1.1.1,2.2.2.2"),
        ("a", "n3", "bad"),
        ("b", "n", None),
        ("", "n", ""),
    )
    log = answers(
        ("a", "NS", ["n3."]),
        ("a", "NS", ["n1.", "N2."]),
        ("a", "NS", "timeout"),
        ("a", "A", ["1.1.1.1"]),
    )
    expected = [
        (1, "a", "same", "overlap"),
        (2, "a", "different", "dns_only"),
        (3, "b", "feed_only", "neither"),
    ]
    assert_same_rows(run("feed_dns_drift", domain_feed=feed, dns_answers=log), expected)


def test_lookup_conflicts(run):
    conflicts = run(
        "lookup_conflicts",
        tld_lookup=rows(
            "tld1 tld_country",
            ("xa", "A"),
            ("xa", None),
            ("xa", None),
            ("XA", "A"),
            *[(None, "A")] * 2,
        ),
        mx_lookup=rows(
            "kind mx_key mbp",
            ("provider", "m", "M"),
            ("provider", "m", "M"),
            ("suffix", "m", "S"),
        ),
        create_dates=rows(
            "domain create_date", ("a", at_minute(0)), ("a", at_minute(1))
        ),
        dns_profiles=rows(
            "domain suffix mx_domain",
            ("a", "xb", "m"),
            ("a", "xa", None),
            ("b", "xa", None),
        ),
    )
    expected = [
        ("tld_lookup", "xa", 3, 2, 2),
        ("mx_status", "m", 2, 1, 0),
        ("create_date", "a", 2, 2, 1),
    ]
    assert_same_rows(conflicts, expected)


def test_mail_auth_adoption(run):
    scans = rows(
        "domain suffix mx spf dmarc",
        *[("a", "co.xa", "mx", "spf", "dmarc"), ("b", None, "mx", "spf", "No DMARC")],
        *[
            ("null mx", "xa", "0:", "spf", "dmarc"),
            ("no mx", "xa", "None", "spf", "dmarc"),
        ],
    )
    ranks = rows(
        "list_name domain top_domain_rank", ("top", "a", 5), ("top", "b", None)
    )
    protected = (1, 1, 1, 0, 1, 1.0)
    unprotected = (1, 1, 0, 0, 0, 0.0)
    expected = [
        ("both", "xa", True, *protected),
        ("tld", "xa", None, *protected),
        ("ranked", None, True, *protected),
    ]
    expected += [
        ("both", "", False, *unprotected),
        ("tld", "", None, *unprotected),
        ("ranked", None, False, *unprotected),
    ]
    expected += [("all", None, None, 2, 2, 1, 0, 1, 0.5)]
    assert_same_rows(
        run("mail_auth_adoption", dns_profiles=scans, domain_lists=ranks), expected
    )


def test_mail_provider_share(run):
    mx_keys = [
        ("one", None),
        ("one", None),
        ("two", None),
        ("one", "state"),
        ("unlisted", None),
        ("", None),
    ]
    scans = [(f"d{i}", "xa", *keys) for i, keys in enumerate(mx_keys)] + [
        ("abroad", "xb", "two", None)
    ]
    entries = [
        ("provider", "one", "One"),
        ("provider", "one", "Late"),
        ("provider", "two", "Two"),
    ]
    shares = run(
        "mail_provider_share",
        dns_profiles=rows("domain suffix mx_domain mx_suffix", *scans),
        tld_lookup=rows("tld1 tld_country", ("xa", "A")),
        mx_lookup=rows("kind mx_key mbp", *entries, ("suffix", "state", None)),
    )
    expected = [
        ("A", "One", 2, 0.4, 1),
        ("A", "Unknown", 2, 0.4, 1),
        ("A", "Two", 1, 0.2, 3),
    ]
    assert_same_rows(shares, [*expected, ("Unknown", "Two", 1, 1.0, 1)])


def test_mail_provider_moves(run):
    scans = rows(
        "domain refresh_date mx_domain",
        *[
            ("a", datetime(2023, 12, 31), None),
            ("a", at_minute(0), "m"),
            ("a", at_minute(0), ""),
            ("a", at_minute(1), "m"),
        ],
        *[
            ("a", None, "lost"),
            ("a", datetime(2024, 2, 1), "a"),
            ("once", at_minute(0), "m"),
        ],
    )
    january = date(2024, 1, 1)
    february = date(2024, 2, 1)
    expected = [
        (january, "(none)", "m", 2, 1),
        (january, "m", "(none)", 1, 1),
        (february, "m", "(self)", 1, 1),
    ]
    assert_same_rows(run("mail_provider_moves", dns_profiles=scans), expected)


def test_domain_history(run):
    month = 30 * 24 * 60
    mx_by_minute = {
        0: "a",
        1: "b",
        2: "b",
        3: "a",
        4: None,
        month: None,
        2 * month: None,
        2 * month + 1: "",
        3 * month: "a",
    }
    scans = [
        ("d", at_minute(0), "overruled"),
        *(
            ("d", at_minute(minute), mx_domain)
            for minute, mx_domain in mx_by_minute.items()
        ),
    ]
    history = run(
        "domain_history", dns_profiles=rows("domain refresh_date mx_domain", *scans)
    )
    assert_same_rows(
        history.drop("domain", "name_servers"),
        [
            *[
                (1, "a", at_minute(0), at_minute(1), 1),
                (2, "b", at_minute(1), at_minute(3), 2),
                (3, "a", at_minute(3), at_minute(4), 1),
            ],
            (4, None, at_minute(4), at_minute(2 * month + 1), 3),
            *[
                (5, "", at_minute(2 * month + 1), at_minute(3 * month), 1),
                (6, "a", at_minute(3 * month), None, 1),
            ],
        ],
    )


def test_mail_reverse_dns(run):
    log = answers(
        *((f"mail.{i}", "A", [f"1.0.0.{i}", "9.9.9.9"]) for i in range(1, 5)),
        *[
            ("1.0.0.1.in-addr.arpa", "PTR", ["Z.", "z.", "y.", "a."]),
            ("2.0.0.1.in-addr.arpa", "PTR", ["y."]),
        ],
        *[
            ("3.0.0.1.in-addr.arpa", "PTR", ["a."]),
            ("y", "A", ["9.9.9.9", "1.0.0.1"]),
            ("z", "A", ["1.0.0.1"]),
        ],
    )
    expected = [
        ("mail.1", "1.0.0.1", 3, "y", "confirmed"),
        ("mail.2", "1.0.0.2", 1, None, "mismatch"),
    ]
    expected += [
        ("mail.3", "1.0.0.3", 1, None, "no_forward"),
        ("mail.4", "1.0.0.4", 0, None, "no_ptr"),
    ]
    assert_same_rows(run("mail_reverse_dns", dns_answers=log), expected)


def test_preferred_mx_health(run):
    log = answers(
        *[
            ("ok", "MX", ["10 mx.down.test.", "9 MX.up.test."]),
            ("tie", "MX", ["5 mx.up.test.", "5 mx.down.test."]),
        ],
        *[
            ("null", "MX", ["0 ."]),
            ("dead", "MX", ["1 mx.down.test."]),
            ("mx.up.test", "A", ["1.1.1.1"]),
        ],
    )
    assert_same_rows(
        run("preferred_mx_health", dns_answers=log),
        [
            ("ok", "mx.up.test", "up.test", "down.test", 2, 1, "ok"),
            ("tie", "mx.down.test", "down.test", "up.test", 2, 1, "backup_only"),
            ("null", "", "", "", 0, 0, "null_mx"),
            ("dead", "mx.down.test", "down.test", "down.test", 1, 0, "unresolved"),
        ],
    )


def test_hosting_by_isp(run):
    hosting = run(
        "hosting_by_isp",
        dns_profiles=rows(
            "domain ip_int",
            ("a.test", 5),
            ("b.test", 5),
            ("c.test", 10),
            ("d.test", 11),
            ("e", None),
        ),
        asn_ranges=rows(
            "start_int end_int isp isp_country",
            (0, 10, "Wide", "A"),
            (5, 6, "Slim", "A"),
            (4, 5, "", ""),
        ),
        domain_lists=rows(
            "list_name domain",
            ("phishing", "a.test"),
            ("malware", "a.test"),
            ("malware", "www.c.test"),
        ),
    )
    expected = [
        ("isp", "A", "Slim", 2, 1, 2, 1),
        ("isp", "A", "Wide", 1, 1, 1, 0),
        ("country", "A", None, 3, 2, 2, 1),
    ]
    expected += [
        ("isp", "Unknown", "Unknown", 1, 1, 1, 0),
        ("country", "Unknown", None, 1, 1, 1, 0),
    ]
    assert_same_rows(hosting, [*expected, ("all", None, None, 4, 3, 2, 1)])


def test_name_server_threat_rates(run):
    scans = rows(
        "domain ns",
        ("a.test", "1.x.test, 2.X.test., y.test"),
        ("b.test", "y.test"),
        ("c.test", "test"),
    )
    threats = rows(
        "list_name domain",
        ("phishing", "a.test"),
        ("phishing", "c.test"),
        ("top", "b.test"),
    )
    rates = run("name_server_threat_rates", dns_profiles=scans, domain_lists=threats)
    assert_same_rows(rates, [("x.test", 1, 1, 1.0, 2.0), ("y.test", 2, 1, 0.5, 1.0)])


def test_shard_load_report(run):
    scans = rows(
        "profile_id shard domain refresh_date",
        *[
            (1, "one", "a", at_minute(0)),
            (1, "one", "a", at_minute(0)),
            (2, "one", "a", at_minute(5)),
            (3, "one", "A", None),
        ],
        *[(4, "two", "a", at_minute(5)), (5, "lost", "a", None)],
    )
    expected = [
        ("one", 4, 3, 2, 1, 1, at_minute(0), at_minute(5)),
        ("two", 1, 1, 1, 0, 1, at_minute(5), at_minute(5)),
    ]
    assert_same_rows(
        run("shard_load_report", dns_profiles=scans),
        [*expected, ("lost", 1, 1, 1, 1, 0, None, None)],
    )


def test_profile_at_fetch(run):
    scans = [
        ("a", at_minute(-1), "old", 1),
        ("a", at_minute(5), "tied", 1),
        ("a", at_minute(5), "new", 2),
        ("a", None, "", 1),
    ]
    fetches = [
        ("A.", at_minute(-2), None),
        ("a", at_minute(0), "other"),
        ("a", at_minute(5), None),
        (None, at_minute(5), None),
    ]
    joined = run(
        "profile_at_fetch",
        dns_profiles=rows("domain refresh_date a ip_int", *scans),
        http_responses=rows("domain fetched_at error_kind", *fetches),
        asn_ranges=rows("start_int end_int isp", (1, 1, "One")),
    )
    expected = [
        (1, "a", False, *[None] * 5),
        (2, "a", True, 1, at_minute(-1), "old", "One", 1),
    ]
    assert_same_rows(
        joined,
        [
            *expected,
            (3, "a", False, 3, at_minute(5), "new", None, 0),
            (4, None, False, *[None] * 5),
        ],
    )


def test_serving_view(run):
    scans = rows(
        "domain ns mx spf dmarc",
        ("a", "sedo", "0:", "v=spf1 -all", "No DMARC"),
        ("b", "", "", "None", "p"),
    )
    create_dates = rows(
        "domain create_date",
        ("a", datetime(2024, 1, 1, 23)),
        ("b", datetime(2024, 1, 2)),
    )
    view = run("serving_view", dns_profiles=scans, create_dates=create_dates)
    assert len(view.columns) == 41
    assert_same_rows(
        view.select(
            "domain",
            "mx_present",
            "spf_present",
            "dmarc_present",
            "spf_block",
            "age_flag",
            "parked_flag",
        ),
        [
            ("a", True, True, False, True, False, True),
            ("b", False, False, True, None, True, False),
        ],
    )


def test_screen_contact_emails(run):
    verdicts = {
        " x@Good.test. ": "accept",
        "x@parked.test": "reject",
        "x@sub.good.test": "unknown",
    }
    verdicts |= dict.fromkeys(
        ["@good.test", "x@y@good.test", "x y@good.test", "x@..", ""], "malformed"
    )
    screened = run(
        "screen_contact_emails",
        domain_feed=[{"email": email} for email in [*verdicts, None]],
        dns_profiles=rows(
            "domain ns", ("good.test", "host.test"), ("parked.test", "parking.test")
        ),
    )
    assert_same_rows(screened.select("email", "verdict"), verdicts.items())


def test_unknown_mail_providers(run):
    mx_by_domain = {
        "b": "big",
        "a": "big",
        "c": "cased",
        "d": "suffix",
        "e": "known",
        "own": "own",
        "f": "",
        "g": None,
    }
    entries = rows(
        "kind mx_key",
        ("provider", "CASED"),
        ("provider", "known"),
        ("suffix", "suffix"),
    )
    unknown = run(
        "unknown_mail_providers",
        dns_profiles=rows("domain mx_domain", *mx_by_domain.items()),
        mx_lookup=entries,
    )
    assert_same_rows(
        unknown,
        [
            ("big", 2, "a", False, 1),
            ("cased", 1, "c", True, 2),
            ("suffix", 1, "d", False, 2),
        ],
    )


def test_parking_signal_agreement(run):
    scans = rows(
        "domain ns www_cname",
        ("a", "park", None),
        ("b", None, "park"),
        ("c", "sedo", ""),
        ("d", "PARK", ""),
    )
    fetches = rows(
        "domain fetched_at error_kind body",
        *[
            ("a", at_minute(0), None, "shop"),
            ("a", at_minute(0), None, "window.park"),
            ("a", at_minute(1), "other", None),
        ],
        *[("B", at_minute(0), None, "window.park"), ("c", at_minute(0), None, None)],
    )
    expected = [
        (True, False, "Parked2", 1),
        (False, True, "No Page", 1),
        (True, True, "Not Parked", 1),
    ]
    agreement = run(
        "parking_signal_agreement", dns_profiles=scans, http_responses=fetches
    )
    assert_same_rows(agreement, [*expected, (False, False, "No Page", 1)])


def test_resolve_alias_chains(run):
    cname_targets = {
        "a": ["B.", "ignored."],
        "b": ["c."],
        "d": ["gone."],
        "e": ["unasked."],
        "f": ["g."],
        "g": ["g."],
    }
    aliases = ((name, "CNAME", targets) for name, targets in cname_targets.items())
    log = answers(
        *aliases, ("c", "A", ["1.1.1.1", "2.2.2.2"]), ("gone", "MX", "nxdomain")
    )
    expected = [
        ("a", "c", 2, "1.1.1.1", "resolved"),
        ("b", "c", 1, "1.1.1.1", "resolved"),
    ]
    expected += [
        ("d", "gone", 1, None, "dangling"),
        ("e", "unasked", 1, None, "unknown"),
    ]
    expected += [(name, None, None, None, "loop") for name in "fg"]
    assert_same_rows(run("resolve_alias_chains", dns_answers=log), expected)
