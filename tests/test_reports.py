"""Test report thresholds and parameters against hand-computed results. All contact details are synthetic."""

from datetime import date, datetime

import pytest

from tests.support import (
    AS_OF,
    make_df,
    make_resolver_log,
    make_lookups,
    at_minute,
    collect_rows,
)
from zonesift.reports import (
    decisions,
    feed,
    mail_providers,
    mail_setup,
    pages,
    scans,
    threats,
)
from zonesift.schemas import (
    DNS_PROFILES_SCHEMA,
    FEED_LINES_SCHEMA,
    HTTP_RESPONSES_SCHEMA,
    LOOKUP_SCHEMAS,
)


def test_lookalike_detection_finds_each_typo_type_at_any_position(spark):
    typos = {
        "letter.xa": "ending",
        "lettter.test": "insertion",
        "aletter.test": "insertion",
        "leter.test": "deletion",
        "better.test": "substitution",
        "eltter.test": "swap",
        "lettre.test": "swap",
    }
    too_many_edits = ["betters.test", "rettel.test"]
    too_short = "lost.test"
    also_target = "letters.test"
    candidates_df = make_df(
        spark, "domain", [*typos, *too_many_edits, too_short, also_target]
    )
    result_df = threats.find_lookalike_domains(
        candidates_df,
        make_df(spark, "domain", ["Letter.test", "losts.test", also_target]),
    )
    assert collect_rows(result_df.filter("target != 'letters.test'")) == [
        (d, "letter.test", typos[d]) for d in sorted(typos)
    ]


@pytest.mark.parametrize(("limit", "clusters"), [(2, "aaadef"), (3, "aaaaaf")])
def test_owner_clustering_ignores_contacts_shared_by_too_many_domains(
    spark, limit, clusters
):
    rows = [
        ("a", " One@x.test", None),
        ("b", "one@x.test", "555"),
        ("c", "proxy@x.test", " 555 "),
        ("d", "proxy@x.test", ""),
        ("e", "proxy@x.test", ""),
        ("f", "555", ""),
    ]
    result_df = threats.cluster_domains_by_owner(
        make_df(spark, "domain email phone", rows),
        make_df(spark, "domain", ["b", "f"]),
        limit,
    )
    assert collect_rows(result_df) == [
        (domain, cluster, clusters.count(cluster), int(cluster in "af"))
        for domain, cluster in zip("abcdef", clusters, strict=True)
    ]


@pytest.mark.parametrize(("limit", "reached"), [(2, [0, 1]), (3, [0, 1, 2, 2])])
def test_threat_distance_ignores_shared_hosting_ips(spark, limit, reached):
    shared_ip = "192.0.2.2"
    rows = [("a", "192.0.2.1", None, None), ("b", "None", "192.0.2.1", shared_ip)]
    profiles_df = make_df(
        spark,
        "domain a www mail_a",
        rows + [(domain, shared_ip, shared_ip, None) for domain in "cd"],
    )
    distances_df = threats.compute_threat_distance(
        profiles_df, make_df(spark, "domain", ["a", "unprofiled"]), limit
    )
    assert collect_rows(distances_df) == [
        ("abcd"[index], distance, "a") for index, distance in enumerate(reached)
    ]


def test_rescan_queue_prioritizes_unscanned_domains_and_assigns_batches(spark):
    snapshots = [
        (date(2023, 12, 1), "dropped"),
        *((date(2024, 1, 1), name) for name in "abcde"),
    ]
    lines_df = make_df(
        spark,
        FEED_LINES_SCHEMA,
        [
            (n, "f", "full", day, f"{name};;;;;;;")
            for n, (day, name) in enumerate(snapshots)
        ],
    )
    refresh_dates = [
        ("a", datetime(2024, 1, 21, 23)),
        ("b", datetime(2024, 1, 22)),
        ("c", datetime(2023, 1, 1)),
        ("d", None),
    ]
    queue_df = feed.build_rescan_queue(
        lines_df,
        make_df(spark, "domain refresh_date", refresh_dates),
        AS_OF.date(),
        10,
        batch_size=3,
    )
    assert collect_rows(queue_df, "queue_no", "batch_no", "domain", "reason") == [
        (1, 1, "d", "never"),
        (2, 1, "e", "never"),
        (3, 1, "c", "stale"),
        (4, 2, "a", "stale"),
    ]


def test_spf_closure_flags_more_than_ten_includes(spark):
    log_df = make_resolver_log(
        spark,
        *(
            (f"n{index}", "TXT", [f'"v=spf1 include:n{index + 1}"'])
            for index in range(11)
        ),
    )
    closures_df = mail_setup.compute_spf_include_closure(log_df).filter(
        "qname IN ('n0', 'n1')"
    )
    assert collect_rows(closures_df) == [
        ("n0", 11, 11, 1, False, True),
        ("n1", 10, 10, 1, False, False),
    ]


def test_customer_count_includes_ranked_customers_outside_top_n(spark):
    profiles_df = make_df(
        spark, "domain mx_domain", [(domain, "mail.test") for domain in "abcd"]
    )
    ranks_df = make_df(spark, LOOKUP_SCHEMAS["top_1m"], [(5, "a"), (5, "b"), (1, "c")])
    top_customers_df = mail_providers.get_top_customers(profiles_df, ranks_df, count=2)
    assert collect_rows(top_customers_df) == [
        ("mail.test", 1, "c", 1, 3),
        ("mail.test", 2, "a", 5, 3),
    ]


def test_domain_history_creates_new_version_when_state_reverts(spark):
    states = [
        (0, "x", "b, A."),
        (1, "x", "a,b"),
        (50_000, None, "a,b"),
        (50_001, "x", "a,b"),
    ]
    rows = [
        ("d", minute, at_minute(minute), mx_domain, ns)
        for minute, mx_domain, ns in states
    ]
    assert collect_rows(
        scans.domain_history(
            make_df(spark, "domain profile_id refresh_date mx_domain ns", rows * 2)
        )
    ) == [
        ("d", 1, "x", "a,b", at_minute(0), at_minute(50_000), 2),
        ("d", 2, None, "a,b", at_minute(50_000), at_minute(50_001), 1),
        ("d", 3, "x", "a,b", at_minute(50_001), None, 1),
    ]


def test_decision_changes_compare_only_last_two_scans(spark):
    histories = {
        "parked": ["host", "sedo"],
        "settled": ["sedo", "host", "host"],
        "single": ["sedo"],
    }
    rows = [
        {
            "domain": domain,
            "profile_id": minute,
            "refresh_date": at_minute(minute),
            "ns": ns,
        }
        for domain, history in histories.items()
        for minute, ns in enumerate(history)
    ]
    changes_df = decisions.find_decision_changes(
        make_df(spark, DNS_PROFILES_SCHEMA, rows * 2), make_lookups(spark)
    )
    assert collect_rows(changes_df) == [
        ("parked", at_minute(0), at_minute(1), True, False, "parked")
    ]


def test_parking_rule_candidates_include_only_unmatched_parking_services(
    spark, suffixes
):
    bodies = {"lander": "window.park", "sedo": "window.park", "host": "a shop"}
    domains = [
        (f"{operator}{index}", operator) for operator in bodies for index in range(4)
    ]
    profiles_df = make_df(
        spark,
        DNS_PROFILES_SCHEMA,
        [{"domain": d, "ns": f"a.{op}.test, b.{op}.test"} for d, op in domains],
    )
    responses = [
        {"domain": d, "http_status": 200, "body": bodies[op]} for d, op in domains[1:]
    ]
    candidates_df = pages.find_parking_rule_candidates(
        profiles_df, make_df(spark, HTTP_RESPONSES_SCHEMA, responses), suffixes
    )
    assert collect_rows(candidates_df) == [("ns", "lander.test", 4, 4, 3, 3)]
