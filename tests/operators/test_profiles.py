import pytest

from tests.support import (
    AS_OF,
    assert_same_rows,
    make_df,
    make_resolver_log,
    get_physical_plan,
    collect_rows,
)
from zonesift.functions.times import timestamp_literal
from zonesift.operators.profiles import (
    DAILY_LAYOUT,
    REFRESH_LAYOUT,
    filter_log_for_feed,
    profile_domains,
    profile_feed_rows,
)
from zonesift.operators.questions import build_follow_up_questions
from zonesift.schemas import DOMAIN_FEED_SCHEMA, PROFILE_SCHEMA
from zonesift.sources.scratch import materialize


@pytest.fixture(scope="module")
def log(spark):
    log_df = make_resolver_log(
        spark,
        ("shop.co.xa", "A", ["10.0.0.7", "10.0.0.8", "10.0.0.9"]),
        ("shop.co.xa", "A", ["192.0.2.1", "10.0.0.1"]),
        ("shop.co.xa", "A", "timeout"),
        ("1.2.0.192.in-addr.arpa", "PTR", ["first.test.", "Last.test."]),
        ("shop.co.xa", "NS", ["NS2.host.test.", "ns1.host.test."]),
        ("shop.co.xa", "MX", ["20 B.Mail.CO.xa.", "10 a.other.test."]),
        ("shop.co.xa", "TXT", ['"v=spf1 -all"', '"SPF-note"', '"other"']),
        ("_dmarc.shop.co.xa", "TXT", ['"unrelated"']),
        ("default._bimi.shop.co.xa", "TXT", ['"v=BIMI1;"']),
        ("www.shop.co.xa", "A", ["192.0.2.1", "10.0.0.1"]),
        ("www.shop.co.xa", "CNAME", ["CDN.host.test."]),
        ("mail.shop.co.xa", "A", ["192.0.2.1"]),
        ("mail.shop.co.xa", "MX", ["0 ."]),
        ("_dmarc.mail.shop.co.xa", "TXT", ['"v=DMARC1; p=none"']),
        ("silent.test", "MX", "nxdomain"),
        ("silent.test", "TXT", ['"v=spf1 -all"']),
    )
    return log_df.union(log_df)


@pytest.fixture(scope="module")
def feed(spark):
    raw_domains = [
        "shop.co.xa",
        "Shop.co.xa.",
        "www.shop.co.xa",
        "silent.test",
        "_",
        None,
    ]
    rows = [
        {"row_id": row_id, "domain": domain, "ns": "claimed"}
        for row_id, domain in enumerate(raw_domains)
    ]
    return make_df(spark, DOMAIN_FEED_SCHEMA, rows * 2)


@pytest.fixture(scope="module")
def clean(feed, log, suffixes):
    return {
        row.domain: row.asDict()
        for row in profile_domains(feed, log, suffixes, AS_OF).collect()
    }


def test_profile_uses_latest_answer_per_question(clean):
    assert clean["shop.co.xa"] == {
        "domain": "shop.co.xa",
        "ns": "NS2.host.test, ns1.host.test",
        "suffix": "xa",
        "a": "192.0.2.1, 10.0.0.1",
        "ip_int": 3221225985,
        "ptr": "Last.test",
        "cname": "none",
        "mx": "20: b.mail.co.xa, 10: a.other.test",
        "mx_domain": "mail.co.xa",
        "mx_suffix": "co.xa",
        "spf": "SPF-note",
        "dmarc": "None",
        "www": "192.0.2.1, 10.0.0.1",
        "www_ptr": None,
        "www_cname": "cdn.host.test",
        "mail_a": "192.0.2.1",
        "mail_mx": "0:",
        "mail_mx_domain": "",
        "mail_mx_suffix": "",
        "mail_spf": "None",
        "mail_dmarc": "v=DMARC1; p=none",
        "mail_ptr": "Last.test",
        "refresh_date": AS_OF,
    }


def test_unresolved_domain_gets_placeholders_and_ignores_spf_without_mx(clean):
    null_fields = dict.fromkeys(
        ["ip_int", "mx_domain", "mx_suffix", "mail_mx_domain", "mail_mx_suffix"]
    )
    overrides = {
        "domain": "silent.test",
        "suffix": "test",
        "ns": "No Result",
        "cname": "none",
        "www_cname": "none",
    }
    assert clean["silent.test"] == dict.fromkeys(
        PROFILE_SCHEMA.names, "None"
    ) | null_fields | overrides | {"refresh_date": AS_OF}


def test_subdomain_in_feed_gets_separate_profile(clean):
    assert clean.keys() == {"shop.co.xa", "www.shop.co.xa", "silent.test"}
    assert [clean["www.shop.co.xa"][column] for column in ("ptr", "cname", "www")] == [
        "Last.test",
        "cdn.host.test",
        "None",
    ]


def test_daily_layout_keeps_each_feed_row_once(feed, log, suffixes):
    profiles_df = profile_feed_rows(
        feed, log, suffixes, DAILY_LAYOUT, timestamp_literal(AS_OF), ["row_id"]
    )
    shop_profile = (
        "shop.co.xa",
        "claimed",
        "NS2.host.test, ns1.host.test",
        "co.xa",
        AS_OF,
    )
    assert collect_rows(
        profiles_df, "row_id", "domain", "ns", "ns1", "suffix", "refresh_date"
    ) == [
        (0, *shop_profile),
        (1, *shop_profile),
        (2, "www.shop.co.xa", "claimed", "error", "co.xa", AS_OF),
        (3, "silent.test", "claimed", "error", "test", AS_OF),
        (4, "", "claimed", None, None, None),
        (5, None, "claimed", None, None, None),
    ]


def test_refresh_layout_distinguishes_missing_policies_from_failed_lookups(
    feed, log, suffixes
):
    profiles_df = profile_feed_rows(
        feed, log, suffixes, REFRESH_LAYOUT, timestamp_literal(AS_OF), ["row_id"]
    )
    assert collect_rows(
        profiles_df.filter("row_id = 0"), "dmarc", "mail_spf", "bimi"
    ) == [("No DMARC", "None", '"v=BIMI1;"')]


def test_follow_up_questions_require_prerequisite_answers(spark, log):
    domains_df = make_df(spark, "domain", ["shop.co.xa", "silent.test"])
    policy_questions = [
        (f"{prefix}shop.co.xa", "TXT")
        for prefix in ("", "_dmarc.", "mail.", "_dmarc.mail.")
    ]
    expected = [("1.2.0.192.in-addr.arpa", "PTR"), *policy_questions]
    assert_same_rows(
        build_follow_up_questions(domains_df, log).drop("domain"), expected
    )
    with_bimi_df = build_follow_up_questions(domains_df, log, with_bimi=True).drop(
        "domain"
    )
    assert_same_rows(with_bimi_df, [*expected, ("default._bimi.shop.co.xa", "TXT")])


@pytest.mark.parametrize("files", [1, 65])
def test_filters_log_to_feed_domains_regardless_of_feed_size(
    spark, log, suffixes, clean, files
):
    feed_df = materialize(
        spark.range(files, numPartitions=files).selectExpr("'Shop.co.xa.' AS domain"),
        "feed",
    )
    unrelated_df = make_resolver_log(
        spark,
        ("other.test", "A", ["198.51.100.9"]),
        ("9.100.51.198.in-addr.arpa", "PTR", ["other.test."]),
    )
    filtered_df = filter_log_for_feed(log.union(unrelated_df), feed_df)
    assert filtered_df.join(unrelated_df, "qname").isEmpty()
    assert "Aggregate" not in get_physical_plan(filtered_df)
    assert (
        profile_domains(feed_df, filtered_df, suffixes, AS_OF).first().asDict()
        == clean["shop.co.xa"]
    )
