import pytest

from tests.support import assert_same_rows, make_df, collect_rows, settings
from zonesift.operators.lookups import extract_threat_domains
from zonesift.operators.suffixes import SuffixRules

HOSTS = [
    ("a.b.co.xa", "co.xa", "b.co.xa"),
    ("Shop.CO.xa..", "CO.xa", "Shop.CO.xa"),
    ("deco.xa", "xa", "deco.xa"),
    ("co.xa", "co.xa", ""),
    ("a..xa", "xa", ""),
    ("x.me.sites.host.test", "sites.host.test", "me.sites.host.test"),
    ("other.host.test", "test", "host.test"),
    ("a.BÜCHER.xa", "BÜCHER.xa", "a.BÜCHER.xa"),
    ("a.b.c.wild", "c.wild", "b.c.wild"),
    ("c.wild", "c.wild", ""),
    ("wild", "", ""),
    ("a.www.wild", "wild", "www.wild"),
    ("a.unlisted", "", ""),
    ("a.test ", "", ""),
    ("", "", ""),
    (None, None, None),
]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_splits_hosts_by_longest_matching_rule_or_exception_rule(
    spark, suffixes, broadcast_limit
):
    hosts_df = make_df(spark, "host", [host for host, _, _ in HOSTS])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        assert_same_rows(suffixes.split(hosts_df, "host"), HOSTS)


def test_suffix_with_multiple_rules_does_not_duplicate_rows(spark):
    rules = SuffixRules(
        make_df(
            spark, "rule kind", [("xa", "exact"), ("xa", "exact"), ("xa", "wildcard")]
        )
    )
    split_df = rules.split(make_df(spark, "host", ["xa", "a.b.xa"]), "host")
    assert collect_rows(split_df) == [("a.b.xa", "b.xa", "a.b.xa"), ("xa", "xa", "")]


def test_listed_subdomain_does_not_flag_parent_as_threat(spark, suffixes):
    listed_domains = [
        "bad.test",
        "bad.test",
        "x.bad.test",
        "y.good.test",
        "dotted.test.",
        "co.xa",
        "",
        None,
    ]
    assert collect_rows(
        extract_threat_domains(make_df(spark, "domain", listed_domains), suffixes)
    ) == [("bad.test",)]
