from datetime import datetime

import pytest

from tests.support import AS_OF, make_df, make_lookups, at_minute, collect_rows
from zonesift.operators.enrichment import (
    LOOKUP_FLAGS,
    enrich_domains,
    enrich_refresh,
    join_longest_tld,
)
from zonesift.schemas import DOMAIN_TABLE_SCHEMA, LOOKUP_SCHEMAS, PROFILE_SCHEMA


@pytest.fixture(scope="module")
def lookups(spark):
    return make_lookups(
        spark,
        phishing_domains=[("phish.test", True)] * 2,
        malware_domains=[("malware.test", True)],
        mx_status=[
            (2, "mail.test", "Second", None, None, "Spam Trap", True, True, False),
            (1, "mail.test", "First", "Hosted", "XA", "OK", False, None, True),
            (3, "trap.test", "Trap", "Hosted", "XA", "Spam Trap", True, False, False),
            (
                4,
                "parker.test",
                "Parker",
                "Hosted",
                "XA",
                "Parked Domain",
                True,
                False,
                False,
            ),
        ],
        mx_suffix=[
            (1, "gov.xa", None, None, None, None),
            (2, "ac.xa", "Campus", "Education", "XB", "OK"),
        ],
        webmail=[
            (2, "known.test", "XB", "Second", False),
            (1, "known.test", "XA", "First", True),
        ],
        asn_ip4=[(1, 0, 100, "Wide", "XA"), (2, 10, 20, "Narrow", "XB")],
        tld_lookup=[(2, "xa", "Second", None), (1, "xa", "Xanadu", "Registry")],
        top_1m=[(9, "known.test"), (4, "known.test"), (None, "known.test")],
        create_date=[
            ("known.test", datetime(2024, 1, 20)),
            ("known.test", datetime(2001, 1, 1)),
        ],
    )


@pytest.fixture(scope="module")
def table(spark, lookups):
    profiles = [
        {
            "domain": "known.test",
            "suffix": "xa",
            "mx_domain": "mail.test",
            "ip_int": 20,
            "refresh_date": at_minute(1),
        },
        {
            "domain": "known.test",
            "mx_domain": "trap.test",
            "refresh_date": at_minute(0),
        },
        {"domain": "KNOWN.test"},
        {"domain": "phish.test"},
        {"domain": "malware.test"},
        {"domain": "trapped.test", "mx_domain": "trap.test"},
        {"domain": "excused.test", "mx_domain": "trap.test", "mx_suffix": "gov.xa"},
        {"domain": "parked.test", "mx_domain": "parker.test", "mx_suffix": "ac.xa"},
    ]
    rows = enrich_domains(
        make_df(spark, PROFILE_SCHEMA, profiles), lookups, AS_OF.date()
    ).collect()
    assert len(rows) == 7
    return {
        row.domain: {
            name: value for name, value in row.asDict().items() if value is not None
        }
        for row in rows
    }


UNFLAGGED = dict.fromkeys(
    [*LOOKUP_FLAGS, "is_spf_block", "is_parked", "is_new_domain"], False
)


def test_uses_first_or_best_entry_from_each_lookup(table):
    assert table["known.test"] == UNFLAGGED | {
        **{
            "domain": "known.test",
            "suffix": "xa",
            "mx_domain": "mail.test",
            "refresh_date": at_minute(1),
        },
        **{
            "tld_country": "Xanadu",
            "tld_manager": "Registry",
            "isp": "Narrow",
            "isp_country": "XB",
        },
        **{
            "mbp": "First",
            "type": "Hosted",
            "country": "XA",
            "mx_status_flag": "OK",
            "is_known_mbp": True,
        },
        **{
            "wm_country": "XA",
            "wm_group": "First",
            "is_webmail": True,
            "top_domain_rank": 4,
        },
        **{
            "create_date": datetime(2001, 1, 1),
            "is_mailable": True,
            "decision_flag": True,
        },
    }


def test_unmatched_domain_is_accepted(table):
    assert table["KNOWN.test"] == UNFLAGGED | {
        "domain": "KNOWN.test",
        "decision_flag": True,
    }


def test_threats_and_bad_providers_are_rejected(table):
    assert table["phish.test"]["is_phishing"] and not table["phish.test"]["is_malware"]
    assert not any(
        table[domain]["decision_flag"]
        for domain in ("phish.test", "malware.test", "trapped.test")
    )


def test_mx_suffix_entry_overrides_provider_even_with_nulls(table):
    assert (
        not {"mbp", "type", "country", "mx_status_flag"} & table["excused.test"].keys()
    )
    assert table["excused.test"]["decision_flag"]


def test_parked_flag_is_computed_before_suffix_override(table):
    parked = table["parked.test"]
    assert (parked["mx_status_flag"], parked["is_parked"], parked["decision_flag"]) == (
        "OK",
        True,
        False,
    )


def test_refresh_corrects_suffix_and_applies_its_own_parking_rules(spark, lookups):
    profiles = [
        {"domain": "a", "suffix": "co.xa", "ns": "spark.test"},
        {"domain": "b", "a": "3.33.130.190"},
    ]
    refreshed_df = enrich_refresh(
        make_df(spark, PROFILE_SCHEMA, profiles), lookups, AS_OF.date()
    )
    assert refreshed_df.columns == DOMAIN_TABLE_SCHEMA.names
    assert collect_rows(
        refreshed_df, "domain", "suffix", "tld_country", "is_parked"
    ) == [
        ("a", "xa", "Xanadu", False),
        ("b", None, None, True),
    ]


def test_tld_join_matches_longest_suffix_on_label_boundaries(spark):
    tld_df = make_df(
        spark,
        LOOKUP_SCHEMAS["tld_lookup"],
        [(1, "xa", "A", None), (2, "o.xa", None, None), (3, "", "B", None)],
    )
    joined_df = join_longest_tld(
        make_df(spark, "suffix", ["co.xa", "x.o.xa", "XA", "xa.", None]), tld_df
    )
    assert collect_rows(joined_df, "suffix", "matched_tld", "tld_country") == [
        (None, None, None),
        ("XA", None, None),
        ("co.xa", "xa", "A"),
        ("x.o.xa", "o.xa", None),
        ("xa.", None, None),
    ]
