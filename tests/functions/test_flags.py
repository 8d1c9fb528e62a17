from datetime import datetime

import pytest

from tests.support import AS_OF, assert_evaluates_to, make_df
from zonesift.functions import flags
from zonesift.schemas import DOMAIN_TABLE_SCHEMA


def test_spf_block_is_null_only_without_lookup(spark):
    cases = {
        "v=spf1 -all": True,
        "None": None,
        "No SPF": False,
        "V=SPF1 -all": False,
        None: False,
    }
    assert_evaluates_to(spark, flags.is_spf_block(), cases, "spf")


@pytest.mark.parametrize(
    ("row", "by_clean_rules", "by_refresh_rules"),
    [
        ({}, False, False),
        ({"mx_status_flag": "Parked Domain"}, True, True),
        ({"ns": "ns.spark.test"}, True, False),
        ({"ns": "ns.cashparking.com"}, True, True),
        ({"ns": "a.test, ns.sedo.test"}, True, True),
        ({"ns": "ns.bodis.test"}, True, True),
        ({"ns": "NS.SEDO.TEST"}, False, False),
        ({"www_cname": "park.test"}, False, True),
        ({"www_cname": "parking.test"}, True, True),
        ({"ptr": "parked.test"}, True, False),
        ({"a": "13.33.130.190"}, False, True),
        ({"a": "1.1.1.1, 13.248.213.45"}, False, True),
    ],
)
def test_parking_rules_match_case_sensitive_substrings(
    spark, row, by_clean_rules, by_refresh_rules
):
    result_df = make_df(spark, DOMAIN_TABLE_SCHEMA, [row]).select(
        flags.is_parked(), flags.is_parked(flags.REFRESH_PARKING)
    )
    assert tuple(result_df.first()) == (by_clean_rules, by_refresh_rules)


def test_domain_is_new_for_thirty_calendar_days(spark):
    cases = {
        datetime(2024, 1, 2): True,
        datetime(2024, 1, 1, 23, 59): False,
        datetime(2030, 1, 1): True,
        None: False,
    }
    assert_evaluates_to(spark, flags.is_new_domain(AS_OF.date()), cases, "create_date")


def test_is_mailable_accepts_placeholders_unless_strict(spark):
    columns = "mx_domain mail_mx_domain ptr"
    valid_cases = dict.fromkeys(
        [("a.test", None, None), (None, "a.test", None), ("", None, "a.test")], True
    )
    placeholders = [(None, None, "None"), ("", None, None)]
    null_case = {(None, None, None): False}
    assert_evaluates_to(
        spark,
        flags.is_mailable(),
        valid_cases | dict.fromkeys(placeholders, True) | null_case,
        columns,
    )
    assert_evaluates_to(
        spark,
        flags.is_mailable(strict=True),
        valid_cases | dict.fromkeys(placeholders, False) | null_case,
        columns,
    )


@pytest.mark.parametrize(
    ("row", "reasons"),
    [
        ({}, []),
        (
            {
                "is_mailable": False,
                "is_new_domain": True,
                "mx_status_flag": "spam trap",
            },
            [],
        ),
        ({"is_spf_block": True}, ["spf_block"]),
        ({"is_malware": True, "is_phishing": True}, ["malware", "phishing"]),
        ({"is_disposable": True, "is_parked": False}, ["disposable"]),
        (
            {"is_parked": True, "mx_status_flag": "Typo Domain"},
            ["parked", "status: Typo Domain"],
        ),
    ],
)
def test_rejection_reasons_are_consistent_with_is_accepted(spark, row, reasons):
    result_df = make_df(spark, DOMAIN_TABLE_SCHEMA, [row]).select(
        flags.is_accepted(), flags.rejection_reasons()
    )
    assert tuple(result_df.first()) == (not reasons, reasons)
