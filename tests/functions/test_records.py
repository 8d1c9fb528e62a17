from pyspark.sql.functions import split

from tests.support import assert_evaluates_to
from zonesift.functions import mail_policies, records


def answer_records():
    """Split a pipe-delimited test input into an array of DNS records."""
    return split("value", "[|]")


def test_formatting_preserves_record_order(spark):
    assert_evaluates_to(
        spark, records.format_records(answer_records()), {"b.|a": "b., a", None: None}
    )
    assert_evaluates_to(
        spark,
        records.format_hosts(answer_records()),
        {"B.test..|a.test": "B.test, a.test"},
    )


def test_format_mx_normalizes_hosts(spark):
    cases = {
        "20 B.Host.TEST.|10 a.test.": "20: b.host.test, 10: a.test",
        "0 .": "0:",
        "0 .|5 a.": "0: , 5: a",
    }
    assert_evaluates_to(spark, records.format_mx(answer_records()), cases)


def test_returns_last_record_containing_substring(spark):
    cases = {
        '"v=spf1 -all"|"SPF-note"|"other"': "SPF-note",
        '"v=spf1 " "a"': 'v=spf1 " "a',
        '"other"': None,
    }
    assert_evaluates_to(
        spark, records.last_record_containing(answer_records(), "spf"), cases
    )


def test_spf_texts_excludes_non_spf_records(spark):
    cases = {
        '"V=SPF1 " "-all"|"v=spf1"': ["v=spf1 -all", "v=spf1"],
        '"v=spf10"|"see v=spf1 -all"': [],
    }
    assert_evaluates_to(spark, mail_policies.spf_texts(answer_records()), cases)


def test_spf_default_policy_uses_first_all_mechanism(spark):
    cases = {
        "v=spf1 -all": "fail",
        "v=spf1 ~all -all": "softfail",
        "v=spf1 redirect=a.test ?all": "neutral",
        "v=spf1 all": "pass",
        "v=spf1 redirect=a.test": "redirect",
        "v=spf1 -allow --all include:all": "none",
    }
    assert_evaluates_to(spark, mail_policies.spf_default_policy("value"), cases)


def test_spf_terms_are_counted_by_name(spark):
    assert_evaluates_to(
        spark,
        mail_policies.count_spf_terms("value", "a", "mx"),
        {"v=spf1 a -a/24 mx:a all ab a": 4},
    )


def test_spf_targets(spark):
    cases = {
        "v=spf1 ~include:b.test. include: redirect=a.test --include:c.test include:b.test": [
            "a.test",
            "b.test",
        ]
    }
    assert_evaluates_to(spark, mail_policies.spf_targets("value"), cases)


def test_dmarc_record_requires_version_as_first_tag(spark):
    cases = {
        '"note; V = DMARC1 ;p=none"': ["note; v = dmarc1 ;p=none"],
        '"p=none; v=dmarc1"|"v=dmarc12"': [],
    }
    assert_evaluates_to(spark, mail_policies.dmarc_texts(answer_records()), cases)


def test_dmarc_disposition_uses_first_occurrence_of_tag(spark):
    cases = {
        "sp=none; p = reject; p=none": "reject",
        "p=other; p=none": None,
        "sp=none": None,
    }
    assert_evaluates_to(spark, mail_policies.dmarc_disposition("value", "p"), cases)


def test_invalid_dmarc_percentage_defaults_to_100(spark):
    cases = {
        "pct=0": 0,
        "pct= 050": 50,
        "pct=101": 100,
        "pct=0050": 100,
        "pct=-5": 100,
        "p=none": 100,
    }
    assert_evaluates_to(spark, mail_policies.dmarc_percentage("value"), cases)
