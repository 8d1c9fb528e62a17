from tests.support import assert_evaluates_to
from zonesift.functions import names


def test_normalize_name_strips_trailing_dots_then_invalid_characters_then_lowercases(
    spark,
):
    cases = {
        "Ex_ample.TEST..": "example.test",
        "münchen.test": "mnchen.test",
        " a-b.test\n": "a-b.test",
        "a.test. ": "a.test.",
        "\N{KELVIN SIGN}.test": ".test",
        "...": "",
        None: None,
    }
    assert_evaluates_to(spark, names.normalize_name("value"), cases)


def test_extracts_and_counts_labels(spark):
    assert_evaluates_to(
        spark,
        names.last_label("value"),
        {"co.xa": "xa", "xa": "xa", "a.": "", "": "", None: None},
    )
    assert_evaluates_to(
        spark, names.last_labels("value", 2), {"a.b.c": "b.c", "c": "c"}
    )
    assert_evaluates_to(spark, names.first_label("value"), {"a.b.c": "a", ".b": ""})
    assert_evaluates_to(
        spark, names.label_count("value"), {"ä.b.c": 3, "a..b": 3, "": 1}
    )


def test_parse_name_servers_deduplicates_and_sorts(spark):
    cases = {
        " B.test., a.test,b.test,,.": ["a.test", "b.test"],
        "No Result": [],
        "error": [],
        "": [],
        None: [],
    }
    assert_evaluates_to(spark, names.name_servers("value"), cases)


def test_email_domain_requires_well_formed_address(spark):
    # These email addresses are synthetic.
    well_formed = {" Ann@Host.TEST. ": "host.test", "a@b": "b"}
    malformed = dict.fromkeys(
        [
            "a b@host.test",
            "a@b@host.test",
            "@host.test",
            "a@",
            "a@..",
            "host.test",
            "",
            None,
        ]
    )
    assert_evaluates_to(spark, names.email_domain("value"), well_formed | malformed)
