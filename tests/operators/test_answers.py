from tests.support import make_df, at_minute, collect_rows
from zonesift.operators.answers import with_logged_outcomes


def test_returns_latest_answer_or_falls_back_to_latest_failure(spark):
    lookups = [
        (9, "a.test", "A", 0, "192.0.2.9", "ok", at_minute(1)),
        (2, "a.test", "A", 0, "192.0.2.8", "ok", at_minute(2)),
        (3, "a.test", "A", 1, "192.0.2.1", "ok", at_minute(2)),
        *[(3, "a.test", "A", 0, "192.0.2.2", "ok", at_minute(2))] * 2,
        (4, "a.test", "A", 0, None, "ok", at_minute(3)),
        (5, "a.test", "A", 0, None, "timeout", at_minute(4)),
        (6, "a.test", "MX", 0, None, "servfail", at_minute(1)),
        *[(7, "a.test", "MX", 0, None, "noanswer", at_minute(2))] * 2,
        (8, "empty.test", "A", 0, None, "ok", at_minute(1)),
        (1, "unasked.test", "A", 0, "192.0.2.7", "ok", at_minute(1)),
    ]
    expected = [
        (None, "A", None, None),
        ("a.test", "A", ["192.0.2.2", "192.0.2.1"], "ok"),
        *[("a.test", "MX", None, "noanswer")] * 2,
        ("a.test", "NS", None, None),
        ("empty.test", "A", None, None),
    ]
    log_df = make_df(
        spark, "lookup_id qname qtype pos rdata status asked_at", lookups
    ).repartition(3)
    questions_df = make_df(spark, "qname qtype", [row[:2] for row in expected])
    assert collect_rows(with_logged_outcomes(questions_df, log_df)) == expected
    assert with_logged_outcomes(questions_df.limit(0), log_df).isEmpty()
