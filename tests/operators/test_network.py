"""Tests for the network stages using stub services. No network connections are opened."""

import threading
import time

import pytest

from tests.support import assert_same_rows, make_df, collect_rows
from zonesift.operators import network
from zonesift.operators.network import Pace, ServiceFailure

NO_RATE_LIMIT = Pace(None)


def test_each_question_returns_records_or_one_failure_row(spark):
    def resolver(question: dict) -> list[str]:
        errors = {
            "gone": ServiceFailure("nxdomain"),
            "slow": TimeoutError(),
            "broken": ValueError(),
        }
        if question["qname"] in errors:
            raise errors[question["qname"]]
        return ["second.test.", "first.test."] if question["qname"] == "fine" else []

    questions_df = make_df(
        spark,
        "qname qtype",
        [(name, "NS") for name in ("fine", "bare", "gone", "slow", "broken")],
    )
    assert collect_rows(
        network.resolve_questions(questions_df, resolver, NO_RATE_LIMIT).drop(
            "asked_at"
        )
    ) == [
        ("bare", "NS", 0, None, "noanswer"),
        ("broken", "NS", 0, None, "servfail"),
        ("fine", "NS", 0, "second.test.", "ok"),
        ("fine", "NS", 1, "first.test.", "ok"),
        ("gone", "NS", 0, None, "nxdomain"),
        ("slow", "NS", 0, None, "timeout"),
    ]


def test_returns_one_response_per_distinct_raw_domain(spark):
    def fetcher(request: dict) -> tuple[int, str]:
        if request["domain"] == "refused.test":
            raise ServiceFailure("http_status", "unavailable", http_status=503)
        return {"A.test": (404, "not here")}[request["domain"]]

    requests_df = network.build_home_page_requests(
        make_df(spark, "domain", ["A.test", "A.test", "refused.test", "", None])
    )
    assert collect_rows(
        network.fetch_urls(requests_df, fetcher, NO_RATE_LIMIT).drop("fetched_at")
    ) == [
        ("", "https://", None, "other", "KeyError('')", None),
        ("A.test", "https://A.test", 404, None, None, "not here"),
        (
            "refused.test",
            "https://refused.test",
            503,
            "http_status",
            "unavailable",
            None,
        ),
    ]


def test_preserves_error_kind_raised_by_installed_service(spark):
    def fetcher(_request: dict):
        from zonesift.operators.network import ServiceFailure as InstalledFailure

        raise InstalledFailure("connect", "refused")

    responses_df = network.fetch_urls(
        network.build_home_page_requests(make_df(spark, "domain", ["a.test"])),
        fetcher,
        NO_RATE_LIMIT,
    )
    assert collect_rows(responses_df, "error_kind", "error") == [("connect", "refused")]


def test_failed_translation_returns_no_row(spark):
    def translator(request: dict) -> tuple[str, str]:
        return {"hallo": ("de", "hello")}[request["text"]]

    translations_df = network.translate_texts(
        make_df(spark, "text", ["hallo", "?"]), translator, NO_RATE_LIMIT
    )
    assert_same_rows(translations_df, [("hallo", "de", "hello")])


def test_no_responses_are_lost_when_they_exceed_task_buffer_size(spark):
    texts_df = spark.range(3000, numPartitions=1).selectExpr("string(id) AS text")
    translations_df = network.translate_texts(
        texts_df, lambda request: ("en", request["text"]), NO_RATE_LIMIT
    )
    assert_same_rows(translations_df.select("translation"), texts_df)


def test_service_receives_all_columns_as_native_python_values(spark):
    texts_df = spark.range(6, numPartitions=1).selectExpr(
        "'ü' || id AS text",
        "nullif(id, 1) AS number",
        "get(array(true, false), int(id)) AS flag",
        "get(array(array('a', NULL), NULL, array(), array('')), int(id)) AS words",
        "array(array(number), NULL) AS nested",
    )
    translations_df = network.translate_texts(
        texts_df, lambda request: ("en", repr(request)), NO_RATE_LIMIT
    )
    assert_same_rows(
        translations_df.select("translation"),
        [(repr(row.asDict()),) for row in texts_df.collect()],
    )


def collect_start_times(
    spark, num_calls: int, rate_limit: Pace, reply_seconds: float = 0
) -> list[float]:
    def resolver(_question: dict) -> list[float]:
        start_time = time.time()
        time.sleep(reply_seconds)
        return [start_time]

    questions_df = make_df(
        spark, "qname qtype", [(f"{i}.test", "A") for i in range(num_calls)]
    )
    return sorted(
        float(row.rdata)
        for row in network.resolve_questions(
            questions_df, resolver, rate_limit
        ).collect()
    )


def test_rate_limit_applies_across_all_tasks(spark):
    start_times = collect_start_times(spark, 120, Pace(per_second=50, tasks=4))
    assert len(start_times) == 120
    assert start_times[-1] - start_times[0] > 2


def test_slow_calls_run_concurrently(spark):
    start_times = collect_start_times(
        spark, 20, Pace(per_second=1000, tasks=1, threads=20), reply_seconds=1
    )
    assert start_times[-1] - start_times[0] < 10


def test_fast_calls_are_not_submitted_to_thread_pool_individually(monkeypatch):
    original_submit = network.ThreadPoolExecutor.submit
    submissions = []
    monkeypatch.setattr(
        network.ThreadPoolExecutor,
        "submit",
        lambda *args: submissions.append(args) or original_submit(*args),
    )
    responses = network._call_concurrently(
        lambda request: [request], ({"id": i} for i in range(5_000)), threads=200
    )
    assert sorted(row["id"] for (row,) in responses) == [*range(5_000)]
    assert len(submissions) <= 200


def test_slow_call_does_not_block_other_calls():
    last_call_started = threading.Event()

    def call(request: dict) -> list[dict]:
        if request["id"] == 99:
            last_call_started.set()
        return [{"in_time": request["id"] > 0 or last_call_started.wait(5)}]

    responses = network._call_concurrently(
        call, ({"id": i} for i in range(100)), threads=2
    )
    assert [*responses] == [[{"in_time": True}]] * 100


def test_unhandled_exception_in_call_propagates():
    with pytest.raises(KeyError):
        list(
            network._call_concurrently(
                lambda request: request["absent"], [{}] * 10, threads=2
            )
        )


@pytest.mark.parametrize("arguments", [(0,), (1, 0), (1, 1, 0)])
def test_pace_rejects_non_positive_arguments(arguments):
    with pytest.raises(ValueError):
        Pace(*arguments)
