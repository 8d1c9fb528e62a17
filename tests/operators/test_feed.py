"""Tests for the feed operators. All feed lines are synthetic, and some are intentionally malformed."""

import csv
import io
import random

import pytest
from pyspark.errors import PySparkException

from tests.support import assert_same_rows, make_df, collect_rows
from zonesift.operators.feed import (
    assign_slices,
    distinct_domains,
    classify_lines,
    parse_feed,
)
from zonesift.schemas import FEED_SCHEMA, parse_schema

VALID_LINE = 'a.test;"ns1;ns2";"";XA;"say ""hi""";;7; '
MALFORMED_LINES = [
    "a;b",
    ";;;;;;",
    ";;;;;;;;",
    'a;;;;;;;"open',
    'a;;;;;;;b"c',
    '"a"b;;;;;;;',
    ' "a";;;;;;;',
    "\t",
]
BLANK_LINES = ["", "   "]


def test_unquotes_fields_and_converts_empty_fields_to_null(spark):
    assert collect_rows(parse_feed(make_df(spark, "line", [VALID_LINE]))) == [
        ("a.test", "ns1;ns2", None, "XA", 'say "hi"', None, "7", " ")
    ]


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_csv_writer_output_round_trips(spark, quoting):
    rng = random.Random(1)
    rows = [
        [
            "".join(rng.choices('a;" é\\$1', k=rng.randrange(4))) or None
            for _ in FEED_SCHEMA
        ]
        for _ in range(300)
    ]
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=";", quoting=quoting).writerows(rows)
    assert_same_rows(
        parse_feed(make_df(spark, "line", buffer.getvalue().splitlines())), rows
    )


def test_drops_line_when_unselected_column_is_malformed(spark):
    lines_df = make_df(spark, "line", [VALID_LINE, *MALFORMED_LINES, *BLANK_LINES])
    assert collect_rows(parse_feed(lines_df, parse_schema("domain"))) == [("a.test",)]
    assert parse_feed(lines_df).count() == 1


def test_classifies_every_line(spark):
    classified_df = classify_lines(
        make_df(spark, "line", [VALID_LINE, *MALFORMED_LINES, *BLANK_LINES]),
        parse_schema("alexa_rank domain"),
        ["line"],
    )
    invalid_rows = [(line, "bad", None, None) for line in MALFORMED_LINES] + [
        (line, "blank", None, None) for line in BLANK_LINES
    ]
    assert_same_rows(
        classified_df, [(VALID_LINE, "valid", "7", "a.test"), *invalid_rows]
    )


def test_strict_parsing_raises_on_malformed_lines_and_skips_blank_lines(spark):
    assert (
        parse_feed(
            make_df(spark, "line", [VALID_LINE, *BLANK_LINES]), strict=True
        ).count()
        == 1
    )
    with pytest.raises(PySparkException, match="malformed feed line for b.test"):
        parse_feed(
            make_df(spark, "line", [VALID_LINE, "b.test;cut"]), strict=True
        ).count()


def test_long_field_is_not_truncated(spark):
    line = '"' + 'a""' * 200_000 + '";;;;;;;'
    assert parse_feed(make_df(spark, "line", [line])).first().domain == 'a"' * 200_000


def test_normalizes_and_deduplicates_domains(spark):
    assert collect_rows(
        distinct_domains(make_df(spark, "domain", ["A.test.", "a.test", "_", "", None]))
    ) == [("a.test",)]


@pytest.mark.parametrize(
    ("count", "expected"),
    [
        (25, [*sorted([*range(1, 10)] * 2), *[10] * 7]),
        (10, [*range(1, 11)]),
        (3, [10] * 3),
        (0, []),
    ],
)
def test_assigns_remainder_to_last_slice(spark, count, expected):
    sliced_df = assign_slices(spark.range(count).repartition(3), ["id"], 10)
    assert [slice_no for _, slice_no in collect_rows(sliced_df)] == expected
