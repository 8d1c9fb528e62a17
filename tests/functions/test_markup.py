"""Tests for markup parsing. All HTML is synthetic, and some is intentionally malformed."""

import random

from pyspark.sql.functions import struct

from tests.plain_pages import parse_title_and_description
from tests.support import assert_evaluates_to
from zonesift.functions import markup, pages

FRAGMENTS = [
    "<title>One &amp; two</title>",
    "<TITLE lang='a>b'> Spaced\n</TITLE >",
    "<title></title>",
    "<titles>no</titles>",
    '<meta property="og:title" content="Open &#8364; graph">',
    "<meta property=OG:TITLE content=wrong-case>",
    "<meta content='By name' NAME = Description />",
    '<meta data-name="description" content="not it">',
    '<meta property="og:description" content="it\'s > that">',
    "<meta property='Description'>",
    "<meta name=description content>",
    "<metadata name=description content=no>",
    "<!-- <title>commented</title> -->",
    "<script>if (a < b) write('<meta name=description content=coded>')</script>",
    "<style>a::after { content: '<title>styled</title>' }</style>",
    '<a title="<title>quoted</title>" href=x>',
    "<!DOCTYPE html>",
    "1 < 2 > 0 & text",
    "</p>",
    '<meta name="&#100;escri&#x50;tion" content="encoded name">',
    '<meta property="og&#058;title" content="encoded colon">',
    '<script src="a"/>',
    "<style />",
    "<title/>",
    "<title>nested <b>bold</b><!-- aside --></title>",
    "<title>never closed",
]


def title():
    return markup.decode_entities(
        markup.encoded_title(markup.extract_head_elements("value"))
    )


def description():
    return markup.decode_entities(
        markup.encoded_description(markup.extract_head_elements("value"))
    )


def test_title_precedence(spark):
    open_graph = "<meta property='og:title' content='graph'>"
    cases = {
        f"{open_graph}<title> own </title><title>second</title>": " own ",
        f"<title></title>{open_graph}": "",
        open_graph: "graph",
        "<meta property='og:title'>": None,
        "<meta property='OG:title' content='x'>": "No Title",
        "": "No Title",
        None: "No Title",
    }
    assert_evaluates_to(spark, title(), cases)


def test_description_precedence(spark):
    by_name = "<meta name=Description content=name>"
    open_graph = "<meta property=OG:Description content=graph>"
    cases = {
        by_name: "name",
        by_name + open_graph: "graph",
        by_name + open_graph + "<meta property=description content=own>": "own",
        by_name + "<meta property=description>": None,
        "plain text": "No Description",
    }
    assert_evaluates_to(spark, description(), cases)


def test_handles_encoded_attributes_and_self_closing_or_nested_tags(spark):
    cases = {
        '<meta name="&#100;escription" content="x">': ("No Title", "x"),
        '<meta name="&#1000;escription" content="x">': ("No Title", "No Description"),
        '<meta property="og&#058;title" content="x">': ("x", "No Description"),
        '<meta property="og:&#84;itle" content="x">': ("No Title", "No Description"),
        '<script src="a"/><title>T</title>': ("T", "No Description"),
        '<title/><meta name="description" content="d">': ("", "d"),
        "<title>a <b>x</b></title>": ("a x", "No Description"),
    }
    assert_evaluates_to(spark, struct(title(), description()), cases)


def test_decodes_entities_of_any_length(spark):
    cases = {
        f"<title>a&#{'9' * 5000};b</title>": "a\ufffdb",
        f"<title>a&#{'0' * 5000}65;b</title>": "aAb",
        f"<title>a&#{'0' * 5000}b</title>": "a\ufffdb",
        f"<title>a&#x{'f' * 5000};b</title>": "a\ufffdb",
    }
    assert_evaluates_to(spark, title(), cases)


def test_random_fragments_match_stdlib_parser(spark):
    rng = random.Random(1)
    expected = {
        body: parse_title_and_description(body)
        for body in ("".join(rng.choices(FRAGMENTS, k=5)) for _ in range(500))
    }
    assert_evaluates_to(
        spark, title(), {body: parsed[0] for body, parsed in expected.items()}
    )
    assert_evaluates_to(
        spark, description(), {body: parsed[1] for body, parsed in expected.items()}
    )


def test_ignores_truncated_trailing_tag(spark):
    rng = random.Random(2)
    truncated_tags = [
        "<meta name=description content='cu",
        "<title lang=",
        "<a href='",
        "<!-- <title>cut",
    ]
    bodies = ["".join(rng.choices(FRAGMENTS, k=3)) for _ in range(200)]
    cases = {
        body + rng.choice(truncated_tags): parse_title_and_description(body)
        for body in bodies
    }
    assert_evaluates_to(spark, struct(title(), description()), cases)


def test_parses_markup_up_to_truncation_point(spark):
    cases = {
        "<title>cut": "cut",
        "<title>whole</title><meta name='": "whole",
        "<!-- <title>never closed</title>": "No Title",
        "<script><title>never closed</title>": "No Title",
    }
    assert_evaluates_to(spark, title(), cases)


def test_finds_title_at_end_of_long_page(spark):
    fillers = [
        "<p class='a'>text</p>" * 100_000,
        "<" * 500_000 + " ",
        f"<script>{'</' * 500_000}</script>",
    ]
    assert_evaluates_to(
        spark, title(), {f"{filler}<title>last</title>": "last" for filler in fillers}
    )


def test_parking_label_uses_first_matching_rule(spark):
    cases = {
        ("window.park The domain name a.test is for sale", "a.test"): "Parked1",
        ("The domain name a.test is for sale", "b.test"): "Not Parked",
        ("domain for sale window.park", None): "Parked2",
        ("a.test domain name is for sale. Inquire now.", "a.test"): "Parked3",
        ("This domain a.test may be for sale!", "a.test"): "Parked4",
        ("This domain {domain} may be for sale!", None): "Not Parked",
        ("free domain parking", "a.test"): "Parked5",
        ("Domain For Sale", "a.test"): "Not Parked",
        (None, "a.test"): "Not Parked",
    }
    assert_evaluates_to(
        spark, pages.parking_label("body", "domain"), cases, "body domain"
    )


def test_summary_fields_replace_commas_and_truncate_to_max_length(spark):
    cases = {
        "a,b": "a b",
        "😀" * 80: "😀" * 75,
        " ": " ",
        "": "No Title",
        None: "No Title",
    }
    assert_evaluates_to(spark, pages.summary_title("value"), cases)
    assert_evaluates_to(
        spark,
        pages.summary_description("value"),
        {"é" * 201: "é" * 200, None: "No Description"},
    )
