"""Tests for main-text extraction. The HTML pages are synthetic, and some are intentionally malformed."""

import html
import random
import re
import string

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import generate_prose, table, with_conflicting_columns
from tests.support import (
    sample_data_dir,
    get_physical_plan,
    collect_rows,
    read_table_rows,
)
from zonesift.llm.html_text import extract_text, extract_main_text
from zonesift.llm.queries import page_main_texts


def line(seed: int, num_words: int) -> str:
    return " ".join(generate_prose(seed, num_words).split())


def wrap_in_tags(tag: str, texts: list[str]) -> str:
    return "".join(f"<{tag}>{text}</{tag.split()[0]}>" for text in texts)


HEADLINE = "A headline"
PARAGRAPHS = [line(1, 60), "Short.", line(2, 90), line(3, 40)]
BODY = wrap_in_tags("p", PARAGRAPHS)
STORY = f"<h1>{HEADLINE}</h1>{BODY}"
MENU = f"<ul>{wrap_in_tags('li', [f'<a href=/{n}>Section {n}</a>' for n in range(12)])}</ul>"
TEASER = f"<h3>About us</h3><p>{line(4, 25)}</p>"
SMALL_PRINT = "<p>&copy; Example, 2024. All rights reserved.</p>"
COMMENTS = [f"<b>reader{n}</b><p>{line(10 + n, 45)}</p>" for n in range(12)]

LAYOUTS = {
    "semantic tags": f"""<header><h1>Site</h1><nav>{MENU}</nav></header><main><article>{STORY}</article>
        <section id=comments><h2>Comments</h2>{wrap_in_tags("article", COMMENTS)}</section></main>
        <aside>{TEASER}</aside><form><p>{line(5, 30)}</p><button>Send</button></form><footer>{SMALL_PRINT}</footer>""",
    "named groups": f"""<div class=cookieNotice><p>{line(6, 200)}</p></div><div id=top-menu>{MENU}</div>
        <div class=post>{STORY}<div class=share>Share this, please.</div></div><div class=sidebar>{TEASER}</div>
        <div class=comments>{wrap_in_tags("div", COMMENTS)}</div>""",
    "meaningless names": f"""<div class=w><div class=k>{MENU}</div><div class=q>{STORY}</div><div class=z>{TEASER}</div>
        <div class=v>{wrap_in_tags("div class=u", COMMENTS)}</div><div class=f>{SMALL_PRINT}</div></div>""",
    "no names": f"<div>{MENU}</div><div>{STORY}</div><div>{TEASER}</div><div>{SMALL_PRINT}</div>",
    "table": f"<table><tr><td>{MENU}<td>{STORY}<td>{TEASER}<tr><td>{SMALL_PRINT}</table>",
    "wrapped in furniture": f"<form><div class=has-sidebar><div>{STORY}</div><div class=sidebar>{TEASER}</div></form>",
    "traits as classes": f"""<article class="post has-comments tag-social category-search"><h1>{HEADLINE}</h1>
        <div class=overflow-hidden>{BODY}</div></article><div class=comments>{wrap_in_tags("div", COMMENTS)}</div>""",
    "headline apart": f"<div class=a><h1>{HEADLINE}</h1><div class=b>{BODY}</div></div><div class=c>{TEASER}</div>",
    "header in the article": f"<article><header><h1>{HEADLINE}</h1></header><div>{BODY}</div>"
    f"<footer>Filed under news.</footer>{wrap_in_tags('article', COMMENTS)}</article>",
    "header in the main part": f"<header>{TEASER}</header><main><header><h1>{HEADLINE}</h1></header>{BODY}</main>",
    "header of a post": f"""<div class=site-header>{TEASER}</div>
        <div class=post><div class=post-header><h1>{HEADLINE}</h1></div><div class=post-body>{BODY}</div></div>""",
    "names run together": f"""<main>{STORY}<div class=cookiebar>{TEASER}</div><div class=adslot>{TEASER}</div>
        <ol class=commentlist>{wrap_in_tags("li", COMMENTS)}</ol><div id=respond>{TEASER}</div></main>""",
    "accessible names": f"""<main aria-label="The search for a headline">{STORY}<p aria-hidden=true>Unseen.</p>
        <div aria-label="Advertisement">{TEASER}</div>{wrap_in_tags("div itemprop=comment", COMMENTS)}</main>""",
    "comments under a heading": f"<main>{STORY}<section><h2>12 Comments</h2>{wrap_in_tags('div', COMMENTS)}</section></main>",
    "line breaks": f"<div>{MENU}</div><div><h1>{HEADLINE}</h1>{'<br><br>'.join(PARAGRAPHS)}</div><div>Imprint</div>",
    "groups as paragraphs": f"<div>{MENU}</div><div><h1>{HEADLINE}</h1>{wrap_in_tags('div', PARAGRAPHS)}</div>",
    "wrapped paragraphs": f"<main><h1>{HEADLINE}</h1>{wrap_in_tags('div', [f'<p>{text}</p>' for text in PARAGRAPHS])}</main>",
    "nothing closed": f"<nav>{MENU}</nav><article><h1>{HEADLINE}<p><b>{'<p><i>'.join(PARAGRAPHS)}",
    "page builder": f"""<main><h1>{HEADLINE}</h1><div class="elementor-widget-wrap"><div class="elementor-widget">
        <div class="elementor-widget-container">{BODY}</div></div></div></main>""",
    "named after its neighbour": f"""<header><h1>Site</h1></header>
        <div class="content-sidebar-wrap"><article><h2>{HEADLINE}</h2>{BODY}</article><aside>{TEASER}</aside></div>""",
    "blog as a widget": f"""<div class="widget Blog"><h3 class=post-title>{HEADLINE}</h3>
        <div class=post-body>{BODY}</div></div><div class=sidebar><div class="widget Text">{TEASER}</div></div>""",
    "article in an article": f"<article class=page><h1>{HEADLINE}</h1><article class=post>{BODY}</article></article>",
    "section named by its topic": f"""<main><h1>{HEADLINE}</h1><section>{wrap_in_tags("p", PARAGRAPHS[:3])}</section>
        <section id="binary-search">{wrap_in_tags("p", PARAGRAPHS[3:])}</section></main>""",
    "comments after a heading": f"<article>{STORY}<h2>Comments</h2><p>Great post, thanks!</p></article>",
    "generated names": f"<div class=css-3ad9f>{STORY}</div><div class=css-1x2y>{TEASER}</div>",
    "inline elements around blocks": f"""<article>{STORY}<span class=advert>Buy now, pay later, and save.</span>
        <cookie-banner>{TEASER}</cookie-banner></article>""",
    "intruders": f"""<article><h1>{HEADLINE}</h1><div>Buy now, pay later.</div><p hidden>unseen</p>{BODY}{MENU}
        <p style="display: none">unseen</p><script>w("</p><p>code")</script><!-- <p>remark</p> --></article>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    page = f"<!DOCTYPE html><html><head><title>Tab</title><style>p{{}}</style></head><body>{LAYOUTS[layout]}"
    assert extract_main_text(page).split("\n") == [HEADLINE, *PARAGRAPHS]


@pytest.mark.parametrize(
    "layout",
    ["meaningless names", "no names", "table", "headline apart", "wrapped paragraphs"],
)
def test_random_class_names_do_not_affect_extraction(layout):
    rng = random.Random(layout)

    def randomize_class(tag_match: re.Match) -> str:
        return f"<{tag_match[1]} class={''.join(rng.choices(string.ascii_lowercase + string.digits, k=8))}"

    for _ in range(50):
        page = re.sub(r"<(\w+)(?: class=\w+)?", randomize_class, LAYOUTS[layout])
        assert extract_main_text(page).split("\n") == [HEADLINE, *PARAGRAPHS]


def test_prefers_short_article_over_long_labeled_boilerplate():
    boilerplate = f"<div class=sidebar>{TEASER}</div><div class=comments>{wrap_in_tags('div class=comment', COMMENTS)}</div>"
    assert (
        extract_main_text(
            f"<article><h1>Note</h1><p>Closed today.</p></article>{boilerplate}"
        )
        == "Note\nClosed today."
    )
    assert (
        extract_main_text(
            f"<article></article><div class=cookie-bar>{TEASER}</div><div id=footer>{SMALL_PRINT}</div>"
        )
        == ""
    )


def test_comment_section_ends_at_next_same_level_heading():
    page = f"<article>{STORY}<h2>Comments</h2><h3>Ann</h3><p>Thanks!</p><h2>Appendix</h2>{BODY}</article>"
    assert extract_main_text(page).split("\n") == [
        HEADLINE,
        *PARAGRAPHS,
        "Appendix",
        *PARAGRAPHS,
    ]


def test_finds_article_without_headline_by_class_name_inside_form():
    page = f"<form><nav>{MENU}</nav><div class=story>{BODY}</div><div class=x><p>{line(7, 120)}</p></div></form>"
    assert extract_main_text(page).split("\n") == PARAGRAPHS


def test_smoothing_keeps_blocks_between_paragraphs():
    inner_blocks = """<h2 id=related-work class=header>Related work</h2><ul><li>one<li>two</ul>
        <blockquote><p>quoted</blockquote><table><tr class=header><th>a<td>1</table>
        <div class=code><pre>x  <span class=comment># y</span></pre></div>"""
    expected = [
        *PARAGRAPHS,
        "Related work",
        "one",
        "two",
        "quoted",
        "a",
        "1",
        "x # y",
        *PARAGRAPHS,
    ]
    assert (
        extract_main_text(
            f"<div>{MENU}</div><div>{BODY}{inner_blocks}{BODY}</div>"
        ).split("\n")
        == expected
    )


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<p> a\n\t<b>b</b>c <a href='x>y'>d</a>&nbsp; e, and more. </p>",
            "a bc d e, and more.",
        ),
        ("<p>&lt;p&gt; &amp;amp; &#x20AC;&eacute; 1 < 2", "<p> &amp; €é 1 < 2"),
        (f"<p>a&#{'9' * 5000};b", "a�b"),
        ("<p>before <span hidden>buy <span>it</span> now</span>after", "before after"),
        (
            '<p>ruled in <a class="related-link">Smith v. Jones</a> '
            'that the <span class="share-price">42 dollars</span> stood',
            "ruled in Smith v. Jones that the 42 dollars stood",
        ),
        ("<p>a <mark class=search-hit>word</mark><b hidden>s</b>", "a word"),
        ("<p>same</p><p>same</p>", "same\nsame"),
        ("<p>cut<a href='", "cut"),
        ("no markup", "no markup"),
        (
            f"<header><h1>Site</h1></header><div>{MENU}</div><footer>{SMALL_PRINT}</footer>",
            "",
        ),
    ],
)
def test_extracts_text_from_small_pages(page, text):
    assert extract_main_text(page) == text


def test_long_and_deeply_nested_pages_are_not_truncated():
    for filler in (
        "<div>" * 30_000,
        "<p>more, text.</p>" * 30_000,
        "<b><a href=x></a>" * 30_000,
        "</i>" * 30_000,
    ):
        assert extract_main_text(f"{filler}<p>The end.</p>").endswith("The end.")


FRAGMENTS = [
    *"<>/='\"&; x.",
    *(
        f"<{slash}{tag}>"
        for slash in ("", "/")
        for tag in "p div h1 td li nav article a".split()
    ),
]


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [*FRAGMENTS, "<a href=x>", "<!--", "<script>", "<br>", "<main>"]
        )
    ).map("".join)
)
def test_arbitrary_markup_yields_nonempty_whitespace_normalized_blocks(page):
    assert all(
        block and block == " ".join(block.split())
        for block in extract_main_text(page).splitlines()
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [(1, None), (2, ""), (None, "<p>kept"), (3, "<p>twice"), (3, "<p>twice")]
    pages_df = with_conflicting_columns(
        table(spark, "page_id long, html string", rows), "text path"
    )
    expected = [(None, "kept"), (1, ""), (2, ""), (3, "twice"), (3, "twice")]
    assert collect_rows(extract_text(pages_df), "page_id", "text") == expected
    assert extract_text(pages_df).columns == pages_df.columns
    assert extract_text(pages_df.limit(0)).collect() == []


def test_sample_page_text_matches_article_element(spark):
    def extract_article_text(markup: str) -> str:
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.sub("</?b>", "", re.search("(?s)<article>(.*)</article>", markup)[1]),
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    data_dir = sample_data_dir("sf0.01")
    texts = {
        page["page_id"]: extract_article_text(page["html"])
        for page in read_table_rows(data_dir, "pages")
    }
    result_df = page_main_texts(spark, data_dir)
    assert collect_rows(result_df, "page_id", "text", "n_chars") == [
        (page_id, text, len(text)) for page_id, text in texts.items()
    ]
    assert "Exchange" not in get_physical_plan(result_df)
