"""Tests for HTML text extraction. All pages are synthetic, and malformed markup is intentional."""

from __future__ import annotations

import html
import re
import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfcast.llm import jobs
from shelfcast.llm.html_text import extract_main_text, extract_page_text
from tests.llm.support import generate_text
from tests.support import get_executed_plan, collect_sorted_rows

FIRST = generate_text(1, 90)
SECOND = generate_text(2, 70)
NOISE = generate_text(3, 12)
BODY = f"<h1>Title</h1><p>{FIRST}</p><p>Short.</p><p>{SECOND}</p>"
ARTICLE = f"Title\n{FIRST}\nShort.\n{SECOND}"
LINKS = "".join(
    f'<li><a href="/{word}">{word}</a>' for word in generate_text(4, 200).split()
)

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{NOISE}</nav><main><article>{BODY}</article></main>"
    f"<aside><article>{FIRST}</article></aside><footer>{SECOND}</footer>",
    "named": f'<div id="siteHeader">{NOISE}</div><div class="post has-sidebar">{BODY}</div>'
    f'<div class="cookie-notice">{FIRST}</div><div id="comments"><p>{FIRST}</p><p>{FIRST}</p></div>',
    "anonymous": f"<div><ul>{LINKS}</ul></div><div><p>{NOISE}</p></div><div>{BODY}</div>"
    f"<div><div>{NOISE}</div><div>{NOISE}</div></div>",
    "table": f"<table><tr><td><p>{NOISE}</p><ul>{LINKS}</ul><td>{BODY}<tr><td><p>{NOISE}</table>",
    "title apart": f"<div><div><h1>Title</h1></div></div><div><p>{FIRST}<p>Short.<p>{SECOND}</div>",
    "in sections": f"<div><h1>Title</h1><p>{FIRST}</div><div><p>Short.</div><div><p>{SECOND}</div>",
    "interrupted": f"<article><header><h1>Title</h1></header><p>{FIRST}<div class='ad ad-1'>{NOISE}</div>"
    f"<section><div><p>Short.</div></section><form><p>{NOISE}</form><p>{SECOND}<footer>x</footer></article>",
    "wrapped in a form": f"<form><div>{NOISE}</div><article>{BODY}</article></form>",
    "discussed": f'<div class="content-sidebar-wrap"><article class="comments-open">{BODY}<article>{NOISE}</article>',
    "outweighed": f"<article>{BODY}</article><div><p>{generate_text(5, 5_000)}</p></div>",
    "links inside": f"<article>{BODY}<ul>{LINKS}</ul></article>",
    "remarks inside": f"<article>{BODY}<div><ul><li><div><p>{NOISE}</div></ul></div></article>",
    "links and remarks inside": f"<article>{BODY}<ul>{LINKS}</ul><div><div><p>{NOISE}</div></div></article>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert (
        extract_page_text(
            f"<!DOCTYPE html><html><head><title>Tab</title></head><body>{LAYOUTS[layout]}"
        )
        == ARTICLE
    )


@pytest.mark.parametrize("tag", ["article", "main"])
@pytest.mark.parametrize(("lead_words", "body_words"), [(15, 80), (200, 200)])
def test_preserves_body_outside_semantic_element(tag, lead_words, body_words):
    lead = generate_text(20, lead_words)
    body = [generate_text(21 + i, body_words) for i in range(3)]
    page = f"<{tag}><h1>Title</h1><p>{lead}</{tag}><div><p>{'<p>'.join(body)}</div><div><p>{NOISE}</div>"
    assert extract_page_text(page).split("\n") == ["Title", lead, *body]


@pytest.mark.parametrize(
    "ending",
    [f"<ul>{LINKS}</ul><p>End.", "</section><section><div><p>End."],
    ids=range(2),
)
def test_preserves_short_article_opening_and_ending(ending):
    opening = (
        "<div><div><h1><a>Title</a></h1></div></div><div><div><p>Lead.</div></div>"
    )
    page = f"<article>{opening}<section><div><p>{FIRST}{ending}</article>"
    assert extract_page_text(page) == f"Title\nLead.\n{FIRST}\nEnd."


@pytest.mark.parametrize("wrapper", ["main", "div"])
@pytest.mark.parametrize("longest", [600, 20_000])
def test_preserves_siblings_of_long_section(wrapper, longest):
    sections = [
        generate_text(10, 50),
        generate_text(11, longest),
        generate_text(12, 200),
    ]
    page = "".join(f"<section><p>{text}</p></section>" for text in sections)
    assert (
        extract_page_text(
            f"<div><p>{NOISE}</p></div><{wrapper}>{page}</{wrapper}>"
        ).split("\n")
        == sections
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p>a &amp;lt; &#233;&#x1F37A; &copy &nope; &lt;b&gt;",
            "a &lt; é🍺 © &nope; <b>",
        ),
        (
            "<p> one\n\t two&nbsp; <b>th</b>ree<!-- <p>no --> <br>four",
            "one two three\nfour",
        ),
        (
            '<SCRIPT>var t = "</p><p>no"</SCRIPT ><style>p {}</style><P title="a > b">yes',
            "yes",
        ),
        (
            "<article><p>see <a href=/x/>this</a><p><a>that</a></article>",
            "see this\nthat",
        ),
        (
            '<p hidden>no<p style="DISPLAY: none">no<p>1 < 2<svg/> and 3 > 2</div></i>',
            "1 < 2 and 3 > 2",
        ),
        ("<p>cut off<script>alert(1)", "cut off"),
        ("<p>cut off<a href='", "cut off"),
        ("<p>&#" + "9" * 5_000 + ";", "�"),
        ("plain text", "plain text"),
        (f"<ul>{LINKS}</ul>", ""),
    ],
    ids=range(10),
)
def test_strips_markup_and_decodes_entities(page, text):
    assert extract_page_text(page) == text


@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <a> <div> </div> <article> <nav> <!-- --> < > = ' & x".split()
            + [" "]
        )
    )
)
def test_malformed_html_yields_trimmed_nonempty_lines(fragments):
    text = extract_page_text("".join(fragments))
    assert all(line == " ".join(line.split()) != "" for line in text.splitlines())


@pytest.mark.parametrize(
    "unit", ["<div>x", "<a b='", "<!--", "<", "</b>", "<b><p>", "<a =  "]
)
def test_parses_pathological_markup_in_linear_time(unit):
    start_time = time.process_time()
    extract_page_text(unit * 50_000)
    assert time.process_time() - start_time < 5


def test_handles_edge_case_rows(spark):
    paragraphs = [generate_text(seed, 50) for seed in range(4_000)]
    rows = [
        (1, "u", None),
        (2, None, ""),
        (None, "u", "<p>🍺"),
        (3, "u", "<p>a"),
        (3, "u", "<p>a"),
    ]
    rows.append((4, "u", "<p>".join(paragraphs)))
    schema = "page_id long, url string, html string, text int, n_chars int"
    pages = spark.createDataFrame([(*row, 0, 0) for row in rows], schema)
    expected = [
        (None, "u", "🍺"),
        (1, "u", ""),
        (2, None, ""),
        (3, "u", "a"),
        (3, "u", "a"),
        (4, "u", "\n".join(paragraphs)),
    ]
    assert collect_sorted_rows(extract_main_text(pages)) == [
        (*row, len(row[2])) for row in expected
    ]
    assert extract_main_text(pages.limit(0)).count() == 0


def test_job_extracts_articles_without_shuffle(spark, medium):
    def extract_expected_text(page: str) -> str:
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )

    extracted = jobs.page_texts(spark, medium)
    pages = collect_sorted_rows(jobs.read(spark, medium, "pages"))
    assert collect_sorted_rows(extracted, "page_id", "url", "text") == [
        (i, url, extract_expected_text(page)) for i, url, page in pages
    ]
    assert "Exchange" not in get_executed_plan(extracted)
