"""Tests for HTML main text extraction. The pages here, including malformed ones, are synthetic."""

import html
import math
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gatehold.llm import jobs
from gatehold.llm.html_extraction import (
    composite_density,
    extract_main_text,
    extract_page_text,
)
from gatehold.sources.tables import create_local_dataframe
from tests.llm.corpora import generate_text, read_rows

A, B, C = (" ".join(generate_text(seed, 60).split()) for seed in range(3))
LINKS = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(12))
ARTICLE_HTML = f"<h1>Title</h1><p>{A}<p>Short.<p>{B}</p>"
ARTICLE_TEXT = f"Title {A} Short. {B}"


@pytest.mark.parametrize(
    "page",
    [
        f"<div><ul>{LINKS}</ul></div><div>{ARTICLE_HTML}</div><div><a href=x>Legal</a> 2008</div>",
        f"<table><tr><td><ul>{LINKS}</ul><td>{ARTICLE_HTML}<tr><td><a href=x>Top</a></table>",
        f"<header><h1>Site</h1></header><article>{ARTICLE_HTML}</article><footer>{C}</footer>",
        f"<main>{ARTICLE_HTML}<section id=comments>{f'<article><p>{C}</article>' * 9}</section></main>",
        f"<div class='cookieBanner'>{C}</div><div class='has-sidebar'>{ARTICLE_HTML}</div><aside>{C}",
        f"<form><nav><ul>{LINKS}</ul></nav><div>{ARTICLE_HTML}</div></form>",
        f"<article>{ARTICLE_HTML}<div class=ad>{C}</div><ul>{LINKS}</ul><form>Name<input></form>",
        f"<article><header><h1>Title</h1></header><div><p>{A}<p>Short.</div><div><p>{B}</div>",
        f"<div>{C * 9}</div><main><div>Open all day</div><article>{ARTICLE_HTML}</article></main>",
        f"<ul>{LINKS}</ul><div><h1>Title</h1><div><p>{A}<p>Short.<p>{B}</div></div>",
        f"<title>x</title><script>a = '</p>{C}'</script>{ARTICLE_HTML}<p hidden>{C}<!-- {C} -->",
        f"{'<div>' * 20_000}{ARTICLE_HTML}",
        f"</b></div><![if x]>{ARTICLE_HTML}<a href='cut",
    ],
    ids=lambda page: str(len(page)),
)
def test_extracts_article_across_layouts(page):
    assert extract_page_text(page) == ARTICLE_TEXT


WRAPPER_CASES = {
    "state class": f"<article class='post comments-open'>{ARTICLE_HTML}</article><div id=comments>{C * 5}",
    "layout class": f"<div class=content-sidebar-wrap><div>{ARTICLE_HTML}</div>"
    f"<div class=sidebar>{C}</div></div><div class=comment-list>{C * 5}</div>",
    "two wrappers": f"<form><div class=nav-closed>{ARTICLE_HTML}</div></form><aside>{C * 5}</aside>",
}
BOILERPLATE_CASES = {
    "inline adverts": f"<article>{ARTICLE_HTML}<ins class=adsbygoogle>Buy</ins><a class=ad href=x>Now</a>",
    "custom element": f"<div><cookie-notice><p>{C}</p></cookie-notice>{ARTICLE_HTML}</div>",
    "counted comments": f"<div>{ARTICLE_HTML}</div><div><h3>2 Comments</h3><p>{C * 3}<p>{C}</div>",
    "headed comments": f"<article>{ARTICLE_HTML}<section><h2>Comments</h2><p>{C}</section></article>",
    "nested articles": f"<article>{ARTICLE_HTML}<div>{f'<article><p>{C}</article>' * 3}</div></article>",
    "item property": f"<div>{ARTICLE_HTML}<div itemprop=comment>{C}</div></div>",
    "divided name": f"<div>{ARTICLE_HTML}</div><div class=left-side-bar><p>{C}</div>",
    "copyright": f"<ul>{LINKS}</ul><div>{ARTICLE_HTML}</div><div>Copyright 2020. {C[:200]}</div>",
    "site name": f"<div id=site-header><h1>Site</h1>{C * 3}</div><div>{ARTICLE_HTML}</div><aside>{C * 3}",
}


@pytest.mark.parametrize("layout", WRAPPER_CASES)
def test_keeps_article_inside_wrapper_with_boilerplate_like_name(layout):
    assert extract_page_text(WRAPPER_CASES[layout]) == ARTICLE_TEXT


@pytest.mark.parametrize("wrapper", ["<form>", "<div class='layout sidebar-right'>"])
def test_full_page_wrapper_does_not_require_h1(wrapper):
    article_html = ARTICLE_HTML.replace("h1>", "h2>")
    assert (
        extract_page_text(
            f"{wrapper}<nav><ul>{LINKS}</ul></nav><div>{article_html}</div>"
        )
        == ARTICLE_TEXT
    )


@pytest.mark.parametrize("layout", BOILERPLATE_CASES)
def test_removes_weakly_marked_boilerplate(layout):
    assert extract_page_text(BOILERPLATE_CASES[layout]) == ARTICLE_TEXT


def test_boilerplate_only_page_returns_empty_text():
    assert (
        extract_page_text(f"<div class=cookie-banner><h2>Cookies</h2><p>{A}</div>")
        == ""
    )
    assert extract_page_text(f"<form><h2>Sign in</h2><p>{A}<input></form>") == ""


def test_keeps_article_content_mentioning_comments_and_copyright():
    snippet = "<h2>Comments</h2><pre><span class=comment># a note</span></pre><div>© 2008 Ann</div>"
    assert (
        extract_page_text(f"<article>{ARTICLE_HTML}{snippet}")
        == f"{ARTICLE_TEXT} Comments # a note © 2008 Ann"
    )


def test_keeps_all_disjoint_text_dense_blocks():
    page = f"<div><p>{A}<p>{B}</div><div><ul>{LINKS}</ul></div><div><p>{C}</div><ul>{LINKS}</ul>"
    assert extract_page_text(page) == f"{A} {B} {C}"


def test_handles_entities_whitespace_and_inline_tags():
    page = "<p> un<b>bro</b>ken &amp;lt; &#233;&#x41;&copy;\n\t<a href=x>link</a><br>next</p>R&D"
    assert extract_page_text(page) == "unbroken &lt; éA© link next R&D"


def test_composite_density_matches_worked_example():
    log_base = math.log(100 / 80 * 20 + 0.25 * 100 + math.e)
    assert composite_density(100, 4, 20, 2, 0.25) == pytest.approx(
        25 * math.log(5 * 2, log_base)
    )


@given(
    st.lists(
        st.sampled_from([*"<>/!-[]&#; ap\"='", "<p>", "</p>", "<li>", "<td>", "<nav>"])
    )
)
@settings(deadline=None, database=None)
def test_malformed_html_yields_whitespace_normalized_text(fragments):
    text = extract_page_text("".join(fragments))
    assert text == " ".join(text.split())


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    expected = []
    for page in read_rows(sample_dir, "pages"):
        article_html = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted(jobs.page_texts(spark, sample_dir).collect()) == sorted(expected)


def test_handles_edge_case_pages_and_empty_input(spark):
    long_text = "é " * 500_000 + "\U0001f600"
    cases = [
        (1, None, ""),
        (None, "", ""),
        (2, "<nav>x</nav>", ""),
        (3, long_text, long_text),
    ] * 2
    schema = "page_id long, url string, html string, text string, n_chars string"
    pages_df = create_local_dataframe(
        spark, [(page_id, None, page, "x", "x") for page_id, page, _ in cases], schema
    )
    expected = Counter((page_id, None, text, len(text)) for page_id, _, text in cases)
    assert Counter(map(tuple, extract_main_text(pages_df).collect())) == expected
    assert extract_main_text(create_local_dataframe(spark, [], schema)).collect() == []
