"""Test main-content extraction and boilerplate removal. All pages defined here are synthetic."""

import html
import math
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from gistmill.llm import queries
from gistmill.llm.html_density import (
    composite_density,
    extract_main_text,
    extract_page_text,
)
from gistmill.llm.html_tree import Node
from tests.helpers import assert_rows_equal
from tests.llm import corpora

PARAGRAPHS = [
    f"Paragraph {n} goes on about rivers, silt and rice for as long as a paragraph does."
    for n in range(6)
]
ARTICLE_HTML = "".join(f"<p>{line}</p>" for line in PARAGRAPHS)
NAV_LINKS_HTML = "<ul>" + "<li><a href='/x'>Another part of this site</a>" * 7 + "</ul>"
HTML_FRAGMENTS = "< > </ p a div li td article h1 nav = ' \" <!-- --> &# 9 ; text <p> <a> </div>".split()
COMMENT_HTML = f"<div><div><a>someone</a> today</div><p>{'I have a lot to say about this. ' * 30}</p><a>Reply</a></div>"


@pytest.mark.parametrize(
    "page",
    [
        f"<div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div>Imprint</div>",
        f"<table><tr><td>{NAV_LINKS_HTML}<td>{'<br><br>'.join(PARAGRAPHS)}<td>{NAV_LINKS_HTML}</table>",
        f"<div>{NAV_LINKS_HTML}</div><div>{''.join(f'<div><p>{line}</div>' for line in PARAGRAPHS)}</div>",
        f"<div><div><p>{'<p>'.join(PARAGRAPHS[:4])}</div><div>{NAV_LINKS_HTML}</div><div><p>{'<p>'.join(PARAGRAPHS[4:])}</div></div>",
        f"<div><p>{'<p>'.join(PARAGRAPHS[:3])}<div><h4>Read more</h4>{NAV_LINKS_HTML}</div><p>{'<p>'.join(PARAGRAPHS[3:])}</div>",
        f"<header><h1>The Site</h1></header><main>{ARTICLE_HTML}</main><aside>{ARTICLE_HTML * 3}</aside><footer>{PARAGRAPHS[0]}</footer>",
        f"<article>{ARTICLE_HTML}<section id='readerComments'>{COMMENT_HTML * 5}</section></article>",
        f"<div>{ARTICLE_HTML}<div><h3>5 comments</h3>{COMMENT_HTML * 5}</div></div>",
        f"<div><div>{ARTICLE_HTML}</div><div>{COMMENT_HTML * 5}</div></div>",
        f"<div><p>{'We use cookies. ' * 60}</p><button>Agree</button></div><div>{ARTICLE_HTML}<div class=ad>Buy.</div></div>",
        f"<form><main class='with-sidebar'>{ARTICLE_HTML}<form>Your address: <input></form></main></form>",
        f"<TITLE>x</TITLE><script>a='</p><p>b'</script><!-- <p>c --><DIV title='a>b'>{ARTICLE_HTML}<p hidden>d</DIV><style>e",
    ],
)
def test_extracts_article_across_layouts(page):
    assert extract_page_text(page) == " ".join(PARAGRAPHS)


def test_handles_block_tags_entities_and_whitespace():
    page = "<article><h1> A\n title </h1><p>in<b>li</b>ne &amp;lt; <a>&#233;</a>&eacute; 1 < 2<br>next<p>No.</article>"
    assert extract_page_text(page) == "A title inline &lt; éé 1 < 2 next No."


def test_prefers_article_with_headline_over_longer_text():
    assert (
        extract_page_text(
            f"<article><h1>Floods</h1><p>None today.</article><div>{ARTICLE_HTML * 3}</div>"
        )
        == "Floods None today."
    )


def test_composite_density_matches_published_formula():
    node = Node("div", None, chars=100, link_chars=20, tags=4, link_tags=1)
    body = Node("body", None, "", "", 500, 150)
    assert composite_density(node, body) == pytest.approx(
        25 * math.log(5 * 4) / math.log(math.log(25 + 30 + math.e))
    )


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = extract_page_text("".join(fragments))
    assert text == " ".join(text.split())


def test_handles_deeply_nested_and_very_long_pages():
    assert (
        extract_page_text("<div>" * 50_000 + "deep" + "</span></li>" * 50_000) == "deep"
    )
    assert extract_page_text("<div>" + ARTICLE_HTML * 10_000) == " ".join(
        PARAGRAPHS * 10_000
    )
    assert (
        extract_page_text("a &#" + "9" * 5000 + ";" + "<a b='" * 50_000)
        == "a \N{REPLACEMENT CHARACTER}"
    )


def test_extracts_exact_article_text_from_sample_pages(spark, sample_folder):
    expected = []
    for page_id, url, page in corpora.stored(
        sample_folder, "pages", "page_id", "url", "html"
    ):
        article_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(queries.page_texts(spark, sample_folder), expected)


def test_accuracy_on_labeled_snippets_across_layouts(large_sample):
    pages = corpora.stored(large_sample.folder, "site_pages", "page_id", "html")
    texts = {page_id: extract_page_text(page or "") for page_id, page in pages}
    labeled_snippets = corpora.stored(
        large_sample.folder, "page_marks", "page_id", "snippet", "is_story"
    )
    for label in (True, False):
        is_correct = [
            (" ".join(snippet.split()) in texts[page_id]) == label
            for page_id, snippet, is_story in labeled_snippets
            if is_story is label and page_id in texts and (snippet or "").strip()
        ]
        assert sum(is_correct) >= 0.97 * len(is_correct)


def test_handles_edge_case_rows_extra_columns_and_empty_input(spark):
    rows = [(1, None), (2, ""), (3, "plain"), (3, "plain"), (None, "<nav>menu</nav>")]
    pages_df = corpora.with_clashing_columns(
        corpora.create_df(spark, rows).toDF("page_id", "html")
    )
    result_df = extract_main_text(pages_df.withColumn("text", pages_df["page_id"]))
    assert_rows_equal(
        result_df.select("page_id", "text"),
        [(1, ""), (2, ""), (3, "plain"), (3, "plain"), (None, "")],
    )
    corpora.assert_extra_columns_preserved(result_df)
    assert extract_main_text(pages_df.limit(0)).collect() == []
