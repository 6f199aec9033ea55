"""Tests for article extraction that does not rely on semantic HTML tags. All pages defined here are synthetic."""

import re
from statistics import mean

from gistmill.operators.layout import extract_stories
from tests.brute_force import text
from tests.helpers import collect_rows
from tests.odd_tables import EDGE_CASE_PAGES

MENU_HTML = "".join(
    f"<a href='/{n}'>A link to one more part of this site</a> " for n in range(9)
)
COPYRIGHT_NOTICE = (
    "Everything on these pages belongs to the publisher, who would like you to know that at some length. "
    * 2
)


def make_paragraphs(article_id):
    return [
        f"Paragraph {n} of story {article_id} goes on about rivers, silt and rice for as long as a paragraph does."
        for n in range(3)
    ]


def extract_article_texts(spark, pages):
    rows = [(page_id, url, html) for page_id, (url, html) in enumerate(pages)]
    articles_df = extract_stories(
        spark.createDataFrame(rows, "page_id bigint, url string, html string")
    )
    return [row[1] for row in sorted(collect_rows(articles_df))]


def test_extracts_articles_from_divs_and_table_cells(spark):
    paragraphs = make_paragraphs(1)
    layouts = [
        f"<div>{MENU_HTML}</div><div>Buy this.</div><div><p>{'<p>'.join(paragraphs)}</div><div>Imprint</div>",
        f"<table><td>{MENU_HTML}</td><td>{'<br>'.join(paragraphs)}</td><td>{MENU_HTML}</td></table>",
        f"<div>{MENU_HTML}</div>{''.join(f'<div>{paragraph}</div>' for paragraph in paragraphs)}<div>Share</div>",
        f"<article>A teaser.</article><div>{MENU_HTML}</div><section><p>{'<p>'.join(paragraphs)}",
    ]
    pages = [(f"https://site{n}.example/", html) for n, html in enumerate(layouts)]
    assert extract_article_texts(spark, pages) == ["\n".join(paragraphs)] * 4


def test_link_lists_short_paragraphs_and_comments_do_not_affect_article_boundaries(
    spark,
):
    paragraphs = [
        paragraph
        for article_id in range(3)
        for paragraph in make_paragraphs(article_id)
    ][:8]
    short_paragraphs = [f"Short paragraph {n}." for n in range(8)]
    first_half, second_half = (
        f"<p>{'</p><p>'.join(half)}</p>" for half in (paragraphs[:4], paragraphs[4:])
    )
    related_links = (
        "<li><a href='/more'>One more related story that you may want to read</a></li>"
        * 7
    )
    comments = "".join(
        f"<div><p>Reader {n} thinks that {COPYRIGHT_NOTICE}</p></div>" for n in range(5)
    )
    layouts = [
        f"<div>{first_half}<div><h3>Related</h3><ul>{related_links}</ul></div>{second_half}</div>",
        f"<div>{first_half}<ul>{related_links}</ul>{second_half}</div>",
        f"<div>{first_half}{second_half}</div><div>{comments}</div>",
        f"<div><div>{first_half}{second_half}</div>{comments}</div>",
        f"<div>{first_half}{second_half}<div>{comments}</div></div>",
        f"<div>{''.join(f'<div>{paragraph}</div>' for paragraph in short_paragraphs)}</div>",
    ]
    pages = [
        (f"https://site{n}.example/", f"<body><div>{MENU_HTML}</div>{html}")
        for n, html in enumerate(layouts)
    ]
    assert extract_article_texts(spark, pages) == ["\n".join(paragraphs)] * 5 + [
        "\n".join(short_paragraphs)
    ]


def test_removes_site_boilerplate_but_keeps_duplicate_articles(spark):
    article_ids = [1, 2, 3, 3, 3]
    pages = [
        (
            f"https://a.example/{i}",
            f"<div><p>{'<p>'.join(make_paragraphs(article_id))}</div><div>{COPYRIGHT_NOTICE}",
        )
        for i, article_id in enumerate(article_ids)
    ]
    assert extract_article_texts(spark, pages) == [
        "\n".join(make_paragraphs(article_id)) for article_id in article_ids
    ]


def test_malformed_pages_are_not_dropped(spark):
    actual = extract_article_texts(spark, [("", html) for html in EDGE_CASE_PAGES])
    assert (
        len(actual) == len(EDGE_CASE_PAGES)
        and actual[:2] == ["", ""]
        and None not in actual
    )


def test_extracts_sample_articles_without_semantic_tags(spark, sample):
    pages = [
        page
        for page in sample.table("stored_pages")
        if text.extract_article(page.html)[1]
    ]
    div_pages = [
        (
            page.url,
            re.sub(r"(?i)<(/?)(article|main|nav|footer)\b", r"<\1div", page.html),
        )
        for page in pages
    ]
    matches = [
        article == text.extract_article(page.html)[1]
        for article, page in zip(
            extract_article_texts(spark, div_pages), pages, strict=True
        )
    ]
    assert sum(matches) >= 0.95 * len(matches)


def test_extraction_matches_labeled_snippets_across_layouts(spark, large_sample):
    articles_df = extract_stories(
        spark.read.parquet(f"{large_sample.folder}/site_pages.parquet")
    )
    text_by_page = {
        row[0]: " ".join(row[1].split()) for row in collect_rows(articles_df)
    }
    labels = large_sample.table("page_marks")
    labels = [
        label
        for label in labels
        if label.page_id in text_by_page and (label.snippet or "").strip()
    ]
    inclusion_rates = [
        mean(
            " ".join(label.snippet.split()) in text_by_page[label.page_id]
            for label in labels
            if label.is_story is is_story
        )
        for is_story in (True, False)
    ]
    assert inclusion_rates[0] >= 0.95 and inclusion_rates[1] <= 0.08, inclusion_rates
