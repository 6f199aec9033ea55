"""Extract and summarize article text from stored web pages (``page_id``, ``html``)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gistmill.functions import html
from gistmill.operators.fetches import raw_word_count, summarize_articles
from gistmill.operators.summaries import SUMMARY_COLUMNS
from gistmill.settings import DEFAULT_FEED_SETTINGS, FeedSettings

# Elements that may contain the main content, from most to least specific.
CONTAINER_TAGS = ("article", "main", "body")


def extract_articles(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with the page's main ``article`` text and the name of its ``container`` element."""
    page_html = F.col("html")
    sanitized_html = html.sanitize_html(
        page_html, html.HIDDEN_ELEMENTS + html.BOILERPLATE_ELEMENTS
    )
    container = F.coalesce(
        *(F.when(html.has_element(page_html, tag), tag) for tag in CONTAINER_TAGS),
        F.lit("none"),
    )
    content = F.coalesce(
        *(
            F.when(
                F.col("container") == tag, html.extract_first_element(page_html, tag)
            )
            for tag in CONTAINER_TAGS
        ),
        page_html,
    )
    return (
        pages.withColumn("html", sanitized_html)
        .withColumn("container", container)
        .withColumn("article", F.array_join(html.extract_visible_lines(content), "\n"))
        .drop("html")
    )


def to_fetch_log(pages: DataFrame) -> DataFrame:
    """Convert stored pages to the extraction service's fetch log schema. Pages without text count as failed fetches."""
    return extract_articles(pages).select(
        F.col("page_id").alias("fetch_id"),
        "url",
        "fetched_at",
        F.lit(None).cast("int").alias("http_status"),
        F.nullif("article", F.lit("")).alias("article"),
    )


def summarize_pages(
    pages: DataFrame, lexicon: DataFrame, settings: FeedSettings = DEFAULT_FEED_SETTINGS
) -> DataFrame:
    """Return each page's ``status`` and ``raw_word_count``, plus a summary if its article is long enough."""
    word_count = F.col("raw_word_count")
    is_usable = word_count > settings.min_words
    articles = (
        extract_articles(pages)
        .select(
            "page_id",
            "article",
            F.when(F.col("article") != "", raw_word_count()).alias("raw_word_count"),
        )
        .withColumn("article", F.when(is_usable, F.col("article")))
    )
    return summarize_articles(articles, lexicon, settings, key="page_id").select(
        "page_id",
        F.when(is_usable, "summarized")
        .when(word_count.isNull(), "no_text")
        .otherwise("too_short")
        .alias("status"),
        word_count,
        *(F.when(is_usable, F.col(name)).alias(name) for name in SUMMARY_COLUMNS),
    )
