"""Operators on an article extraction service's fetch log: length filtering and deduplication by URL."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gistmill.cluster.partitioning import repartition_if_small
from gistmill.cluster.ranking import top_n_per_group
from gistmill.functions.text import approx_word_count, repair_spacing
from gistmill.operators.annotation import Annotator, annotate
from gistmill.operators.summaries import summarize
from gistmill.settings import DEFAULT_FEED_SETTINGS, FeedSettings

FETCH_ORDER = ("fetched_at", "fetch_id")


def raw_word_count() -> Column:
    """Return the raw word count of ``article``, or null if the article is null."""
    return approx_word_count(F.col("article"))


def get_fetched_articles(fetches: DataFrame, *extra_columns: str) -> DataFrame:
    """Return ``fetch_id``, ``extra_columns`` and ``article`` for fetches with text, deduplicated by ``fetch_id``."""
    articles = fetches.select("fetch_id", *extra_columns, "article").filter(
        F.isnotnull("article")
    )
    return repartition_if_small(articles, "fetch_id").dropDuplicates(["fetch_id"])


def route_by_length(
    fetches: DataFrame, settings: FeedSettings = DEFAULT_FEED_SETTINGS
) -> DataFrame:
    """Return each fetched article's raw word count, its ``route`` and its text with spacing ``repaired``."""
    route = F.when(raw_word_count() > settings.min_words, "summarize").otherwise("skip")
    return get_fetched_articles(fetches).select(
        "fetch_id",
        raw_word_count().alias("raw_word_count"),
        route.alias("route"),
        repair_spacing(F.col("article")).alias("repaired"),
    )


def get_article_lengths(fetches: DataFrame) -> DataFrame:
    """Return the maximum ``raw_word_count`` per ``url``, which is null if no fetch returned text."""
    return fetches.groupBy("url").agg(F.max(raw_word_count()).alias("raw_word_count"))


def _select_usable_fetch(
    fetches: DataFrame, order_by: list[Column], settings: FeedSettings
) -> DataFrame:
    usable_df = fetches.filter(raw_word_count() > settings.min_words).select(
        "url", *FETCH_ORDER, "article"
    )
    return top_n_per_group(usable_df, ["url"], order_by, 1).drop("rank")


def get_first_usable_fetches(
    fetches: DataFrame, settings: FeedSettings = DEFAULT_FEED_SETTINGS
) -> DataFrame:
    """Return the earliest fetch per URL with more than ``settings.min_words`` words."""
    return _select_usable_fetch(
        fetches, [F.asc(name) for name in FETCH_ORDER], settings
    )


def get_latest_usable_fetches(
    fetches: DataFrame, settings: FeedSettings = DEFAULT_FEED_SETTINGS
) -> DataFrame:
    """Return the latest fetch per URL with more than ``settings.min_words`` words."""
    return _select_usable_fetch(
        fetches, [F.desc(name) for name in FETCH_ORDER], settings
    )


def annotate_articles(
    articles: DataFrame, lexicon: Annotator, key: str = "fetch_id"
) -> DataFrame:
    """Replace the ``article`` column with annotated ``sentences``, restoring missing spaces first."""
    texts = (
        repartition_if_small(articles, key)
        .withColumn("text", repair_spacing(F.col("article")))
        .drop("article")
    )
    return annotate(texts, lexicon, key)


def summarize_articles(
    articles: DataFrame,
    lexicon: Annotator,
    settings: FeedSettings = DEFAULT_FEED_SETTINGS,
    key: str = "fetch_id",
) -> DataFrame:
    """Replace the ``article`` column with its summary."""
    return summarize(annotate_articles(articles, lexicon, key), settings.summary)


def summarize_urls(
    fetches: DataFrame,
    lexicon: Annotator,
    settings: FeedSettings = DEFAULT_FEED_SETTINGS,
) -> DataFrame:
    """Return one summary per URL, built from its earliest fetch that passes the length filter."""
    return summarize_articles(
        get_first_usable_fetches(fetches, settings).drop("fetched_at"),
        lexicon,
        settings,
    )
