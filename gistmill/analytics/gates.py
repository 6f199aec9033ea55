"""Reports on fetched articles: length distribution, the effect of filter thresholds, and stale summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gistmill.cluster.ranking import top_n_per_group
from gistmill.functions import arrays
from gistmill.functions.scores import is_publishable
from gistmill.functions.times import utc_week
from gistmill.operators.fetches import FETCH_ORDER, raw_word_count, summarize_articles
from gistmill.settings import DEFAULT_FEED_SETTINGS, FeedSettings

LENGTH_PERCENTILES = (10, 50, 90, 99)


def estimate_length_quantiles(
    fetches: DataFrame, settings: FeedSettings = DEFAULT_FEED_SETTINGS
) -> DataFrame:
    """Compute weekly counts of fetched and too-short articles, with approximate word count percentiles."""
    word_counts = fetches.filter(F.isnotnull("article")).select(
        "fetch_id",
        utc_week(F.col("fetched_at")).alias("week_start"),
        raw_word_count().alias("words"),
    )
    weekly_stats = (
        word_counts.distinct()
        .groupBy("week_start")
        .agg(
            F.count("*").alias("n_articles"),
            F.count_if(F.col("words") <= settings.min_words).alias("n_short"),
            F.percentile_approx(
                "words", [percent / 100 for percent in LENGTH_PERCENTILES]
            ).alias("found"),
        )
    )
    percentile_cols = {
        f"p{percent}": F.col("found")[idx]
        for idx, percent in enumerate(LENGTH_PERCENTILES)
    }
    return weekly_stats.withColumns(percentile_cols).drop("found")


def sweep_filter_thresholds(
    fetches: DataFrame,
    lexicon: DataFrame,
    word_thresholds: Sequence[int] = (100, 200, 300, 500),
    percent_thresholds: Sequence[int] = (30, 50, 70, 90),
    settings: FeedSettings = DEFAULT_FEED_SETTINGS,
) -> DataFrame:
    """Count the URLs that would be summarized and published for each pair of length and reduction thresholds.

    A fetch that is selected for its URL under several length thresholds is summarized only once.
    """
    word_thresholds = sorted(word_thresholds)
    n_passed = F.size(
        F.filter(F.lit(word_thresholds), lambda threshold: F.col("words") > threshold)
    )
    bucketed_fetches = fetches.withColumn("words", raw_word_count()).withColumn(
        "passed", n_passed
    )
    # Only a URL's first fetch in each length bucket can be selected, and only for thresholds no earlier fetch passed.
    preceding_window = (
        Window.partitionBy("url")
        .orderBy(*FETCH_ORDER)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    selected_fetches = (
        top_n_per_group(
            bucketed_fetches.filter(F.col("words") > word_thresholds[0]),
            ["url", "passed"],
            FETCH_ORDER,
            1,
        )
        .withColumn(
            "taken", F.coalesce(F.max("passed").over(preceding_window), F.lit(0))
        )
        .filter(F.col("passed") > F.col("taken"))
    )
    summaries = summarize_articles(
        selected_fetches.select("fetch_id", "taken", "passed", "article"),
        lexicon,
        settings,
    )
    doc_word_count = F.col("doc_word_count")

    def count_for_thresholds(threshold_idx: int, min_percent: int) -> Column:
        is_selected = (F.col("taken") <= threshold_idx) & (
            F.col("passed") > threshold_idx
        )
        exceeds_min_reduction = (
            100 * (doc_word_count - F.col("summ_word_count"))
            > min_percent * doc_word_count
        )
        return arrays.make_struct(
            min_words=F.lit(word_thresholds[threshold_idx]),
            min_percent=F.lit(min_percent),
            n_summarized=F.count_if(is_selected),
            n_published=F.count_if(is_selected & exceeds_min_reduction),
        )

    grid = [
        count_for_thresholds(idx, percent)
        for idx in range(len(word_thresholds))
        for percent in percent_thresholds
    ]
    return summaries.agg(F.array(*grid).alias("rows")).select(F.inline("rows"))


def find_stale_summaries(
    fetches: DataFrame,
    lexicon: DataFrame,
    settings: FeedSettings = DEFAULT_FEED_SETTINGS,
) -> DataFrame:
    """Find URLs whose latest usable text differs from the first, and report what a cache refresh would change."""
    article_version = F.struct(*FETCH_ORDER, "article")
    changed_articles = (
        fetches.filter(raw_word_count() > settings.min_words)
        .groupBy("url")
        .agg(
            F.min(article_version).alias("cached"),
            F.max(article_version).alias("latest"),
        )
        .filter(F.col("cached.article") != F.col("latest.article"))
    )
    summaries = summarize_articles(
        changed_articles.select("url", F.inline(F.array("cached", "latest"))),
        lexicon,
        settings,
    )
    summary_version = F.struct(
        *FETCH_ORDER,
        "summary",
        "reduction",
        F.slice("phrases", 1, settings.n_phrases).alias("phrases"),
    )
    cached, latest = F.col("cached"), F.col("latest")
    is_cached_publishable = is_publishable(cached["reduction"], settings.min_reduction)
    is_latest_publishable = is_publishable(latest["reduction"], settings.min_reduction)
    return (
        summaries.select("url", summary_version.alias("version"))
        .groupBy("url")
        .agg(F.min("version").alias("cached"), F.max("version").alias("latest"))
        .select(
            "url",
            cached["fetch_id"].alias("cached_fetch_id"),
            latest["fetch_id"].alias("latest_fetch_id"),
            (cached["summary"] != latest["summary"]).alias("summary_changed"),
            F.size(F.array_intersect(cached["phrases"], latest["phrases"])).alias(
                "n_shared_phrases"
            ),
            (latest["reduction"] - cached["reduction"]).alias("reduction_change"),
            (is_cached_publishable != is_latest_publishable).alias("decision_changed"),
        )
    )
