"""Operational reports for the feed job: poll coverage, cache usage, and host and subreddit breakdowns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gistmill.cluster.joins import skew_join
from gistmill.cluster.ranking import top_n_per_group
from gistmill.cluster.workspace import materialize
from gistmill.functions import links, times
from gistmill.operators import posts
from gistmill.operators.fetches import raw_word_count
from gistmill.operators.phrases import phrases_to_tags
from gistmill.operators.polls import (
    is_successful,
    find_new_entries,
    filter_successful_polls,
)
from gistmill.settings import DEFAULT_FEED_SETTINGS, FeedSettings

# 2^16 HyperLogLog registers give a relative error of about 0.4%.
HLL_LG_CONFIG_K = 16


def _get_posts_in_poll_window(
    submissions: DataFrame, polls: DataFrame, feeds: DataFrame, window_seconds: int
) -> DataFrame:
    """Return ``feed_id`` and ``post_id`` for posts created at most ``window_seconds`` before a subscribed feed's poll.

    With time bucketed into periods of that length, only two polls matter for a post: the last in its own
    period and the first in the next. Each post therefore joins to one row per feed instead of to every poll.
    """
    polled_at = F.col("polled_at")
    poll_period = times.period_number(polled_at, window_seconds)
    poll_bounds = (
        polls.select(
            "feed_id",
            polled_at,
            F.posexplode(F.array(poll_period, poll_period - 1)).alias(
                "periods_ahead", "period"
            ),
        )
        .groupBy("feed_id", "period")
        .agg(
            F.max(F.when(F.col("periods_ahead") == 0, polled_at)).alias("last_poll"),
            F.min(F.when(F.col("periods_ahead") == 1, polled_at)).alias("next_poll"),
        )
    )
    channel_polls = skew_join(
        poll_bounds,
        posts.explode_subscriptions(feeds).select("feed_id", "channel"),
        ["feed_id"],
        "inner",
    )
    created_at = F.col("created_at")
    bucketed_posts = submissions.select(
        "post_id",
        "subreddit",
        created_at,
        times.period_number(created_at, window_seconds).alias("period"),
    )
    is_in_window = (F.col("last_poll") >= created_at) | (
        times.seconds_between(created_at, F.col("next_poll")) <= window_seconds
    )
    channel_posts = posts.explode_post_channels(
        bucketed_posts.filter(F.isnotnull("period"))
    )
    posts_with_polls = skew_join(
        channel_posts, materialize(channel_polls), ["channel", "period"], "inner"
    )
    return posts_with_polls.filter(is_in_window).select("feed_id", "post_id")


def compute_poll_coverage(
    feeds: DataFrame, polls: DataFrame, submissions: DataFrame, window_seconds: int = 60
) -> DataFrame:
    """Count, per feed, the polls that reached ``poll_size`` and the posts missed while polling was active."""
    polls = polls.filter(is_successful())
    poll_sizes = polls.select(
        "feed_id", "poll_seq", F.size("posts.post_id").alias("n_listed")
    ).distinct()
    poll_counts = (
        skew_join(
            poll_sizes, feeds.select("feed_id", "poll_size"), ["feed_id"], "inner"
        )
        .groupBy("feed_id")
        .agg(
            F.count("*").alias("n_polls"),
            F.count_if(F.col("n_listed") >= F.col("poll_size")).alias("n_full"),
        )
    )
    polled_posts = polls.select(
        "feed_id",
        F.explode("posts.post_id").alias("post_id"),
        F.lit(False).alias("is_due"),
    )
    miss_counts = (
        _get_posts_in_poll_window(submissions, polls, feeds, window_seconds)
        .withColumn("is_due", F.lit(True))
        .unionByName(polled_posts)
        .groupBy("feed_id", "post_id")
        .agg(
            F.bool_or("is_due").alias("is_due"), F.bool_and("is_due").alias("is_missed")
        )
        .groupBy("feed_id")
        .agg(
            F.count_if("is_due").alias("n_due"),
            F.count_if("is_missed").alias("n_missed"),
        )
    )
    coverage = (
        feeds.select("feed_id")
        .join(poll_counts, "feed_id", "left")
        .join(miss_counts, "feed_id", "left")
        .fillna(0)
    )
    return coverage.withColumn("miss_rate", F.try_divide("n_missed", "n_due"))


def compute_cache_hit_rates(
    polls: DataFrame,
    feeds: DataFrame,
    fetches: DataFrame,
    settings: FeedSettings = DEFAULT_FEED_SETTINGS,
) -> DataFrame:
    """Compute the feed job's daily summary requests, cache hits, cache misses and hit rate."""
    entries = find_new_entries(
        filter_successful_polls(polls.drop("landed_at"), "url", "is_self")
    )
    usable_urls = (
        fetches.filter(raw_word_count() > settings.min_words).select("url").distinct()
    )
    n_hits = F.col("n_requests") - F.col("n_misses")
    return (
        posts.screen_entries(entries, feeds)
        .filter(F.col("outcome").isNull())
        .groupBy("url", times.utc_day(F.col("polled_at")).alias("poll_day"))
        .count()
        .join(usable_urls, "url", "left_semi")
        .withColumn(
            "is_first",
            F.col("poll_day") == F.min("poll_day").over(Window.partitionBy("url")),
        )
        .groupBy("poll_day")
        .agg(
            F.sum("count").alias("n_requests"),
            F.count("*").alias("n_urls"),
            F.count_if("is_first").alias("n_misses"),
        )
        .withColumns({"n_hits": n_hits, "hit_rate": n_hits / F.col("n_requests")})
    )


def _count_link_posts(submissions: DataFrame, *group_cols: str) -> DataFrame:
    """Count link posts by ``url`` and ``group_cols``. Posts in a group share an outcome, so one row represents them."""
    is_web_link = posts.is_link() & links.is_web_url(F.col("url"))
    link_posts = posts.deduplicate_posts(
        submissions.filter(is_web_link), "url", *group_cols
    )
    counts = link_posts.groupBy("url", *group_cols).agg(F.count("*").alias("n_posts"))
    return materialize(counts).withColumn("is_self", F.lit(False))


def compute_host_funnel(
    submissions: DataFrame,
    fetches: DataFrame,
    lexicon: DataFrame,
    settings: FeedSettings = DEFAULT_FEED_SETTINGS,
) -> DataFrame:
    """Count, per linked host, the posts that get a reply and the posts dropped by each filter."""
    outcome_groups = {
        "n_blocked": ["blocked"],
        "n_failed": ["no_page", "no_text"],
        "n_too_short": ["too_short"],
        "n_low_reduction": ["low_reduction"],
        "n_replied": [posts.REPLIED],
    }
    outcome_aggs = [
        F.sum(
            F.when(F.col("outcome").isin(outcomes), F.col("n_posts")).otherwise(0)
        ).alias(name)
        for name, outcomes in outcome_groups.items()
    ]
    return (
        posts.compute_post_outcomes(
            _count_link_posts(submissions), fetches, lexicon, settings, ["reduction"]
        )
        .groupBy(links.url_host(F.col("url")).alias("host"))
        .agg(
            F.sum("n_posts").alias("n_posts"),
            F.count("*").alias("n_urls"),
            *outcome_aggs,
        )
        .withColumn("reply_rate", F.col("n_replied") / F.col("n_posts"))
    )


def get_subreddit_top_phrases(
    submissions: DataFrame,
    fetches: DataFrame,
    lexicon: DataFrame,
    n_phrases: int = 10,
    settings: FeedSettings = DEFAULT_FEED_SETTINGS,
) -> DataFrame:
    """Return each subreddit's most frequent tags among the linked articles that got a reply."""
    link_counts = _count_link_posts(
        submissions.filter(F.isnotnull("subreddit")), "subreddit"
    )
    phrase_counts = (
        posts.compute_post_outcomes(
            link_counts, fetches, lexicon, settings, ["reduction", "phrases"]
        )
        .filter(F.col("outcome") == posts.REPLIED)
        .withColumn(
            "phrase", F.explode(phrases_to_tags(F.col("phrases"), settings.n_phrases))
        )
        .groupBy("subreddit", "phrase")
        .agg(F.count("*").alias("n_urls"), F.sum("n_posts").alias("n_posts"))
    )
    top_phrases = top_n_per_group(
        phrase_counts,
        ["subreddit"],
        [F.desc("n_urls"), F.desc("n_posts"), "phrase"],
        n_phrases,
    )
    return top_phrases.select("subreddit", "rank", "phrase", "n_urls", "n_posts")


def estimate_cache_size(submissions: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct linked URLs. The cumulative window reads only one HLL sketch per day."""
    link_posts = submissions.filter(posts.is_link() & F.isnotnull("created_at"))
    # Hash first so that empty URLs are counted; the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("url"), HLL_LG_CONFIG_K).alias("urls")
    cumulative_sketch = F.hll_union_agg("urls").over(Window.orderBy("post_day"))
    daily_sketches = link_posts.groupBy(
        times.utc_day(F.col("created_at")).alias("post_day")
    ).agg(sketch)
    return daily_sketches.select(
        "post_day",
        F.hll_sketch_estimate("urls").alias("day_urls"),
        F.hll_sketch_estimate(cumulative_sketch).alias("total_urls"),
    )
