"""Match posts to feeds and determine the outcome of each post."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gistmill.cluster.joins import skew_join
from gistmill.cluster.ranking import top_n_per_group
from gistmill.cluster.workspace import materialize
from gistmill.functions import links, times
from gistmill.functions.scores import is_publishable
from gistmill.operators.fetches import (
    FETCH_ORDER,
    get_article_lengths,
    get_fetched_articles,
    raw_word_count,
    summarize_articles,
)
from gistmill.operators.summaries import SUMMARY_COLUMNS, format_reply
from gistmill.settings import DEFAULT_FEED_SETTINGS, FeedSettings

FAILED_OUTCOMES = ("bad_url", "no_page", "no_text")
SKIPPED_OUTCOMES = ("too_short", "low_reduction")
REPLIED = "replied"


def is_link() -> Column:
    """Return whether a post has a URL and is not marked as a text post."""
    return F.isnotnull("url") & ~links.is_self_post(F.col("is_self"))


def deduplicate_posts(submissions: DataFrame, *columns: str) -> DataFrame:
    """Select distinct rows of ``post_id`` and the given columns, since a post may be archived more than once."""
    return submissions.select("post_id", *columns).distinct()


def filter_subreddits(
    posts: DataFrame, subreddits: Sequence[str] = DEFAULT_FEED_SETTINGS.subreddits
) -> DataFrame:
    """Filter posts to the given subreddits. An empty list disables the filter."""
    return posts.filter(F.col("subreddit").isin(*subreddits)) if subreddits else posts


def _channel(subreddit: Column) -> Column:
    return F.concat(F.lit("/"), subreddit)


def explode_subscriptions(feeds: DataFrame) -> DataFrame:
    """Return one row per feed and subscribed ``channel``: a subreddit, or the ``*`` wildcard for all posts."""
    subreddit_channels = F.array_distinct(
        F.array_compact(F.transform("subreddits", _channel))
    )
    channels = F.when(F.size("subreddits") == 0, F.array(F.lit("*"))).otherwise(
        subreddit_channels
    )
    return feeds.withColumn("channel", F.explode(channels)).drop("subreddits")


def explode_post_channels(posts: DataFrame) -> DataFrame:
    """Emit each post under its subreddit's ``channel`` and the wildcard, so it can be equi-joined to feeds."""
    return posts.withColumn(
        "channel",
        F.explode(F.array_compact(F.array(_channel(F.col("subreddit")), F.lit("*")))),
    )


def filter_link_posts(submissions: DataFrame, feeds: DataFrame) -> DataFrame:
    """Join each link post to the feeds that subscribe to its subreddit and do not block its URL."""
    posts = explode_post_channels(
        deduplicate_posts(submissions.filter(is_link()), "subreddit", "url")
    )
    feed_posts = skew_join(
        posts,
        explode_subscriptions(feeds).select("channel", "feed_id", "blocked"),
        ["channel"],
        "inner",
    )
    allowed = feed_posts.filter(~links.is_blocked(F.col("url"), F.col("blocked")))
    return allowed.select("feed_id", "post_id", "subreddit", "url")


def newest_posts(
    submissions: DataFrame,
    feeds: DataFrame,
    interval_seconds: int = times.QUARTER_HOUR,
    lookback_seconds: int = times.HOUR,
) -> DataFrame:
    """List each feed's newest posts from the last ``lookback_seconds``, once every ``interval_seconds``."""
    just_before_creation = F.timestamp_micros(F.unix_micros("created_at") - 1)
    expiry = F.timestamp_micros(
        F.unix_micros("created_at") - 1 + lookback_seconds * times.MICROS_PER_SECOND
    )
    periods = F.sequence(
        times.period_number(just_before_creation, interval_seconds),
        times.period_number(expiry, interval_seconds),
    )
    candidates = (
        deduplicate_posts(
            submissions.filter(F.isnotnull("created_at")), "subreddit", "created_at"
        )
        .withColumn("listed_at", F.explode(F.filter(periods, lambda _, idx: idx > 0)))
        .withColumn(
            "listed_at", times.period_start(F.col("listed_at"), interval_seconds)
        )
    )
    newest_first = [F.desc("created_at"), F.desc("post_id")]
    max_poll_size = max(feeds.agg(F.max("poll_size")).first()[0] or 0, 1)
    # Take the top N per channel before the join so that a burst of posts does not fan out to every feed.
    per_channel = top_n_per_group(
        explode_post_channels(candidates),
        ["channel", "listed_at"],
        newest_first,
        max_poll_size,
    )
    feed_posts = skew_join(
        per_channel,
        explode_subscriptions(feeds).select("channel", "feed_id", "poll_size"),
        ["channel"],
        "inner",
    )
    ranked = top_n_per_group(
        feed_posts, ["feed_id", "listed_at"], newest_first, max_poll_size
    )
    return ranked.filter(F.col("rank") <= F.col("poll_size")).select(
        "feed_id", "listed_at", "rank", "post_id"
    )


def screen_posts(posts: DataFrame, blocklist: Column | Sequence[str]) -> DataFrame:
    """Add an ``outcome`` for self posts and blocked or invalid URLs. It is null for posts that are still pending."""
    outcome = (
        F.when(links.is_self_post(F.col("is_self")), "self_post")
        .when(links.is_blocked(F.col("url"), blocklist), "blocked")
        .when(~links.is_web_url(F.col("url")), "bad_url")
    )
    return posts.withColumn("outcome", outcome)


def screen_entries(entries: DataFrame, feeds: DataFrame) -> DataFrame:
    """Screen each poll entry against its feed's blocklist. Entries from unknown feeds are never blocked."""
    return screen_posts(
        skew_join(entries, feeds, ["feed_id"]), F.col("blocked")
    ).select(*entries.columns, "outcome")


def get_pending_urls(posts: DataFrame) -> DataFrame:
    """Return the distinct URLs of posts that have no outcome yet."""
    return posts.filter(F.col("outcome").isNull()).select("url").distinct()


def apply_length_filter(
    screened: DataFrame,
    lengths: DataFrame,
    settings: FeedSettings = DEFAULT_FEED_SETTINGS,
) -> DataFrame:
    """Set the ``outcome`` of pending posts whose article is missing or too short.

    ``lengths`` must be materialized and have one row per fetched URL.
    """
    word_count = F.col("raw_word_count")
    outcome = (
        F.when(F.col("is_fetched").isNull(), "no_page")
        .when(word_count.isNull(), "no_text")
        .when(word_count <= settings.min_words, "too_short")
    )
    joined = skew_join(screened, lengths.withColumn("is_fetched", F.lit(True)), ["url"])
    return joined.withColumn("outcome", F.coalesce("outcome", outcome)).drop(
        "is_fetched"
    )


def apply_reduction_filter(
    posts: DataFrame, settings: FeedSettings = DEFAULT_FEED_SETTINGS
) -> DataFrame:
    """Set the ``outcome`` of pending posts from their ``reduction``, and null out the summary columns of all others."""
    is_pending = F.col("outcome").isNull()
    outcome = F.when(
        is_publishable(F.col("reduction"), settings.min_reduction), REPLIED
    ).otherwise("low_reduction")
    summary_columns = {
        name: F.when(is_pending, F.col(name))
        for name in SUMMARY_COLUMNS
        if name in posts.columns
    }
    return posts.withColumns(
        {**summary_columns, "outcome": F.coalesce("outcome", outcome)}
    )


def compute_post_outcomes(
    posts: DataFrame,
    fetches: DataFrame,
    lexicon: DataFrame,
    settings: FeedSettings = DEFAULT_FEED_SETTINGS,
    summary_columns: Sequence[str] = SUMMARY_COLUMNS,
) -> DataFrame:
    """Apply all filters to rows with ``url`` and ``is_self``, summarizing each required URL once.

    Adds ``outcome``, ``raw_word_count`` and the ``summary_columns``, which must include
    ``reduction``. Omitting ``phrases`` avoids the cost of ranking them.
    """
    screened = screen_posts(posts, settings.blocked)
    first_usable_id = F.min(
        F.when(F.col("count") > settings.min_words, F.struct(*FETCH_ORDER))
    )["fetch_id"]
    fetches_by_url = fetches.withColumn("count", raw_word_count()).groupBy("url")
    url_stats = materialize(
        fetches_by_url.agg(
            F.max("count").alias("raw_word_count"), first_usable_id.alias("fetch_id")
        )
    )
    pending_fetch_ids = (
        url_stats.join(get_pending_urls(screened), "url", "left_semi")
        .select("fetch_id")
        .dropna()
    )
    pending_articles = get_fetched_articles(
        fetches.join(pending_fetch_ids, "fetch_id", "left_semi"), "url"
    )
    summaries = summarize_articles(pending_articles, lexicon, settings).select(
        "url", *summary_columns
    )
    articles = materialize(url_stats.drop("fetch_id").join(summaries, "url", "left"))
    return apply_reduction_filter(
        apply_length_filter(screened, articles, settings), settings
    )


def get_unusable_posts(
    submissions: DataFrame,
    fetches: DataFrame,
    settings: FeedSettings = DEFAULT_FEED_SETTINGS,
) -> DataFrame:
    """Return the link posts that cannot be summarized because their article is unavailable or too short."""
    screened = screen_posts(
        deduplicate_posts(submissions, "title", "url", "is_self"), settings.blocked
    )
    outcomes = apply_length_filter(
        screened, materialize(get_article_lengths(fetches)), settings
    )
    is_short = F.col("outcome") == "too_short"
    return outcomes.filter(is_short | F.col("outcome").isin(*FAILED_OUTCOMES)).select(
        "post_id",
        "title",
        "url",
        "outcome",
        F.when(is_short, F.col("raw_word_count")).alias("raw_word_count"),
    )


def with_replies(
    outcomes: DataFrame, settings: FeedSettings = DEFAULT_FEED_SETTINGS
) -> DataFrame:
    """Add the formatted reply columns, which are null unless the post passed all filters."""
    is_replied = F.col("outcome") == REPLIED
    return outcomes.withColumns(
        {
            name: F.when(is_replied, column)
            for name, column in format_reply(settings).items()
        }
    )


def quarantine_errors(outcomes: DataFrame) -> DataFrame:
    """Return the posts whose article could not be retrieved, with ``outcome`` renamed to ``reason``."""
    return outcomes.filter(F.col("outcome").isin(*FAILED_OUTCOMES)).withColumnRenamed(
        "outcome", "reason"
    )


def get_skipped_posts(outcomes: DataFrame) -> DataFrame:
    """Return the posts skipped for a short article or low reduction, with ``outcome`` renamed to ``reason``."""
    return outcomes.filter(F.col("outcome").isin(*SKIPPED_OUTCOMES)).withColumnRenamed(
        "outcome", "reason"
    )
