"""Batch jobs over forum posts and feed polls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gistmill.analytics import feeds
from gistmill.cluster.partitioning import repartition_if_small
from gistmill.cluster.workspace import materialize, create_temp_dir
from gistmill.functions.times import utc_day
from gistmill.operators import polls, posts
from gistmill.operators.summaries import REPLY_COLUMNS
from gistmill.settings import DEFAULT_FEED_SETTINGS, FeedSettings
from gistmill.sources.payloads import PollIngestor
from gistmill.sources.tables import read_table, read_tables, overwrite_table


def ingest_poll_payloads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest valid raw poll payloads, quarantine invalid ones, and return the status of each payload."""
    ingestor = PollIngestor(spark, output_dir or create_temp_dir(spark, "poll-ingest"))
    ingestor.load(
        repartition_if_small(read_table(spark, data_dir, "poll_payloads"), "payload_id")
    )
    return ingestor.ledger.read()


def filter_subreddits(
    spark: SparkSession, data_dir: str, settings: FeedSettings = DEFAULT_FEED_SETTINGS
) -> DataFrame:
    """Return deduplicated archived posts from the configured subreddits."""
    filtered_df = posts.filter_subreddits(
        read_table(spark, data_dir, "submissions"), settings.subreddits
    )
    return posts.deduplicate_posts(
        filtered_df, "subreddit", "title", "url", "is_self", "created_at"
    )


def filter_link_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived link posts that pass each feed's subreddit and blocklist filters."""
    return posts.filter_link_posts(
        *read_tables(spark, data_dir, "submissions", "feeds")
    )


def newest_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each feed's listing from the archive at 15-minute intervals."""
    return posts.newest_posts(*read_tables(spark, data_dir, "submissions", "feeds"))


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posts in each stored poll that are new since the feed's previous poll."""
    return polls.snapshot_diff(read_table(spark, data_dir, "feed_polls"))


def post_listing_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run of consecutive polls in which a post was listed in a feed, including reappearances."""
    return polls.post_listing_spells(read_table(spark, data_dir, "feed_polls"))


def quarantine_posts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: FeedSettings = DEFAULT_FEED_SETTINGS,
) -> DataFrame:
    """Route link posts that cannot be summarized to the ``skipped`` and ``quarantine`` tables."""
    output_root = output_dir or create_temp_dir(spark, "unusable-posts")
    submissions_df, fetches_df = read_tables(
        spark, data_dir, "submissions", "article_fetches"
    )
    unusable_df = materialize(
        posts.get_unusable_posts(submissions_df, fetches_df, settings)
    )
    overwrite_table(posts.get_skipped_posts(unusable_df), f"{output_root}/skipped")
    overwrite_table(
        posts.quarantine_errors(unusable_df).drop("raw_word_count"),
        f"{output_root}/quarantine",
    )
    return unusable_df.withColumnRenamed("outcome", "reason")


def summarize_post_archive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: FeedSettings = DEFAULT_FEED_SETTINGS,
) -> DataFrame:
    """Backfill ``replies``, ``skipped`` and ``quarantine`` from the archive using the same rules as the feed job."""
    output_root = output_dir or create_temp_dir(spark, "post-archive")
    archive_df = filter_subreddits(spark, data_dir, settings)
    outcomes_df = posts.compute_post_outcomes(
        archive_df,
        *read_tables(spark, data_dir, "article_fetches", "lexicon"),
        settings,
    )
    processed_df = materialize(
        posts.with_replies(outcomes_df, settings).drop("summary", "phrases")
    )

    post_cols = ["post_id", "title", "url"]
    output_tables = {
        "replies": processed_df.filter(F.isnotnull("body")).select(
            *post_cols, *REPLY_COLUMNS
        ),
        "skipped": posts.get_skipped_posts(processed_df).select(
            *post_cols, "reason", "raw_word_count", "reduction"
        ),
        "quarantine": posts.quarantine_errors(processed_df).select(
            *post_cols, "reason"
        ),
    }
    for table_name, df in output_tables.items():
        overwrite_table(df, f"{output_root}/{table_name}")
    post_day = utc_day(F.col("created_at")).alias("post_day")
    return processed_df.select(
        "post_id", post_day, "url", "outcome", "reduction", "quote_block", "phrase_line"
    )


def poll_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the posts missed by each feed's polls."""
    return feeds.compute_poll_coverage(
        *read_tables(spark, data_dir, "feeds", "feed_polls", "submissions")
    )


def cache_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily hit rate of the summary cache."""
    return feeds.compute_cache_hit_rates(
        *read_tables(spark, data_dir, "feed_polls", "feeds", "article_fetches")
    )


def host_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the link-to-reply funnel per host to help tune the blocklist."""
    return feeds.compute_host_funnel(
        *read_tables(spark, data_dir, "submissions", "article_fetches", "lexicon")
    )


def subreddit_top_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top key phrases of the articles linked in each subreddit."""
    return feeds.get_subreddit_top_phrases(
        *read_tables(spark, data_dir, "submissions", "article_fetches", "lexicon")
    )


def approx_cache_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the growth over time of a cache holding every linked URL."""
    return feeds.estimate_cache_size(read_table(spark, data_dir, "submissions"))
