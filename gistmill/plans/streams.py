"""Streaming jobs that replay stored tables in several slices, restarting the query after each slice."""

from __future__ import annotations

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gistmill.cluster.partitioning import choose_partition_count
from gistmill.cluster.session import configured
from gistmill.cluster.workspace import create_temp_dir
from gistmill.learning.annotator import LearnedAnnotator
from gistmill.settings import WatchSettings
from gistmill.sources.batch_log import BatchLog
from gistmill.sources.schemas import TABLE_SCHEMAS
from gistmill.sources.tables import (
    split_by_range,
    read_annotated_docs,
    read_table,
    read_tables,
    table_path,
)
from gistmill.streaming.feed import FeedJob
from gistmill.streaming.fetches import FetchSummaryJob
from gistmill.streaming.intake import LinkIntakeJob
from gistmill.streaming.matching import PostFetchMatchJob
from gistmill.streaming.phrase_counts import PhraseCountsJob
from gistmill.streaming.polls import NewPostsJob
from gistmill.streaming.raw_feed import RawFeedJob
from gistmill.streaming.replay import NUM_REPLAY_SLICES, TableReplay, run_replay
from gistmill.streaming.runner import start_foreach_batch

FAILING_BATCH_ID = 1
INJECTED_FAILURE_MESSAGE = (
    "planned failure after a batch was written and before it was committed"
)


def _create_feed_job(
    spark: SparkSession, data_dir: str, root: str, watch: WatchSettings | None = None
) -> FeedJob:
    feeds, lexicon = read_tables(spark, data_dir, "feeds", "lexicon")
    return FeedJob(
        root, feeds, table_path(data_dir, "article_fetches"), lexicon, watch=watch
    )


def new_posts_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the polls in arrival order and return their new posts."""
    root = output_dir or create_temp_dir(spark, "new-posts")
    job = NewPostsJob(spark, root)
    run_replay(
        job.start,
        TableReplay(spark, data_dir, "feed_polls", F.unix_micros("landed_at"), root),
    )
    return job.entries.read()


def summarize_feed_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the feed job over all polls and return the outcome of each new entry."""
    root = output_dir or create_temp_dir(spark, "feed")
    job = _create_feed_job(spark, data_dir, root)
    run_replay(
        job.start, TableReplay(spark, data_dir, "feed_polls", F.col("poll_seq"), root)
    )
    return job.report()


def summarize_feed_learned_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the feed job with a trained annotator, training it first if no saved model exists."""
    root = output_dir or create_temp_dir(spark, "learned-feed")
    if not LearnedAnnotator.is_stored(spark, f"{root}/annotator"):
        LearnedAnnotator.train(
            read_annotated_docs(spark, data_dir), f"{root}/annotator"
        )
    annotator = LearnedAnnotator.load(spark, f"{root}/annotator")
    job = FeedJob(
        root,
        read_table(spark, data_dir, "feeds"),
        table_path(data_dir, "article_fetches"),
        annotator,
    )
    run_replay(
        job.start, TableReplay(spark, data_dir, "feed_polls", F.col("poll_seq"), root)
    )
    return job.report()


def watch_communities_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    watch: WatchSettings = WatchSettings(),
) -> DataFrame:
    """Run the feed job on each poll's newest posts from the watched subreddits within the look-back window."""
    root = output_dir or create_temp_dir(spark, "watched-feed")
    job = _create_feed_job(spark, data_dir, root, watch)
    run_replay(
        job.start, TableReplay(spark, data_dir, "feed_polls", F.col("poll_seq"), root)
    )
    return job.report()


def summarize_raw_feed_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Generate replies from raw poll payloads and pages, handling each link post as soon as its page arrives."""
    root = output_dir or create_temp_dir(spark, "raw-feed")
    job = RawFeedJob(root, *read_tables(spark, data_dir, "feeds", "lexicon"))
    run_replay(
        job.start,
        TableReplay(spark, data_dir, "poll_payloads", F.col("payload_id"), root),
        TableReplay(spark, data_dir, "stored_pages", F.col("page_id"), root),
    )
    return job.report()


def compact_feed_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the feed job with compaction and return its table inventory.

    The fetch log and the job's tables are compacted before and after the last batch.
    """
    root = output_dir or create_temp_dir(spark, "compacted-feed")
    feeds, lexicon, fetches = read_tables(
        spark, data_dir, "feeds", "lexicon", "article_fetches"
    )
    fetch_log = BatchLog(
        spark, f"{root}/article_fetches", TABLE_SCHEMAS["article_fetches"]
    )
    for batch_id, batch_df in enumerate(
        split_by_range(fetches, F.col("fetch_id"), NUM_REPLAY_SLICES)
    ):
        fetch_log.write(batch_df, batch_id)
    job = FeedJob(root, feeds, fetch_log.path, lexicon)
    poll_replay = TableReplay(spark, data_dir, "feed_polls", F.col("poll_seq"), root)
    while poll_replay.pending:
        job.start(poll_replay.deliver()).awaitTermination()
        if len(poll_replay.pending) <= 1:
            fetch_log.compact()
            job.compact()
    return job.inventory()


def reply_outbox_restart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Test failure recovery: inject a failure into the feed job, restart it, and return its outbox.

    The failure occurs after a batch has written all its output but before Spark commits it, so
    the restarted job reprocesses that batch.
    """
    root = output_dir or create_temp_dir(spark, "feed-drill")
    poll_replay = TableReplay(spark, data_dir, "feed_polls", F.col("poll_seq"), root)
    failing_job = _create_feed_job(spark, data_dir, root)

    def process_batch_with_failure(batch_df: DataFrame, batch_id: int) -> None:
        failing_job.handle(batch_df, batch_id)
        if batch_id == FAILING_BATCH_ID:
            raise InterruptedError(INJECTED_FAILURE_MESSAGE)

    try:
        run_replay(
            lambda stream: start_foreach_batch(
                stream, process_batch_with_failure, root
            ),
            poll_replay,
        )
    except StreamingQueryException as error:
        if INJECTED_FAILURE_MESSAGE not in str(error):
            raise
    restarted_job = _create_feed_job(spark, data_dir, root)
    run_replay(restarted_job.start, poll_replay)
    return restarted_job.outbox.read()


def summarize_fetch_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Look up the result for each fetch in an incrementally updated summary cache."""
    root = output_dir or create_temp_dir(spark, "fetch-answers")
    job = FetchSummaryJob(root, read_table(spark, data_dir, "lexicon"))
    run_replay(
        job.start,
        TableReplay(spark, data_dir, "article_fetches", F.col("fetch_id"), root),
    )
    return job.answers.read()


def phrase_counts_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count documents and sites per day and key phrase, updating the counts as documents arrive."""
    root = output_dir or create_temp_dir(spark, "phrase-counts")
    job = PhraseCountsJob(spark, root)
    run_replay(
        job.start,
        TableReplay(
            spark, data_dir, "annotated_docs", F.unix_micros("landed_at"), root
        ),
    )
    return job.counts.read()


def link_intake_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count posts, links and distinct URLs per subreddit over a one-hour sliding window."""
    root = output_dir or create_temp_dir(spark, "link-intake")
    job = LinkIntakeJob(spark, root)
    # Every micro-batch commits every state store partition, so use few partitions for a small input.
    num_partitions = choose_partition_count(read_table(spark, data_dir, "submissions"))
    with configured(spark, {"spark.sql.shuffle.partitions": str(num_partitions)}):
        run_replay(
            job.start,
            TableReplay(
                spark, data_dir, "submissions", F.unix_micros("landed_at"), root
            ),
        )
    return job.counts()


def post_fetch_match_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join link posts to article fetches, reporting the fetch latency and the posts with no match in time."""
    root = output_dir or create_temp_dir(spark, "post-fetch-match")
    job = PostFetchMatchJob(spark, root)
    run_replay(
        job.start,
        TableReplay(spark, data_dir, "submissions", F.unix_micros("landed_at"), root),
        TableReplay(spark, data_dir, "article_fetches", F.col("fetch_id"), root),
    )
    return job.matches()
