"""Streaming feed job that turns polls into replies, skipped posts and failures. It does not send the replies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gistmill.cluster.joins import skew_join
from gistmill.cluster.workspace import materialize
from gistmill.operators import posts
from gistmill.operators.annotation import Annotator
from gistmill.operators.polls import filter_successful_polls, apply_watch_filter
from gistmill.settings import DEFAULT_FEED_SETTINGS, FeedSettings, WatchSettings
from gistmill.sources.batch_log import BatchLog
from gistmill.sources.schemas import SUMMARY_SCHEMA
from gistmill.streaming.fetch_index import FetchIndex
from gistmill.streaming.polls import ENTRY_SCHEMA, process_poll_batch
from gistmill.streaming.runner import start_foreach_batch

REPLY_SCHEMA = (
    "percent_less string, quote_block string, phrase_line string, body string"
)


class FeedJob:
    """Generates replies for new link posts in a stream of polls, summarizing each URL once.

    Args:
        folder: Base directory for the job's checkpoint and tables.
        feeds: Per-feed settings.
        fetch_log_path: Path to the extraction service's log. Its files may be added to or rewritten.
        annotator: The tagger's lexicon, or a trained annotator.
        settings: Filter thresholds and summarizer settings.
        watch: If set, polls are first filtered to the newest posts of the watched subreddits.

    Attributes:
        outcomes: The processing outcome of every new entry.
        outbox: One rendered reply per entry that passed all filters.
        skipped: Entries whose article was too short or whose summary had too low a reduction.
        quarantine: Entries whose article could not be retrieved.
        cache: Cached summaries of all URLs needed so far.
    """

    def __init__(
        self,
        folder: str,
        feeds: DataFrame,
        fetch_log_path: str,
        annotator: Annotator,
        settings: FeedSettings = DEFAULT_FEED_SETTINGS,
        watch: WatchSettings | None = None,
    ):
        spark = feeds.sparkSession

        def create_log(name: str, extra_schema: str) -> BatchLog:
            return BatchLog(
                spark, f"{folder}/{name}", f"{ENTRY_SCHEMA}, {extra_schema}"
            )

        self.folder = folder
        self.outcomes = create_log(
            "outcomes",
            f"title string, outcome string, raw_word_count int, {SUMMARY_SCHEMA}",
        )
        self.outbox = create_log("outbox", REPLY_SCHEMA)
        self.skipped = create_log(
            "skipped",
            "title string, reason string, raw_word_count int, reduction double",
        )
        self.quarantine = create_log("quarantine", "title string, reason string")
        self._index = FetchIndex(spark, folder, annotator, settings)
        self.cache = self._index.cache
        self._feeds = feeds
        self._fetch_log = fetch_log_path
        self._settings = settings
        self._watch = watch

    def start(
        self, polls: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the job on a stream that delivers each feed's polls in order."""
        return start_foreach_batch(polls, self.handle, self.folder, trigger_interval)

    def report(self) -> DataFrame:
        """Return every processed entry with its outcome and its summary, if any."""
        outcomes = self.outcomes.read().withColumn(
            "top_phrases", F.slice("phrases", 1, self._settings.n_phrases)
        )
        return outcomes.drop("title", "raw_word_count", "reduction", "phrases")

    def handle(self, polls: DataFrame, batch_id: int) -> None:
        """Process one micro-batch idempotently."""
        polls = apply_watch_filter(polls, self._watch) if self._watch else polls
        entries = process_poll_batch(
            filter_successful_polls(polls, "title", "url", "is_self"),
            batch_id,
            self.folder,
        )
        screened_posts = materialize(posts.screen_entries(entries, self._feeds))
        if screened_posts.isEmpty():
            return
        self._index.catch_up(self._fetch_log)
        outcomes = self.outcomes.write(self._index.judge(screened_posts), batch_id)
        self.write_replies(outcomes, batch_id)
        self.write_skipped(outcomes, batch_id)
        self.quarantine.write(posts.quarantine_errors(outcomes), batch_id)

    def write_replies(self, outcomes: DataFrame, batch_id: int) -> None:
        """Render a batch's replies and write them to the outbox."""
        replied = outcomes.filter(F.col("outcome") == posts.REPLIED)
        self.outbox.write(posts.with_replies(replied, self._settings), batch_id)

    def write_skipped(self, outcomes: DataFrame, batch_id: int) -> None:
        """Write a batch's filtered-out entries to the skipped table."""
        self.skipped.write(posts.get_skipped_posts(outcomes), batch_id)

    def compact(self) -> None:
        """Compact the small files of all tables. Call between batches; safe to interrupt and retry."""
        for table in (
            self._index.entries,
            self.cache.table,
            self.outcomes,
            self.outbox,
            self.skipped,
            self.quarantine,
        ):
            table.compact()

    def inventory(self) -> DataFrame:
        """Return counts and summary token totals per feed and outcome for the outbox, skipped and quarantine tables."""
        columns = ["feed_id", "poll_seq", "url", F.col("reason").alias("outcome")]
        replies = (
            self.outbox.read()
            .withColumn("reason", F.lit(posts.REPLIED))
            .select(columns)
        )
        entries = replies.union(self.skipped.read().select(columns)).union(
            self.quarantine.read().select(columns)
        )
        token_count = F.when(
            F.col("outcome").isin("low_reduction", posts.REPLIED),
            F.col("summ_word_count"),
        )
        return (
            skew_join(
                entries, self.cache.read().select("url", "summ_word_count"), ["url"]
            )
            .groupBy("feed_id", "outcome")
            .agg(
                F.count("*").alias("n_entries"),
                F.count_distinct("url").alias("n_urls"),
                F.max("poll_seq").alias("last_seq"),
                F.sum(token_count).alias("summ_tokens"),
            )
        )
