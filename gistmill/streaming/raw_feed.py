"""Streaming feed job that turns raw poll payloads and web pages into replies. It does not send the replies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gistmill.cluster.joins import skew_join
from gistmill.cluster.partitioning import repartition_if_small
from gistmill.cluster.workspace import materialize
from gistmill.operators import posts
from gistmill.operators.annotation import Annotator
from gistmill.operators.pages import to_fetch_log
from gistmill.operators.polls import drop_out_of_order_polls, filter_successful_polls
from gistmill.operators.summaries import REPLY_COLUMNS
from gistmill.settings import DEFAULT_FEED_SETTINGS, FeedSettings
from gistmill.sources.batch_log import BatchLog, url_bucket
from gistmill.sources.payloads import PollIngestor
from gistmill.streaming.feed import REPLY_SCHEMA
from gistmill.streaming.fetch_index import FetchIndex
from gistmill.streaming.polls import ENTRY_SCHEMA, process_poll_batch
from gistmill.streaming.runner import start_foreach_batch

_ENTRY_KEY_COLUMNS = ["feed_id", "poll_seq", "pos"]
_PENDING_OUTCOMES = ("no_page", "no_text", "too_short")


class RawFeedJob:
    """Generates a reply for each new link post once a usable page for its URL arrives, however late.

    For each URL, the usable page with the lowest ``page_id`` is summarized. Both streams must
    deliver their rows in ID order, but either stream may lag behind the other.

    Attributes:
        ingest: The accepted polls, the rejected payloads and the status of every payload.
        outbox: One rendered reply per entry that passed all filters.
        cache: Cached summaries of all URLs needed so far.
    """

    def __init__(
        self,
        folder: str,
        feeds: DataFrame,
        annotator: Annotator,
        settings: FeedSettings = DEFAULT_FEED_SETTINGS,
    ):
        spark = feeds.sparkSession
        self.ingest = PollIngestor(spark, folder)
        self.outbox = BatchLog(
            spark, f"{folder}/outbox", f"{ENTRY_SCHEMA}, {REPLY_SCHEMA}"
        )
        self._index = FetchIndex(spark, folder, annotator, settings)
        self.cache = self._index.cache
        outcome_schema = (
            f"{ENTRY_SCHEMA}, outcome string, page_id bigint, {REPLY_SCHEMA}"
        )
        self._outcomes = BatchLog(
            spark,
            f"{folder}/outcomes",
            outcome_schema,
            url_bucket(settings.url_buckets),
        )
        self._folder = folder
        self._feeds = feeds
        self._settings = settings

    def start(
        self, payloads: DataFrame, pages: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the job on a stream of poll payloads and a stream of stored pages."""
        return start_foreach_batch(
            payloads.unionByName(pages, allowMissingColumns=True),
            self.handle,
            self._folder,
            trigger_interval,
        )

    def report(self) -> DataFrame:
        """Return every entry with its latest outcome, the summarized page's ID and the reply."""
        return self._outcomes.latest(_ENTRY_KEY_COLUMNS)

    def waiting(self) -> DataFrame:
        """Return the entries still waiting for a usable page, with the ``reason`` each is pending."""
        pending = self.report().filter(F.col("outcome").isin(*_PENDING_OUTCOMES))
        return pending.select(
            *_ENTRY_KEY_COLUMNS, "url", F.col("outcome").alias("reason")
        )

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of payloads and pages idempotently."""
        pages = repartition_if_small(
            batch_df.filter(F.isnotnull("page_id")).select("page_id", "url", "html"),
            "page_id",
        )
        self._index.add(
            to_fetch_log(pages.withColumn("fetched_at", F.lit(None).cast("timestamp"))),
            batch_id,
        )
        self._outcomes.tidy()

        payloads = batch_df.filter(F.isnotnull("payload_id")).select(
            "payload_id", "landed_at", "payload"
        )
        self.ingest.load(payloads)
        polls = materialize(
            filter_successful_polls(self.ingest.accepted(payloads), "url", "is_self")
        )
        entries = process_poll_batch(
            drop_out_of_order_polls(polls, "payload_id"), batch_id, self._folder
        )
        new_posts = posts.screen_entries(entries, self._feeds).drop("is_self")
        screened_posts = materialize(
            new_posts.unionByName(
                self._woken_by(pages, batch_id), allowMissingColumns=True
            )
        )
        if screened_posts.isEmpty():
            return
        results = posts.with_replies(self._index.judge(screened_posts), self._settings)
        page_id = F.when(F.isnotnull("doc_word_count"), F.col("fetch_id"))
        outcomes = self._outcomes.write(
            results.withColumn("page_id", page_id), batch_id
        )
        self.outbox.write(outcomes.dropna(subset=REPLY_COLUMNS), batch_id)

    def _woken_by(self, pages: DataFrame, batch_id: int) -> DataFrame:
        urls = materialize(pages.select("url").distinct())
        previous_outcomes = self._outcomes.latest(
            _ENTRY_KEY_COLUMNS, batch_id, self._outcomes.parts_of(urls)
        )
        pending = previous_outcomes.filter(
            F.col("outcome").isin(*_PENDING_OUTCOMES)
        ).select(*_ENTRY_KEY_COLUMNS, "post_id", "url")
        return skew_join(pending, urls, ["url"], "left_semi")
