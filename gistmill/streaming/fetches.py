"""Summarize a stream of fetched articles using an incrementally built summary cache."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gistmill.cluster.joins import skew_join
from gistmill.cluster.ranking import top_n_per_group
from gistmill.cluster.workspace import materialize
from gistmill.operators.fetches import raw_word_count
from gistmill.operators.summary_tables import SummaryCache
from gistmill.settings import DEFAULT_FEED_SETTINGS, FeedSettings
from gistmill.sources.batch_log import BatchLog, url_bucket
from gistmill.streaming.runner import start_foreach_batch


class FetchSummaryJob:
    """Writes one result per fetch. A URL's first usable text to arrive is a cache miss; later ones are hits."""

    def __init__(
        self,
        folder: str,
        lexicon: DataFrame,
        settings: FeedSettings = DEFAULT_FEED_SETTINGS,
    ):
        self.cache = SummaryCache(f"{folder}/summary_cache", lexicon, settings)
        self.answers = BatchLog(
            lexicon.sparkSession,
            f"{folder}/answers",
            "fetch_id bigint, status string, source_fetch_id bigint, reduction double, summary array<string>",
        )
        self._seen = BatchLog(
            lexicon.sparkSession,
            f"{folder}/seen",
            "fetch_id bigint, url string",
            url_bucket(settings.url_buckets),
        )
        self._folder = folder
        self._settings = settings

    def start(
        self, fetches: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the job on a stream of fetches."""
        return start_foreach_batch(fetches, self.handle, self._folder, trigger_interval)

    def handle(self, fetches: DataFrame, batch_id: int) -> None:
        """Process one micro-batch."""
        word_count = F.col("raw_word_count")
        is_usable = word_count > self._settings.min_words
        with_word_counts = fetches.withColumn("raw_word_count", raw_word_count())
        requests = materialize(
            with_word_counts.select("fetch_id", "url", word_count).distinct()
        )
        urls = requests.filter(is_usable).select("url").distinct()
        buckets = self.cache.table.parts_of(urls)
        self.cache.add(
            self.cache.misses(
                top_n_per_group(
                    with_word_counts.filter(is_usable), ["url"], ["fetch_id"], 1
                ),
                buckets,
            )
        )
        cached = self.cache.read(buckets).join(urls, "url", "left_semi")
        summaries = materialize(
            cached.select(
                "url",
                F.col("fetch_id").alias("source_fetch_id"),
                "reduction",
                "summary",
            )
        )
        self._seen.tidy()
        processed_ids = self._seen.read(
            before=batch_id, parts=self._seen.parts_of(requests)
        ).select("fetch_id")
        status = (
            F.when(word_count.isNull(), "no_text")
            .when(~is_usable, "too_short")
            .when(F.col("source_fetch_id") == F.col("fetch_id"), "miss")
            .otherwise("hit")
        )
        summary_columns = {
            name: F.when(is_usable, F.col(name))
            for name in ("source_fetch_id", "reduction", "summary")
        }
        results = skew_join(
            requests.join(processed_ids, "fetch_id", "left_anti"), summaries, ["url"]
        )
        self.answers.write(
            results.withColumns({"status": status, **summary_columns}), batch_id
        )
        self._seen.write(requests, batch_id)
