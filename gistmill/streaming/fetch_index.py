"""Index of fetched URLs, partitioned by URL bucket so that a micro-batch reads only the partitions it needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gistmill.cluster.joins import semi_join, skew_join
from gistmill.cluster.workspace import materialize
from gistmill.operators import posts
from gistmill.operators.annotation import Annotator
from gistmill.operators.fetches import FETCH_ORDER, raw_word_count
from gistmill.operators.summary_tables import SummaryCache
from gistmill.settings import FeedSettings
from gistmill.sources.batch_log import BatchLog, url_bucket
from gistmill.sources.schemas import TABLE_SCHEMAS
from gistmill.streaming.runner import start_foreach_batch

_ENTRY_SCHEMA = "url string, raw_word_count int, usable struct<fetched_at: timestamp, fetch_id: bigint, article: string>"


def _merge_entries_by_url(entries: DataFrame) -> DataFrame:
    """Aggregate entries to one row per URL. Duplicate fetches do not affect the result."""
    agg_exprs = [
        (F.min if name == "usable" else F.max)(name).alias(name)
        for name in entries.drop("url").columns
    ]
    return entries.groupBy("url").agg(*agg_exprs)


class FetchIndex:
    """Tracks each URL's maximum word count and earliest usable fetch, along with a ``cache`` of summaries.

    The index stores that fetch's text, so log files can be rewritten or deleted once they are indexed.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        annotator: Annotator,
        settings: FeedSettings,
    ):
        self.cache = SummaryCache(f"{folder}/summary_cache", annotator, settings, spark)
        self._folder = f"{folder}/fetch_index"
        self._settings = settings
        self.entries = BatchLog(
            spark,
            f"{self._folder}/urls",
            _ENTRY_SCHEMA,
            url_bucket(settings.url_buckets),
            _merge_entries_by_url,
        )

    def add(self, fetches: DataFrame, batch_id: int) -> None:
        """Index one batch of fetches, unless the batch is already indexed."""
        if batch_id > self.entries.last_batch():
            self.entries.write(self._entries_of(fetches, "article"), batch_id)
            self.entries.tidy()

    def _entries_of(self, fetches: DataFrame, *extra_columns: str) -> DataFrame:
        usable_fetch = F.when(
            F.col("raw_word_count") > self._settings.min_words,
            F.struct(*FETCH_ORDER, *extra_columns),
        )
        with_word_counts = fetches.withColumn("raw_word_count", raw_word_count())
        return _merge_entries_by_url(
            with_word_counts.select(
                "url", "raw_word_count", usable_fetch.alias("usable")
            )
        )

    def _changed_urls(self, fetches: DataFrame) -> DataFrame:
        """Return URLs that are new or have a longer text or an earlier usable fetch, without shuffling article text."""
        incoming = materialize(self._entries_of(fetches))
        stored = semi_join(
            self.entries.read(parts=self.entries.parts_of(incoming)), incoming, ["url"]
        )
        existing = _merge_entries_by_url(
            stored.withColumn("usable", F.col("usable").dropFields("article"))
        )
        joined = incoming.join(
            existing.toDF("known_url", "longest", "first"),
            F.col("url") == F.col("known_url"),
            "left",
        )
        is_longer = ~F.greatest("raw_word_count", "longest").eqNullSafe(
            F.col("longest")
        )
        is_earlier = ~F.least("usable", "first").eqNullSafe(F.col("first"))
        return joined.filter(F.isnull("known_url") | is_longer | is_earlier).select(
            "url"
        )

    def _add_changes(self, fetches: DataFrame, batch_id: int) -> None:
        """Like ``add``, but skip unchanged URLs, since files may repeat indexed rows (e.g. after log compaction)."""
        if 0 <= self.entries.last_batch() < batch_id:
            changed_urls = materialize(self._changed_urls(fetches))
            if changed_urls.isEmpty():
                return
            fetches = skew_join(fetches, changed_urls, ["url"], "left_semi")
        self.add(fetches, batch_id)

    def catch_up(self, fetch_log_path: str) -> None:
        """Index new files in the fetch log, which is a Parquet file or directory and need not exist yet."""
        parent, separator, name = fetch_log_path.rstrip("/").rpartition("/")
        reader = self.entries.spark.readStream.schema(
            TABLE_SCHEMAS["article_fetches"]
        ).option("ignoreMissingFiles", True)
        # Use a glob pattern so that the path can be a single file or not exist.
        fetches = reader.parquet(
            f"{parent}{separator}{{{name}}}", recursiveFileLookup=True
        )
        start_foreach_batch(fetches, self._add_changes, self._folder).awaitTermination()

    def judge(self, screened_posts: DataFrame) -> DataFrame:
        """Apply the length and reduction filters to materialized, screened posts, summarizing any uncached URLs."""
        urls = materialize(posts.get_pending_urls(screened_posts))
        buckets = self.entries.parts_of(urls)
        index_entries = semi_join(self.entries.read(parts=buckets), urls, ["url"])
        cache_misses = self.cache.misses(
            index_entries.select("url", "usable").dropna(), buckets
        )
        self.cache.add(_merge_entries_by_url(cache_misses).select("url", "usable.*"))

        summaries = self.cache.read(buckets).join(urls, "url", "left_semi")
        articles = _merge_entries_by_url(
            index_entries.select("url", "raw_word_count")
        ).join(summaries, "url", "left")
        is_summary_missing = (
            F.col("raw_word_count") > self._settings.min_words
        ) & F.col("fetch_id").isNull()
        error = F.raise_error(
            F.concat(F.lit("no summary was stored for the usable URL "), "url")
        )
        articles = materialize(
            articles.withColumn(
                "fetch_id",
                F.when(is_summary_missing, error).otherwise(F.col("fetch_id")),
            )
        )
        return posts.apply_reduction_filter(
            posts.apply_length_filter(screened_posts, articles, self._settings),
            self._settings,
        )
