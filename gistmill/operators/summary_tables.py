"""Summary tables keyed by URL: a write-once cache and an upserted table of the latest summaries."""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gistmill.cluster.workspace import materialize
from gistmill.operators.annotation import Annotator
from gistmill.operators.fetches import (
    FETCH_ORDER,
    get_first_usable_fetches,
    get_latest_usable_fetches,
    summarize_articles,
)
from gistmill.settings import DEFAULT_FEED_SETTINGS, FeedSettings
from gistmill.sources.batch_log import BatchLog, latest_rows, url_bucket
from gistmill.sources.schemas import SUMMARY_SCHEMA


class SummaryCache:
    """Write-once cache of one summary per exact URL, stored in a ``table`` partitioned by URL bucket.

    Summaries depend on the annotator and the settings, so give each combination its own ``path``.
    """

    def __init__(
        self,
        path: str,
        annotator: Annotator,
        settings: FeedSettings = DEFAULT_FEED_SETTINGS,
        spark: SparkSession | None = None,
    ):
        spark = spark or (
            annotator.sparkSession
            if isinstance(annotator, DataFrame)
            else SparkSession.active()
        )
        self.table = BatchLog(
            spark,
            path,
            f"url string, fetch_id bigint, {SUMMARY_SCHEMA}",
            url_bucket(settings.url_buckets),
        )
        self._annotator = annotator
        self._settings = settings

    def read(self, buckets: Collection[int] | None = None) -> DataFrame:
        """Read the cached summaries, optionally limited to the ``buckets`` returned by ``table.parts_of``."""
        return self.table.read(parts=buckets)

    def misses(
        self, df: DataFrame, buckets: Collection[int] | None = None
    ) -> DataFrame:
        """Return the rows whose ``url`` is not cached. Pass their ``buckets`` to read only those partitions."""
        return df.join(self.read(buckets).select("url"), "url", "left_anti")

    def add(self, articles: DataFrame) -> None:
        """Summarize and store cache misses, given as one row per ``url`` with its ``fetch_id`` and ``article``."""
        texts = materialize(articles.select("url", "fetch_id", "article"))
        if not texts.isEmpty():
            self.table.append(
                summarize_articles(texts, self._annotator, self._settings)
            )
            self.table.tidy()

    def summarize_incremental(self, fetches: DataFrame) -> None:
        """Summarize and cache the first usable fetch of each URL that is not cached yet."""
        self.add(self.misses(get_first_usable_fetches(fetches, self._settings)))


class CurrentSummaries:
    """Table of one summary per exact URL, based on its latest usable fetch.

    Each run appends new versions, which become visible to readers only once all of them are
    written. Superseded rows are removed when the ``table`` is compacted.
    """

    def __init__(
        self,
        path: str,
        lexicon: DataFrame,
        settings: FeedSettings = DEFAULT_FEED_SETTINGS,
    ):
        schema = f"url string, fetch_id bigint, fetched_at timestamp, {SUMMARY_SCHEMA}"
        bucket_expr = url_bucket(settings.url_buckets)
        keep_latest = partial(latest_rows, key=["url"])
        self.table = BatchLog(
            lexicon.sparkSession, path, schema, bucket_expr, keep_latest
        )
        self._lexicon = lexicon
        self._settings = settings

    def read(self) -> DataFrame:
        """Return the latest summary for each URL."""
        return self.table.latest(["url"])

    def refresh(self, fetches: DataFrame) -> None:
        """Upsert summaries for URLs that are new or have a newer usable fetch. Fetches may arrive out of order."""
        version = F.struct(*FETCH_ORDER)
        stored_versions = (
            self.table.read(parts=self.table.parts_of(fetches))
            .groupBy("url")
            .agg(F.max(version).alias("stored"))
        )
        updates = materialize(
            get_latest_usable_fetches(fetches, self._settings)
            .join(stored_versions, "url", "left")
            .filter(F.col("stored").isNull() | (version > F.col("stored")))
            .drop("stored")
        )
        if not updates.isEmpty():
            self.table.append(
                summarize_articles(updates, self._lexicon, self._settings)
            )
            self.table.tidy()
