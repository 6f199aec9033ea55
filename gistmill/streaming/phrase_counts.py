"""Daily key-phrase counts over a stream of annotated documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gistmill.cluster.partitioning import repartition_if_small
from gistmill.functions import arrays
from gistmill.functions.times import utc_day
from gistmill.operators.phrases import with_tags
from gistmill.settings import DEFAULT_SUMMARY_SETTINGS, SummarySettings
from gistmill.sources.batch_log import BatchLog
from gistmill.sources.stores import StoredTable
from gistmill.streaming.runner import start_foreach_batch


class PhraseCountsJob:
    """Maintains a table of document and site counts per publication day and tag.

    Documents can arrive arbitrarily late, so no watermark could finalize a day. Instead, each
    batch appends its per-site counts to a log partitioned by day, and the affected days are
    re-aggregated from that log. Documents are summarized only on arrival.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: SummarySettings = DEFAULT_SUMMARY_SETTINGS,
    ):
        base_schema = "published_day date, phrase string, n_docs bigint"
        self.counts = StoredTable(
            spark,
            f"{folder}/phrase_counts",
            f"{base_schema}, n_sites bigint, first_published timestamp",
        )
        site_counts_schema = f"{base_schema}, site string, first_published timestamp"
        self._parts = BatchLog(
            spark,
            f"{folder}/site_counts",
            site_counts_schema,
            F.unix_date("published_day"),
        )
        self._folder = folder
        self._settings = settings

    def start(
        self, docs: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the job on a stream of annotated documents."""
        dated_docs = docs.filter(F.isnotnull("published_at")).select(
            "doc_id", "site", "published_at", "sentences"
        )
        return start_foreach_batch(
            dated_docs, self.handle, self._folder, trigger_interval
        )

    def handle(self, docs: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of documents that have a publication time."""
        site_counts = (
            with_tags(repartition_if_small(docs, "doc_id"), self._settings)
            .withColumn("phrase", F.explode(arrays.explode_input("tags")))
            .groupBy(
                utc_day(F.col("published_at")).alias("published_day"), "phrase", "site"
            )
            .agg(
                F.count("*").alias("n_docs"),
                F.min("published_at").alias("first_published"),
            )
        )
        self._parts.tidy()
        new_counts = self._parts.write(site_counts, batch_id)
        totals = (
            self._parts.read(parts=self._parts.parts_of(new_counts))
            .groupBy("published_day", "phrase")
            .agg(
                F.sum("n_docs").alias("n_docs"),
                F.count_distinct("site").alias("n_sites"),
                F.min("first_published").alias("first_published"),
            )
        )
        self.counts.replace_partitions(totals, "published_day")
