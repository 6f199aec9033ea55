"""Match link posts to the article fetches that follow shortly after them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gistmill.cluster.joins import skew_join
from gistmill.cluster.workspace import materialize
from gistmill.functions import times
from gistmill.operators.posts import is_link
from gistmill.sources.batch_log import BatchLog
from gistmill.streaming.runner import start_foreach_batch

MAX_WAIT_SECONDS = 600


def match_fetches(
    posts: DataFrame, fetches: DataFrame, max_wait_seconds: int = MAX_WAIT_SECONDS
) -> DataFrame:
    """Add the ``fetch_id`` and ``wait_seconds`` of the URL's next fetch to each post (``url``, ``at``).

    This is an as-of join that avoids building all post-fetch pairs. Both sides are reduced to
    distinct timestamps and scanned in descending order within periods of ``max_wait_seconds``,
    so a hot URL is partitioned by time. Each fetch is also replicated to the previous period,
    whose posts it can still match.
    """
    period = times.period_number(F.col("at"), max_wait_seconds)
    post_events = posts.select(
        "url", "at", period.alias("period"), F.lit(True).alias("is_asked")
    )
    fetch_events = fetches.select(
        "url", "at", "fetch_id", F.explode(F.array(period, period - 1)).alias("period")
    )
    fetch_struct = F.when(F.col("fetch_id").isNotNull(), F.struct("at", "fetch_id"))
    descending_window = Window.partitionBy("url", "period").orderBy(F.desc("at"))
    matches = (
        post_events.unionByName(fetch_events, allowMissingColumns=True)
        .groupBy("url", "period", "at")
        .agg(
            F.min("fetch_id").alias("fetch_id"), F.bool_or("is_asked").alias("is_asked")
        )
        .withColumn("next", F.min(fetch_struct).over(descending_window))
        .withColumn(
            "wait_seconds", times.seconds_between(F.col("at"), F.col("next.at"))
        )
        .filter(F.col("is_asked") & (F.col("wait_seconds") <= max_wait_seconds))
        .select("url", "at", "next.fetch_id", "wait_seconds")
    )
    return skew_join(posts, materialize(matches), ["url", "at"])


class PostFetchMatchJob:
    """Keeps every link post's match up to date, regardless of the lag between the two streams.

    Spark's stream-stream outer join requires a watermark, which would drop late rows. Instead, this job
    logs both sides partitioned by day, and each batch recomputes matches for the posts it adds or can affect.
    """

    def __init__(
        self, spark: SparkSession, folder: str, max_wait_seconds: int = MAX_WAIT_SECONDS
    ):
        event_schema = "at timestamp, url string, post_id string, fetch_id bigint"
        day_partition = times.period_number(
            F.col("at"), max(times.DAY, max_wait_seconds)
        )
        self._events = BatchLog(spark, f"{folder}/events", event_schema, day_partition)
        self._updates = BatchLog(
            spark,
            f"{folder}/matches",
            "post_id string, fetch_id bigint, wait_seconds double",
        )
        self._folder = folder
        self._max_wait = max_wait_seconds

    def matches(self) -> DataFrame:
        """Return the latest match for every link post seen so far, with nulls for unmatched posts."""
        return self._updates.latest(["post_id"])

    def start(
        self, posts: DataFrame, fetches: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the job on a stream of posts and a stream of fetches."""
        link_posts = posts.filter(is_link() & F.isnotnull("created_at"))
        events = link_posts.select(
            "url", F.col("created_at").alias("at"), "post_id"
        ).unionByName(
            fetches.filter(F.isnotnull("article")).select(
                "url", F.col("fetched_at").alias("at"), "fetch_id"
            ),
            allowMissingColumns=True,
        )
        return start_foreach_batch(events, self.handle, self._folder, trigger_interval)

    def handle(self, events: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of posts and fetches."""
        self._events.tidy()
        new_events = self._events.write(events.distinct(), batch_id)
        days = {
            day + offset
            for day in self._events.parts_of(new_events)
            for offset in (-1, 0, 1)
        }
        event_time = F.col("at")
        time_ranges = materialize(
            new_events.groupBy("url").agg(
                F.min(event_time).alias("first"), F.max(event_time).alias("last")
            )
        )
        candidates = skew_join(
            self._events.read(parts=days), time_ranges, ["url"], "inner"
        )
        is_affected = (event_time <= F.col("last")) & (
            times.seconds_between(event_time, F.col("first")) <= self._max_wait
        )
        posts = (
            candidates.filter(is_affected)
            .select("post_id", "url", "at")
            .dropna()
            .distinct()
        )
        self._updates.write(
            match_fetches(
                posts, candidates.filter(F.isnotnull("fetch_id")), self._max_wait
            ),
            batch_id,
        )
