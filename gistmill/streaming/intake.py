"""Post and link counts per subreddit over a one-hour sliding window, kept in Spark's state store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gistmill.functions import arrays, times
from gistmill.operators.posts import is_link
from gistmill.sources.batch_log import BatchLog
from gistmill.streaming.runner import start_foreach_batch

WINDOW_DURATION = times.HOUR
SLIDE_DURATION = times.QUARTER_HOUR
WATERMARK_DELAY = times.HOUR
WINDOW_KEY_COLUMNS = ["subreddit", "window_start"]


def _explode_window_events(posts: DataFrame) -> DataFrame:
    """Explode each on-time post into one post event per window, plus one URL event per window for links."""

    def make_event(kind: Column, member_column: str) -> Column:
        return arrays.make_struct(kind=kind, member=F.col(member_column))

    events = F.array(
        make_event(F.when(is_link(), "link").otherwise("text"), "post_id"),
        F.when(is_link(), make_event(F.lit("url"), "url")),
    )
    last_slide = times.period_number(F.col("created_at"), SLIDE_DURATION)
    return (
        posts.filter(F.isnotnull("subreddit"))
        .filter(
            times.seconds_between(F.col("created_at"), F.col("landed_at"))
            <= WATERMARK_DELAY
        )
        .withColumn(
            "slide",
            F.explode(
                F.sequence(
                    last_slide - (WINDOW_DURATION // SLIDE_DURATION - 1), last_slide
                )
            ),
        )
        .withColumn("window_start", times.period_start(F.col("slide"), SLIDE_DURATION))
        .select(*WINDOW_KEY_COLUMNS, F.inline(F.array_compact(events)))
    )


def count_posts_by_window(posts: DataFrame) -> DataFrame:
    """Return streaming counts per subreddit and window for a stream of posts in arrival order.

    State is keyed by post and by URL, so a high-volume subreddit is spread across all partitions,
    and it is evicted once no on-time post can fall in its window. Spark uses the minimum of two
    watermarks: the ``landed_at`` branch emits no rows, but it prevents a future-dated post from
    closing windows early.
    """
    delay_threshold = f"{WINDOW_DURATION + WATERMARK_DELAY + SLIDE_DURATION} seconds"
    arrival_watermark_stream = (
        posts.select(F.col("landed_at").alias("window_start"))
        .withWatermark("window_start", delay_threshold)
        .filter(F.col("window_start").isNull())
    )
    kind = F.col("kind")
    return (
        _explode_window_events(posts)
        .withWatermark("window_start", delay_threshold)
        .unionByName(arrival_watermark_stream, allowMissingColumns=True)
        .dropDuplicates()
        .groupBy(WINDOW_KEY_COLUMNS)
        .agg(
            F.count_if(kind != "url").alias("n_posts"),
            F.count_if(kind == "link").alias("n_links"),
            F.count_if(kind == "url").alias("n_urls"),
        )
    )


class LinkIntakeJob:
    """Logs every update from ``count_posts_by_window``, including updates to open windows."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self._updates = BatchLog(
            spark,
            f"{folder}/intake",
            "subreddit string, window_start timestamp, n_posts bigint, n_links bigint, n_urls bigint",
        )

    def counts(self) -> DataFrame:
        """Return the latest counts for each subreddit and window."""
        return self._updates.latest(WINDOW_KEY_COLUMNS)

    def start(
        self, posts: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the job on a stream of posts."""
        return start_foreach_batch(
            count_posts_by_window(posts),
            self._updates.write,
            self._folder,
            trigger_interval,
            "update",
        )
