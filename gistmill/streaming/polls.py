"""Detect new posts in a stream of polls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gistmill.cluster.joins import skew_join
from gistmill.cluster.ranking import top_n_per_group
from gistmill.cluster.workspace import materialize
from gistmill.operators.polls import (
    drop_out_of_order_polls,
    find_new_entries,
    filter_successful_polls,
)
from gistmill.sources.batch_log import BatchLog
from gistmill.sources.stores import StoredTable
from gistmill.streaming.runner import read_stream, start_foreach_batch

ENTRY_SCHEMA = "feed_id bigint, poll_seq bigint, pos int, post_id string, url string"


def read_poll_stream(
    spark: SparkSession, input_path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read the polls in ``input_path`` as a stream."""
    return read_stream(spark, input_path, "feed_polls", max_files_per_trigger)


def process_poll_batch(polls: DataFrame, batch_id: int, folder: str) -> DataFrame:
    """Return the new entries in a micro-batch of successful polls and save each feed's latest poll.

    Polls that are not newer than the saved one are dropped. State is kept in a table rather than
    a state store so that a high-volume feed's polls can be compared in parallel. Batches alternate
    between two state slots, so a replayed batch reads the same state as its first attempt.
    """
    polls = polls.select("feed_id", "poll_seq", "posts")
    schema = ", ".join(f"{name} {data_type}" for name, data_type in polls.dtypes)
    previous_state, next_state = (
        StoredTable(
            polls.sparkSession, f"{folder}/last_polls/slot={state_version % 2}", schema
        )
        for state_version in (batch_id - 1, batch_id)
    )
    last_polls = previous_state.read()
    joined = skew_join(
        polls,
        last_polls.select("feed_id", F.col("poll_seq").alias("last_seq")),
        ["feed_id"],
    )
    new_polls = joined.filter(
        F.col("last_seq").isNull() | (F.col("poll_seq") > F.col("last_seq"))
    ).drop("last_seq")
    all_polls = materialize(
        new_polls.withColumn("is_fresh", F.lit(True)).unionByName(
            last_polls, allowMissingColumns=True
        )
    )
    next_state.replace(top_n_per_group(all_polls, ["feed_id"], [F.desc("poll_seq")], 1))
    return find_new_entries(all_polls).filter("is_fresh").drop("is_fresh")


class NewPostsJob:
    """Logs the new entries of each poll in arrival order.

    Duplicate polls, and polls that arrive after a later poll of the same feed, are ignored.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self.entries = BatchLog(spark, f"{folder}/new_posts", ENTRY_SCHEMA)

    def handle(self, polls: DataFrame, batch_id: int) -> None:
        """Process one micro-batch."""
        in_order_polls = drop_out_of_order_polls(filter_successful_polls(polls, "url"))
        self.entries.write(
            process_poll_batch(in_order_polls, batch_id, self._folder), batch_id
        )

    def start(
        self, polls: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the job on a stream of polls."""
        return start_foreach_batch(polls, self.handle, self._folder, trigger_interval)
