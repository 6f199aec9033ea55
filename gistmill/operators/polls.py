"""Change detection between consecutive polls of a feed.

Polls can be heavily skewed toward one feed, so no window runs over all of a feed's polls. Polls are
sorted within range blocks of sequence numbers, and one aggregate row per block carries state to the next.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gistmill.cluster.partitioning import get_shuffle_partitions
from gistmill.functions import arrays
from gistmill.functions.times import MICROS_PER_SECOND
from gistmill.settings import WatchSettings

BOUNDARIES_PER_PARTITION = 4
BLOCK_KEY = ["feed_id", "block"]


def is_successful() -> Column:
    """Check that a poll's ``posts`` is not null. Reading a single nested field lets Parquet prune the others."""
    return F.col("posts.post_id").isNotNull()


def filter_successful_polls(polls: DataFrame, *post_fields: str) -> DataFrame:
    """Return deduplicated successful polls, with ``posts`` pruned to ``post_id`` and ``post_fields``."""
    pruned_posts = F.arrays_zip(
        *(F.col("posts")[name].alias(name) for name in ("post_id", *post_fields))
    )
    return (
        polls.filter(is_successful())
        .withColumn("posts", pruned_posts)
        .dropDuplicates(["feed_id", "poll_seq"])
    )


def apply_watch_filter(polls: DataFrame, watch: WatchSettings) -> DataFrame:
    """Keep each poll's newest posts from the watched subreddits within the look-back period; set the rest to null."""
    polled_at_micros = F.unix_micros("polled_at")
    subreddits = watch.subreddits

    def to_candidate(post: Column, pos: Column) -> Column:
        age = polled_at_micros - F.unix_micros(post["created_at"])
        is_recent = (
            (age >= 0)
            & (age < watch.look_back * MICROS_PER_SECOND)
            & post["post_id"].isNotNull()
        )
        is_candidate = (
            is_recent & post["subreddit"].isin(*subreddits) if subreddits else is_recent
        )
        return F.when(is_candidate, arrays.make_struct(age=age, pos=pos))

    def mask_posts(selected_positions: Column) -> Column:
        return F.transform(
            "posts",
            lambda post, pos: F.when(F.array_contains(selected_positions, pos), post),
        )

    newest_positions = F.slice(
        F.sort_array(F.array_compact(F.transform("posts", to_candidate)))["pos"],
        1,
        watch.poll_size,
    )
    return polls.withColumn("posts", arrays.bind(newest_positions, mask_posts))


def assign_range_blocks(polls: DataFrame) -> DataFrame:
    """Add a ``block`` number by bucketing ``poll_seq`` on sampled range boundaries, a few per shuffle partition.

    Each feed contributes boundaries in proportion to its poll count, regardless of gaps in its sequence numbers.
    """
    n_bits = (
        BOUNDARIES_PER_PARTITION * get_shuffle_partitions(polls.sparkSession)
    ).bit_length()
    sampled_rows = (
        polls.orderBy(F.xxhash64("feed_id", "poll_seq"))
        .select("poll_seq")
        .take(2**n_bits - 1)
    )
    boundaries = F.from_json(
        F.lit(json.dumps(sorted(seq for (seq,) in sampled_rows))), "array<bigint>"
    )

    def binary_search_step(offset: Column, step: Column) -> Column:
        return F.when(
            F.get(boundaries, offset + step - 1) <= F.col("poll_seq"), offset + step
        ).otherwise(offset)

    return polls.withColumn(
        "block",
        F.aggregate(
            F.lit([2**bit for bit in reversed(range(n_bits))]),
            F.lit(0),
            binary_search_step,
        ),
    )


def with_previous_poll(polls: DataFrame) -> DataFrame:
    """Add the ``previous`` poll as ``struct<poll_seq, post_ids>``, a one-based ``poll_no`` and ``is_last``."""
    polls = assign_range_blocks(polls)
    block_window = Window.partitionBy(BLOCK_KEY).orderBy("poll_seq")
    feed_window = Window.partitionBy("feed_id").orderBy("block")
    snapshot = F.struct("poll_seq", F.col("posts.post_id").alias("post_ids"))
    blocks_df = (
        polls.groupBy(BLOCK_KEY)
        .agg(F.max_by(snapshot, "poll_seq").alias("tail"), F.count("*").alias("size"))
        .select(
            *BLOCK_KEY,
            F.lag("tail").over(feed_window).alias("carried"),
            (F.sum("size").over(feed_window) - F.col("size")).alias("polls_before"),
            F.when(
                F.lead("block").over(feed_window).isNull(), F.col("tail.poll_seq")
            ).alias("last_seq"),
        )
    )
    return polls.join(blocks_df, BLOCK_KEY).select(
        *polls.drop("block").columns,
        F.coalesce(F.lag(snapshot).over(block_window), "carried").alias("previous"),
        (F.col("polls_before") + F.row_number().over(block_window)).alias("poll_no"),
        F.col("poll_seq").eqNullSafe(F.col("last_seq")).alias("is_last"),
    )


def drop_out_of_order_polls(
    polls: DataFrame, arrival_column: str = "landed_at"
) -> DataFrame:
    """Drop polls that arrived, by ``arrival_column``, after a poll of the same feed with a higher ``poll_seq``."""
    polls = assign_range_blocks(polls)
    later_polls_window = Window.partitionBy(BLOCK_KEY).orderBy(F.desc("poll_seq"))
    later_blocks_window = (
        Window.partitionBy("feed_id")
        .orderBy(F.desc("block"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    blocks_df = polls.groupBy(BLOCK_KEY).agg(
        F.min(F.min(arrival_column)).over(later_blocks_window).alias("deadline")
    )
    return (
        polls.join(blocks_df, BLOCK_KEY)
        .withColumn(
            "deadline",
            F.least("deadline", F.min(arrival_column).over(later_polls_window)),
        )
        .filter(F.col(arrival_column) <= F.col("deadline"))
        .drop("block", "deadline")
    )


def _diff_entries(posts: Column, previous_ids: Column) -> Column:
    """Return the multiset difference of ``posts`` and ``previous_ids`` by post ID, adding each entry's ``pos``."""

    def count_occurrences(ids: Column, post_id: Column) -> Column:
        return F.size(ids) - F.size(F.array_remove(ids, post_id))

    def is_new(ids: Column, post_id: Column, pos: Column) -> Column:
        """Check whether an entry is new, counting occurrences only for duplicates of a previously listed post."""
        is_unseen = F.array_position(ids["before"], post_id) == 0
        is_duplicate = F.array_position(ids["now"], post_id) <= pos
        exceeds_previous_count = count_occurrences(
            F.slice(ids["now"], 1, pos + 1), post_id
        ) > count_occurrences(ids["before"], post_id)
        return post_id.isNotNull() & (
            is_unseen | (is_duplicate & exceeds_previous_count)
        )

    positions = arrays.bind(
        arrays.make_struct(now=posts["post_id"], before=arrays.or_empty(previous_ids)),
        lambda ids: arrays.positions_where(
            ids["now"], lambda post_id, pos: is_new(ids, post_id, pos)
        ),
    )
    return F.transform(positions, lambda pos: posts[pos].withField("pos", pos))


def find_new_entries(polls: DataFrame) -> DataFrame:
    """Given successful polls, return one row per entry that was absent or less frequent in the feed's previous poll."""
    entries = F.inline(_diff_entries(F.col("posts"), F.col("previous.post_ids")))
    return with_previous_poll(polls).select(*polls.drop("posts").columns, entries)


def snapshot_diff(polls: DataFrame) -> DataFrame:
    """Return the new entries of each poll. A post that leaves the listing and reappears counts as new again."""
    return find_new_entries(filter_successful_polls(polls, "url")).select(
        "feed_id", "poll_seq", "pos", "post_id", "url"
    )


def post_listing_spells(polls: DataFrame) -> DataFrame:
    """Return one row per interval of consecutive polls in which a feed lists a post (gaps and islands).

    Only entry and exit events are emitted, so a post that stays listed for months produces just
    two rows. A post's n-th entry and n-th exit delimit its n-th interval.
    """
    current_ids = F.array_distinct(F.array_compact("posts.post_id"))
    previous_ids = F.array_compact(arrays.or_empty(F.col("previous.post_ids")))

    def build_events(
        post_ids: Column,
        poll_seq: Column,
        poll_no: Column,
        is_entry: bool,
        still_listed: bool = False,
    ) -> Column:
        fields = {
            "poll_seq": poll_seq,
            "poll_no": poll_no,
            "enters": F.lit(is_entry),
            "stays": F.lit(still_listed),
        }
        return F.transform(
            post_ids,
            lambda post_id: F.struct(
                post_id.alias("post_id"),
                *(value.alias(name) for name, value in fields.items()),
            ),
        )

    seq_col = F.col("poll_seq")
    poll_no_col = F.col("poll_no")
    events = F.concat(
        build_events(
            F.array_except(current_ids, previous_ids),
            seq_col,
            poll_no_col,
            is_entry=True,
        ),
        build_events(
            F.array_except(previous_ids, current_ids),
            F.col("previous.poll_seq"),
            poll_no_col - 1,
            is_entry=False,
        ),
        build_events(
            arrays.or_empty(F.when(F.col("is_last"), current_ids)),
            seq_col,
            poll_no_col,
            is_entry=False,
            still_listed=True,
        ),
    )
    post_window = Window.partitionBy("feed_id", "post_id").orderBy("poll_no")
    return (
        with_previous_poll(
            filter_successful_polls(polls.select("feed_id", "poll_seq", "posts"))
        )
        .select("feed_id", F.inline(events))
        .withColumn("spell_no", F.count_if("enters").over(post_window).cast("int"))
        .groupBy("feed_id", "post_id", "spell_no")
        .agg(
            F.min(seq_col).alias("first_seq"),
            F.max(seq_col).alias("last_seq"),
            (F.max(poll_no_col) - F.min(poll_no_col) + 1).alias("n_polls"),
            F.bool_or("stays").alias("still_listed"),
        )
    )
