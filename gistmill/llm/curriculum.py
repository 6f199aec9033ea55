"""Mix data sources according to target weights that change over the course of training.

A source's schedule gives its weight at evenly spaced points from the start of training to the end,
with linear interpolation between them. Its integral is the source's cumulative word demand.
Documents are put in a deterministic random order, and each is assigned the position at which that
demand reaches the document's midpoint. Sorting all documents by position interleaves the sources.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gistmill.cluster.joins import skew_join
from gistmill.cluster.partitioning import get_shuffle_partitions, repartition_if_small
from gistmill.cluster.workspace import write_temp_table
from gistmill.functions.arrays import bind
from gistmill.llm.columns import ASCII_SPACE, fresh_name

_BUCKETS_PER_PARTITION = 8


def plan_mix(
    docs: DataFrame,
    schedules: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Plan how often and when each row of ``docs`` (``doc_id``, ``text``, ``source``) is used in training.

    ``schedules`` has one row per ``source`` with its ``schedule``, two or more non-negative weights.
    ``budget`` times the total word count is allocated to the sources in proportion to their mean weights.
    Each source is capped at ``max_epochs`` epochs; any shortfall is reallocated to the others the same way.

    Each output row has ``doc_id``, ``source``, ``text_hash``, its ``size`` in words, its source's
    ``source_size`` and ``target``, its training ``positions`` from 0 to 1, and the words sampled (``taken``).
    Documents are never split, so a source misses its target by at most half a document.

    A null source is treated like any other, and a source without a schedule has weight 0. Null or blank
    text has size 0 and is never sampled. Duplicate rows are counted separately. The plan depends only on
    the rows and ``seed``, not on row order or partitioning.
    """
    if budget < 0 or max_epochs < 1:
        raise ValueError("the budget is at least 0, and max_epochs at least 1")
    word_count = F.regexp_count(
        F.coalesce("text", F.lit("")), F.lit(f"[^{ASCII_SPACE}]+")
    ).cast("bigint")
    texts = repartition_if_small(docs.select("doc_id", "source", "text"), "doc_id")
    doc_sizes = write_temp_table(
        texts.select(
            "doc_id",
            _source_join_key(),
            F.xxhash64("text").alias("text_hash"),
            word_count.alias("size"),
        )
    )
    sources = _with_targets(doc_sizes, schedules, budget, max_epochs)
    joined_df = skew_join(
        write_temp_table(_with_cumulative_words(doc_sizes, seed)), sources, ["origin"]
    )

    midpoint = F.col("before") + F.col("size") / 2
    epoch_offsets = F.transform(
        F.sequence(F.lit(0), F.lit(max_epochs - 1)),
        lambda epoch: epoch * F.col("source_size") + midpoint,
    )
    sampled_offsets = F.filter(
        epoch_offsets, lambda offset: (F.col("size") > 0) & (offset < F.col("target"))
    )
    positions = F.transform(
        sampled_offsets, lambda offset: _schedule_inverse_cdf(offset / F.col("target"))
    )
    columns = [
        "doc_id",
        "origin.source",
        "text_hash",
        "size",
        "source_size",
        "target",
        positions.alias("positions"),
    ]
    return joined_df.select(*columns).withColumn(
        "taken", F.col("size") * F.size("positions")
    )


def build_training_order(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat the rows of ``docs`` according to ``plan``, add ``epoch`` and ``position``, and sort by ``position``.

    The sort uses range partitioning, so files written from the result are also in training order.
    """
    key_col = fresh_name("document")
    slot_col = fresh_name("slot")
    positions_df = plan.select(
        F.struct("doc_id", "source", "text_hash").alias(key_col),
        F.posexplode("positions"),
    )
    keyed_df = docs.withColumn(
        key_col,
        F.struct("doc_id", "source", F.xxhash64("text")).cast(
            positions_df.schema[key_col].dataType
        ),
    )
    scheduled_df = keyed_df.dropDuplicates([key_col]).join(
        positions_df.select(key_col, F.struct("pos", "col").alias(slot_col)), key_col
    )
    scheduled_df = scheduled_df.withColumns(
        {"epoch": F.col(slot_col)["pos"], "position": F.col(slot_col)["col"]}
    )
    return scheduled_df.orderBy("position", key_col).drop(key_col, slot_col)


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign ``schedules`` round-robin to the sources in ``docs``, sorted by code point with nulls last."""
    sort_order = F.col("source").asc_nulls_last()
    sources = docs.select("source").distinct().orderBy(sort_order)
    partitioned_df = write_temp_table(
        sources.withColumn("part", F.spark_partition_id())
    )
    preceding_count = F.sum("count").over(Window.orderBy("part")) - F.col("count")
    partition_offsets = (
        partitioned_df.groupBy("part")
        .count()
        .select("part", preceding_count.alias("start"))
    )
    rank = (
        F.col("start")
        + F.row_number().over(Window.partitionBy("part").orderBy(sort_order))
        - 1
    )
    schedule_array = F.lit(
        [[float(weight) for weight in schedule] for schedule in schedules]
    )
    schedule = F.get(schedule_array, (rank % len(schedules)).cast("int"))
    # Safe to broadcast: there is only one offset per partition.
    return partitioned_df.join(F.broadcast(partition_offsets), "part").select(
        "source", schedule.alias("schedule")
    )


def _source_join_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return F.struct("source").alias("origin")


def _with_targets(
    doc_sizes: DataFrame, schedules: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Return each source's ``source_size``, ``target``, ``schedule`` and cumulative ``areas`` at each schedule point."""
    raw_schedule = F.col("schedule").cast("array<double>")
    is_valid = (F.size(raw_schedule) > 1) & F.forall(
        raw_schedule, lambda weight: (weight >= 0) & (weight < float("inf"))
    )
    validated_schedule = F.when(is_valid, raw_schedule).otherwise(
        F.raise_error("a schedule needs two or more weights of at least 0")
    )
    schedule = F.col("schedule")
    areas = F.aggregate(
        F.sequence(F.lit(1), F.size(schedule) - 1),
        F.array(F.lit(0.0)),
        lambda acc, i: F.array_append(
            acc, acc[i - 1] + (schedule[i - 1] + schedule[i]) / 2
        ),
    )
    areas_df = (
        schedules.groupBy(_source_join_key())
        .agg(F.max(validated_schedule).alias("schedule"))
        .withColumn("areas", areas)
    )
    mean_weight = F.coalesce(
        F.element_at("areas", -1) / (F.size(schedule) - 1), F.lit(0.0)
    )
    source_sizes = doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    sources = write_temp_table(
        source_sizes.join(areas_df, "origin", "left").withColumn("weight", mean_weight)
    )
    max_words = max_epochs * F.col("source_size").cast("double")
    return sources.withColumn(
        "target",
        F.least(
            max_words,
            _solve_words_per_weight(sources, max_words, budget) * F.col("weight"),
        ),
    )


def _solve_words_per_weight(
    sources: DataFrame, max_words: Column, budget: float
) -> float:
    """Increase the words per unit of weight until the remaining sources cover the shortfall of exhausted ones."""
    rate = 0.0
    while True:
        is_exhausted = rate * F.col("weight") > max_words
        remaining_words, remaining_weight = sources.agg(
            budget * F.sum("source_size")
            - F.sum(F.when(is_exhausted, max_words).otherwise(0)),
            F.sum(F.when(~is_exhausted, F.col("weight"))),
        ).first()
        if not remaining_weight or remaining_words / remaining_weight <= rate:
            return rate
        rate = remaining_words / remaining_weight


def _with_cumulative_words(doc_sizes: DataFrame, seed: int) -> DataFrame:
    """Add ``before``, the word count of preceding rows in the source. Bucketing keeps each window partition small."""
    bucket_bits = (
        _BUCKETS_PER_PARTITION * get_shuffle_partitions(doc_sizes.sparkSession)
    ).bit_length()
    sort_key = F.xxhash64(F.lit(seed), "doc_id", "text_hash")
    bucketed_df = doc_sizes.withColumns(
        {"lot": sort_key, "bucket": F.shiftright(sort_key, 64 - bucket_bits)}
    )

    def sum_preceding_words(window: Window) -> Column:
        return F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col("size")

    bucket_sizes = bucketed_df.groupBy("origin", "bucket").agg(
        F.sum("size").alias("size")
    )
    bucket_offsets = bucket_sizes.withColumn(
        "start", sum_preceding_words(Window.partitionBy("origin").orderBy("bucket"))
    ).drop("size")
    offset_in_bucket = sum_preceding_words(
        Window.partitionBy("origin", "bucket").orderBy("lot", "doc_id", "text_hash")
    )
    cumulative_df = bucketed_df.join(bucket_offsets, ["origin", "bucket"]).withColumn(
        "before", F.col("start") + offset_in_bucket
    )
    return cumulative_df.select(*doc_sizes.columns, "before")


def _schedule_inverse_cdf(quantile: Column) -> Column:
    """Return the position where the normalized integral of ``schedule`` (piecewise quadratic) reaches ``quantile``."""
    schedule = F.col("schedule")
    areas = F.col("areas")
    target_area = quantile * F.element_at(areas, -1)

    def solve_in_segment(segment: Column) -> Column:
        remaining_area = target_area - areas[segment]
        start_weight = schedule[segment]
        final_weight = F.sqrt(
            F.greatest(
                start_weight * start_weight
                + 2 * (schedule[segment + 1] - start_weight) * remaining_area,
                F.lit(0.0),
            )
        )
        return (segment + 2 * remaining_area / (start_weight + final_weight)) / (
            F.size(schedule) - 1
        )

    return bind(
        F.size(F.filter(areas, lambda area: area < target_area)) - 1, solve_in_segment
    )
