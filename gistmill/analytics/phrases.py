"""Corpus-level key phrase analytics: inverted index, trends, document clusters and frequent phrases."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gistmill.cluster.joins import skew_join
from gistmill.cluster.ranking import top_n_per_group
from gistmill.cluster.workspace import materialize
from gistmill.functions import arrays, keywords
from gistmill.functions.scores import quantize_score
from gistmill.functions.times import utc_week
from gistmill.graph.components import connected_components
from gistmill.operators.keywords import document_candidates
from gistmill.operators.phrases import with_phrases
from gistmill.settings import DEFAULT_SUMMARY_SETTINGS, SummarySettings

SKETCHES_PER_MERGE = 8


def build_phrase_postings(
    docs: DataFrame, settings: SummarySettings = DEFAULT_SUMMARY_SETTINGS
) -> DataFrame:
    """Return one row per lowercased key ``phrase`` and ``doc_id``, with its maximum ``score`` in that document."""
    phrase_groups = arrays.group_by(
        F.col("scored_phrases"), lambda scored_phrase: F.lower(scored_phrase["phrase"])
    )
    postings = F.transform(
        phrase_groups,
        lambda group: arrays.make_struct(
            phrase=F.lower(group[0]["phrase"]), score=F.array_max(group["score"])
        ),
    )
    return (
        with_phrases(docs, settings)
        .select("doc_id", F.inline(postings))
        .select("phrase", "doc_id", "score")
    )


def summarize_postings(postings: DataFrame, n_docs: int = 10) -> DataFrame:
    """Aggregate materialized postings into a document count, total score and top documents per phrase."""
    top_postings = top_n_per_group(
        postings, ["phrase"], [quantize_score(F.col("score")).desc(), "doc_id"], n_docs
    )
    top_docs = top_postings.groupBy("phrase").agg(
        arrays.collect_in_order("doc_id", by="rank").alias("top_docs")
    )
    totals = postings.groupBy("phrase").agg(
        F.count("*").alias("n_docs"), F.sum("score").alias("total_score")
    )
    return totals.join(top_docs, "phrase")


def find_trending_phrases(tagged_docs: DataFrame, n_phrases: int = 20) -> DataFrame:
    """Return the ``tags`` with the largest week-over-week gain in document count, per ``published_at`` week."""
    weekly_counts = (
        tagged_docs.filter(F.isnotnull("published_at"))
        .withColumn("phrase", F.explode(arrays.explode_input("tags")))
        .groupBy(utc_week(F.col("published_at")).alias("week_start"), "phrase")
        .agg(F.count("*").alias("n_docs"))
    )
    previous_week = (
        Window.partitionBy("phrase")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    gains = weekly_counts.withColumn(
        "prev_docs", F.coalesce(F.sum("n_docs").over(previous_week), F.lit(0))
    ).withColumn("gain", F.col("n_docs") - F.col("prev_docs"))
    sort_order = [F.desc("gain"), F.desc("n_docs"), "phrase"]
    top_phrases = top_n_per_group(
        gains.filter(F.col("gain") > 0), ["week_start"], sort_order, n_phrases
    )
    return top_phrases.select(
        "week_start", "rank", "phrase", "n_docs", "prev_docs", "gain"
    )


def cluster_by_shared_phrases(tagged_docs: DataFrame) -> DataFrame:
    """Cluster documents into connected components, linking those that share at least two ``tags``.

    Each document with a given tag pair is linked to the lowest ``doc_id`` with that pair, which yields
    the same components as linking all pairs of documents.
    """
    tagged_docs = materialize(tagged_docs.select("doc_id", "tags"))
    pair_cols = ["one", "other"]
    tag_pairs = (
        tagged_docs.withColumn("one", F.explode("tags"))
        .select("doc_id", "one", F.explode("tags").alias("other"))
        .filter(F.col("one") < F.col("other"))
    )
    min_doc_ids = (
        tag_pairs.groupBy(pair_cols)
        .agg(F.min("doc_id").alias("dst"), F.count("*").alias("n"))
        .filter(F.col("n") > 1)
    )
    edges = skew_join(tag_pairs, materialize(min_doc_ids), pair_cols, "inner").select(
        F.col("doc_id").alias("src"), "dst"
    )
    components = connected_components(edges)
    clusters = components.groupBy("component").agg(
        F.min("id").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    members = skew_join(
        components, materialize(clusters), ["component"]
    ).withColumnRenamed("id", "doc_id")
    return tagged_docs.join(members, "doc_id", "left").select(
        "doc_id",
        F.coalesce("cluster_id", "doc_id").alias("cluster_id"),
        F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
    )


def estimate_frequent_phrases(
    docs: DataFrame,
    min_share: float = 0.0005,
    max_error: float = 0.0001,
    settings: SummarySettings = DEFAULT_SUMMARY_SETTINGS,
) -> DataFrame:
    """Find multi-word noun phrases with at least ``min_share`` of all occurrences, using fixed-size sketches.

    Counts and the cutoff are accurate to within ``max_error`` times the total number of occurrences. Only the
    sketches are shuffled. Each task merges a bounded number of them, and the resulting counts are summed by phrase.
    """
    multiword_runs = F.filter(
        keywords.split_consecutive_words(document_candidates(settings)),
        lambda run: F.size(run) > 1,
    )
    phrases = docs.select(
        F.explode(
            F.transform(multiword_runs, lambda run: F.array_join(run["term"], " "))
        ).alias("phrase")
    )
    # A sketch tracking n items has an error below 6 / n of its input size. Half the error budget is reserved for the cutoff.
    max_items_tracked = F.lit(math.ceil(12 / max_error))
    top_k_agg = F.call_function(
        "approx_top_k", F.col("phrase"), max_items_tracked, max_items_tracked
    )
    sketches = materialize(
        phrases.withColumn(
            "group", F.floor(F.spark_partition_id() / SKETCHES_PER_MERGE)
        )
        .groupBy("group")
        .agg(top_k_agg.alias("counts"), F.count("*").alias("n"))
    )
    return (
        sketches.select(F.inline("counts"))
        .groupBy(F.col("item").alias("phrase"))
        .agg(F.sum("count").alias("est_count"))
        .withColumn("n_total", sketches.agg(F.sum("n")).scalar())
        .filter(F.col("est_count") >= (min_share - max_error / 2) * F.col("n_total"))
    )
