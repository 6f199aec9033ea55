"""Rank and select the sentences of annotated documents.

Two sentences of a document are linked when they share a noun lemma, and a sentence's score is
its PageRank in that graph. The ``with_*`` operators add columns to the document's own row; the
others return one row per sentence or edge. The larger expressions are cached, because a streaming
query would otherwise rebuild them for every micro-batch.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gistmill.cluster.partitioning import (
    choose_partition_count,
    partition_by,
    repartition_if_small,
)
from gistmill.cluster.workspace import materialize
from gistmill.functions import arrays, documents
from gistmill.functions.scores import quantize_score, reduction_ratio
from gistmill.graph.overlap import rank_overlap_graphs
from gistmill.graph.row_graphs import with_overlap_scores
from gistmill.settings import DEFAULT_SUMMARY_SETTINGS, SummarySettings

SOURCES_PER_BLOCK = 128
PAIRS_PER_TASK = 2_000_000


@cache
def sentence_graph(settings: SummarySettings = DEFAULT_SUMMARY_SETTINGS) -> Column:
    """Return the candidate lemmas for each of a row's ``sentences``, including duplicates."""
    return F.transform(
        arrays.or_empty(F.col("sentences")),
        lambda sentence: documents.candidate_values(
            sentence, "lemmas", settings.tag_prefixes
        ),
    )


def summary_length(
    n_tokens: Column, settings: SummarySettings = DEFAULT_SUMMARY_SETTINGS
) -> Column:
    """Return the number of summary sentences for a document with ``n_tokens`` tokens."""
    is_long = n_tokens >= settings.long_doc_tokens
    return F.when(is_long, settings.long_doc_sentences).otherwise(
        settings.short_doc_sentences
    )


@cache
def _selection_steps(settings: SummarySettings) -> tuple[dict[str, Column], ...]:
    sentences = F.transform(
        F.arrays_zip("lengths", "scores"),
        lambda pair, idx: arrays.make_struct(
            sent_idx=idx, n_tokens=pair["lengths"], score=pair["scores"]
        ),
    )
    non_empty = F.filter(sentences, lambda sentence: sentence["n_tokens"] > 0)
    ranking = arrays.with_rank(
        arrays.sort_by(non_empty, lambda sentence: -quantize_score(sentence["score"]))
    )
    n_sentences = summary_length(F.col("doc_word_count"), settings)
    return (
        {"lengths": documents.sentence_lengths(F.col("sentences"))},
        {"doc_word_count": arrays.total(F.col("lengths")), "ranking": ranking},
        {"chosen": F.sort_array(F.slice("ranking", 1, n_sentences))},
    )


def choose_sentences(
    scored: DataFrame, settings: SummarySettings = DEFAULT_SUMMARY_SETTINGS
) -> DataFrame:
    """Select summary sentences using ``scores``, which has one entry per stored sentence.

    Adds ``lengths`` (the token count of each sentence), their sum ``doc_word_count``, ``ranking``
    (the non-empty sentences as ``struct<sent_idx, n_tokens, score, rank>``, by descending score with
    ties going to the earlier sentence) and ``chosen`` (the top-ranked sentences, in reading order).
    """
    for columns in _selection_steps(settings):
        scored = scored.withColumns(columns)
    return scored.drop("scores")


def _with_scores_by_joins(docs: DataFrame, settings: SummarySettings) -> DataFrame:
    docs = materialize(docs.withColumn("_row", F.monotonically_increasing_id()))
    vertices = docs.select(
        "_row", F.posexplode(sentence_graph(settings)).alias("sent_idx", "keys")
    )
    scored = rank_overlap_graphs(
        partition_by(vertices, "_row", "sent_idx"),
        "_row",
        ["sent_idx"],
        settings.rank,
        settings.max_sentences_per_task,
    )
    scores = scored.groupBy("_row").agg(
        arrays.collect_in_order("score", by="sent_idx").alias("scores")
    )
    return docs.join(scores, "_row").drop("_row")


def with_ranking(
    docs: DataFrame, settings: SummarySettings = DEFAULT_SUMMARY_SETTINGS
) -> DataFrame:
    """Score each document's sentences with unweighted PageRank and add the ``choose_sentences`` columns."""
    if settings.max_sentences_per_task is None:
        return choose_sentences(
            with_overlap_scores(docs, sentence_graph(settings), settings.rank), settings
        )
    is_oversized = (
        arrays.size_or_zero(F.col("sentences")) > settings.max_sentences_per_task
    )
    scored_regular = with_overlap_scores(
        docs.filter(~is_oversized), sentence_graph(settings), settings.rank
    )
    return choose_sentences(
        scored_regular.unionByName(
            _with_scores_by_joins(docs.filter(is_oversized), settings)
        ),
        settings,
    )


@cache
def _summary_columns() -> dict[str, Column]:
    summary_token_count = arrays.total(F.col("chosen.n_tokens"))
    return {
        "summ_word_count": summary_token_count,
        "reduction": reduction_ratio(summary_token_count, F.col("doc_word_count")),
        "summary": documents.display_texts(
            F.col("sentences"), F.col("chosen.sent_idx")
        ),
    }


def with_summary(ranked: DataFrame) -> DataFrame:
    """Add ``summ_word_count``, ``reduction`` and ``summary`` (the text of each chosen sentence)."""
    return ranked.withColumns(_summary_columns())


def lead_sentence_indices(count: Column | int) -> Column:
    """Return the indices of a row's first ``count`` non-empty sentences, based on its ``lengths``."""
    return F.slice(
        arrays.positions_where(F.col("lengths"), lambda length, _: length > 0), 1, count
    )


def rank_sentences(
    docs: DataFrame, settings: SummarySettings = DEFAULT_SUMMARY_SETTINGS
) -> DataFrame:
    """Return one row per non-empty sentence, with its ``score`` and its ``rank`` within the document."""
    return (
        with_ranking(docs, settings)
        .select("doc_id", F.inline(arrays.explode_input("ranking")))
        .drop("n_tokens")
    )


def explode_chosen_sentences(ranked: DataFrame, *columns: str) -> DataFrame:
    """Return one row per chosen sentence: the given columns, its ranking fields, ``reading_order`` and ``sentence``."""
    chosen = F.transform(
        arrays.with_rank(F.col("chosen"), "reading_order"),
        lambda entry: entry.withField(
            "sentence", F.col("sentences")[entry["sent_idx"]]
        ),
    )
    return ranked.select(*columns, F.inline(chosen))


def top_sentences(
    docs: DataFrame, settings: SummarySettings = DEFAULT_SUMMARY_SETTINGS
) -> DataFrame:
    """Return one row per summary sentence, with its ``rank`` by score and its ``reading_order``."""
    display = documents.display_text(F.col("sentence")).alias("display")
    chosen = explode_chosen_sentences(with_ranking(docs, settings), "doc_id")
    return chosen.select(
        "doc_id", "sent_idx", "score", "rank", "reading_order", display
    )


def sentence_similarity(
    matches: Column, src_nouns: Column, dst_nouns: Column
) -> Column:
    """Divide the number of matching noun pairs by the sum of the logarithms of both sentences' noun counts."""
    both_single_noun = (src_nouns == 1) & (dst_nouns == 1)
    return matches / F.when(both_single_noun, 1.0).otherwise(
        F.log(src_nouns) + F.log(dst_nouns)
    )


def _lemma_postings(graph: Column) -> Column:
    """Build a posting list of ``struct<sent_idx, n_nouns, repeats>`` for each lemma shared by multiple sentences."""

    def build_postings(lemmas: Column, sent_idx: Column) -> Column:
        def make_posting(occurrences: Column) -> Column:
            fields = arrays.make_struct(
                sent_idx=sent_idx, n_nouns=F.size(lemmas), repeats=F.size(occurrences)
            )
            return arrays.make_struct(lemma=occurrences[0], posting=fields)

        return F.transform(
            arrays.split_runs(F.sort_array(lemmas), lambda left, right: left == right),
            make_posting,
        )

    by_lemma = arrays.group_by(
        F.flatten(F.transform(graph, build_postings)), lambda entry: entry["lemma"]
    )
    return F.transform(
        F.filter(by_lemma, lambda group: F.size(group) > 1),
        lambda group: group["posting"],
    )


def _estimate_num_partitions(docs: DataFrame) -> int:
    """Return a partition count giving about ``PAIRS_PER_TASK`` sentence pairs per task, capped at the block count."""
    n_sentences = arrays.size_or_zero(F.col("sentences")).cast("double")
    n_pairs, n_blocks = docs.agg(
        F.sum(n_sentences * n_sentences), F.sum(F.ceil(n_sentences / SOURCES_PER_BLOCK))
    ).first()
    return min(int(n_pairs or 0) // PAIRS_PER_TASK + 1, n_blocks or 1)


def sentence_edges(
    docs: DataFrame, settings: SummarySettings = DEFAULT_SUMMARY_SETTINGS
) -> DataFrame:
    """Return the edges of each document's sentence graph, with their ``matches`` and ``similarity``.

    Ranking does not need this table, which can be quadratic in a document's length. Only the
    lemma postings are shuffled, once per block of source sentences, so a long document is split
    across tasks and each edge is aggregated in the task that generates it. A task holds all its
    edges, so sentences are counted first and the partition count scales with the number of pairs.
    """
    last_block = F.floor((F.size("sentences") - 1) / SOURCES_PER_BLOCK)
    blocks = (
        repartition_if_small(docs, "doc_id")
        .filter(F.size("sentences") > 1)
        .select(
            "doc_id",
            last_block.alias("last_block"),
            _lemma_postings(sentence_graph(settings)).alias("lemmas"),
        )
        .select(
            "doc_id",
            "lemmas",
            F.explode(F.sequence(F.lit(0), "last_block")).alias("block"),
        )
    )
    matches = (
        blocks.repartition(
            max(choose_partition_count(blocks), _estimate_num_partitions(docs)),
            "doc_id",
            "block",
        )
        .select("doc_id", "block", F.explode_outer("lemmas").alias("postings"))
        .select("*", F.explode("postings").alias("source"))
        .filter(F.floor(F.col("source.sent_idx") / SOURCES_PER_BLOCK) == F.col("block"))
        .select("doc_id", "block", "source", F.explode("postings").alias("target"))
        .filter(F.col("source.sent_idx") != F.col("target.sent_idx"))
        .groupBy(
            "doc_id",
            "block",
            F.col("source.sent_idx").alias("src"),
            F.col("target.sent_idx").alias("dst"),
            F.col("source.n_nouns").alias("src_nouns"),
            F.col("target.n_nouns").alias("dst_nouns"),
        )
        .agg(
            F.sum(
                F.col("source.repeats").cast("bigint") * F.col("target.repeats")
            ).alias("matches")
        )
    )
    similarity = sentence_similarity(
        F.col("matches"), F.col("src_nouns"), F.col("dst_nouns")
    )
    return matches.select(
        "doc_id", "src", "dst", "matches", similarity.alias("similarity")
    )
