"""Corpus-level keyword rankings and comparisons across co-occurrence window sizes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gistmill.cluster.joins import skew_join
from gistmill.cluster.ranking import top_n_per_group
from gistmill.cluster.workspace import materialize
from gistmill.functions import arrays, keywords
from gistmill.functions.scores import quantize_score
from gistmill.graph.pagerank import pagerank
from gistmill.operators.keywords import (
    document_candidates,
    keyword_graphs,
    score_keywords,
    with_keywords,
)
from gistmill.settings import DEFAULT_SUMMARY_SETTINGS, SummarySettings


def sweep_keyword_windows(
    docs: DataFrame,
    window_sizes: Sequence[int] = (1, 2, 3, 5),
    n_terms: int = 10,
    settings: SummarySettings = DEFAULT_SUMMARY_SETTINGS,
) -> DataFrame:
    """Return each document's top terms per window size, and their overlap with the ``settings.window`` baseline."""
    if settings.window not in window_sizes:
        raise ValueError("the window of the settings must be among those compared")
    window_size = F.col("window_size")
    candidates_by_window = docs.select(
        "doc_id", document_candidates(settings).alias("keywords")
    ).withColumn("window_size", F.explode(F.lit(list(window_sizes))))
    top_terms = F.slice(
        keywords.sort_words_by_score(keywords.deduplicate_terms(F.col("keywords")))[
            "term"
        ],
        1,
        n_terms,
    )
    baseline_terms = F.max(
        F.when(window_size == settings.window, F.col("top_terms"))
    ).over(Window.partitionBy("doc_id"))
    return (
        score_keywords(candidates_by_window, settings, "window_size")
        .select("doc_id", window_size, "n_edges", top_terms.alias("top_terms"))
        .withColumn("n_shared", F.size(F.array_intersect("top_terms", baseline_terms)))
        .filter(F.size("top_terms") > 0)
    )


def rank_corpus_keywords(
    docs: DataFrame, settings: SummarySettings = DEFAULT_SUMMARY_SETTINGS
) -> DataFrame:
    """Score every term with PageRank on a corpus-wide keyword graph, counting each distinct edge once."""
    graph_rows = materialize(
        keyword_graphs(docs, settings)
        .groupBy("src", "dst", "kind")
        .agg(F.count("*").alias("n_docs"))
    )
    is_term = F.col("kind") == "term"
    terms = graph_rows.filter(is_term).select(F.col("src").alias("id"), "n_docs")
    ranked_terms = terms.join(
        pagerank(terms, graph_rows.filter(~is_term), settings.rank), "id"
    )
    return ranked_terms.select(
        F.col("id").alias("term"), "n_docs", "out_degree", "score"
    )


def term_scores(
    docs: DataFrame, settings: SummarySettings = DEFAULT_SUMMARY_SETTINGS
) -> DataFrame:
    """Materialize each document's distinct ``terms`` as ``struct<term, first_idx, score>``, omitting documents with none."""
    terms = F.transform(
        keywords.deduplicate_terms(F.col("keywords")),
        lambda word: arrays.make_struct(
            term=word["term"], first_idx=word["word_idx"], score=word["score"]
        ),
    )
    return materialize(
        with_keywords(docs, settings).select("doc_id", terms.alias("terms"))
    ).filter(F.size("terms") > 0)


def find_distinctive_keywords(
    docs: DataFrame,
    n_terms: int = 10,
    settings: SummarySettings = DEFAULT_SUMMARY_SETTINGS,
) -> DataFrame:
    """Return each document's top terms by keyword score weighted by inverse document frequency (IDF)."""
    scored_docs = term_scores(docs, settings)
    terms = scored_docs.select("doc_id", F.inline("terms"))
    doc_frequencies = materialize(
        terms.groupBy("term").agg(F.count("*").alias("n_docs"))
    )
    weighted_terms = skew_join(terms, doc_frequencies, ["term"]).withColumn(
        "weight", F.col("score") * F.log(scored_docs.count() / F.col("n_docs"))
    )
    top_terms = top_n_per_group(
        weighted_terms,
        ["doc_id"],
        [quantize_score(F.col("weight")).desc(), "first_idx"],
        n_terms,
    )
    return top_terms.select("doc_id", "rank", "term", "n_docs", "weight")
