"""Batch jobs over annotated documents: tokens, sentences, keywords, phrases and related reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gistmill.analytics import agreement, related
from gistmill.analytics import keywords as keyword_reports
from gistmill.analytics import phrases as phrase_reports
from gistmill.analytics import summaries as summary_reports
from gistmill.cluster.workspace import create_temp_dir
from gistmill.operators import (
    keywords,
    phrases,
    selection,
    sentences,
    summaries,
    tokens,
)
from gistmill.settings import SummarySettings
from gistmill.sources.tables import read_annotated_docs, read_table, overwrite_table

LEGACY_SETTINGS = SummarySettings(legacy=True)


def summarize_annotated(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize every annotated document and write the result to the ``summaries`` table."""
    output_root = output_dir or create_temp_dir(spark, "summaries")
    return overwrite_table(
        summaries.summarize(read_annotated_docs(spark, data_dir)),
        f"{output_root}/summaries",
    )


def summarize_with_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write sentence and phrase positions and scores to ``scored_summaries`` for downstream jobs."""
    output_root = output_dir or create_temp_dir(spark, "scored-summaries")
    scored_df = summaries.summarize(read_annotated_docs(spark, data_dir), scores=True)
    return overwrite_table(
        scored_df.drop("summary", "phrases"), f"{output_root}/scored_summaries"
    )


def chronological_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's summary and reduction ratio, without extracting key phrases."""
    return summaries.chronological_summary(read_annotated_docs(spark, data_dir))


def flatten_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the annotated documents into one row per token."""
    return tokens.flatten_tokens(read_annotated_docs(spark, data_dir))


def filter_pos(
    spark: SparkSession, data_dir: str, prefixes: Sequence[str] = tokens.NOUN_PREFIXES
) -> DataFrame:
    """Filter tokens by POS tag prefix. Defaults to nouns, which the sentence and keyword graphs are built from."""
    return tokens.filter_pos(flatten_tokens(spark, data_dir), prefixes).drop("is_noun")


def validate_annotations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count malformed sentences per document and write those sentences to ``damaged_sentences``."""
    output_root = output_dir or create_temp_dir(spark, "annotation-audit")
    docs_df = read_table(spark, data_dir, "annotated_docs")
    overwrite_table(
        tokens.damaged_sentences(docs_df), f"{output_root}/damaged_sentences"
    )
    return tokens.validate_annotations(docs_df)


def assemble_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sentence with its token and noun counts and its detokenized text."""
    return tokens.assemble_sentences(read_annotated_docs(spark, data_dir))


def token_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each noun with its left and right context words."""
    return tokens.token_neighbors(read_annotated_docs(spark, data_dir))


def sentence_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges of each document's sentence graph with their similarity scores."""
    return sentences.sentence_edges(
        read_table(spark, data_dir, "annotated_docs").select("doc_id", "sentences")
    )


def rank_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and rank the sentences of each document."""
    return sentences.rank_sentences(read_annotated_docs(spark, data_dir))


def top_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sentences selected for each document's summary."""
    return sentences.top_sentences(read_annotated_docs(spark, data_dir))


def rank_sentences_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sentence ranks with and without similarity weights."""
    return selection.rank_sentences_weighted(read_annotated_docs(spark, data_dir))


def title_focused_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select summary sentences using a ranking biased towards the nouns in the title."""
    return selection.title_focused_summary(
        read_annotated_docs(spark, data_dir, "title")
    )


def budget_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build preview summaries within a 100-token budget."""
    return selection.budget_summary(read_annotated_docs(spark, data_dir))


def approx_top_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select summary sentences using a cheaper approximation of the full ranking."""
    return selection.approx_top_sentences(read_annotated_docs(spark, data_dir))


def story_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select four sentences per news story from the summaries of all its articles."""
    return selection.story_digest(read_annotated_docs(spark, data_dir, "story_id"))


def sentence_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of each document's sentence graph and report which ones its summary covers."""
    return summary_reports.find_sentence_components(
        read_annotated_docs(spark, data_dir)
    )


def summary_length_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the trade-off between coverage and reduction for each additional summary sentence."""
    return summary_reports.sweep_summary_lengths(read_annotated_docs(spark, data_dir))


def site_summary_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate summarization metrics by publisher site."""
    return summary_reports.profile_site_summaries(
        read_annotated_docs(spark, data_dir, "site")
    )


def distinct_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's distinct terms, which are the vertices of its keyword graph."""
    return keywords.distinct_terms(read_annotated_docs(spark, data_dir))


def cooccurrence_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the noun pairs in each document that co-occur within the neighbour window."""
    return keywords.cooccurrence_edges(read_annotated_docs(spark, data_dir)).drop(
        "kind"
    )


def common_stem_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of distinct terms in each document that share a lemma."""
    return keywords.common_stem_edges(read_annotated_docs(spark, data_dir)).drop("kind")


def keyword_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges of each document's keyword graph."""
    return keywords.keyword_edges(read_annotated_docs(spark, data_dir))


def rank_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and rank the distinct nouns in the full text of each document."""
    return keywords.rank_keywords(read_annotated_docs(spark, data_dir))


def summary_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and rank every noun occurrence in each summary."""
    return keywords.summary_keywords(read_annotated_docs(spark, data_dir))


def rank_keywords_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score summary keywords using the legacy neighbour lookup."""
    return keywords.summary_keywords(
        read_annotated_docs(spark, data_dir), LEGACY_SETTINGS
    )


def keyword_window_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how sensitive each document's top keywords are to the neighbour window size."""
    return keyword_reports.sweep_keyword_windows(read_annotated_docs(spark, data_dir))


def corpus_keyword_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the centrality of each noun in the corpus-wide keyword graph."""
    return keyword_reports.rank_corpus_keywords(read_annotated_docs(spark, data_dir))


def distinctive_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten keywords per document by IDF-weighted score."""
    return keyword_reports.find_distinctive_keywords(
        read_annotated_docs(spark, data_dir)
    )


def related_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, return the five documents that share the most distinctive keywords with it."""
    multi_doc_keywords_df = distinctive_keywords(spark, data_dir).filter(
        F.col("n_docs") > 1
    )
    return related.most_shared_keywords(multi_doc_keywords_df)


def extract_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and score the key phrases of each summary."""
    return phrases.extract_phrases(read_annotated_docs(spark, data_dir))


def extract_phrases_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract key phrases using the legacy rules, for compatibility with earlier output."""
    return phrases.extract_phrases(
        read_annotated_docs(spark, data_dir), LEGACY_SETTINGS
    )


def distinct_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated key phrases of each summary."""
    return phrases.distinct_phrases(read_annotated_docs(spark, data_dir))


def top_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five key phrases per document."""
    return phrases.top_phrases(read_annotated_docs(spark, data_dir))


def consecutive_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract scored noun phrases from the full text of each document, not just its summary."""
    return phrases.consecutive_runs(read_annotated_docs(spark, data_dir))


def noun_adjective_runs(
    spark: SparkSession, data_dir: str, prefixes: Sequence[str] = ("NN", "JJ")
) -> DataFrame:
    """Extract scored phrases from the full text of each document, treating nouns and adjectives as keywords."""
    return phrases.consecutive_runs(
        read_annotated_docs(spark, data_dir),
        SummarySettings(tag_prefixes=tuple(prefixes)),
    )


def phrase_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an inverted index of key phrases to ``phrase_index`` and return per-phrase statistics."""
    output_root = output_dir or create_temp_dir(spark, "phrase-index")
    postings_df = phrase_reports.build_phrase_postings(
        read_annotated_docs(spark, data_dir)
    )
    clustered_df = postings_df.hint("rebalance", "phrase").sortWithinPartitions(
        "phrase"
    )
    return phrase_reports.summarize_postings(
        overwrite_table(clustered_df, f"{output_root}/phrase_index")
    )


def trending_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's key phrases with the largest week-over-week increase in document count."""
    dated_docs_df = read_annotated_docs(spark, data_dir, "published_at").filter(
        F.isnotnull("published_at")
    )
    return phrase_reports.find_trending_phrases(phrases.with_tags(dated_docs_df))


def phrase_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by shared key phrases."""
    return phrase_reports.cluster_by_shared_phrases(
        phrases.with_tags(read_annotated_docs(spark, data_dir))
    )


def approx_frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent multi-word noun phrases in the corpus using a sketch."""
    return phrase_reports.estimate_frequent_phrases(
        read_annotated_docs(spark, data_dir)
    )


def summary_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate ranked summaries and a lead-sentence baseline against editor-selected sentences."""
    return agreement.evaluate_summaries(
        read_annotated_docs(spark, data_dir),
        read_table(spark, data_dir, "editor_marks"),
    )


def phrase_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate default and legacy key phrases against editor-selected phrases."""
    return agreement.evaluate_phrases(
        read_annotated_docs(spark, data_dir),
        read_table(spark, data_dir, "editor_marks"),
    )


def annotator_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each document's tokens, summary and reply between the rule-based and reference annotations."""
    texts_df = read_table(spark, data_dir, "doc_texts")
    lexicon_df = read_table(spark, data_dir, "lexicon")
    return agreement.evaluate_annotator(
        read_table(spark, data_dir, "annotated_docs"), texts_df, lexicon_df
    )
