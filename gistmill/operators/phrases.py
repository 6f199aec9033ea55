"""Key phrase extraction. A phrase is a run of adjacent keywords, scored by the sum of their scores."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gistmill.functions import arrays, keywords
from gistmill.operators.keywords import with_keywords, with_summary_keywords
from gistmill.operators.sentences import with_ranking
from gistmill.settings import (
    DEFAULT_FEED_SETTINGS,
    DEFAULT_SUMMARY_SETTINGS,
    SummarySettings,
)


@cache
def _scored_phrases(settings: SummarySettings) -> Column:
    return keywords.sort_phrases_by_score(F.col("keywords"), settings)


def with_summary_phrases(
    ranked_df: DataFrame, settings: SummarySettings = DEFAULT_SUMMARY_SETTINGS
) -> DataFrame:
    """Add ``scored_phrases`` from each ranked document's chosen sentences, sorted by descending score."""
    scored_df = with_summary_keywords(ranked_df, settings)
    return scored_df.withColumn("scored_phrases", _scored_phrases(settings)).drop(
        "keywords", "n_edges"
    )


def with_phrases(
    docs: DataFrame, settings: SummarySettings = DEFAULT_SUMMARY_SETTINGS
) -> DataFrame:
    """Rank each document's sentences and add its summary's ``scored_phrases``."""
    return with_summary_phrases(with_ranking(docs, settings), settings)


def phrase_texts(scored_phrases: Column) -> Column:
    """Return the distinct phrase texts in rank order."""
    return F.array_distinct(scored_phrases["phrase"])


def phrases_to_tags(
    texts: Column, n_phrases: int = DEFAULT_FEED_SETTINGS.n_phrases
) -> Column:
    """Convert the top ``n_phrases`` phrase texts to lowercase, deduplicated tags."""
    return F.array_distinct(
        F.transform(F.slice(texts, 1, n_phrases), lambda text: F.lower(text))
    )


def with_tags(
    docs: DataFrame, settings: SummarySettings = DEFAULT_SUMMARY_SETTINGS
) -> DataFrame:
    """Replace ``sentences`` with the document's ``tags``."""
    passthrough_columns = [name for name in docs.columns if name != "sentences"]
    return with_phrases(docs, settings).select(
        *passthrough_columns,
        phrases_to_tags(phrase_texts(F.col("scored_phrases"))).alias("tags"),
    )


def extract_phrases(
    docs: DataFrame, settings: SummarySettings = DEFAULT_SUMMARY_SETTINGS
) -> DataFrame:
    """Return one row per phrase in each summary, including duplicates."""
    return with_phrases(docs, settings).select(
        "doc_id", F.inline(arrays.explode_input("scored_phrases"))
    )


def distinct_phrases(
    docs: DataFrame, settings: SummarySettings = DEFAULT_SUMMARY_SETTINGS
) -> DataFrame:
    """Return the top-scoring occurrence of each distinct phrase per summary, with consecutive ranks."""
    unique_phrases = keywords.deduplicate_phrases(F.col("scored_phrases"))
    phrases_df = with_phrases(docs, settings).select("doc_id", F.inline(unique_phrases))
    return phrases_df.select("doc_id", "rank", "phrase", "score", "start_idx")


def top_phrases(
    docs: DataFrame,
    settings: SummarySettings = DEFAULT_SUMMARY_SETTINGS,
    n_phrases: int = DEFAULT_FEED_SETTINGS.n_phrases,
) -> DataFrame:
    """Return the top ``n_phrases`` distinct phrases per document."""
    return distinct_phrases(docs, settings).filter(F.col("rank") <= n_phrases)


def consecutive_runs(
    docs: DataFrame, settings: SummarySettings = DEFAULT_SUMMARY_SETTINGS
) -> DataFrame:
    """Return one row per scored run of consecutive keyword candidates in each full document."""
    return with_keywords(docs, settings).select(
        "doc_id", F.inline(keywords.score_phrases(F.col("keywords")))
    )
