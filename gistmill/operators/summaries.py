"""End-to-end summarization, producing one output row per input document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gistmill.functions import arrays, rendering
from gistmill.functions.scores import quantize_score, is_publishable
from gistmill.operators.annotation import Annotator, annotate
from gistmill.operators.phrases import phrase_texts, with_phrases
from gistmill.operators.sentences import with_ranking, with_summary
from gistmill.settings import (
    DEFAULT_FEED_SETTINGS,
    DEFAULT_SUMMARY_SETTINGS,
    FeedSettings,
    SummarySettings,
)

COUNT_COLUMNS = ("doc_word_count", "summ_word_count", "reduction")
SUMMARY_COLUMNS = (*COUNT_COLUMNS, "summary", "phrases")
REPLY_COLUMNS = ("percent_less", "quote_block", "phrase_line", "body")


def _alias_passthrough_columns(docs: DataFrame) -> tuple[DataFrame, list[Column]]:
    """Alias passthrough columns to avoid name collisions. Return the DataFrame and the expressions that restore them."""
    alias_to_name = {
        f"_kept{idx}": name
        for idx, name in enumerate(docs.columns)
        if name != "sentences"
    }
    renamed = docs.withColumnsRenamed(
        {name: alias for alias, name in alias_to_name.items()}
    )
    return renamed, [F.col(alias).alias(name) for alias, name in alias_to_name.items()]


def summarize(
    docs: DataFrame,
    settings: SummarySettings = DEFAULT_SUMMARY_SETTINGS,
    scores: bool = False,
) -> DataFrame:
    """Replace each row's annotated ``sentences`` with its summary. Supports streaming and never shuffles.

    The new columns are ``doc_word_count`` and ``summ_word_count`` (token counts, including
    punctuation), ``reduction``, ``summary`` (the most central sentences in reading order) and
    ``phrases`` (the distinct key phrases of those sentences, in rank order). If ``scores`` is true, the
    same pass adds ``ranked_sentences`` and ``ranked_phrases``: in rank order, including duplicates,
    each with its position and its score to six decimal places.
    """
    docs, passthrough_columns = _alias_passthrough_columns(docs)
    phrases = phrase_texts(F.col("scored_phrases")).alias("phrases")
    ranked_columns = _ranked_output_columns() if scores else []
    return with_summary(with_phrases(docs, settings)).select(
        *passthrough_columns, *COUNT_COLUMNS, "summary", phrases, *ranked_columns
    )


def _ranked_output_columns() -> list[Column]:
    def make_sentence_struct(entry: Column, display: Column) -> Column:
        fields = arrays.make_struct(
            sent_idx=entry["sent_idx"],
            score=quantize_score(entry["score"]) / 1e6,
            display=display,
        )
        return arrays.make_struct(rank=entry["rank"], fields=fields)

    def make_phrase_struct(entry: Column) -> Column:
        score = quantize_score(entry["score"]) / 1e6
        return arrays.make_struct(
            start_idx=entry["start_idx"], score=score, phrase=entry["phrase"]
        )

    return [
        F.sort_array(F.zip_with("chosen", "summary", make_sentence_struct))[
            "fields"
        ].alias("ranked_sentences"),
        F.transform("scored_phrases", make_phrase_struct).alias("ranked_phrases"),
    ]


def summarize_texts(
    texts: DataFrame,
    lexicon: Annotator,
    key: str = "doc_id",
    settings: SummarySettings = DEFAULT_SUMMARY_SETTINGS,
    scores: bool = False,
) -> DataFrame:
    """Replace each row's raw ``text`` with its summary. ``key`` must be unique."""
    return summarize(annotate(texts, lexicon, key), settings, scores)


def chronological_summary(
    docs: DataFrame, settings: SummarySettings = DEFAULT_SUMMARY_SETTINGS
) -> DataFrame:
    """Return each document's ``COUNT_COLUMNS`` and ``summary``, avoiding the cost of key-phrase extraction."""
    docs, passthrough_columns = _alias_passthrough_columns(docs)
    return with_summary(with_ranking(docs, settings)).select(
        *passthrough_columns, *COUNT_COLUMNS, "summary"
    )


def filter_by_reduction(
    summaries: DataFrame, settings: FeedSettings = DEFAULT_FEED_SETTINGS
) -> DataFrame:
    """Keep the summaries whose ``reduction`` is high enough to publish."""
    return summaries.filter(is_publishable(F.col("reduction"), settings.min_reduction))


def format_reply(settings: FeedSettings = DEFAULT_FEED_SETTINGS) -> dict[str, Column]:
    """Build the ``REPLY_COLUMNS`` (a Markdown ``body`` and its parts) from a row's ``url`` and summary columns."""
    summ_word_count = F.col("summ_word_count")
    doc_word_count = F.col("doc_word_count")
    parts = (
        rendering.format_reduction_percent(summ_word_count, doc_word_count),
        rendering.format_block_quotes(F.col("summary")),
        rendering.format_phrase_line(F.slice("phrases", 1, settings.n_phrases)),
    )
    body = F.format_string(
        rendering.REPLY_TEMPLATE, F.col("url"), summ_word_count, doc_word_count, *parts
    )
    return dict(zip(REPLY_COLUMNS, (*parts, body)))


def format_replies(
    summaries: DataFrame, settings: FeedSettings = DEFAULT_FEED_SETTINGS
) -> DataFrame:
    """Return a formatted reply for each ``url`` with a publishable summary."""
    return (
        filter_by_reduction(summaries, settings)
        .withColumns(format_reply(settings))
        .select("url", *REPLY_COLUMNS)
    )
