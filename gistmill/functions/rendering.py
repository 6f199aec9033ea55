"""Formatting of summaries as plain-text reports and Markdown replies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gistmill.functions.scores import ROUNDING_EPSILON

# Placeholders: URL, summary tokens, document tokens, percentage, quoted sentences, key phrases.
REPLY_TEMPLATE = "The gist of this [article](%s), in %d of its %d words (**%s%%** shorter):\n\n%s\n\nKey phrases: %s"
# Placeholders: summary tokens, document tokens, percentage, sentences.
SUMMARY_REPORT_TEMPLATE = "%d of %d words (%s%% less)\n\n%s"
PHRASE_LINE_TEMPLATE = "(%.6f,%s)"


def format_reduction_percent(summary_tokens: Column, document_tokens: Column) -> Column:
    """Format the reduction as a percentage with one decimal place, using integer arithmetic to round half up."""
    removed_tokens = document_tokens - summary_tokens
    tenths = F.call_function(
        "div",
        2000 * removed_tokens + document_tokens,
        F.greatest(2 * document_tokens, F.lit(1)),
    )
    return F.format_string(
        "%d.%d", F.call_function("div", tenths, F.lit(10)), tenths % 10
    )


def format_block_quotes(sentences: Column) -> Column:
    """Format sentences as Markdown block quotes."""
    return F.array_join(
        F.transform(sentences, lambda text: F.concat(F.lit(">"), text)), "\n\n"
    )


def format_phrase_line(phrases: Column) -> Column:
    """Format phrases as a pipe-separated line of bold Markdown text."""
    return F.array_join(
        F.transform(phrases, lambda text: F.concat(F.lit("**"), text, F.lit("**"))),
        " | ",
    )


def format_summary_report(
    summary_tokens: Column, document_tokens: Column, sentences: Column
) -> Column:
    """Format a summary as a header with token counts, a blank line, and one sentence per line."""
    percent = format_reduction_percent(summary_tokens, document_tokens)
    return F.format_string(
        SUMMARY_REPORT_TEMPLATE,
        summary_tokens,
        document_tokens,
        percent,
        F.array_join(sentences, "\n"),
    )


def format_phrase_report(scored_phrases: Column) -> Column:
    """Format each scored phrase as a ``(score,phrase)`` line, dropping duplicate lines."""
    lines = F.transform(
        scored_phrases,
        lambda phrase: F.format_string(
            PHRASE_LINE_TEMPLATE, phrase["score"] + ROUNDING_EPSILON, phrase["phrase"]
        ),
    )
    return F.array_join(F.array_distinct(lines), "\n")
