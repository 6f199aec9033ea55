"""Extractive summarization and key phrase extraction on Spark, for batch corpora and streaming link feeds."""

from gistmill.operators.annotation import annotate
from gistmill.operators.summaries import summarize, summarize_texts
from gistmill.settings import FeedSettings, RankSettings, SummarySettings
from gistmill.sources.english import english_lexicon

__all__ = [
    "FeedSettings",
    "RankSettings",
    "SummarySettings",
    "annotate",
    "english_lexicon",
    "summarize",
    "summarize_texts",
]
