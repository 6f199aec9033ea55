"""Configuration for the summarizer and the feed job."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class RankSettings:
    """Parameters for delta-based PageRank.

    Each vertex starts with a delta of ``reset``. While its latest delta exceeds ``tolerance``,
    it propagates that delta along its edges, scaled by ``1 - reset``. Its score is the sum of all
    its deltas and is not normalised.
    """

    reset: float = 0.15
    tolerance: float = 0.001

    def __post_init__(self) -> None:
        if not 0 < self.reset < 1:
            raise ValueError("reset must lie between 0 and 1")
        if self.tolerance <= 0:
            raise ValueError("tolerance must be positive")

    @property
    def damping(self) -> float:
        return 1 - self.reset


@dataclass(frozen=True)
class SummarySettings:
    """Settings for sentence and key phrase selection.

    Attributes:
        long_doc_tokens: Minimum token count for a document to be considered long.
        short_doc_sentences: Number of summary sentences for a short document.
        long_doc_sentences: Number of summary sentences for a long document.
        window: Co-occurrence window: the maximum distance, in tokens, between two linked keywords.
        tag_prefixes: A token is a candidate for both graphs when its tag starts with one of these.
        legacy: Reproduce the legacy output, which looks up neighbours at shifted positions and
            drops each summary's last phrase. Does not affect sentence selection.
        rank: PageRank parameters.
        max_sentences_per_task: Documents with more sentences are ranked with distributed joins.
            A single task can rank any document with about 200 MB of memory overhead, but its runtime
            is quadratic in the sentence count. Detecting such documents takes an extra pass over the data.
    """

    long_doc_tokens: int = 750
    short_doc_sentences: int = 3
    long_doc_sentences: int = 4
    window: int = 2
    tag_prefixes: tuple[str, ...] = ("NN",)
    legacy: bool = False
    rank: RankSettings = RankSettings()
    max_sentences_per_task: int | None = None

    def __post_init__(self) -> None:
        if isinstance(self.tag_prefixes, str) or not self.tag_prefixes:
            raise ValueError("tag_prefixes must list at least one prefix")
        if self.window < 1:
            raise ValueError("window must be at least 1")
        if min(self.short_doc_sentences, self.long_doc_sentences) < 1:
            raise ValueError("a summary needs at least one sentence")


@dataclass(frozen=True)
class FeedSettings:
    """Settings that determine which posts get a reply.

    Attributes:
        subreddits: Subreddits included in archive jobs; empty means all. Streaming jobs use ``WatchSettings``.
        blocked: URL blocklist for jobs that have no ``feeds`` table.
        min_words: An article is summarized only if its raw word count exceeds this threshold.
        min_reduction: A summary is published only if its reduction exceeds this threshold.
        n_phrases: Number of key phrases shown in a reply.
        summary: Summarizer settings.
        url_buckets: Number of hash partitions for tables that are looked up by URL. Choose it so that a single
            partition stays fast to read as the tables grow, and never change it for existing tables.
    """

    subreddits: tuple[str, ...] = ("news", "worldnews")
    blocked: tuple[str, ...] = ("reddit", "twitter", "imgur")
    min_words: int = 300
    min_reduction: float = 0.5
    n_phrases: int = 5
    summary: SummarySettings = SummarySettings()
    url_buckets: int = 32


@dataclass(frozen=True)
class WatchSettings:
    """Filters for polls that contain more posts than the job should reply to.

    Attributes:
        subreddits: Subreddits to watch; empty means all.
        look_back: Look-back window in seconds. A post must be younger than this.
        poll_size: Maximum number of matching posts to keep per poll, newest first.
    """

    subreddits: tuple[str, ...] = FeedSettings.subreddits
    look_back: int = 3600
    poll_size: int = 10

    def __post_init__(self) -> None:
        if min(self.look_back, self.poll_size) < 1:
            raise ValueError("look_back and poll_size must be at least 1")


DEFAULT_RANK_SETTINGS = RankSettings()
DEFAULT_SUMMARY_SETTINGS = SummarySettings()
DEFAULT_FEED_SETTINGS = FeedSettings()
