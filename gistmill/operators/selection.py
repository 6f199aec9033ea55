"""Alternative sentence selection strategies: weighted, title-biased, token-budgeted, approximate and multi-document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gistmill.cluster.ranking import top_n_per_group
from gistmill.functions import arrays, documents
from gistmill.functions.scores import quantize_score
from gistmill.functions.text import WHITE_SPACE
from gistmill.graph import kernels
from gistmill.graph.overlap import rank_overlap_graphs
from gistmill.graph.row_graphs import with_early_stop_scores, with_overlap_scores
from gistmill.operators.sentences import (
    choose_sentences,
    explode_chosen_sentences,
    sentence_graph,
    summary_length,
    with_ranking,
)
from gistmill.settings import DEFAULT_SUMMARY_SETTINGS, SummarySettings

# Guaranteed ratio of an approximate selection's total score to the optimal total: 98%, plus a rounding margin.
APPROX_QUALITY_THRESHOLD = 0.981


def rank_sentences_weighted(
    docs: DataFrame, settings: SummarySettings = DEFAULT_SUMMARY_SETTINGS
) -> DataFrame:
    """Return each sentence's similarity-weighted ``score`` and ``rank``, along with its unweighted ``plain_rank``."""
    unweighted = with_ranking(docs, settings).select(
        "doc_id", "sentences", F.sort_array("ranking")["rank"].alias("plain")
    )
    weighted = with_overlap_scores(
        unweighted,
        sentence_graph(settings),
        settings.rank,
        edges=kernels.similarity_edges,
    )
    combined_ranks = F.zip_with(
        F.sort_array("ranking"),
        "plain",
        lambda sentence, rank: sentence.withField("plain_rank", rank),
    )
    return (
        choose_sentences(weighted, settings)
        .select("doc_id", F.inline(combined_ranks))
        .drop("n_tokens")
    )


def title_words() -> Column:
    """Lowercase a row's ``title`` and split it on whitespace."""
    return F.array_remove(
        F.split(F.lower(F.coalesce("title", F.lit(""))), f"[{WHITE_SPACE}]+"), ""
    )


def title_hits(settings: SummarySettings = DEFAULT_SUMMARY_SETTINGS) -> Column:
    """For each of a row's ``sentences``, count the distinct candidate terms that also appear in the title."""

    def count_hits(title: Column, sentence: Column) -> Column:
        words = documents.candidate_values(sentence, "words", settings.tag_prefixes)
        return F.size(
            F.array_intersect(F.transform(words, lambda word: F.lower(word)), title)
        )

    sentences = arrays.or_empty(F.col("sentences"))
    return arrays.bind(
        title_words(),
        lambda title: F.transform(
            sentences, lambda sentence: count_hits(title, sentence)
        ),
    )


def title_focused_summary(
    docs: DataFrame, settings: SummarySettings = DEFAULT_SUMMARY_SETTINGS
) -> DataFrame:
    """Select summary sentences, multiplying each one's initial PageRank increment by one plus its title hits."""
    hits = F.col("hits")
    bias = F.transform(hits, lambda count: count + 1)
    docs_with_hits = docs.withColumn("hits", title_hits(settings))
    scored = with_overlap_scores(
        docs_with_hits, sentence_graph(settings), settings.rank, bias
    )
    chosen = choose_sentences(scored, settings).select(
        "doc_id", hits, F.inline(arrays.explode_input("chosen"))
    )
    return chosen.select(
        "doc_id",
        "sent_idx",
        hits[F.col("sent_idx")].alias("title_hits"),
        "score",
        "rank",
    )


def budget_summary(
    docs: DataFrame,
    max_tokens: int = 100,
    settings: SummarySettings = DEFAULT_SUMMARY_SETTINGS,
) -> DataFrame:
    """Greedily select sentences in rank order, skipping any that would push the summary over ``max_tokens``."""

    def make_selection(n_tokens: Column, sent_idxs: Column) -> Column:
        return arrays.make_struct(
            tokens=n_tokens.cast("bigint"), sent_idxs=sent_idxs.cast("array<int>")
        )

    def add_if_fits(acc: Column, sentence: Column) -> Column:
        n_tokens = acc["tokens"] + sentence["n_tokens"]
        extended = make_selection(
            n_tokens, F.array_append(acc["sent_idxs"], sentence["sent_idx"])
        )
        return F.when(n_tokens <= max_tokens, extended).otherwise(acc)

    sent_idxs = F.sort_array("taken.sent_idxs")
    return (
        with_ranking(docs, settings)
        .withColumn(
            "taken",
            F.aggregate("ranking", make_selection(F.lit(0), F.array()), add_if_fits),
        )
        .select(
            "doc_id",
            sent_idxs.alias("sent_idxs"),
            documents.display_texts(F.col("sentences"), sent_idxs).alias("summary"),
            F.col("taken.tokens").alias("summ_word_count"),
        )
    )


def approx_top_sentences(
    docs: DataFrame, settings: SummarySettings = DEFAULT_SUMMARY_SETTINGS
) -> DataFrame:
    """Approximate each document's top sentences, stopping early once ``APPROX_QUALITY_THRESHOLD`` is guaranteed."""
    n_sentences = summary_length(
        arrays.total(documents.sentence_lengths(F.col("sentences"))), settings
    )
    scored = with_early_stop_scores(
        docs,
        sentence_graph(settings),
        n_sentences,
        APPROX_QUALITY_THRESHOLD,
        settings.rank,
    )
    chosen = explode_chosen_sentences(choose_sentences(scored, settings), "doc_id")
    return chosen.select(
        "doc_id", "sent_idx", documents.display_text(F.col("sentence")).alias("display")
    )


def story_digest(
    docs: DataFrame,
    n_sentences: int = 4,
    settings: SummarySettings = DEFAULT_SUMMARY_SETTINGS,
) -> DataFrame:
    """For each ``story_id``, deduplicate its documents' summary sentences and return the most central ones."""
    sentence = F.col("sentence")
    lemmas = F.array_distinct(
        documents.candidate_values(sentence, "lemmas", settings.tag_prefixes)
    )
    candidates = (
        explode_chosen_sentences(
            with_ranking(docs.filter(F.isnotnull("story_id")), settings),
            "story_id",
            "doc_id",
        )
        .groupBy("story_id", documents.display_text(sentence).alias("display"))
        .agg(F.min(F.struct("doc_id", "sent_idx", lemmas.alias("keys"))).alias("first"))
        .select("story_id", "first.*", "display")
    )
    scored = rank_overlap_graphs(
        candidates, "story_id", ["doc_id", "sent_idx"], settings.rank
    )
    top_ranked = top_n_per_group(
        scored,
        ["story_id"],
        [quantize_score(F.col("score")).desc(), "doc_id", "sent_idx"],
        n_sentences,
    )
    return top_ranked.select(
        "story_id", "rank", "doc_id", "sent_idx", "score", "display"
    )
