"""Features and labels for predicting which sentences and phrases editors select."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gistmill.analytics.agreement import normalize_phrases
from gistmill.functions import arrays, keywords
from gistmill.operators.keywords import with_keywords
from gistmill.operators.selection import title_hits, title_words
from gistmill.operators.sentences import with_ranking
from gistmill.settings import DEFAULT_SUMMARY_SETTINGS, SummarySettings


def _to_feature_vector(values: Sequence[Column]) -> Column:
    return array_to_vector(F.array(*(value.cast("double") for value in values))).alias(
        "features"
    )


def _with_label(
    examples: DataFrame,
    annotations_df: DataFrame,
    gold_items: Column,
    item_col: str,
    label_col: str,
) -> DataFrame:
    """Label each row by whether its item is in any annotation's ``gold_items``; null if its document has no match."""
    positives_df = (
        annotations_df.select("doc_id", F.explode(gold_items).alias(item_col))
        .distinct()
        .withColumn(label_col, F.lit(True))
    )
    is_positive = F.isnotnull(label_col)
    label = F.when(
        F.bool_or(is_positive).over(Window.partitionBy("doc_id")), is_positive
    )
    return examples.join(positives_df, ["doc_id", item_col], "left").select(
        "doc_id", item_col, label.alias(label_col), "features"
    )


def build_sentence_examples(
    docs: DataFrame,
    annotations_df: DataFrame,
    settings: SummarySettings = DEFAULT_SUMMARY_SETTINGS,
) -> DataFrame:
    """Return one row per sentence with tokens: ``doc_id``, ``sent_idx``, ``picked`` and ``features``.

    Features cover the sentence's position in the text, graph rank and score, length and title word matches.
    """
    enriched_sentences = arrays.bind(
        title_hits(settings),
        lambda hits: F.transform(
            arrays.with_rank(F.sort_array("ranking"), "place"),
            lambda sentence: sentence.withField("hits", hits[sentence["sent_idx"]]),
        ),
    )
    ranked_df = with_ranking(docs, settings).select(
        "doc_id",
        F.size("ranking").alias("n_sentences"),
        F.get("ranking", 0)["score"].alias("best_score"),
        enriched_sentences.alias("described"),
    )
    sentences = ranked_df.select("*", F.inline(arrays.explode_input("described")))
    position, rank = F.col("place"), F.col("rank")
    features = [
        *(position == n for n in (1, 2, 3)),
        F.log(position),
        position / F.col("n_sentences"),
        F.log("n_sentences"),
        F.log(rank),
        F.col("score") / F.col("best_score"),
        F.log("n_tokens"),
        F.log1p("hits"),
    ]
    examples = sentences.select("doc_id", "sent_idx", _to_feature_vector(features))
    return _with_label(
        examples, annotations_df, F.col("sent_idxs"), "sent_idx", "picked"
    )


def _phrase_candidates() -> Column:
    """Return the distinct phrases of consecutive scored ``keywords``, with attributes from their first occurrence."""
    phrases = F.transform(
        keywords.split_consecutive_words(F.col("keywords")),
        lambda words: arrays.make_struct(
            phrase=F.array_join(words["term"], " "),
            terms=words["term"],
            first_idx=words[0]["word_idx"],
            mean_score=arrays.total(words["score"], "double") / F.size(words),
            least_score=F.array_min(words["score"]),
            is_capitalised=F.forall(words, lambda word: word["word"] != word["term"]),
        ),
    )
    phrase_groups = arrays.group_by(phrases, lambda candidate: candidate["phrase"])
    return F.transform(
        phrase_groups, lambda group: group[0].withField("n_occurrences", F.size(group))
    )


def build_phrase_examples(
    docs: DataFrame,
    annotations_df: DataFrame,
    settings: SummarySettings = DEFAULT_SUMMARY_SETTINGS,
) -> DataFrame:
    """Return one row per distinct noun phrase in each document: ``doc_id``, ``phrase``, ``is_gold`` and ``features``.

    Features cover the phrase's frequency, first position, keyword scores, length, capitalisation and title overlap.
    """
    candidates_df = with_keywords(docs, settings).select(
        "doc_id", title_words().alias("title"), _phrase_candidates().alias("candidates")
    )
    phrases = candidates_df.withColumns(
        {
            "n_candidates": F.size("candidates"),
            "most_occurrences": F.array_max("candidates.n_occurrences"),
        }
    ).select("*", F.inline(arrays.explode_input("candidates")))
    n_words = F.size("terms")
    features = [
        F.log("n_occurrences"),
        F.col("n_occurrences") / F.col("most_occurrences"),
        F.log1p("first_idx"),
        F.log("n_candidates"),
        F.log("mean_score"),
        F.log("least_score"),
        *(n_words == n for n in (1, 2)),
        F.col("is_capitalised"),
        F.size(F.array_intersect("terms", "title")) / n_words,
    ]
    examples = phrases.select("doc_id", "phrase", _to_feature_vector(features))
    return _with_label(
        examples,
        annotations_df,
        normalize_phrases(F.col("phrases")),
        "phrase",
        "is_gold",
    )


def with_top_k_flag(df: DataFrame, k: int, tie_break_col: str) -> DataFrame:
    """Add ``chosen``, which flags the top ``k`` rows of each document by ``probability``."""
    window = Window.partitionBy("doc_id").orderBy(F.desc("probability"), tie_break_col)
    return df.withColumn("chosen", F.row_number().over(window) <= k)
