"""Evaluate summaries and key phrases against editor labels, and measure agreement between annotators."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gistmill.cluster.joins import skew_join
from gistmill.cluster.partitioning import partition_by, repartition_if_small
from gistmill.cluster.workspace import materialize
from gistmill.functions import arrays, documents
from gistmill.functions.scores import is_publishable
from gistmill.operators.fetches import annotate_articles
from gistmill.operators.phrases import phrase_texts, with_phrases, with_summary_phrases
from gistmill.operators.sentences import (
    lead_sentence_indices,
    with_ranking,
    with_summary,
)
from gistmill.settings import (
    DEFAULT_FEED_SETTINGS,
    DEFAULT_SUMMARY_SETTINGS,
    FeedSettings,
    SummarySettings,
)


def _filter_labeled_docs(docs: DataFrame, labels: DataFrame) -> DataFrame:
    return docs.join(labels.select("doc_id").distinct(), "doc_id", "left_semi")


def _ngrams(sentences: Column, n: int) -> Column:
    """Return the n-grams of tokenized sentences, without crossing sentence boundaries."""

    def sentence_ngrams(terms: Column) -> Column:
        start_indices = arrays.positions_where(
            terms, lambda _, idx: idx + n <= F.size(terms)
        )
        return F.transform(start_indices, lambda idx: F.slice(terms, idx + 1, n))

    return F.flatten(F.transform(sentences, sentence_ngrams))


def f_measure(left: Column, right: Column) -> Column:
    """Return the F1 score of two arrays compared as multisets, or null if both are empty."""

    def tag_with_side(items: Column, side: int) -> Column:
        return F.transform(
            items, lambda item: arrays.make_struct(item=item, side=F.lit(side))
        )

    def count_matched(occurrences: Column) -> Column:
        return F.size(occurrences) - F.abs(arrays.total(occurrences["side"]))

    def matched_fraction(items: Column) -> Column:
        item_groups = arrays.split_runs(
            items, lambda previous, current: previous["item"] == current["item"]
        )
        return F.try_divide(
            arrays.total(F.transform(item_groups, count_matched)), F.size(items)
        )

    return arrays.bind(
        F.sort_array(F.concat(tag_with_side(left, 1), tag_with_side(right, -1))),
        matched_fraction,
    )


def rouge(candidate: Column, reference: Column, n: int) -> Column:
    """Return the ROUGE-n F-measure of two arrays of tokenized sentences."""
    return F.coalesce(
        f_measure(_ngrams(candidate, n), _ngrams(reference, n)), F.lit(0.0)
    )


def evaluate_summaries(
    docs: DataFrame,
    labels: DataFrame,
    settings: SummarySettings = DEFAULT_SUMMARY_SETTINGS,
) -> DataFrame:
    """Score the ranked summary and a lead baseline with the same sentence count against each editor label.

    Only sentences selected by an editor or by either method are materialized and joined to the labels.
    """

    def extract_selected_terms(selected_indices: Column) -> Column:
        def terms_if_selected(sentence: Column, idx: Column) -> Column:
            lowercase_words = F.transform(
                documents.sentence_words(sentence), lambda word: F.lower(word)
            )
            return F.when(F.array_contains(selected_indices, idx), lowercase_words)

        return F.transform("sentences", terms_if_selected)

    labeled_indices = labels.select("doc_id", F.explode("sent_idxs").alias("at"))
    indices_by_doc = labeled_indices.groupBy("doc_id").agg(
        F.collect_set("at").alias("picked")
    )
    lead_indices = lead_sentence_indices(F.size("chosen"))
    indices_by_method = F.create_map(
        F.lit("ranked"), "chosen.sent_idx", F.lit("lead"), lead_indices
    )
    terms = arrays.bind(
        F.concat("picked", "chosen.sent_idx", lead_indices), extract_selected_terms
    )
    ranked_docs = with_ranking(docs.join(indices_by_doc, "doc_id"), settings)
    summaries = materialize(
        ranked_docs.select(
            "doc_id", terms.alias("terms"), indices_by_method.alias("methods")
        )
    )
    reference_indices = F.filter(
        F.array_distinct("sent_idxs"),
        lambda idx: arrays.size_or_zero(F.get("terms", idx)) > 0,
    )

    def lookup_sentences(indices_col: str) -> Column:
        return F.transform(indices_col, lambda idx: F.col("terms")[idx])

    return (
        skew_join(
            repartition_if_small(
                labels.select("mark_id", "doc_id", "sent_idxs"), "mark_id"
            ),
            summaries,
            ["doc_id"],
            "inner",
        )
        .withColumn("picks", reference_indices)
        .filter(F.size("picks") > 0)
        .select("*", F.explode("methods").alias("method", "candidate"))
        .select(
            "mark_id",
            "method",
            "doc_id",
            F.size(F.array_intersect("candidate", "picks")).alias("sentence_hits"),
            rouge(lookup_sentences("candidate"), lookup_sentences("picks"), 1).alias(
                "rouge1"
            ),
            rouge(lookup_sentences("candidate"), lookup_sentences("picks"), 2).alias(
                "rouge2"
            ),
        )
    )


def normalize_phrases(phrases: Column) -> Column:
    """Lowercase, trim and deduplicate phrases for comparison, dropping nulls."""
    return F.array_distinct(
        F.transform(F.array_compact(phrases), lambda phrase: F.trim(F.lower(phrase)))
    )


def evaluate_phrases(
    docs: DataFrame, labels: DataFrame, settings: FeedSettings = DEFAULT_FEED_SETTINGS
) -> DataFrame:
    """Score the top phrases from the default and legacy rules against each editor label."""
    top_phrases = normalize_phrases(
        F.slice(phrase_texts(F.col("scored_phrases")), 1, settings.n_phrases)
    )
    ranked_docs = with_ranking(_filter_labeled_docs(docs, labels), settings.summary)
    for method, legacy in (("default", False), ("compat", True)):
        ranked_docs = with_summary_phrases(
            ranked_docs, replace(settings.summary, legacy=legacy)
        ).withColumn(method, top_phrases)
    phrases_by_method = F.create_map(
        F.lit("default"), F.col("default"), F.lit("compat"), F.col("compat")
    )
    predictions = materialize(
        ranked_docs.select(
            "doc_id", F.explode(phrases_by_method).alias("method", "predicted")
        )
    )

    gold = labels.select(
        "mark_id",
        "doc_id",
        F.array_remove(normalize_phrases(F.col("phrases")), "").alias("gold"),
    )
    n_hits = F.size(F.array_intersect("gold", "predicted"))
    return skew_join(
        gold.filter(F.size("gold") > 0), predictions, ["doc_id"], "inner"
    ).select(
        "mark_id",
        "method",
        "doc_id",
        F.size("gold").alias("n_gold"),
        F.size("predicted").alias("n_predicted"),
        n_hits.alias("n_hits"),
        (2 * n_hits / (F.size("gold") + F.size("predicted"))).alias("f1"),
    )


def evaluate_annotator(
    docs: DataFrame,
    texts: DataFrame,
    lexicon: DataFrame,
    settings: FeedSettings = DEFAULT_FEED_SETTINGS,
) -> DataFrame:
    """Compare rule-based and reference annotations, and their summaries, for each document with raw ``text``."""
    sentences = F.filter(
        arrays.or_empty(F.col("sentences")),
        lambda sentence: documents.sentence_length(sentence) > 0,
    )
    prefixes = settings.summary.tag_prefixes
    metric_inputs = {
        "token_f1": F.flatten(F.transform(sentences, documents.sentence_words)),
        "sentence_f1": F.transform(sentences, documents.joined_text),
        "noun_f1": F.flatten(
            F.transform(
                sentences,
                lambda sentence: documents.candidate_values(
                    sentence, "lemmas", prefixes
                ),
            )
        ),
        "summary_f1": F.col("summary"),
        "phrase_f1": F.slice(
            phrase_texts(F.col("scored_phrases")), 1, settings.n_phrases
        ),
    }
    should_reply = is_publishable(F.col("reduction"), settings.min_reduction)
    result_struct = arrays.make_struct(
        tokens=F.col("doc_word_count"), replies=should_reply, **metric_inputs
    )

    articles = texts.filter(F.isnotnull("text")).select(
        "doc_id", F.col("text").alias("article")
    )
    docs_with_text = partition_by(docs.select("doc_id", "sentences"), "doc_id").join(
        articles, "doc_id"
    )
    reference = with_summary(with_phrases(docs_with_text, settings.summary)).select(
        "doc_id", "article", result_struct.alias("given")
    )
    comparison = with_summary(
        with_phrases(annotate_articles(reference, lexicon, "doc_id"), settings.summary)
    )
    return comparison.withColumn("rule", result_struct).select(
        "doc_id",
        F.col("given.tokens").alias("given_tokens"),
        F.col("rule.tokens").alias("rule_tokens"),
        *(
            f_measure(F.col("given")[name], F.col("rule")[name]).alias(name)
            for name in metric_inputs
        ),
        (F.col("given.replies") != F.col("rule.replies")).alias("decision_changed"),
    )
