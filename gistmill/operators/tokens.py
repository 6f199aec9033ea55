"""Flatten annotated documents (``doc_id``, ``sentences``) into token and sentence tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gistmill.functions import arrays, documents
from gistmill.settings import DEFAULT_SUMMARY_SETTINGS, SummarySettings

NOUN_PREFIXES = ("NN",)


def explode_sentences(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``sent_idx`` and ``sentence`` for each stored sentence, including malformed ones."""
    return docs.select(
        "doc_id", F.posexplode("sentences").alias("sent_idx", "sentence")
    )


def flatten_tokens(docs: DataFrame) -> DataFrame:
    """Return one row per token. ``word_idx`` is the position within the document, counting punctuation."""
    sentence = F.col("sentence")
    token_idx = F.col("at")
    token_columns = [
        documents.token_value_at(sentence, f"{name}s", token_idx).alias(name)
        for name in ("word", "tag", "lemma")
    ]
    tokens = (
        docs.select(
            "doc_id", F.inline(documents.sentences_with_offsets(F.col("sentences")))
        )
        .withColumn(
            "at",
            F.explode(F.sequence(F.lit(0), documents.sentence_length(sentence) - 1)),
        )
        .select(
            "doc_id",
            (F.col("start_idx") + token_idx).alias("word_idx"),
            "sent_idx",
            *token_columns,
        )
    )
    return tokens.withColumns(
        {
            "term": F.lower("word"),
            "is_noun": documents.has_tag_prefix(F.col("tag"), NOUN_PREFIXES),
        }
    )


def filter_pos(tokens: DataFrame, prefixes: Sequence[str] = NOUN_PREFIXES) -> DataFrame:
    """Keep the tokens whose part-of-speech tag starts with one of the prefixes."""
    return tokens.filter(documents.has_tag_prefix(F.col("tag"), prefixes))


def assemble_sentences(docs: DataFrame) -> DataFrame:
    """Return one row per non-empty sentence, with its token and noun counts, ``joined`` words and ``display`` text."""
    sentence = F.col("sentence")
    return (
        explode_sentences(docs)
        .filter(documents.sentence_length(sentence) > 0)
        .select(
            "doc_id",
            "sent_idx",
            documents.sentence_length(sentence).alias("n_tokens"),
            F.size(documents.candidate_values(sentence, "tags", NOUN_PREFIXES)).alias(
                "n_nouns"
            ),
            documents.joined_text(sentence).alias("joined"),
            documents.display_text(sentence).alias("display"),
        )
    )


def token_neighbors(
    docs: DataFrame, settings: SummarySettings = DEFAULT_SUMMARY_SETTINGS
) -> DataFrame:
    """Return each candidate word with its left and right context, up to ``settings.window`` words on each side."""

    def make_context(words: Column, idx: Column) -> Column:
        window_start = F.greatest(idx - settings.window, F.lit(0))
        return arrays.make_struct(
            word_idx=idx,
            term=F.lower(words[idx]),
            left_words=F.slice(words, window_start + 1, idx - window_start),
            right_words=F.slice(words, idx + 2, settings.window),
        )

    def build_contexts(flat_doc: Column) -> Column:
        candidate_idxs = arrays.positions_where(
            flat_doc["tags"],
            lambda tag, _: documents.has_tag_prefix(tag, settings.tag_prefixes),
        )
        return arrays.bind(
            documents.sentence_words(flat_doc),
            lambda words: F.transform(
                candidate_idxs, lambda idx: make_context(words, idx)
            ),
        )

    return docs.select(
        "doc_id",
        F.inline(
            arrays.bind(documents.flatten_sentences(F.col("sentences")), build_contexts)
        ),
    )


def _malformed_reason(sentence: Column) -> Column:
    usable_length = documents.sentence_length(sentence)
    max_length = F.greatest(
        *(arrays.size_or_zero(sentence[name]) for name in documents.ANNOTATION_LISTS)
    )
    return F.when(usable_length == 0, "dropped").when(max_length > usable_length, "cut")


def damaged_sentences(docs: DataFrame) -> DataFrame:
    """Return the sentences that the summarizer drops (``reason`` 'dropped') or truncates ('cut')."""
    return (
        explode_sentences(docs)
        .withColumn("reason", _malformed_reason(F.col("sentence")))
        .filter(F.isnotnull("reason"))
    )


def validate_annotations(docs: DataFrame) -> DataFrame:
    """Count the sentences and words lost to malformed annotations in each document, and assign a ``status``."""
    sentences = arrays.or_empty(F.col("sentences"))

    def count_malformed(reason: str) -> Column:
        return F.size(
            F.filter(sentences, lambda sentence: _malformed_reason(sentence) == reason)
        )

    doc_stats = docs.select(
        "doc_id",
        F.size(sentences).alias("n_sentences"),
        count_malformed("dropped").alias("n_dropped"),
        count_malformed("cut").alias("n_cut"),
        arrays.total(documents.sentence_lengths(sentences)).alias("n_tokens"),
        arrays.total(
            F.transform(
                sentences,
                lambda sentence: arrays.size_or_zero(sentence["words"])
                - documents.sentence_length(sentence),
            )
        ).alias("words_lost"),
    )
    has_malformed = F.col("n_dropped") + F.col("n_cut") > 0
    status = (
        F.when(F.col("n_tokens") == 0, "empty")
        .when(has_malformed, "damaged")
        .otherwise("ok")
    )
    return doc_stats.withColumn("status", status)
