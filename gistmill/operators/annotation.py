"""Rule-based annotation of raw text: tokenization, sentence splitting, tagging and lemmatization.

Each operator takes one row per text, consumes its ``text`` column and passes the other columns through.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gistmill.cluster.joins import BROADCAST_BYTES_SETTING, SkewedKeys, fits_broadcast
from gistmill.cluster.partitioning import repartition_if_small
from gistmill.cluster.workspace import materialize
from gistmill.functions import arrays
from gistmill.functions.tagging import (
    ENGLISH,
    guess_lemma,
    guess_tag,
    build_lexicon_buckets,
    tag_sentences,
)
from gistmill.functions.tokenizer import sentences_of, tokens_of


class AnnotatorModel(Protocol):
    """Interface for a trained annotation model."""

    def annotate(self, texts: DataFrame, key: str) -> DataFrame:
        """Replace the ``text`` column with ``sentences``. ``key`` must uniquely identify each row."""


# Jobs that process raw text accept either a lexicon for rule-based annotation or a trained model.
Annotator = DataFrame | AnnotatorModel


def _passthrough_columns(texts: DataFrame) -> list[str]:
    return [name for name in texts.columns if name != "text"]


def tokenize(texts: DataFrame) -> DataFrame:
    """Return one row per token, with its zero-based ``word_idx`` and ``word``."""
    return texts.select(
        *_passthrough_columns(texts),
        F.posexplode(tokens_of(F.col("text"))).alias("word_idx", "word"),
    )


def _explode_sentences(texts: DataFrame) -> DataFrame:
    sentences_with_offsets = arrays.bind(
        sentences_of(F.col("text")),
        lambda sentences: F.zip_with(
            arrays.start_offsets(F.transform(sentences, lambda words: F.size(words))),
            sentences,
            lambda start, words: arrays.make_struct(start_idx=start, words=words),
        ),
    )
    exploded_df = texts.select(
        *_passthrough_columns(texts),
        F.posexplode(sentences_with_offsets).alias("sent_idx", "sentence"),
    )
    return exploded_df.select(*_passthrough_columns(texts), "sent_idx", "sentence.*")


def split_sentences(texts: DataFrame) -> DataFrame:
    """Return one row per sentence, with ``sent_idx``, its first token's ``start_idx``, ``n_tokens`` and ``joined``."""
    return _explode_sentences(texts).select(
        *_passthrough_columns(texts),
        "sent_idx",
        "start_idx",
        F.size("words").alias("n_tokens"),
        F.array_join("words", " ").alias("joined"),
    )


def tag_words(words: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add ``tag`` and ``lemma`` for each ``word`` by lexicon lookup, falling back to word-shape heuristics.

    The language defaults to English when there is no ``lang`` column. The lexicon is broadcast if it
    is small enough; otherwise frequent words are salted to avoid join skew.
    """
    join_keys = ["_lang", "_term"]
    term = F.col("_term")
    keyed_df = words.withColumns(
        {"_lang": _language(words.columns), "_term": F.lower("word")}
    )
    lookup_df = lexicon.select("lang", "term", "tag", "lemma").toDF(
        *join_keys, "_tag", "_lemma"
    )
    if _is_broadcastable(lexicon, words):
        joined_df = keyed_df.join(F.broadcast(lookup_df), join_keys, "left")
    else:
        joined_df = SkewedKeys(keyed_df, join_keys).join(keyed_df, lookup_df)
    tagged_df = joined_df.withColumn(
        "tag", F.coalesce("_tag", guess_tag(F.col("word"), term, F.col("_lang")))
    )
    return tagged_df.select(
        *words.columns,
        "tag",
        F.coalesce("_lemma", guess_lemma(term, F.col("tag"))).alias("lemma"),
    )


def _language(columns: Sequence[str]) -> Column:
    return F.col("lang") if "lang" in columns else F.lit(ENGLISH)


def _is_broadcastable(lexicon: DataFrame, df: DataFrame) -> bool:
    can_broadcast = fits_broadcast(lexicon)
    if df.isStreaming and not can_broadcast:
        raise ValueError(
            f"the lexicon exceeds {BROADCAST_BYTES_SETTING}: raise that, or annotate within foreachBatch"
        )
    return can_broadcast


def tag_and_lemmatize(texts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return one row per token, with ``word_idx``, ``sent_idx``, ``word``, ``tag`` and ``lemma``."""
    words = (
        _explode_sentences(texts)
        .select("*", F.posexplode("words").alias("at", "word"))
        .select(
            *_passthrough_columns(texts),
            (F.col("start_idx") + F.col("at")).alias("word_idx"),
            "sent_idx",
            "word",
        )
    )
    return tag_words(words, lexicon)


@cache
def _pages_by_language() -> Column:
    return F.map_from_entries(
        F.collect_list(F.struct("lang", build_lexicon_buckets(F.col("entries"))))
    )


def _lexicon_as_scalar(lexicon: DataFrame) -> Column:
    """Return a scalar subquery mapping language to lexicon buckets, computed once and sent to every task."""
    entries = F.collect_list(F.struct("term", F.struct("tag", "lemma"))).alias(
        "entries"
    )
    return (
        lexicon.coalesce(1)
        .groupBy("lang")
        .agg(entries)
        .agg(_pages_by_language())
        .scalar()
    )


@cache
def _annotations(has_lang: bool) -> Column:
    lang = F.col("lang") if has_lang else F.lit(ENGLISH)
    return tag_sentences(
        sentences_of(F.col("text")), lang, F.try_element_at("_pages", lang)
    )


def _join_lexicon_pages(texts: DataFrame, lexicon: DataFrame, key: str) -> DataFrame:
    """Add a ``_pages`` column holding the bucketed lexicon entries for each text's distinct terms."""
    terms = F.explode(
        F.array_distinct(
            F.transform(tokens_of(F.col("text")), lambda word: F.lower(word))
        )
    )
    terms_df = materialize(
        texts.select(key, _language(texts.columns).alias("lang"), terms.alias("term"))
    )
    matched_df = SkewedKeys(terms_df, ["lang", "term"]).join(
        terms_df, lexicon.select("lang", "term", "tag", "lemma"), "inner"
    )
    buckets = build_lexicon_buckets(
        F.collect_list(F.struct("term", F.struct("tag", "lemma")))
    )
    buckets_df = matched_df.groupBy(key, "lang").agg(
        F.create_map("lang", buckets).alias("_pages")
    )
    return texts.join(buckets_df.drop("lang"), key, "left")


def annotate(texts: DataFrame, lexicon: Annotator, key: str = "doc_id") -> DataFrame:
    """Replace ``text`` with ``sentences``, the nested column that the summarizer expects.

    Each text is annotated within its own row. If the lexicon's measured size is within the broadcast
    limit, it is sent to every task, which avoids a shuffle and supports streaming. Otherwise, each text
    is joined on its unique ``key`` to only the entries it needs. ``lexicon`` may also be a trained model.
    """
    if not isinstance(lexicon, DataFrame):
        return lexicon.annotate(texts, key)
    passthrough_columns = _passthrough_columns(texts)
    texts = repartition_if_small(texts, key)
    if _is_broadcastable(lexicon, texts):
        with_lexicon_df = texts.withColumn("_pages", _lexicon_as_scalar(lexicon))
    else:
        with_lexicon_df = _join_lexicon_pages(texts, lexicon, key)
    return with_lexicon_df.select(
        *passthrough_columns,
        _annotations("lang" in passthrough_columns).alias("sentences"),
    )
