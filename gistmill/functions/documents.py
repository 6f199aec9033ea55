"""Accessors for annotated documents of type ``array<struct<words, tags, lemmas>>``.

Annotators can produce malformed sentences, so the three arrays are truncated to the shortest one
and null strings are treated as empty. Empty sentences keep their position, so ``sent_idx`` is
always an index into the stored array.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from gistmill.functions import arrays
from gistmill.functions.text import detokenize

ANNOTATION_LISTS = ("words", "tags", "lemmas")


def _null_to_empty(value: Column) -> Column:
    return F.coalesce(value, F.lit(""))


def has_tag_prefix(tag: Column, prefixes: Sequence[str]) -> Column:
    """Return whether a tag starts with any of the prefixes."""
    if isinstance(prefixes, str) or not prefixes:
        raise ValueError("give a list of at least one tag prefix")
    return reduce(or_, (tag.startswith(prefix) for prefix in prefixes))


def sentence_length(sentence: Column) -> Column:
    """Return the number of tokens in a sentence."""
    return F.least(
        *(arrays.size_or_zero(sentence[field_name]) for field_name in ANNOTATION_LISTS)
    )


def sentence_lengths(sentences: Column) -> Column:
    """Return the number of tokens in each sentence."""
    return F.transform(arrays.or_empty(sentences), sentence_length)


def usable(sentence: Column, field_name: str) -> Column:
    """Return the annotation array ``field_name``, truncated to the sentence's token count."""
    return F.slice(arrays.or_empty(sentence[field_name]), 1, sentence_length(sentence))


def sentence_words(sentence: Column) -> Column:
    """Return a sentence's words, with nulls replaced by empty strings."""
    return F.transform(usable(sentence, "words"), _null_to_empty)


def joined_text(sentence: Column) -> Column:
    """Join a sentence's words with single spaces."""
    return F.array_join(usable(sentence, "words"), " ", "")


def display_text(sentence: Column) -> Column:
    """Return a sentence as detokenized text for display."""
    return detokenize(joined_text(sentence))


def candidate_values(
    sentence: Column, field_name: str, prefixes: Sequence[str]
) -> Column:
    """Return the ``field_name`` values of the tokens whose tag starts with one of the prefixes."""
    candidates = F.filter(
        usable(sentence, field_name),
        lambda _, idx: has_tag_prefix(sentence["tags"][idx], prefixes),
    )
    return F.transform(candidates, _null_to_empty)


def token_value_at(sentence: Column, field_name: str, idx: Column) -> Column:
    """Return the ``field_name`` value of the token at ``idx``, or an empty string if it is null."""
    return _null_to_empty(sentence[field_name][idx])


def flatten_sentences(sentences: Column) -> Column:
    """Flatten a document into one ``struct<words, tags, lemmas>`` whose arrays are indexed by ``word_idx``."""

    def flatten_field(field_name: str) -> Column:
        return F.flatten(
            F.transform(
                arrays.or_empty(sentences),
                lambda sentence: usable(sentence, field_name),
            )
        ).alias(field_name)

    return F.struct(*map(flatten_field, ANNOTATION_LISTS))


def sentences_with_offsets(sentences: Column) -> Column:
    """Return the non-empty sentences as ``struct<sent_idx, sentence, start_idx>``."""
    indexed_sentences = F.transform(
        sentences,
        lambda sentence, idx: arrays.make_struct(sent_idx=idx, sentence=sentence),
    )
    return arrays.bind(
        F.filter(
            indexed_sentences, lambda entry: sentence_length(entry["sentence"]) > 0
        ),
        lambda non_empty: F.zip_with(
            non_empty,
            arrays.start_offsets(sentence_lengths(non_empty["sentence"])),
            lambda entry, start: entry.withField("start_idx", start),
        ),
    )


def display_texts(sentences: Column, sent_idxs: Column) -> Column:
    """Return the display text of each sentence at the given indices."""
    return arrays.bind(
        sentences,
        lambda sentences: F.transform(
            sent_idxs, lambda idx: display_text(sentences[idx])
        ),
    )
