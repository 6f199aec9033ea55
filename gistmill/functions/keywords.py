"""Keyword graph construction and phrase scoring over a token array.

Each vertex is a term: the lowercased form of a candidate token. Two terms share an edge if they
co-occur within a window, or if their first occurrences have the same lemma.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gistmill.functions import arrays
from gistmill.functions.documents import token_value_at, has_tag_prefix, usable
from gistmill.functions.scores import quantize_score
from gistmill.settings import DEFAULT_SUMMARY_SETTINGS, SummarySettings


def extract_candidates(
    sentence: Column,
    start_idx: Column,
    settings: SummarySettings = DEFAULT_SUMMARY_SETTINGS,
) -> Column:
    """Extract a sentence's candidate tokens as ``struct<word_idx, word, term, lemma>``, indexed from ``start_idx``.

    Legacy mode looks up neighbours by array position, so it keeps a null for each non-candidate token.
    """

    def build_candidate(sentence: Column, tag: Column, idx: Column) -> Column:
        word = token_value_at(sentence, "words", idx)
        candidate = arrays.make_struct(
            word_idx=start_idx + idx,
            word=word,
            term=F.lower(word),
            lemma=token_value_at(sentence, "lemmas", idx),
        )
        return F.when(has_tag_prefix(tag, settings.tag_prefixes), candidate)

    nullable_candidates = arrays.bind(
        sentence,
        lambda sentence: F.transform(
            usable(sentence, "tags"),
            lambda tag, idx: build_candidate(sentence, tag, idx),
        ),
    )
    return (
        nullable_candidates if settings.legacy else F.array_compact(nullable_candidates)
    )


def cooccurrence_links(words: Column, window: Column, legacy: bool = False) -> Column:
    """For each candidate, return the indices in ``words`` of its neighbours that have a different lemma.

    Distance is measured over all tokens and ignores sentence boundaries. Legacy mode uses a word's
    document index as its array position, which shifts the neighbours of every word that follows
    a skipped sentence.
    """

    def find_neighbours(words: Column, word: Column, idx: Column) -> Column:
        def is_linked(position: Column) -> Column:
            neighbour = F.get(words, position)
            is_distinct = (position != centre) & (neighbour["lemma"] != word["lemma"])
            return (
                is_distinct
                if legacy
                else (F.abs(neighbour["word_idx"] - word["word_idx"]) <= window)
                & is_distinct
            )

        centre = word["word_idx"] if legacy else idx
        return F.filter(F.sequence(centre - window, centre + window), is_linked)

    return arrays.bind(
        words,
        lambda words: F.transform(
            words, lambda word, idx: find_neighbours(words, word, idx)
        ),
    )


def group_by_term(words: Column) -> Column:
    """Return the first occurrence of each term, with an added ``n_occurrences`` field."""
    groups = arrays.group_by(words, lambda word: word["term"])
    return F.transform(
        groups, lambda group: group[0].withField("n_occurrences", F.size(group))
    )


def deduplicate_terms(scored_words: Column) -> Column:
    """Deduplicate scored words by term, using their existing ``n_occurrences`` field to avoid a sort."""
    return F.filter(scored_words, lambda word: word["n_occurrences"] > 0)


def sort_words_by_score(words: Column) -> Column:
    """Sort words by descending score and add ``rank``. Expects document order; earlier words win ties."""
    return arrays.with_rank(
        arrays.sort_by(words, lambda word: -quantize_score(word["score"]))
    )


def split_consecutive_words(words: Column) -> Column:
    """Split words into maximal runs of consecutive ``word_idx`` values."""
    return arrays.split_runs(
        words, lambda previous, word: word["word_idx"] == previous["word_idx"] + 1
    )


def score_phrases(words: Column) -> Column:
    """Merge runs of scored words into ``struct<start_idx, n_words, phrase, score>``, in document order."""
    return F.transform(
        split_consecutive_words(words),
        lambda run: arrays.make_struct(
            start_idx=run[0]["word_idx"],
            n_words=F.size(run),
            phrase=F.array_join(run["word"], " "),
            score=arrays.total(run["score"], "double"),
        ),
    )


def sort_phrases_by_score(
    words: Column, settings: SummarySettings = DEFAULT_SUMMARY_SETTINGS
) -> Column:
    """Build phrases from scored words, sort them by descending score and add ``rank``. Later phrases win ties."""
    reversed_phrases = F.reverse(score_phrases(words))
    if settings.legacy:
        reversed_phrases = F.filter(reversed_phrases, lambda _, idx: idx > 0)
    return arrays.with_rank(
        arrays.sort_by(
            reversed_phrases, lambda phrase: -quantize_score(phrase["score"])
        )
    )


def deduplicate_phrases(phrases: Column) -> Column:
    """Deduplicate ranked phrases by case-sensitive text and reassign consecutive ranks."""
    unique_phrases = F.transform(
        arrays.group_by(phrases, lambda phrase: phrase["phrase"]),
        lambda group: group[0],
    )
    return arrays.with_rank(
        arrays.sort_by(unique_phrases, lambda phrase: phrase["rank"])
    )
