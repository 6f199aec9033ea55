"""Part-of-speech tagging and lemmatization by lexicon lookup, with word-shape heuristics for unknown words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gistmill.functions import arrays

ENGLISH = "en"
MIN_PLURAL_LENGTH = 4


def _starts_in_range(text: Column, first_char: str, last_char: str) -> Column:
    return (text >= first_char) & (text < chr(ord(last_char) + 1))


def guess_tag(word: Column, term: Column, lang: Column) -> Column:
    """Guess a POS tag: CD for numbers, the word itself for symbols, NNS for regular English plurals, else NN."""
    is_alphabetic = _starts_in_range(term, "a", "z") | word.rlike(r"^\p{L}")
    is_plural = (
        term.endswith("s")
        & ~term.endswith("ss")
        & (F.length(term) >= MIN_PLURAL_LENGTH)
    )
    return (
        F.when(_starts_in_range(word, "0", "9"), "CD")
        .when(~is_alphabetic, word)
        .when(is_plural & (lang == ENGLISH), "NNS")
        .otherwise("NN")
    )


def guess_lemma(term: Column, guessed_tag: Column) -> Column:
    """Return the term as its own lemma, stripping the trailing ``s`` if it was tagged as a plural."""
    return F.when(guessed_tag == "NNS", F.left(term, F.length(term) - 1)).otherwise(
        term
    )


def _term_bucket(term: Column, n_buckets: Column) -> Column:
    return F.pmod(F.hash(term), n_buckets)


def build_lexicon_buckets(entries: Column) -> Column:
    """Hash one language's ``struct<term, reading>`` entries by term into as many small maps as there are entries.

    Spark map lookups are linear scans, so a single map would cost O(lexicon size) per word.
    """

    def build_buckets(entries: Column) -> Column:
        n_buckets = F.size(entries)
        bucketed_entries = F.transform(
            entries,
            lambda entry: arrays.make_struct(
                page=_term_bucket(entry["term"], n_buckets), entry=entry
            ),
        )
        placeholders = F.transform(
            entries,
            lambda _, bucket_idx: arrays.make_struct(
                page=bucket_idx, entry=F.lit(None)
            ),
        )
        buckets = arrays.group_by(
            F.concat(bucketed_entries, placeholders), lambda item: item["page"]
        )
        return F.transform(
            buckets, lambda bucket: F.map_from_entries(F.array_compact(bucket["entry"]))
        )

    return arrays.bind(entries, build_buckets)


def _tag_sentence(
    words: Column, terms: Column, lang: Column, lexicon_buckets: Column
) -> Column:
    def with_tags(lexicon_entries: Column) -> Column:
        tags = F.transform(
            lexicon_entries,
            lambda entry, idx: F.coalesce(
                entry["tag"], guess_tag(words[idx], terms[idx], lang)
            ),
        )
        return arrays.bind(tags, lambda tags: with_lemmas(lexicon_entries, tags))

    def with_lemmas(lexicon_entries: Column, tags: Column) -> Column:
        lemmas = F.transform(
            lexicon_entries,
            lambda entry, idx: F.coalesce(
                entry["lemma"], guess_lemma(terms[idx], tags[idx])
            ),
        )
        return arrays.make_struct(words=words, tags=tags, lemmas=lemmas)

    lexicon_entries = F.transform(
        terms,
        lambda term: F.try_element_at(
            lexicon_buckets[_term_bucket(term, F.size(lexicon_buckets))], term
        ),
    )
    return arrays.bind(lexicon_entries, with_tags)


def tag_sentences(sentences: Column, lang: Column, lexicon_buckets: Column) -> Column:
    """Annotate tokenized sentences as ``struct<words, tags, lemmas>``.

    ``lexicon_buckets`` is the output of ``build_lexicon_buckets`` for their language, or null.
    """

    def tag_words(buckets: Column, words: Column) -> Column:
        terms = F.transform(words, lambda word: F.lower(word))
        return arrays.bind(
            terms, lambda terms: _tag_sentence(words, terms, lang, buckets)
        )

    return arrays.bind(
        lexicon_buckets,
        lambda buckets: F.transform(sentences, lambda words: tag_words(buckets, words)),
    )
