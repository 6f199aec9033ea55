"""Regex-based Treebank-style tokenization and sentence splitting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gistmill.functions.text import WHITE_SPACE, replace_each

ABBREVIATIONS = ("Mr", "Mrs", "Ms", "Dr", "Inc", "Corp")

_SEPARATOR_CHARS = WHITE_SPACE + r"\ufeff"
_WORD_PART = r"[\p{L}\p{M}0-9]++"

# Token patterns in priority order; the first match wins. Possessive quantifiers keep matching
# linear and avoid stack overflows on very long tokens.
_TOKEN_PATTERNS = (
    r"[a-zA-Z]++(?= )",  # fast path for the most common kind of word
    rf"(?:{'|'.join(ABBREVIATIONS)})\.",
    r"(?:\p{L}\.){2,}+",  # U.S.
    r"[0-9]++(?:[.,][0-9]++)++",  # 1,250.75
    rf"{_WORD_PART}(?:[-']{_WORD_PART})*+",  # o'clock, well-known
    rf"[^{_SEPARATOR_CHARS}]",
)
_NEXT_TOKEN = rf"[{_SEPARATOR_CHARS}]*+({'|'.join(_TOKEN_PATTERNS)}|\z)"
_OPENING_STRAIGHT_QUOTE = rf'"(?<![^{_SEPARATOR_CHARS}(]")'

# These two patterns assume that every token is preceded by a single space.
_CLITIC = r"(?:n'(?<! ..)t|'(?<! .)(?:s|re|ve|ll|d|m))(?= )"
_SENTENCE_END = r"([.!?](?<= .)(?: [.!?”\")])*+) "

_APOSTROPHES = (("‘", "'"), ("’", "'"))
_TREEBANK_REPLACEMENTS = (
    ("(", "-LRB-"),
    (")", "-RRB-"),
    ("“", "``"),
    ("”", "''"),
    ('"', "''"),
)


def _pad_tokens(text: Column) -> Column:
    """Delimit every token with single spaces, without applying the Treebank replacements yet."""
    text = replace_each(F.coalesce(text, F.lit("")), _APOSTROPHES)
    text = F.regexp_replace(text, _OPENING_STRAIGHT_QUOTE, "“")
    return F.regexp_replace(F.regexp_replace(text, _NEXT_TOKEN, " $1"), _CLITIC, " $0")


def _pieces(padded_text: Column, separator: str) -> Column:
    return F.array_remove(
        F.split(F.trim(replace_each(padded_text, _TREEBANK_REPLACEMENTS)), separator),
        "",
    )


def tokens_of(text: Column) -> Column:
    """Split text into tokens, including punctuation. Null or blank text yields an empty array."""
    return _pieces(_pad_tokens(text), " ")


def sentences_of(text: Column) -> Column:
    """Split text into sentences, each a non-empty array of tokens.

    A sentence ends after a standalone ``.``, ``!`` or ``?`` plus any terminators, closing quotes and
    closing parentheses that follow it. Line breaks, abbreviations and numbers do not end a sentence.
    """
    lines = _pieces(F.regexp_replace(_pad_tokens(text), _SENTENCE_END, "$1\n"), "\n")
    return F.transform(lines, lambda line: F.split(line, " "))
