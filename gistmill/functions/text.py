"""Text cleanup, word counting and detokenization."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# For use inside a regex character class: Unicode whitespace, including no-break spaces.
WHITE_SPACE = r"\p{IsWhite_Space}"

# Treebank tokens with their adjacent space, paired with their display forms.
DISPLAY_FORMS = (
    ("`` ", '"'),
    (" ''", '"'),
    (" ,", ","),
    (" .", "."),
    (" '", "'"),
    (" n't", "n't"),
    ("-LRB- ", "("),
    (" -RRB-", ")"),
)

# (pattern, replacement) pairs for a missing space between sentences, without and with a quote.
MISSING_SPACE_FIXES = (
    (r"(\p{Ll})\.(\p{Lu})", "$1. $2"),
    (r'(\p{Ll})\."(\p{Lu})', '$1. " $2'),
)


def replace_each(text: Column, replacements: Iterable[tuple[str, str]]) -> Column:
    """Apply literal replacements in order."""
    for old, new in replacements:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def detokenize(joined: Column) -> Column:
    """Convert space-joined Treebank tokens back to plain text."""
    return replace_each(joined, DISPLAY_FORMS)


def repair_spacing(text: Column) -> Column:
    """Restore spaces between sentences that were lost during text extraction.

    ``end.Next`` becomes ``end. Next`` and ``end."Next`` becomes ``end. " Next``.
    """
    for pattern, replacement in MISSING_SPACE_FIXES:
        text = F.regexp_replace(text, pattern, replacement)
    return text


def approx_word_count(text: Column) -> Column:
    """Approximate the word count for the length filter by counting space-delimited segments.

    Empty segments count unless they are trailing, and other whitespace is not a delimiter. An
    empty string counts as 1, while a string of only spaces counts as 0.
    """
    trimmed = F.rtrim(text)
    n_spaces = F.octet_length(trimmed) - F.octet_length(F.replace(trimmed, F.lit(" ")))
    return F.when((trimmed == "") & (text != ""), 0).otherwise(n_spaces + 1)
