"""A small built-in English lexicon, used as a fallback when no other lexicon is available.

The tagger treats unknown words as nouns, so this lexicon lists common words that are not nouns.
A lexicon learned from annotated text gives better key phrases.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from gistmill.functions.tagging import ENGLISH

# Function words and the most common verbs, by Treebank tag.
COMMON_WORDS_BY_TAG = {
    "CC": "and but nor or yet",
    "CD": "one two three four five six seven eight nine ten million billion",
    "DT": "a all an another any both each every no some that the these this those",
    "EX": "there",
    "IN": "about across after against among around as at because before between by during for from if in into like"
    " near of off on out over since than through under until up while with within without",
    "JJ": "few first last many more most much new next other own same several such",
    "MD": "ca can could may might must should will wo would 'd 'll",
    "POS": "'s",
    "PRP": "he him i it me she them they us we you",
    "PRP$": "her his its my our their your",
    "RB": "again ago already also even here however just n't never not now only so still then too very",
    "TO": "to",
    "VB": "be come do get give go have make say see take",
    "VBD": "came did gave got had made said told took was went were",
    "VBG": "according being going having including",
    "VBN": "been done given taken",
    "VBP": "am are 'm 're 've",
    "VBZ": "does has is says",
    "WP": "what which who whom whose",
    "WRB": "how when where why",
}


def english_lexicon(spark: SparkSession) -> DataFrame:
    """Return the built-in lexicon as a DataFrame. Each word is its own lemma, since only noun lemmas are compared."""
    entries = [
        {"lang": ENGLISH, "term": term, "tag": tag, "lemma": term}
        for tag, terms in COMMON_WORDS_BY_TAG.items()
        for term in terms.split()
    ]
    return spark.createDataFrame(pa.Table.from_pylist(entries))
