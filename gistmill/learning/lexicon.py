"""Build a lexicon for the rule-based tagger from annotated tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gistmill.functions.tagging import ENGLISH


def get_most_frequent_analyses(tokens: DataFrame, lang: str = ENGLISH) -> DataFrame:
    """Return each term's most frequent (tag, lemma) pair, with its relative frequency as ``share``."""
    most_frequent = F.min(
        F.struct((-F.col("count")).alias("against"), "tag", "lemma")
    ).alias("best")
    return (
        tokens.groupBy("term", "tag", "lemma")
        .count()
        .groupBy("term")
        .agg(
            most_frequent,
            F.sum("count").alias("n_tokens"),
            F.count("*").cast("int").alias("n_readings"),
        )
        .select(
            F.lit(lang).alias("lang"),
            "term",
            "best.tag",
            "best.lemma",
            "n_tokens",
            "n_readings",
            (-F.col("best.against") / F.col("n_tokens")).alias("share"),
        )
    )
