"""Helpers for comparing rows, building small test inputs and inspecting query plans."""

import math
from datetime import datetime

import pyarrow as pa

from gistmill.cluster.joins import BROADCAST_BYTES_SETTING, MIN_ROWS_PER_SALT_SETTING
from gistmill.sources.schemas import SENTENCES_TYPE

# Session config that disables broadcast joins and treats any frequent join key as skewed.
NO_BROADCAST_CONF = {BROADCAST_BYTES_SETTING: "-1", MIN_ROWS_PER_SALT_SETTING: "1"}


def collect_rows(df):
    """Collect a DataFrame or Arrow table as tuples, with timestamps in UTC regardless of the local time zone."""
    table = df if isinstance(df, pa.Table) else df.toArrow()
    return [tuple(row.values()) for row in table.to_pylist()]


def _row_sort_key(row):
    return repr(
        [
            value.timestamp() if isinstance(value, datetime) else value
            for value in row
            if not isinstance(value, float)
        ]
    )


def _values_match(one, other):
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def assert_rows_equal(df, expected):
    """Assert that the DataFrame contains exactly the expected rows, ignoring order."""
    actual = sorted(collect_rows(df), key=_row_sort_key)
    expected = sorted(map(tuple, expected), key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"\n found {actual_row}\nwanted {expected_row}"
    assert len(actual) == len(expected)


def parse_annotated_text(text):
    """Parse each line of space-separated words into an annotated sentence.

    A ``*`` prefix marks a noun, whose lemma is its singular form.
    """
    sentences = []
    for line in text.strip().splitlines():
        tokens = line.split()
        words = [token.removeprefix("*") for token in tokens]
        tags = ["NN" if token.startswith("*") else "X" for token in tokens]
        sentences.append(
            {
                "words": words,
                "tags": tags,
                "lemmas": [word.lower().removesuffix("s") for word in words],
            }
        )
    return sentences


def create_documents_df(spark, *documents):
    return spark.createDataFrame(
        list(enumerate(documents)), f"doc_id bigint, sentences {SENTENCES_TYPE}"
    )


def evaluate_column_function(spark, func, values, data_type="string"):
    """Apply a column function to the given values and return the results in input order."""
    df = spark.createDataFrame(list(enumerate(values)), f"at int, value {data_type}")
    return [
        result
        for _, result in sorted(
            collect_rows(df.select("at", func(df["value"]).alias("result")))
        )
    ]


def collect_shuffle_stats(df):
    """Execute the DataFrame and return the column names and row count of each shuffle."""

    def find_shuffles(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return find_shuffles(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return find_shuffles(node.plan())
        shuffles = [
            shuffle
            for i in range(node.children().size())
            for shuffle in find_shuffles(node.children().apply(i))
        ]
        if node.nodeName() == "Exchange":
            shuffles.append(
                (
                    list(node.schema().fieldNames()),
                    node.metrics().apply("shuffleRecordsWritten").value(),
                )
            )
        return shuffles

    df.collect()
    return find_shuffles(df._jdf.queryExecution().executedPlan())


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
