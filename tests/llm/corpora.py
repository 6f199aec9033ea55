"""Small test corpora with edge-case rows. All text is synthetic."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "block column_0 count doc.id hits id key n_words origin position score size start text_hash words".split()


def prose(rng, length, vocabulary=500):
    return " ".join(
        f"{rng.choice('wWé')}{rng.randrange(vocabulary)}" for _ in range(length)
    )


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = prose(rng, 1, 20)
    return " ".join(words)


def make_edge_case_documents():
    """Generate document rows that cover edge cases.

    Includes exact and near duplicates, shared passages, repetitive text, blanks, nulls, duplicate rows
    and one very long document.
    """
    rng = random.Random(7)
    passage = prose(rng, 70)
    base_text = prose(rng, 150)
    duplicate_text = prose(rng, 60)
    texts = [
        None,
        "",
        " \t\n",
        "one",
        "ONE",
        "one two three",
        "é" * 300,
        "a" * 1000,
        "ab " * 300,
        "x" * 199,
        "x" * 200,
    ]
    texts += [
        base_text,
        base_text,
        base_text.upper(),
        base_text.replace(" ", " \r\n"),
        "no break \x00 nul " + passage,
    ]
    texts += [apply_random_edits(rng, base_text, n_edits) for n_edits in range(1, 9)]
    texts += [
        f"{prose(rng, n)} {passage}\t{prose(rng, rng.randrange(40))}" for n in range(40)
    ]
    texts += [prose(rng, rng.randrange(1, 120)) for _ in range(40)]
    texts += [prose(rng, 90, vocabulary=1) for _ in range(5)]
    texts += [
        (prose(rng, 9) + " ") * 30,
        f"{prose(rng, 60_000)} {passage} " + "long" * 20 + " " + passage,
    ]
    rows = list(zip(rng.sample(range(-50, 1000), len(texts)), texts))
    rows += [(2000, duplicate_text), (2000, duplicate_text), (2000, passage)]
    return [*rows, (None, base_text), (None, prose(rng, 50)), (None, None)]


def create_df(spark, rows, schema=DOCUMENTS_SCHEMA):
    return spark.createDataFrame(table(rows, schema))


def table(rows, schema=DOCUMENTS_SCHEMA):
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def stored(data_dir, table_name, *columns):
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{data_dir}/{table_name}.parquet", columns=list(columns)
        ).to_pylist()
    ]


def with_clashing_columns(rows):
    return rows.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def assert_extra_columns_preserved(result_df, replaced=()):
    """Assert that each extra column appears once and keeps its value, unless an output column replaces it."""
    assert len(set(result_df.columns)) == len(result_df.columns)
    row = result_df.first().asDict()
    assert [name for name in CONFLICTING_COLUMN_NAMES if row[name] != name] == sorted(
        replaced
    )


def run_duckdb_query(query, data_dir):
    with duckdb.connect() as connection:
        for table_name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table_name} AS SELECT * FROM '{data_dir}/{table_name}.parquet'"
            )
        return connection.execute(query).fetchall()
