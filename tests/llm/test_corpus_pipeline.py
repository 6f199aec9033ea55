"""Test that each pipeline stage removes only the bad data injected for it. All text is synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from gistmill.cluster.workspace import write_temp_table
from tests.llm import corpora

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})


def write_tables(data_dir, texts, labels, benchmark_items):
    rows = [
        (doc_id, text, ("a", "b", None)[i % 3], len(text or ""))
        for i, (doc_id, text) in enumerate(texts)
    ]
    pq.write_table(
        corpora.table(rows, DOCUMENTS_SCHEMA), data_dir / "documents.parquet"
    )
    pq.write_table(corpora.table(labels, LABELS_SCHEMA), data_dir / "labels.parquet")
    pq.write_table(
        corpora.table(benchmark_items).rename_columns(["item_id", "text"]),
        data_dir / "benchmark.parquet",
    )


def test_each_stage_produces_expected_rows(spark, tmp_path):
    rng = random.Random(4)
    clean = {doc_id: corpora.prose(rng, 150) for doc_id in range(60)} | {
        60: None,
        61: "",
    }
    spam = {
        doc_id: corpora.prose(rng, 80).replace(" ", "$$$ ")
        for doc_id in range(100, 130)
    }
    question = corpora.prose(rng, 12)
    prefix = corpora.prose(rng, 90)
    passage = " ".join(clean[1].split()[10:70])
    duplicates = {
        200: clean[0],
        201: corpora.apply_random_edits(rng, clean[0], 1),
        None: clean[0],
    }
    overlapping = {
        300: f"{prefix} {passage}",
        301: passage,
        400: f"{corpora.prose(rng, 50)} {question}",
    }
    texts = [*(clean | spam | duplicates | overlapping).items(), (2, clean[2])]
    labels = [
        *((doc_id, 1) for doc_id in range(20, 62)),
        *((doc_id, 0) for doc_id in range(100, 120)),
    ]
    write_tables(tmp_path, texts, labels, [(1, question)])

    docs_df = corpora.with_clashing_columns(
        spark.read.parquet(f"{tmp_path}/documents.parquet")
    )
    expected_by_stage = [
        [row for row in texts if row[0] not in spam],
        (clean | overlapping).items(),
        (clean | {300: f"{prefix} ", 400: overlapping[400]}).items(),
        (clean | {300: f"{prefix} "}).items(),
    ]
    for (name, stage), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        input_dtypes = docs_df.dtypes
        docs_df = write_temp_table(stage(spark, docs_df, str(tmp_path)))
        rows = docs_df.collect()
        assert docs_df.dtypes == input_dtypes, name
        assert sorted((row[:2] for row in rows), key=repr) == sorted(
            expected, key=repr
        ), name
        assert all(
            row.n_chars == len(row.text or "")
            and list(row[4:]) == corpora.CONFLICTING_COLUMN_NAMES
            for row in rows
        ), name
    mix_rows = corpus_pipeline.mix_sources(spark, docs_df, str(tmp_path)).collect()
    assert {row[:2] for row in mix_rows} <= set(expected_by_stage[-1])
    assert (
        abs(sum(len(row.text.split()) for row in mix_rows) - (60 * 150 + 90)) <= 3 * 75
    )


def test_empty_input_returns_empty_mix(spark, tmp_path):
    write_tables(tmp_path, [], [], [])
    mix_df = corpus_pipeline.run(spark, str(tmp_path))
    assert mix_df.collect() == [] and mix_df.columns == [
        *DOCUMENTS_SCHEMA.names,
        "epoch",
        "position",
    ]
