"""Tests for quality classifier accuracy on held-out documents and for scores depending only on the text."""

import random
import zlib

import numpy as np

from gistmill.llm import queries
from gistmill.llm.quality import (
    TrainingConfig,
    _sample_training_data,
    score_quality,
    train_quality_model,
)
from tests.helpers import collect_rows
from tests.llm import corpora

SHORT_TRAINING_CONFIG = TrainingConfig(steps=3000)


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, label int")


def test_held_out_accuracy(spark, sample_folder):
    labels = dict(corpora.stored(sample_folder, "labels", "doc_id", "quality"))
    rows = queries.quality_scores(spark, sample_folder).collect()
    assert len(rows) == len(corpora.stored(sample_folder, "documents", "doc_id"))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    eval_pairs = [
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    errors = sum(label != pred for label, pred in eval_pairs)
    baseline_errors = sum(label == 0 for label, _ in eval_pairs)
    assert errors <= 0.06 * len(eval_pairs) and errors < baseline_errors / 2


def test_scores_each_document_independently_on_full_text(spark):
    rng = random.Random(1)
    # Synthetic spam: prose with symbols after every word.
    rows = [
        (n, corpora.prose(rng, 40).replace(" ", " " if n % 2 else "$$$ "))
        for n in range(60)
    ]
    model = train_quality_model(
        corpora.create_df(spark, rows),
        create_labels_df(spark, [(n, n % 2) for n in range(40)]),
        SHORT_TRAINING_CONFIG,
    )
    trailing_spam_text = rows[41][1] * 500 + rows[40][1] * 5000
    docs_df = corpora.with_clashing_columns(
        corpora.create_df(
            spark,
            [*rows, *corpora.make_edge_case_documents(), (60, trailing_spam_text)],
        )
    )
    scored_df = score_quality(docs_df, model)
    corpora.assert_extra_columns_preserved(scored_df, ["score"])
    scored_rows = collect_rows(scored_df.select("text", "score"))
    scores = dict(scored_rows)
    assert len(scored_rows) == docs_df.count() and len(set(scored_rows)) == len(scores)
    assert [round(scores[text]) for _, text in rows[40:]] == [0, 1] * 10
    assert scores[trailing_spam_text] < 0.5 and 0 < scores[None] == scores[""] < 1


def test_training_sample_respects_limits_and_skips_invalid_labels(spark):
    docs_df = corpora.create_df(
        spark,
        [
            *((n, "ten bytes.") for n in range(9)),
            (0, "ten bytes."),
            (None, "x"),
            (9, "x" * 99),
        ],
    )
    labels_df = create_labels_df(
        spark,
        [*((n, 1) for n in range(10)), (0, 1), (1, 0), (2, None), (None, 1), (3, 7)],
    )
    for config, expected_count in (
        (TrainingConfig(), 9),
        (TrainingConfig(max_rows=3), 3),
        (TrainingConfig(max_bytes=55), 5),
    ):
        assert (
            _sample_training_data(docs_df, labels_df, config).count() == expected_count
        )


def test_model_does_not_depend_on_partitioning(spark):
    docs_df = corpora.create_df(spark, [(n, f"text {n % 7} {n}") for n in range(50)])
    labels_df = create_labels_df(spark, [(n, n % 2) for n in range(50)])
    model_a, model_b = (
        train_quality_model(
            docs_df.repartition(n_partitions), labels_df, SHORT_TRAINING_CONFIG
        )
        for n_partitions in (1, 5)
    )
    assert np.array_equal(model_a.embeddings, model_b.embeddings)


def test_empty_training_set_gives_neutral_scores(spark):
    model = train_quality_model(
        corpora.create_df(spark, []), create_labels_df(spark, [])
    )
    assert collect_rows(score_quality(corpora.create_df(spark, [(1, "a")]), model)) == [
        (1, "a", 0.5)
    ]
    assert score_quality(corpora.create_df(spark, []), model).collect() == []
