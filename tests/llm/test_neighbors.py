"""Test HNSW approximate nearest-neighbor search against exact brute-force search."""

import math

import numpy as np
import pyarrow as pa
import pytest

from gistmill.llm import queries
from gistmill.llm.hnsw import HnswGraph
from gistmill.llm.neighbors import build_index, nearest_neighbors, search_index
from tests.helpers import assert_rows_equal, collect_rows
from tests.llm import corpora

VECTORS_SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})


def compute_recall(results, rows, query_stride):
    """Return recall@5, asserting that the reported scores and ranks are exact."""
    ids = np.array([vec_id for vec_id, _ in rows])
    vectors = np.array([vector for _, vector in rows])
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = []
    for i in np.flatnonzero(ids % query_stride == 0):
        scores = dict(
            zip(ids.tolist(), (unit_vectors * unit_vectors[i]).sum(axis=1).round(13))
        )
        true_neighbors = sorted(
            set(scores) - {ids[i]}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:5]
        retrieved = sorted(row[1:] for row in results if row[0] == ids[i])
        assert [rank for rank, _, _ in retrieved] == [1, 2, 3, 4, 5]
        assert retrieved == sorted(retrieved, key=lambda row: (-row[2], row[1]))
        assert [score for _, _, score in retrieved] == pytest.approx(
            [scores[vec_id] for _, vec_id, _ in retrieved], abs=1e-12
        )
        hits += [vec_id in true_neighbors for _, vec_id, _ in retrieved]
    return np.mean(hits)


def test_query_meets_recall_threshold(spark, large_sample):
    rows = corpora.stored(large_sample.folder, "embeddings", "vec_id", "embedding")
    assert (
        compute_recall(
            collect_rows(queries.embedding_neighbors(spark, large_sample.folder)),
            rows,
            50,
        )
        >= 0.98
    )


def test_merges_shards_and_blocks_with_many_duplicate_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 32))
    vectors[::3] = vectors[0]
    vectors[1::6] = vectors[1] + rng.normal(size=(500, 32)) / 20
    rows = list(enumerate(vectors.tolist()))
    vectors_df = corpora.create_df(spark, rows, VECTORS_SCHEMA)
    result_df = search_index(
        build_index(vectors_df, shard_size=1000),
        vectors_df.filter("vec_id % 20 = 0"),
        block_size=60,
    )
    assert compute_recall(collect_rows(result_df), rows, 20) >= 0.98


def test_full_shard_round_trips_through_flatten_and_meets_recall_threshold():
    vectors = np.random.default_rng(2).normal(size=(8192 + 200, 64)).astype(np.float32)
    query_vectors, vectors = np.split(
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True), [200]
    )
    original_graph = HnswGraph.build(vectors, degree=16, beam=64)
    offsets, neighbors = original_graph.flatten()
    restored_graph = HnswGraph.from_flat(vectors, np.diff(offsets), neighbors)
    assert [layer.shape for layer in restored_graph.layers] == [
        (8192, 32),
        (512, 16),
        (32, 16),
        (2, 16),
    ]
    assert all(map(np.array_equal, restored_graph.layers, original_graph.layers))
    true_neighbors = np.argsort(-query_vectors @ vectors.T)[:, :5]
    assert (
        np.mean(
            [
                np.isin(expected, actual)
                for expected, actual in zip(
                    true_neighbors, restored_graph.search(query_vectors, 128)[0]
                )
            ]
        )
        >= 0.95
    )


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (3, [1e300, 0.0]),
        (2, [2.0, 0.0]),
        (2, [2.0, 0.0]),
        (2, [0.0, 1.0]),
        (4, [-1e-300, 0.0]),
    ]
    rows += [(5, [1.0, 0.0, 0.0]), (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)]
    vectors_df = corpora.with_clashing_columns(
        corpora.create_df(spark, rows, VECTORS_SCHEMA)
    )
    result_df = nearest_neighbors(
        vectors_df, vectors_df.filter("vec_id = 0 or vec_id >= 5")
    )
    assert_rows_equal(result_df, [(0, 1, 2, 1.0), (0, 2, 3, 1.0), (0, 3, 4, -1.0)])


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_row_input_has_no_neighbors(spark, rows):
    vectors_df = corpora.create_df(spark, rows, VECTORS_SCHEMA)
    assert nearest_neighbors(vectors_df, vectors_df).count() == 0
