"""Approximate nearest neighbor search by cosine similarity, merging results from one HNSW graph per shard."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gistmill.cluster.partitioning import get_shuffle_partitions
from gistmill.cluster.ranking import top_n_per_group
from gistmill.cluster.workspace import write_temp_table
from gistmill.llm.hnsw import NO_NEIGHBOUR, BATCH_SIZE, HnswGraph
from gistmill.llm.textarrays import (
    run_start_indices,
    sizes_to_offsets,
    concat_ranges,
    run_start_mask,
)

INDEX_SCHEMA = "shard int, node int, vec_ids array<bigint>, embedding array<double>, neighbors array<int>"
# Graph search uses single precision, which may reorder nodes whose similarities are within this tolerance.
_ROUNDING_TOLERANCE = 1e-5


def nearest_neighbors(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """Build an index of ``vectors`` in shared temp storage and search it, using default settings for both steps."""
    return search_index(write_temp_table(build_index(vectors)), queries, k)


def build_index(
    vectors: DataFrame, shard_size: int = 8192, degree: int = 16, beam_width: int = 64
) -> DataFrame:
    """Build HNSW graphs over ``vectors`` (``vec_id``, ``embedding``) as an ``INDEX_SCHEMA`` table to store and search.

    Rows are hash-partitioned by id into shards of about ``shard_size``, so dense regions cause no skew.
    Each index row is a node: a distinct vector, all ids that share it, and a flat array of its
    ``neighbors`` across all layers. Rows are skipped if the id is null, or if the vector is null, empty,
    all zeros or has a null or non-finite component. Each dimensionality gets its own graphs.
    """
    if degree < 2 or beam_width < degree:
        raise ValueError("the degree is at least 2, and the beam at least the degree")
    valid_vectors = _filter_valid_vectors(vectors)
    num_shards = valid_vectors.count() // shard_size + 1
    grouped = _repartition_and_group(
        valid_vectors.withColumn("shard", _hash_bucket(num_shards)),
        num_shards,
        "shard",
        "dimensions",
    )
    return grouped.applyInArrow(
        lambda shard: _build_shard(shard, degree, beam_width), INDEX_SCHEMA
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 5,
    beam_width: int = 128,
    block_size: int = 16384,
) -> DataFrame:
    """Find up to ``k`` approximate nearest neighbors for each row of ``queries`` (``vec_id``, ``embedding``).

    Returns ``query_id``, a one-based ``rank``, ``vec_id`` and ``score``, the double-precision cosine
    similarity of the original vectors. Ties go to the smaller id. A query never matches its own id, and
    queries that ``build_index`` would skip return no rows. For duplicate ids on either side, the best
    score is kept. Each task searches one shard for one block of about ``block_size`` queries.
    """
    if k < 1:
        raise ValueError("k is at least 1")
    queries = _filter_valid_vectors(queries)
    num_blocks = queries.count() // block_size + 1
    num_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    index_side = index.withColumn("dimensions", F.size("embedding")).withColumn(
        "block", _explode_buckets(num_blocks)
    )
    query_side = queries.withColumn("block", _hash_bucket(num_blocks)).withColumn(
        "shard", _explode_buckets(num_shards)
    )
    index_side, query_side = (
        _repartition_and_group(
            side, num_blocks * num_shards, "shard", "block", "dimensions"
        )
        for side in (index_side, query_side)
    )
    candidates = index_side.cogroup(query_side).applyInArrow(
        lambda shard, block: _search_shard(shard, block, k, max(beam_width, k + 1)),
        "query_id bigint, vec_id bigint, score double",
    )
    nearest = top_n_per_group(
        candidates, ["query_id"], [F.col("score").desc(), "vec_id"], k
    )
    return nearest.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return df.filter(is_valid).withColumn("dimensions", F.size("embedding"))


def _hash_bucket(num_buckets: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_buckets)).cast("int")


def _explode_buckets(num_buckets: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))


def _repartition_and_group(df: DataFrame, num_groups: int, *keys: str):
    """Group by ``keys`` with an explicit partition count, so that AQE does not coalesce small partitions."""
    return df.repartition(
        max(get_shuffle_partitions(df.sparkSession), num_groups // 8), *keys
    ).groupBy(*keys)


def _embedding_matrix(table: pa.Table) -> np.ndarray:
    return pc.list_flatten(table["embedding"]).to_numpy().reshape(len(table), -1)


def _rescale_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the rescaled vectors and their norms. Power-of-two scaling is exact and keeps the squares in range."""
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, np.sqrt((vectors * vectors).sum(axis=1))


def _normalize_vectors(vectors: np.ndarray, norms: np.ndarray) -> np.ndarray:
    return (vectors / norms[:, None]).astype(np.float32)


def _to_list_array(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def _build_shard(shard: pa.Table, degree: int, beam_width: int) -> pa.Table:
    vectors, inverse_indices = np.unique(
        _embedding_matrix(shard), axis=0, return_inverse=True
    )
    permutation = np.random.default_rng(0).permutation(len(vectors))
    vectors = vectors[permutation]
    nodes, ids = np.unique(
        np.column_stack(
            [np.argsort(permutation)[inverse_indices.ravel()], shard["vec_id"]]
        ),
        axis=0,
    ).T
    return pa.table(
        {
            "shard": pa.repeat(shard["shard"][0], len(vectors)),
            "node": np.arange(len(vectors), dtype=np.int32),
            "vec_ids": _to_list_array(sizes_to_offsets(np.bincount(nodes)), ids),
            "embedding": _to_list_array(
                np.arange(len(vectors) + 1) * vectors.shape[1], vectors.ravel()
            ),
            "neighbors": _to_list_array(
                *HnswGraph.build(
                    _normalize_vectors(*_rescale_vectors(vectors)), degree, beam_width
                ).flatten()
            ),
        }
    )


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, beam_width: int
) -> pa.Table:
    if not len(shard) or not len(block):
        return pa.table(
            {
                "query_id": np.empty(0, np.int64),
                "vec_id": np.empty(0, np.int64),
                "score": np.empty(0),
            }
        )
    shard = shard.sort_by("node")
    (vectors, norms), (queries, query_norms) = _rescale_vectors(
        _embedding_matrix(shard)
    ), _rescale_vectors(_embedding_matrix(block))
    (id_counts, ids), flat_neighbors = (
        (
            pc.list_value_length(shard[name]).to_numpy(),
            pc.list_flatten(shard[name]).to_numpy(),
        )
        for name in ("vec_ids", "neighbors")
    )
    graph = HnswGraph.from_flat(_normalize_vectors(vectors, norms), *flat_neighbors)
    candidates = []
    for batch in np.array_split(np.arange(len(block)), len(block) // BATCH_SIZE + 1):
        nodes, approx_scores = graph.search(
            _normalize_vectors(queries[batch], query_norms[batch]), beam_width
        )
        # Keep k + 1 candidates because a query may match itself.
        row, column = np.nonzero(
            (
                approx_scores
                >= np.sort(approx_scores)[:, -k - 1, None] - _ROUNDING_TOLERANCE
            )
            & (nodes != NO_NEIGHBOUR)
        )
        query_idx = batch[row]
        node_idx = nodes[row, column]
        candidates.append(
            (
                query_idx,
                node_idx,
                (queries[query_idx] * vectors[node_idx]).sum(axis=1)
                / (query_norms[query_idx] * norms[node_idx]),
            )
        )
    query_idx, node_idx, scores = map(np.concatenate, zip(*candidates))
    ids_per_candidate = np.minimum(id_counts[node_idx], k + 1)
    pairs = {
        "query_id": np.repeat(block["vec_id"].to_numpy()[query_idx], ids_per_candidate),
        "vec_id": ids[
            concat_ranges(sizes_to_offsets(id_counts)[node_idx], ids_per_candidate)
        ],
        "score": np.repeat(scores, ids_per_candidate),
    }
    return _top_k_per_query(
        pa.table(pairs).filter(pairs["query_id"] != pairs["vec_id"]), k
    )


def _top_k_per_query(pairs: pa.Table, k: int) -> pa.Table:
    deduplicated = pairs.group_by(["query_id", "vec_id"], use_threads=False).aggregate(
        [("score", "max")]
    )
    deduplicated = deduplicated.rename_columns(pairs.column_names)
    deduplicated = deduplicated.sort_by(
        [("query_id", "ascending"), ("score", "descending"), ("vec_id", "ascending")]
    )
    return deduplicated.filter(
        np.arange(len(deduplicated))
        - run_start_indices(run_start_mask(deduplicated["query_id"].to_numpy()))
        < k
    )
