"""NumPy kernels for iterative graph algorithms that Spark expressions cannot express.

Each function takes an Arrow batch with one graph per row and treats it as a single graph of many
components, so the number of NumPy calls does not grow with the number of rows. Vertices are
numbered in row order, which makes a row's result independent of the other rows in the batch.

An *overlap graph* is a list of vertices, each a list of keys; vertices that share a key are
adjacent. Its edges are represented by a ``PropagateFn``, which maps the message each vertex sends
along its edges to the sum of the messages each vertex receives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

PropagateFn = Callable[[np.ndarray], np.ndarray]

# Vertex count times key count bounds an overlap graph's edge count. Edge lists are built in chunks
# of about this size; a single graph that exceeds it uses adjacency bitsets (one bit per vertex pair).
MAX_EDGES_PER_CHUNK = 1 << 21
# Bitsets are built in blocks. The first few are cached, and the rest are recomputed on every iteration.
BIT_BLOCK_BYTES = 16 << 20
KEPT_BIT_BYTES = 128 << 20


class KeyIncidence(NamedTuple):
    """Sparse vertex-key incidence with occurrence counts, sorted by key. Unshared keys are omitted."""

    vertex: np.ndarray
    key: np.ndarray
    repeats: np.ndarray
    keys_per_vertex: np.ndarray
    exceeds_budget: bool

    @property
    def n_vertices(self) -> int:
        return len(self.keys_per_vertex)


PropagatorFactory = Callable[[KeyIncidence], PropagateFn]


def list_lengths(lists: pa.Array) -> np.ndarray:
    """Return the length of each list, or 0 for a null list."""
    return lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)


def unflatten_like(lists: pa.Array, values: np.ndarray | pa.Array) -> pa.Array:
    """Split flat ``values`` into lists with the same lengths as ``lists``."""
    return pa.ListArray.from_arrays(
        np.append(0, list_lengths(lists).cumsum()).astype(np.int32), values
    )


def _parent_indices(lists: pa.Array) -> np.ndarray:
    return np.repeat(np.arange(len(lists)), list_lengths(lists))


def _first_occurrence_indices(parent_idx: np.ndarray, labels: pa.Array) -> np.ndarray:
    """Return the index of each label's first occurrence within the same parent."""
    codes = labels.dictionary_encode(null_encoding="encode").indices.to_numpy()
    _, first_idx, inverse = np.unique(
        parent_idx * len(codes) + codes, return_index=True, return_inverse=True
    )
    return first_idx[inverse]


def _sum_by_index(index: np.ndarray, weights: np.ndarray, size: int) -> np.ndarray:
    return np.bincount(index, weights, size).astype(np.float64, copy=False)


def list_sums(lists: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Sum ``weights`` per list, given one weight for each flattened element."""
    return _sum_by_index(_parent_indices(lists), weights, len(lists))


def _pairs_within_groups(group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all ordered pairs of indices at which a sorted array has equal values."""
    counts = np.bincount(group)
    group_size = counts[group]
    group_start = (counts.cumsum() - counts)[group]
    left = np.repeat(np.arange(len(group)), group_size)
    return (
        left,
        np.arange(len(left)) + (group_start - group_size.cumsum() + group_size)[left],
    )


def iterate_until_converged(
    propagate: PropagateFn,
    out_weight: np.ndarray,
    start: np.ndarray,
    damping: float,
    tolerance: float,
    active_mask_fn: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None,
) -> np.ndarray:
    """Propagate score deltas until none exceeds the tolerance, and return each vertex's accumulated score.

    ``active_mask_fn`` takes the current scores and pending messages, and returns a mask of the vertices that may still send.
    """
    scale = np.divide(
        damping, out_weight, out=np.zeros(len(start)), where=out_weight > 0
    )
    score, delta = start.copy(), start
    while (messages := np.where(delta > tolerance, delta * scale, 0.0)).any():
        if (
            active_mask_fn
            and not (messages := messages * active_mask_fn(score, messages)).any()
        ):
            break
        delta = propagate(messages)
        score += delta
    return score


def make_top_k_early_stop(
    graphs: pa.Array,
    top_k: np.ndarray,
    degree: np.ndarray,
    damping: float,
    min_score_ratio: float,
):
    """Build an ``active_mask_fn`` that stops each graph once its ``top_k`` vertices are provably near-optimal.

    A graph stops when those vertices are guaranteed ``min_score_ratio`` of the best final top-k total.
    On unweighted edges, the largest message shrinks by the damping factor on every iteration, which
    bounds each vertex's remaining gain. In the worst case the current top k gain nothing and all
    other vertices reach that bound.
    """
    row_idx = _parent_indices(graphs)
    is_top_k_position = (
        np.arange(len(row_idx))
        - (list_lengths(graphs).cumsum() - list_lengths(graphs))[row_idx]
        < top_k[row_idx]
    )

    def compute_active_mask(score: np.ndarray, messages: np.ndarray) -> np.ndarray:
        max_message = np.zeros(len(graphs))
        np.maximum.at(max_message, row_idx, messages)
        current_top = np.lexsort((-score, row_idx))[is_top_k_position]
        worst_case = score + degree * max_message[row_idx] / (1 - damping)
        worst_case[current_top] = score[current_top]
        worst_case_top = np.lexsort((-worst_case, row_idx))[is_top_k_position]
        return (
            _sum_by_index(
                row_idx[current_top],
                score[current_top] - min_score_ratio * worst_case[worst_case_top],
                len(graphs),
            )
            < 0
        )[row_idx]

    return compute_active_mask


def label_components(n_vertices: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each vertex with the lowest vertex index in its connected component."""
    label = np.arange(n_vertices)
    while not np.array_equal(src_label := label[src], dst_label := label[dst]):
        np.minimum.at(
            label, np.maximum(src_label, dst_label), np.minimum(src_label, dst_label)
        )
        while not np.array_equal(label, compressed := label[label]):
            label = compressed
    return label


def build_named_graph(
    names: pa.Array, families: pa.Array, links: pa.Array
) -> tuple[np.ndarray, PropagateFn, np.ndarray]:
    """Return the item-to-vertex mapping, propagation function and out-degrees of graphs over named items.

    Each family is a clique, so a member receives the family's total minus its own message, and
    the clique's edges are never materialized.
    """
    row_idx = _parent_indices(names)
    size = len(names.flatten())
    vertex = _first_occurrence_indices(row_idx, names.flatten())
    src_item = _parent_indices(links.flatten())
    dst_item = (list_lengths(names).cumsum() - list_lengths(names))[
        row_idx[src_item]
    ] + links.flatten().flatten().to_numpy()
    src, dst = np.divmod(
        np.unique_counts(vertex[src_item] * size + vertex[dst_item]).values,
        max(size, 1),
    )
    member = np.flatnonzero(
        (vertex == np.arange(size)) & np.asarray(families.flatten().is_valid())
    )
    family = _first_occurrence_indices(row_idx[member], families.flatten().take(member))

    def propagate_within_families(messages: np.ndarray) -> np.ndarray:
        return _sum_by_index(
            member,
            _sum_by_index(family, messages[member], size)[family] - messages[member],
            size,
        )

    out_degree = np.bincount(src, minlength=size) + propagate_within_families(
        np.ones(size)
    )
    return (
        vertex,
        lambda messages: _sum_by_index(dst, messages[src], size)
        + propagate_within_families(messages),
        out_degree,
    )


def iter_overlap_chunks(graphs: pa.Array) -> Iterator[tuple[slice, KeyIncidence]]:
    """Yield row slices sized to the edge budget, with their key incidence. An oversized row gets its own chunk."""
    max_edges = list_lengths(graphs) * list_sums(graphs, list_lengths(graphs.flatten()))
    is_large = max_edges > MAX_EDGES_PER_CHUNK
    split_points = (
        np.flatnonzero(
            (np.diff(max_edges.cumsum() // MAX_EDGES_PER_CHUNK) > 0) | is_large[:-1]
        )
        + 1
    )
    for start, end in zip([0, *split_points], [*split_points, len(graphs)]):
        chunk = graphs[start:end]
        vertices = chunk.flatten()
        vertex_idx = _parent_indices(vertices)
        size = max(len(vertices), 1)
        encoded_pairs, counts = np.unique_counts(
            _first_occurrence_indices(
                _parent_indices(chunk)[vertex_idx], vertices.flatten()
            )
            * size
            + vertex_idx
        )
        key, vertex = np.divmod(encoded_pairs, size)
        is_shared = np.bincount(key)[key] > 1
        key = np.unique_inverse(key[is_shared]).inverse_indices
        exceeds_budget = is_large[start:end].any()
        yield slice(start, end), KeyIncidence(
            vertex[is_shared],
            key,
            counts[is_shared],
            list_lengths(vertices),
            exceeds_budget,
        )


def _neighbour_bitsets(
    held: KeyIncidence, block_start: int, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build the adjacency bitsets for the block of ``8 * width`` vertices beginning at ``block_start``.

    Returns the vertices that share a key with the block, and one column of bits for each of them.
    """
    offset = held.vertex - block_start
    in_block = (offset >= 0) & (offset < 8 * width)
    keys, key_idx = np.unique_inverse(held.key[in_block])
    byte_idx = offset[in_block] // 8
    bit_mask = (1 << offset[in_block] % 8).astype(np.uint8)
    starts = np.searchsorted(held.key, keys)
    ends = np.searchsorted(held.key, keys, "right")
    is_neighbour = (
        np.bincount(
            held.vertex[np.isin(held.key, keys, kind="table")],
            minlength=held.n_vertices,
        )
        > 0
    )
    vertex_to_row = is_neighbour.cumsum() - 1
    bitsets = np.zeros((is_neighbour.sum(), width), np.uint8)
    for start, end, key_entries in zip(
        starts,
        ends,
        np.split(np.arange(len(key_idx)), np.flatnonzero(np.diff(key_idx)) + 1),
    ):
        bitsets[vertex_to_row[held.vertex[start:end]]] |= np.bincount(
            byte_idx[key_entries], bit_mask[key_entries], width
        ).astype(np.uint8)
    bitsets[vertex_to_row[held.vertex[in_block]], byte_idx] &= ~bit_mask
    return np.flatnonzero(is_neighbour), np.ascontiguousarray(bitsets.T)


def plain_edges(held: KeyIncidence) -> PropagateFn:
    """Build a propagation function with one unweighted edge each way between vertices that share any key.

    Memory use is bounded regardless of the number of edges.
    """
    size = held.n_vertices
    if not held.exceeds_budget:
        left, right = (held.vertex[side] for side in _pairs_within_groups(held.key))
        dst, src = np.divmod(
            np.unique_counts((left * size + right)[left != right]).values, max(size, 1)
        )
        return lambda messages: _sum_by_index(dst, messages[src], size)

    width = min(max(BIT_BLOCK_BYTES // size, 1), -(-size // 8))
    block_cache = {}
    bits_of_byte = (np.arange(256) >> np.arange(8)[:, None]) & 1

    def propagate(messages: np.ndarray) -> np.ndarray:
        received = np.zeros(size)
        cache_bytes_left = KEPT_BIT_BYTES
        for block_idx, block_messages in enumerate(
            np.pad(messages, (0, -size % (8 * width))).reshape(-1, width, 8)
        ):
            neighbours, bitsets = block_cache.get(block_idx) or _neighbour_bitsets(
                held, 8 * width * block_idx, width
            )
            if (cache_bytes_left := cache_bytes_left - bitsets.nbytes) >= 0:
                block_cache[block_idx] = neighbours, bitsets
            # For every eight vertices, build a lookup table of all 256 subset sums, indexed by a byte of adjacency bits.
            received[neighbours] += sum(
                table.take(adjacency_bytes)
                for table, adjacency_bytes in zip(
                    block_messages @ bits_of_byte, bitsets
                )
            )
        return received

    return propagate


def similarity_edges(held: KeyIncidence) -> PropagateFn:
    """Build a propagation function whose edges are weighted by similarity.

    An edge's weight is the number of matching key pairs divided by the sum of the logarithms of
    both vertices' key counts. Vertices that share a key and have the same key count are
    interchangeable, so messages are passed between such pools rather than between vertices.
    """
    key_counts = held.keys_per_vertex[held.vertex]
    _, first_idx, pool, _ = np.unique_all(
        held.key * (key_counts.max(initial=0) + 1) + key_counts
    )
    left, right = _pairs_within_groups(held.key[first_idx])
    log_counts = np.log(key_counts[first_idx])
    divisor = log_counts[left] + log_counts[right]
    weight = 1 / np.where(divisor > 0, divisor, 1)
    self_weight = weight[left == right][pool]

    def propagate(messages: np.ndarray) -> np.ndarray:
        contributions = messages[held.vertex] * held.repeats
        pool_received = _sum_by_index(
            left,
            weight * _sum_by_index(pool, contributions, len(first_idx))[right],
            len(first_idx),
        )
        return _sum_by_index(
            held.vertex,
            held.repeats * (pool_received[pool] - contributions * self_weight),
            held.n_vertices,
        )

    return propagate
