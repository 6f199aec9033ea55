"""Hierarchical navigable small-world (HNSW) graph (Malkov and Yashunin, 2018) for a single shard.

Nodes are numbered from the top layer down, so each layer holds a prefix of the node ids and node 0
is the entry point. Searches and insertions are vectorized over batches of vectors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from gistmill.llm.textarrays import run_start_indices, sizes_to_offsets, run_start_mask

NO_NEIGHBOUR = -1
BATCH_SIZE = 256
_EXPANSIONS_PER_STEP = 4


@dataclass(frozen=True)
class HnswGraph:
    """Unit ``vectors`` and one neighbour matrix per layer, bottom layer first, padded with ``NO_NEIGHBOUR``."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> HnswGraph:
        """Build a graph from already shuffled vectors. The bottom layer has twice ``degree`` edges per node."""
        layers = [np.full((len(vectors), 2 * degree), NO_NEIGHBOUR, np.int32)]
        layer_size = len(vectors)
        while (layer_size := layer_size // degree) > 1:
            layers.append(np.full((layer_size, degree), NO_NEIGHBOUR, np.int32))
        graph = cls(vectors, layers)
        for start in range(0, len(vectors), BATCH_SIZE):
            graph._insert(
                np.arange(start, min(start + BATCH_SIZE, len(vectors))), degree, beam
            )
        return graph

    def flatten(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the offsets and values of a flat array holding each node's neighbours, layer by layer."""
        sizes = sum(
            np.where(np.arange(len(self.vectors)) < len(layer), layer.shape[1], 0)
            for layer in self.layers
        )
        offsets, layer_offset = sizes_to_offsets(sizes), 0
        neighbors = np.empty(offsets[-1], np.int32)
        for layer in self.layers:
            neighbors[
                offsets[: len(layer), None] + layer_offset + np.arange(layer.shape[1])
            ] = layer
            layer_offset += layer.shape[1]
        return offsets, neighbors

    @classmethod
    def from_flat(
        cls, vectors: np.ndarray, sizes: np.ndarray, neighbors: np.ndarray
    ) -> HnswGraph:
        """Rebuild a graph from the values returned by ``flatten`` and the number of values per node."""
        starts = sizes_to_offsets(sizes)[:-1, None]
        bottom_width = sizes.min()
        upper_offsets = range(bottom_width, sizes.max(), bottom_width // 2)
        layers = [
            neighbors[starts[sizes > offset] + offset + np.arange(bottom_width // 2)]
            for offset in upper_offsets
        ]
        return cls(vectors, [neighbors[starts + np.arange(bottom_width)], *layers])

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Return up to ``beam`` approximate nearest neighbours per unit vector and their similarities, unsorted."""
        nodes = np.zeros((len(queries), 1), np.int32)
        for layer in self.layers[:0:-1]:
            nodes, _ = self._search_layer(layer, queries, nodes, _EXPANSIONS_PER_STEP)
        return self._search_layer(self.layers[0], queries, nodes, beam)

    def _search_layer(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a best-first search, expanding the nearest open nodes of each beam until none remain."""
        nodes = np.full((len(queries), beam), NO_NEIGHBOUR, np.int32)
        scores = np.full(nodes.shape, -np.inf, np.float32)
        is_open = np.zeros(nodes.shape, bool)
        # The extra last column is indexed by NO_NEIGHBOUR, so padding always counts as visited.
        is_visited = np.zeros((len(queries), len(layer) + 1), bool)
        is_visited[:, NO_NEIGHBOUR] = True
        active = np.arange(len(queries))
        frontier = entry_points[:, None, :]
        while len(active):
            new_scores = np.full(frontier.shape, -np.inf, np.float32)
            for step in range(frontier.shape[1]):
                row, column = np.nonzero(
                    ~is_visited[active[:, None], frontier[:, step]]
                )
                query = active[row]
                node = frontier[row, step, column]
                is_visited[query, node] = True
                new_scores[row, step, column] = np.einsum(
                    "ij,ij->i", queries[query], self.vectors[node]
                )
            new_scores = new_scores.reshape(len(active), -1)
            top_k = _top_k_indices(np.hstack([scores[active], new_scores]), beam)
            for current, new in (
                (nodes, frontier),
                (scores, new_scores),
                (is_open, new_scores > -np.inf),
            ):
                current[active] = _pick(
                    np.hstack([current[active], new.reshape(len(active), -1)]), top_k
                )

            active = active[is_open[active].any(axis=1)]
            to_expand = active[:, None], _top_k_indices(
                np.where(is_open[active], scores[active], -np.inf), _EXPANSIONS_PER_STEP
            )
            frontier = np.where(
                is_open[to_expand][..., None], layer[nodes[to_expand]], NO_NEIGHBOUR
            )
            is_open[to_expand] = False
        return np.where(scores > -np.inf, nodes, NO_NEIGHBOUR), scores

    def _insert(self, batch: np.ndarray, degree: int, beam: int) -> None:
        vectors = self.vectors[batch]
        nodes = np.full((len(batch), 1), 0 if batch[0] else NO_NEIGHBOUR, np.int32)
        for layer in reversed(self.layers):
            new_nodes = batch[batch < len(layer)]
            nodes, scores = self._search_layer(
                layer, vectors, nodes, beam if len(new_nodes) else _EXPANSIONS_PER_STEP
            )
            if count := len(new_nodes):
                # The search cannot reach this batch's nodes yet, so add the earlier ones as candidates for each node.
                is_earlier = np.tri(count, k=-1, dtype=bool)
                candidates = np.hstack(
                    [nodes[:count], np.where(is_earlier, new_nodes, NO_NEIGHBOUR)]
                )
                batch_scores = np.where(
                    is_earlier, vectors[:count] @ vectors[:count].T, -np.inf
                )
                nearest = _pick(
                    candidates,
                    _top_k_indices(np.hstack([scores[:count], batch_scores]), beam),
                )
                layer[new_nodes, :degree] = self._diverse(new_nodes, nearest, degree)
                self._link_back(layer, new_nodes)

    def _link_back(self, layer: np.ndarray, new_nodes: np.ndarray) -> None:
        """Add reverse edges for the new nodes, then prune any node that exceeds the maximum degree."""
        row, column = np.nonzero(layer[new_nodes] != NO_NEIGHBOUR)
        order = np.argsort(layer[new_nodes[row], column], kind="stable")
        sources = new_nodes[row[order]]
        targets = layer[new_nodes[row], column][order]
        is_run_start = run_start_mask(targets)
        max_degree = layer.shape[1]
        slots = np.arange(len(targets)) - run_start_indices(is_run_start)
        reverse_edges = np.full(
            (is_run_start.sum(), slots.max(initial=0) + 1), NO_NEIGHBOUR, np.int32
        )
        reverse_edges[np.cumsum(is_run_start) - 1, slots] = sources
        targets, edges = targets[is_run_start], -np.sort(
            -np.hstack([layer[targets[is_run_start]], reverse_edges]), axis=1
        )
        layer[targets] = edges[:, :max_degree]
        # Bucket nodes by excess degree, so that one hub does not widen the candidate matrix for all of them.
        excess_buckets = -((max_degree - (edges != NO_NEIGHBOUR).sum(axis=1)) // 8)
        for bucket in np.unique(excess_buckets[excess_buckets > 0]):
            in_bucket = excess_buckets == bucket
            layer[targets[in_bucket]] = self._diverse(
                targets[in_bucket],
                edges[in_bucket, : max_degree + 8 * bucket],
                max_degree,
            )

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, limit: int
    ) -> np.ndarray:
        """Select ``limit`` neighbours per node with the HNSW diversity heuristic.

        Candidates closer to the node than to any already selected neighbour come first, then the nearest pruned ones.
        """
        scores = np.einsum("ijk,ik->ij", self.vectors[candidates], self.vectors[nodes])
        order = np.argsort(
            np.where(candidates == NO_NEIGHBOUR, np.inf, -scores), axis=1, kind="stable"
        )
        candidates = _pick(candidates, order)
        scores = _pick(scores, order)
        vectors = self.vectors[candidates]
        occludes = vectors @ vectors.transpose(0, 2, 1) > scores[:, None, :]
        is_pruned = candidates == NO_NEIGHBOUR
        for i in range(candidates.shape[1]):
            is_pruned[:, i + 1 :] |= occludes[:, i, i + 1 :] & ~is_pruned[:, i, None]
        return _pick(
            candidates, np.argsort(is_pruned, axis=1, kind="stable")[:, :limit]
        )


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    return np.argpartition(-scores, min(k, scores.shape[1]) - 1, axis=1)[:, :k]


def _pick(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    return np.take_along_axis(values, indices, axis=1)
