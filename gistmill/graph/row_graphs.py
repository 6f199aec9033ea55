"""Operators on graphs that each fit into one row, such as a document's.

They run as Arrow UDFs that see only the graph, never the text around it. They need no shuffle,
so they also work on a stream.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gistmill.cluster.session import limit_arrow_batch_size
from gistmill.graph import kernels
from gistmill.settings import DEFAULT_RANK_SETTINGS, RankSettings

# The kernels need a few hundred bytes for each vertex, key and link that they are given at once.
ELEMENTS_PER_PIECE = 1 << 16


def _elements(values: pa.Array) -> np.ndarray:
    """How many values each one consists of, counting itself and the elements of its lists at any depth."""
    is_list = pa.types.is_list(values.type)
    return (
        1 + kernels.list_sums(values, _elements(values.flatten()))
        if is_list
        else np.ones(len(values))
    )


def _chunked(function: Callable[..., pa.Array]) -> Callable[..., pa.Array]:
    """``function`` on a few rows at a time, so that its memory does not grow with the batch. No row is cut."""

    def piecewise(*columns: pa.Array) -> pa.Array:
        piece = sum(map(_elements, columns)).cumsum() // ELEMENTS_PER_PIECE
        borders = [0, *(np.flatnonzero(np.diff(piece)) + 1), len(piece)]
        pieces = (
            [column[first:end] for column in columns]
            for first, end in pairwise(borders)
        )
        return pa.concat_arrays([function(*rows) for rows in pieces])

    piecewise.__name__ = function.__name__
    return piecewise


def _with_arrow_udf_column(
    rows: DataFrame,
    name: str,
    function: Callable[..., pa.Array],
    result_type: str,
    *arguments: Column,
) -> DataFrame:
    """Add the result of an Arrow UDF as the column ``name``.

    Spark cannot plan a Python UDF whose arguments hold nested lambdas, so a one-row generator,
    which the optimizer does not inline, turns them into plain columns first. The UDF is marked
    non-deterministic only so that it is never copied into a filter and run twice.
    """
    limit_arrow_batch_size(rows.sparkSession)
    inputs = [f"_argument{n}" for n in range(len(arguments))]
    computed = rows.select("*", F.inline(F.array(F.struct(*arguments))).alias(*inputs))
    udf = F.arrow_udf(_chunked(function), result_type).asNondeterministic()
    return computed.withColumn(name, udf(*inputs)).drop(*inputs)


def with_overlap_scores(
    rows: DataFrame,
    graph: Column,
    rank: RankSettings = DEFAULT_RANK_SETTINGS,
    bias: Column | None = None,
    edges: kernels.PropagatorFactory = kernels.plain_edges,
) -> DataFrame:
    """Add ``scores``: the PageRank of each vertex of an overlap graph.

    Args:
        rows: One graph per row.
        graph: The keys of each vertex, as ``array<array<string>>``. Vertices that share a key
            are linked both ways.
        rank: The PageRank constants.
        bias: A factor for each vertex's first increment.
        edges: How links are weighted: ``plain_edges`` or ``similarity_edges``.
    """
    reset = rank.reset
    damping = rank.damping
    tolerance = rank.tolerance

    def overlap_pagerank(graphs: pa.Array, *biases: pa.Array) -> pa.Array:
        scores = []
        for chunk, held in kernels.iter_overlap_chunks(graphs):
            deliver = edges(held)
            ones = np.ones(held.n_vertices)
            start = reset * (biases[0][chunk].flatten().to_numpy() if biases else ones)
            scores.append(
                kernels.iterate_until_converged(
                    deliver, deliver(ones), start, damping, tolerance
                )
            )
        return kernels.unflatten_like(graphs, np.concatenate(scores))

    arguments = [graph] if bias is None else [graph, bias]
    return _with_arrow_udf_column(
        rows, "scores", overlap_pagerank, "array<double>", *arguments
    )


def with_early_stop_scores(
    rows: DataFrame,
    graph: Column,
    wanted: Column,
    worth: float,
    rank: RankSettings = DEFAULT_RANK_SETTINGS,
) -> DataFrame:
    """Add unfinished ``scores`` whose ``wanted`` highest are proven to reach the share ``worth`` of the final best."""
    reset = rank.reset
    damping = rank.damping
    tolerance = rank.tolerance

    def early_pagerank(graphs: pa.Array, counts: pa.Array) -> pa.Array:
        scores = []
        for chunk, held in kernels.iter_overlap_chunks(graphs):
            deliver = kernels.plain_edges(held)
            ones = np.ones(held.n_vertices)
            degree = deliver(ones)
            goes_on = kernels.make_top_k_early_stop(
                graphs[chunk], counts[chunk].to_numpy(), degree, damping, worth
            )
            scores.append(
                kernels.iterate_until_converged(
                    deliver, degree, reset * ones, damping, tolerance, goes_on
                )
            )
        return kernels.unflatten_like(graphs, np.concatenate(scores))

    return _with_arrow_udf_column(
        rows, "scores", early_pagerank, "array<double>", graph, wanted
    )


def with_overlap_structure(rows: DataFrame, graph: Column) -> DataFrame:
    """Add ``structure``: each vertex's ``degree`` and the lowest vertex of its ``component``."""

    def overlap_components(graphs: pa.Array) -> pa.Array:
        components, degrees = [], []
        for chunk, held in kernels.iter_overlap_chunks(graphs):
            same_key = np.flatnonzero(np.diff(held.key) == 0)
            lowest = kernels.label_components(
                held.n_vertices, held.vertex[same_key], held.vertex[same_key + 1]
            )
            sizes = kernels.list_lengths(graphs[chunk])
            components.append(lowest - np.repeat(sizes.cumsum() - sizes, sizes))
            degrees.append(kernels.plain_edges(held)(np.ones(held.n_vertices)))
        fields = [
            np.concatenate(parts).astype(np.int32) for parts in (components, degrees)
        ]
        return kernels.unflatten_like(
            graphs, pa.StructArray.from_arrays(fields, ["component", "degree"])
        )

    return _with_arrow_udf_column(
        rows,
        "structure",
        overlap_components,
        "array<struct<component:int,degree:int>>",
        graph,
    )


def with_named_graph_scores(
    rows: DataFrame,
    names: Column,
    families: Column,
    links: Column,
    rank: RankSettings = DEFAULT_RANK_SETTINGS,
) -> DataFrame:
    """Rank a graph that is given as three parallel arrays of items.

    Adds ``n_edges`` and ``vertices``, which holds for each item its vertex's ``score`` and, on the
    first item of a vertex, its ``n_items``.

    Args:
        rows: One graph per row.
        names: Items of equal name are one vertex.
        families: Vertices whose first items have the same family are all linked both ways.
        links: The positions of the items that an item points to. Links between the same two
            vertices are one edge, which is parallel to any edge of their family.
        rank: The PageRank constants.
    """
    reset = rank.reset
    damping = rank.damping
    tolerance = rank.tolerance

    def named_pagerank(
        names: pa.Array, families: pa.Array, links: pa.Array
    ) -> pa.Array:
        vertex, deliver, out_degree = kernels.build_named_graph(names, families, links)
        scores = kernels.iterate_until_converged(
            deliver, out_degree, np.full(len(vertex), reset), damping, tolerance
        )
        n_items = np.bincount(vertex, minlength=len(vertex)).astype(np.int32)
        vertices = pa.StructArray.from_arrays(
            [scores[vertex], n_items], ["score", "n_items"]
        )
        n_edges = kernels.list_sums(names, out_degree).astype(np.int64)
        return pa.StructArray.from_arrays(
            [kernels.unflatten_like(names, vertices), n_edges], ["vertices", "n_edges"]
        )

    result_type = (
        "struct<vertices:array<struct<score:double,n_items:int>>,n_edges:bigint>"
    )
    ranked = _with_arrow_udf_column(
        rows, "_ranked", named_pagerank, result_type, names, families, links
    )
    return ranked.select(*rows.columns, "_ranked.*")
