"""Join-based PageRank for graphs too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import closing
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gistmill.cluster.joins import SALT, SkewedKeys
from gistmill.cluster.partitioning import get_shuffle_partitions
from gistmill.cluster.session import rebind_to_session, clone_session
from gistmill.cluster.workspace import materialize
from gistmill.settings import DEFAULT_RANK_SETTINGS, RankSettings

EDGES_PER_TASK = 1_000_000
SHUFFLES_PER_CHECKPOINT = 9
# Every iteration has the same plan, so AQE has nothing to adapt and the generated code can be reused.
LOOP_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.codegen.useIdInClassName": "false",
}


class PropagationStep(Protocol):
    """One hop of message passing within a PageRank iteration."""

    def send(self, state: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Replace each ``id``'s ``amount`` with the sum of its incoming messages."""


class EdgeHop:
    """A propagation step over edges (``src``, ``dst``), which are cached and partitioned by the join key.

    Every vertex also gets a self-loop that preserves its passthrough columns, so each step reads
    the previous state only once. Edges of skewed source vertices are salted across partitions.
    """

    def __init__(self, edges: DataFrame, vertices: DataFrame):
        skewed_keys = SkewedKeys(edges, ["src"])
        self._hubs = skewed_keys if skewed_keys.exist() else None
        self._keys = ["src", SALT] if self._hubs else ["src"]
        self_loops = vertices.select(
            F.col("id").alias("src"),
            F.col("id").alias("dst"),
            F.lit(True).alias("is_own"),
        )
        all_edges = edges.select(
            "src", "dst", F.lit(False).alias("is_own")
        ).unionByName(self_loops)
        all_edges = self._hubs.scatter(all_edges) if self._hubs else all_edges
        self._links = all_edges.repartition(
            get_shuffle_partitions(edges.sparkSession), *self._keys
        ).persist()

    def send(self, state: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Replace each ``id``'s ``amount`` with the sum of its incoming messages."""
        senders = state.withColumnRenamed("id", "src")
        senders = self._hubs.replicate(senders) if self._hubs else senders
        messages = self._links.join(senders.hint("shuffle_hash"), self._keys)
        # Most vertices become inactive after a few iterations, so filter out their zero-valued messages.
        return aggregate_messages(
            messages.filter(F.col("is_own") | (F.col("amount") != 0)), passthrough_cols
        )

    def close(self) -> None:
        """Unpersist the cached edges."""
        self._links.unpersist()


def aggregate_messages(
    messages: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Sum the incoming ``amount`` per ``dst``. The ``is_own`` row only supplies ``passthrough_cols`` and is not summed."""
    is_own = F.col("is_own")
    return messages.groupBy(F.col("dst").alias("id")).agg(
        F.sum(F.when(is_own, 0.0).otherwise(F.col("amount"))).alias("amount"),
        *(F.max(F.when(is_own, F.col(name))).alias(name) for name in passthrough_cols),
    )


def create_iteration_session(edges: DataFrame) -> SparkSession:
    """Create a separate session tuned for iterating over ``edges``, leaving the caller's configuration unchanged."""
    spark = edges.sparkSession
    target_partitions = max(
        edges.count() // EDGES_PER_TASK, spark.sparkContext.defaultParallelism
    )
    num_partitions = min(target_partitions, get_shuffle_partitions(spark))
    return clone_session(
        spark, {**LOOP_SETTINGS, "spark.sql.shuffle.partitions": str(num_partitions)}
    )


def iterate_until_converged(
    vertices: DataFrame,
    hops: Sequence[PropagationStep],
    settings: RankSettings,
    echoes: bool = False,
) -> DataFrame:
    """Add ``score`` to vertices (``id``, ``out_degree``) by propagating deltas until none exceeds the tolerance.

    Args:
        vertices: The graph's vertices.
        hops: The propagation steps, in order. A path through all of them is one edge of the graph.
        settings: The PageRank parameters.
        echoes: Whether the hops also return each linked vertex's message to itself. That path
            is not an edge, so its contribution is subtracted.
    """
    delta = F.col("amount")
    is_active = (delta > settings.tolerance) & (F.col("out_degree") > 0)
    message = F.when(
        is_active, settings.damping * delta / F.col("out_degree")
    ).otherwise(0.0)
    received = delta - F.col("sent") if echoes else delta
    send_cols = [
        "id",
        "out_degree",
        "score",
        message.alias("sent"),
        message.alias("amount"),
    ]
    update_cols = [
        "id",
        "out_degree",
        (F.col("score") + received).alias("score"),
        received.alias("amount"),
    ]

    state = vertices.select(
        "id",
        "out_degree",
        F.lit(settings.reset).alias("score"),
        F.lit(settings.reset).alias("amount"),
    )
    while True:
        for _ in range(max(SHUFFLES_PER_CHECKPOINT // len(hops), 1)):
            state = state.select(send_cols)
            for hop in hops:
                state = hop.send(state, "out_degree", "score", "sent")
            state = state.select(update_cols)
        state = materialize(state)
        if state.filter(is_active).isEmpty():
            return state.drop("amount")


def pagerank(
    vertices: DataFrame,
    edges: DataFrame,
    settings: RankSettings = DEFAULT_RANK_SETTINGS,
) -> DataFrame:
    """Compute the ``out_degree`` and PageRank ``score`` of every vertex of a directed graph.

    Args:
        vertices: A unique ``id`` of any type. Use a struct of graph and vertex to rank many graphs at once.
        edges: ``src`` and ``dst``, both referencing vertex ids. Parallel edges and self-loops are counted.
        settings: The PageRank parameters.

    Both inputs are read several times, so pass stored or materialized data.
    """
    endpoints = edges.select(F.col("src").alias("id"), "dst").unionByName(
        vertices.select("id"), allowMissingColumns=True
    )
    degrees = endpoints.groupBy("id").agg(F.count("dst").alias("out_degree"))
    session = create_iteration_session(edges)
    with closing(
        EdgeHop(rebind_to_session(session, edges), rebind_to_session(session, vertices))
    ) as hop:
        return rebind_to_session(
            vertices.sparkSession,
            iterate_until_converged(
                rebind_to_session(session, degrees), [hop], settings
            ),
        )
