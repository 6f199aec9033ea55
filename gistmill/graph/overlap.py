"""PageRank over groups of rows that are linked by shared keys, for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import closing

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gistmill.cluster.joins import skew_join
from gistmill.cluster.partitioning import repartition_if_small
from gistmill.cluster.session import rebind_to_session
from gistmill.cluster.workspace import materialize, write_temp_table
from gistmill.graph.pagerank import (
    EdgeHop,
    aggregate_messages,
    create_iteration_session,
    iterate_until_converged,
)
from gistmill.graph.row_graphs import with_overlap_scores
from gistmill.settings import DEFAULT_RANK_SETTINGS, RankSettings

# At one bit per vertex pair, a graph of this size takes 50 MB.
MAX_VERTICES_PER_TASK = 20_000
POOLS_PER_BLOCK = 1_000


def rank_overlap_graphs(
    vertices: DataFrame,
    group: str,
    id_cols: Sequence[str],
    settings: RankSettings = DEFAULT_RANK_SETTINGS,
    max_vertices_per_task: int = MAX_VERTICES_PER_TASK,
) -> DataFrame:
    """Replace each row's ``keys`` with its PageRank ``score`` in the overlap graph of its ``group``.

    Group sizes are counted first. A group within ``max_vertices_per_task`` is collected into one row
    and ranked there; a larger one stays distributed and is ranked with joins. Both paths give the
    same scores. ``id_cols`` uniquely identify a row within its group.
    """
    vertices = materialize(vertices)
    large_groups = (
        vertices.groupBy(group)
        .count()
        .filter(F.col("count") > max_vertices_per_task)
        .select(group)
    )
    if large_groups.isEmpty():
        return _rank_in_rows(vertices, group, settings)
    large_groups = materialize(large_groups)
    small_group_scores = _rank_in_rows(
        skew_join(vertices, large_groups, [group], "left_anti"), group, settings
    )
    return small_group_scores.unionByName(
        _rank_by_joins(
            skew_join(vertices, large_groups, [group], "left_semi"),
            group,
            id_cols,
            settings,
        )
    )


def _rank_in_rows(vertices: DataFrame, group: str, settings: RankSettings) -> DataFrame:
    fields = [name for name in vertices.columns if name not in (group, "keys")]
    members = F.sort_array(F.collect_list(F.struct(*fields, "keys"))).alias("members")
    graphs = repartition_if_small(vertices, group).groupBy(group).agg(members)
    scored = with_overlap_scores(graphs, F.col("members.keys"), settings)
    exploded = scored.select(group, F.inline(F.arrays_zip("members", "scores")))
    return exploded.select(group, "members.*", F.col("scores").alias("score")).drop(
        "keys"
    )


def _fingerprint(*columns: str) -> Column:
    return F.unhex(F.md5(F.to_json(F.struct(*columns))))


def _assign_pools(vertices: DataFrame, group: str) -> DataFrame:
    """Assign each vertex to one pool per shared key, identified by that key and the vertex's more frequent keys."""
    vertex_keys = vertices.select(
        group, "id", F.explode(F.array_distinct("keys")).alias("key")
    )
    shared_keys = materialize(
        vertex_keys.groupBy(group, "key").count().filter(F.col("count") > 1)
    )
    keys_by_frequency = F.sort_array(F.collect_list(F.struct(-F.col("count"), "key")))[
        "key"
    ]
    return (
        skew_join(vertex_keys, shared_keys, [group, "key"], "inner")
        .groupBy(group, "id")
        .agg(keys_by_frequency.alias("keys"))
        .select("*", F.posexplode("keys").alias("at", "key"))
        .select(group, "id", "key", F.slice("keys", 1, F.col("at")).alias("commoner"))
        .withColumn("pool", _fingerprint(group, "key", "commoner"))
    )


class _CrossPoolHop:
    """Propagates messages between pools of the same key that share no more frequent key.

    The number of such pairs can be quadratic, so they are never stored or shuffled. On every
    iteration, one task joins a block of senders with the key's pools and aggregates the result.
    """

    def __init__(self, memberships: DataFrame, vertices: DataFrame, group: str):
        pools = materialize(memberships.drop("id").distinct())
        block_counts = pools.groupBy(group, "key").agg(
            F.ceil(F.count("*") / POOLS_PER_BLOCK).alias("blocks")
        )
        pools = skew_join(pools, materialize(block_counts), [group, "key"], "inner")
        # Each vertex joins only with itself, to preserve its passthrough columns.
        self_loops = vertices.select("id", "id", F.lit(1), F.array(), F.lit(True))
        nodes = pools.select(
            "pool", _fingerprint(group, "key"), "blocks", "commoner", F.lit(False)
        ).union(self_loops)
        self._parties = write_temp_table(
            nodes.toDF("id", "meeting", "blocks", "commoner", "is_own")
        )

    def send(self, state: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Replace each pool's ``amount`` with the sum over the pools it is linked to."""
        senders = state.join(self._parties.drop("is_own"), "id")
        senders = senders.withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
        all_blocks = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
        targets = self._parties.select(
            "meeting", all_blocks, "id", "commoner", "is_own"
        )
        targets = targets.toDF("meeting", "block", "dst", "dst_commoner", "is_own")
        candidate_pairs = senders.hint("shuffle_hash").join(
            targets, ["meeting", "block"]
        )
        return aggregate_messages(
            candidate_pairs.filter(~F.arrays_overlap("commoner", "dst_commoner")),
            passthrough_cols,
        )


def _rank_by_joins(
    vertices: DataFrame, group: str, id_cols: Sequence[str], settings: RankSettings
) -> DataFrame:
    """Compute PageRank with joins, without materializing vertex pairs.

    Two vertices are linked only through the most frequent key they share. Vertices that have a key
    and agree on all more frequent keys therefore act as one pool, and messages flow from vertices
    to pools, between pools, and back. A key present in every vertex forms a single pool, and
    duplicate vertices add no pools.
    """
    vertices = materialize(vertices.withColumn("id", _fingerprint(group, *id_cols)))
    memberships = materialize(_assign_pools(vertices, group))
    session = create_iteration_session(memberships)
    memberships = rebind_to_session(session, memberships)
    vertex_ids = rebind_to_session(session, vertices.select("id"))
    with (
        closing(
            EdgeHop(memberships.select("id", "pool").toDF("src", "dst"), vertex_ids)
        ) as vertex_to_pool,
        closing(
            EdgeHop(memberships.select("pool", "id").toDF("src", "dst"), vertex_ids)
        ) as pool_to_vertex,
    ):
        hops = [
            vertex_to_pool,
            _CrossPoolHop(memberships, vertex_ids, group),
            pool_to_vertex,
        ]
        path_counts = vertex_ids.withColumn("amount", F.lit(1.0))
        for hop in hops:
            path_counts = hop.send(path_counts)
        degrees = path_counts.select(
            "id", F.greatest(F.col("amount") - 1, F.lit(0.0)).alias("out_degree")
        )
        scores = iterate_until_converged(degrees, hops, settings, echoes=True).select(
            "id", "score"
        )
    return vertices.join(rebind_to_session(vertices.sparkSession, scores), "id").drop(
        "id", "keys"
    )
