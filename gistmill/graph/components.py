"""Connected components by local contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gistmill.cluster.joins import skew_join
from gistmill.cluster.workspace import write_temp_table
from gistmill.graph import kernels

# Stop contracting at about 4 MB of edges, where scheduling overhead would dominate another level.
MAX_EDGES_PER_TASK = 250_000


def connected_components(
    edges: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Label every ``id`` that has an edge to another vertex with a representative of its ``component``.

    ``edges`` has the bigint columns ``src`` and ``dst`` and is treated as undirected. At each level,
    every vertex is merged into its lowest-hash neighbour. This shrinks even a long chain by a
    constant factor, so the number of levels is logarithmic.
    """
    levels: list[DataFrame] = []
    edges = _normalize_edges(edges)
    while edges.count() > max_edges_per_task:
        levels.append(
            write_temp_table(_choose_contraction_targets(edges, seed=len(levels)))
        )
        edges = _normalize_edges(
            _relabel(_relabel(edges, "src", levels[-1]), "dst", levels[-1])
        )
    labels = write_temp_table(_label_in_single_task(edges))
    for level_mapping in reversed(levels):
        labels = write_temp_table(_relabel(level_mapping, "component", labels))
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
    )
    return write_temp_table(ordered.filter(F.col("src") != F.col("dst")).distinct())


def _choose_contraction_targets(edges: DataFrame, seed: int) -> DataFrame:
    min_hash_endpoint = F.least(
        *(
            F.struct(F.xxhash64(F.lit(seed), endpoint), F.col(endpoint).alias("id"))
            for endpoint in ("src", "dst")
        )
    )
    endpoints = edges.select(
        F.explode(F.array("src", "dst")).alias("id"), min_hash_endpoint.alias("target")
    )
    return endpoints.groupBy("id").agg(F.min("target")["id"].alias("component"))


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    label_lookup = labels.select(
        F.col("id").alias(column), F.col("component").alias("_label")
    )
    return (
        skew_join(df, label_lookup, [column])
        .withColumn(column, F.coalesce("_label", column))
        .select(df.columns)
    )


def _label_in_single_task(edges: DataFrame) -> DataFrame:
    def label(table: pa.Table) -> pa.Table:
        ids, endpoints = np.unique_inverse(
            np.stack([table["src"].to_numpy(), table["dst"].to_numpy()])
        )
        return pa.table(
            {
                "id": ids,
                "component": ids[kernels.label_components(len(ids), *endpoints)],
            }
        )

    return edges.groupBy(F.lit(True)).applyInArrow(label, "id bigint, component bigint")
