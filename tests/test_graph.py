"""Tests that all graph ranking implementations match known scores and each other."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gistmill.cluster.joins import MIN_ROWS_PER_SALT_SETTING
from gistmill.cluster.session import configured
from gistmill.graph import kernels
from gistmill.graph.components import connected_components
from gistmill.graph.overlap import rank_overlap_graphs
from gistmill.graph.pagerank import EdgeHop, pagerank
from gistmill.graph.row_graphs import with_overlap_scores
from tests.brute_force import ranking
from tests.brute_force.data import group_by
from tests.helpers import assert_rows_equal, collect_rows

EXPECTED_SCORES_BY_GRAPH = {
    "": {"a": 0.15},
    "ab": {"a": 0.15, "b": 0.2775},
    "ab ac": {"a": 0.15, "b": 0.21375, "c": 0.21375},
    "ab ab ac": {"a": 0.15, "b": 0.235, "c": 0.1925},
    "aa": {"a": 0.994486776193},
    "ab ba": {"a": 0.994486776193, "b": 0.994486776193},
    "ab ba bc cb": {"a": 0.765690818208, "b": 1.448684278136, "c": 0.765690818208},
    "ab ba bc cb cd dc": {
        "a": 0.697430288861,
        "b": 1.288834343869,
        "c": 1.288834343869,
        "d": 0.697430288861,
    },
    "ab ba ac ca ad da": {
        "a": 1.903417914009,
        "b": 0.689301742303,
        "c": 0.689301742303,
        "d": 0.689301742303,
    },
}
OVERLAP_GRAPH_STRATEGY = st.lists(
    st.lists(st.sampled_from("abcdefghij"), max_size=4), max_size=20
)


def generate_skewed_keys(seed, n_vertices, n_keys):
    """Generate a list of keys for each vertex, skewed towards a few hot keys."""
    rng = random.Random(seed)
    return [
        [str(int(n_keys ** rng.random())) for _ in range(rng.randrange(5))]
        for _ in range(n_vertices)
    ]


def brute_force_overlap_scores(keys):
    scores = ranking.pagerank(
        range(len(keys)), ranking.build_overlap_edges(dict(enumerate(keys)))
    )
    return [scores[vertex] for vertex in range(len(keys))]


def test_join_based_pagerank_matches_known_scores_for_multiple_graphs(spark):
    id_type = "struct<graph: string, vertex: string>"
    vertices_df = spark.createDataFrame(
        [
            ((graph, vertex),)
            for graph, scores in EXPECTED_SCORES_BY_GRAPH.items()
            for vertex in scores
        ],
        f"id {id_type}",
    )
    edges = [
        ((graph, src), (graph, dst))
        for graph in EXPECTED_SCORES_BY_GRAPH
        for src, dst in graph.split()
    ]
    ranked_df = pagerank(
        vertices_df, spark.createDataFrame(edges, f"src {id_type}, dst {id_type}")
    )
    expected = [
        (graph, *entry)
        for graph, scores in EXPECTED_SCORES_BY_GRAPH.items()
        for entry in scores.items()
    ]
    assert_rows_equal(ranked_df.select("id.*", "score"), expected)


def test_salting_hub_edges_does_not_change_scores(spark):
    edges = [(0, leaf) for leaf in range(1, 60)] + [(leaf, 0) for leaf in range(1, 30)]
    with configured(spark, {MIN_ROWS_PER_SALT_SETTING: "1"}):
        ranked_df = pagerank(
            spark.range(61), spark.createDataFrame(edges, "src bigint, dst bigint")
        )
    assert_rows_equal(
        ranked_df.select("id", "score"), ranking.pagerank(range(61), edges).items()
    )


@settings(deadline=None, database=None, derandomize=True)
@given(keys=OVERLAP_GRAPH_STRATEGY, use_bit_matrix=st.booleans())
def test_edge_list_and_bit_matrix_scores_match_brute_force(keys, use_bit_matrix):
    [(_, chunk)] = kernels.iter_overlap_chunks(
        pa.array([keys], pa.list_(pa.list_(pa.string())))
    )
    propagate = kernels.plain_edges(
        chunk._replace(exceeds_budget=use_bit_matrix and bool(keys))
    )
    ones = np.ones(len(keys))
    scores = kernels.iterate_until_converged(
        propagate, propagate(ones), 0.15 * ones, 0.85, 0.001
    )
    assert list(scores) == pytest.approx(brute_force_overlap_scores(keys), abs=1e-12)


def test_graph_exceeding_edge_budget_is_fully_ranked_alongside_small_graphs(spark):
    graphs = [
        generate_skewed_keys(1, 9, 5),
        generate_skewed_keys(2, 1200, 5000),
        [],
        generate_skewed_keys(3, 40, 30),
    ]
    assert len(graphs[1]) * sum(map(len, graphs[1])) > kernels.MAX_EDGES_PER_CHUNK
    graphs_df = spark.createDataFrame(
        list(enumerate(graphs)), "at int, graph array<array<string>>"
    ).coalesce(1)
    for _, graph, scores in collect_rows(
        with_overlap_scores(graphs_df, F.col("graph"))
    ):
        assert scores == pytest.approx(brute_force_overlap_scores(graph), abs=1e-9)


def test_recomputed_bit_matrix_blocks_match_brute_force(monkeypatch):
    monkeypatch.setattr(kernels, "BIT_BLOCK_BYTES", 1000)
    monkeypatch.setattr(kernels, "KEPT_BIT_BYTES", 2000)
    keys = (
        generate_skewed_keys(6, 150, 300) + [[]] * 60 + generate_skewed_keys(7, 91, 300)
    )
    [(_, chunk)] = kernels.iter_overlap_chunks(pa.array([keys]))
    propagate = kernels.plain_edges(chunk._replace(exceeds_budget=True))
    ones = np.ones(len(keys))
    scores = kernels.iterate_until_converged(
        propagate, propagate(ones), 0.15 * ones, 0.85, 0.001
    )
    assert list(scores) == pytest.approx(brute_force_overlap_scores(keys), abs=1e-12)


def test_peak_memory_stays_under_256_mib_for_100k_vertices():
    n_vertices = 100_000
    [(_, chunk)] = kernels.iter_overlap_chunks(
        pa.array([[[f"half {i % 2}", f"pair {i // 2}"] for i in range(n_vertices)]])
    )
    sent = np.arange(n_vertices, dtype=float)
    tracemalloc.start()
    received = kernels.plain_edges(chunk)(sent)
    kernels.similarity_edges(chunk)(sent)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 256 << 20
    assert np.array_equal(
        received, np.resize([sent[::2].sum() + 1, sent[1::2].sum() - 1], n_vertices)
    )


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    keys=OVERLAP_GRAPH_STRATEGY.filter(len),
    repeat_counts=st.lists(st.integers(1, 6), min_size=20, max_size=20),
)
def test_early_stopping_meets_top_k_score_bound_with_duplicate_sentences(
    keys, repeat_counts
):
    keys = [
        vertex_keys
        for vertex_keys, count in zip(keys, repeat_counts)
        for _ in range(count)
    ]
    graphs = pa.array([keys], pa.list_(pa.list_(pa.string())))
    [(_, chunk)] = kernels.iter_overlap_chunks(graphs)
    propagate = kernels.plain_edges(chunk)
    ones = np.ones(len(keys))
    should_continue = kernels.make_top_k_early_stop(
        graphs, np.array([3]), propagate(ones), 0.85, 0.98
    )
    early_scores = kernels.iterate_until_converged(
        propagate, propagate(ones), 0.15 * ones, 0.85, 0.001, should_continue
    )
    converged_scores = np.array(brute_force_overlap_scores(keys))
    assert (
        converged_scores[np.argsort(-early_scores, kind="stable")[:3]].sum()
        >= 0.98 * np.sort(converged_scores)[-3:].sum()
    )


def test_pagerank_does_not_modify_caller_session_config(spark, monkeypatch):
    observed_values = set()
    original_send = EdgeHop.send
    conf_key = "spark.sql.adaptive.enabled"
    monkeypatch.setattr(
        EdgeHop,
        "send",
        lambda *args: observed_values.add(spark.conf.get(conf_key))
        or original_send(*args),
    )
    ranked_df = pagerank(
        spark.range(2), spark.createDataFrame([(0, 1)], "src bigint, dst bigint")
    )
    assert observed_values == {"true"} and ranked_df.sparkSession is spark


def test_groups_exceeding_task_limit_fall_back_to_joins(spark):
    groups = {
        "large": generate_skewed_keys(4, 150, 60) + [["1", "2"]] * 30,
        "also large": [["x"]] * 21,
        "small": generate_skewed_keys(5, 12, 6),
    }
    rows = [
        (name, i, keys)
        for name, graph in groups.items()
        for i, keys in enumerate(graph)
    ]
    vertices_df = spark.createDataFrame(rows, "name string, at int, keys array<string>")
    expected = [
        (name, *entry)
        for name, graph in groups.items()
        for entry in enumerate(brute_force_overlap_scores(graph))
    ]
    assert_rows_equal(
        rank_overlap_graphs(vertices_df, "name", ["at"], max_vertices_per_task=20),
        expected,
    )


@pytest.mark.parametrize("max_edges_per_task", [0, 40, 10_000])
def test_connected_components_handle_long_chains_and_hubs(spark, max_edges_per_task):
    edges = (
        [(n, n + 1) for n in range(200)]
        + [(n, -1) for n in range(1000, 1100)]
        + [(7, 7), (500, 501), (501, 500)]
    )
    labels = collect_rows(
        connected_components(
            spark.createDataFrame(edges, "src bigint, dst bigint"), max_edges_per_task
        )
    )
    actual = [
        sorted(vertex for vertex, _ in members)
        for members in group_by(labels, lambda row: row[1]).values()
    ]
    assert sorted(actual) == sorted(
        map(
            sorted,
            ranking.components({vertex for edge in edges for vertex in edge}, edges),
        )
    )


def test_vertex_with_zero_amount_sends_no_messages(spark):
    hop = EdgeHop(
        spark.createDataFrame([(0, 10), (1, 11)], "src bigint, dst bigint"),
        spark.range(2),
    )
    state_df = spark.createDataFrame([(0, 0.0), (1, 0.5)], "id bigint, amount double")
    assert_rows_equal(hop.send(state_df), [(0, 0.0), (1, 0.0), (11, 0.5)])
    hop.close()
