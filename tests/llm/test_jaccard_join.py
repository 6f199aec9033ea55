"""Test that the Jaccard join finds the same pairs and connected components as an all-pairs comparison."""

import math
import random
from itertools import combinations

import pytest

from gistmill.cluster.session import configured
from gistmill.llm import jaccard_join, queries
from gistmill.llm.jaccard_join import (
    JaccardJoin,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.helpers import NO_BROADCAST_CONF, assert_rows_equal, collect_rows
from tests.llm import corpora


def make_shingles(text, width):
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def links(shingle_sets, threshold_pct):
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * min(len(left), len(right)) >= threshold_pct * max(
            len(left), len(right)
        ):
            overlap = len(left & right)
            if 100 * overlap >= threshold_pct * (len(left) + len(right) - overlap):
                yield i, j


def groups(rows, width, threshold_pct):
    shingle_sets = [make_shingles(text, width) for _, text in rows]
    components = [{i} for i in range(len(rows))]
    for left, right in links(shingle_sets, threshold_pct):
        if components[left] is not components[right]:
            for i in (merged := components[left] | components[right]):
                components[i] = merged
    member_ids = [
        [rows[i][0] for i in component if rows[i][0] is not None]
        for component in components
    ]
    return [
        (doc_id, len(shingles), min(ids, default=None))
        for (doc_id, _), shingles, ids in zip(rows, shingle_sets, member_ids)
    ]


def make_near_threshold_documents():
    """Generate clusters of edited and truncated documents of varying length, plus a chain of cumulative edits."""
    rng, texts = random.Random(3), []
    for length in (2, 5, 9, 14, 20, 30, 45, 70, 300):
        base_text = corpora.prose(rng, length, vocabulary=8)
        for _ in range(25):
            words = corpora.apply_random_edits(
                rng, base_text, rng.randrange(1 + length // 12)
            ).split()
            texts.append(" ".join(words[rng.randrange(1 + length // 4) :]))
    for _ in range(60):
        texts.append(corpora.apply_random_edits(rng, texts[-1], 6))
    return list(zip(rng.sample(range(10_000), len(texts)), texts))


def test_query_matches_brute_force(spark, folder):
    expected = groups(corpora.stored(folder, "documents", "doc_id", "text"), 4, 85)
    assert_rows_equal(queries.jaccard_components(spark, folder), expected)


@pytest.mark.parametrize("boundary", [0, 18, math.inf])
def test_finds_all_similar_pairs_for_any_boundary(spark, boundary):
    rows = make_near_threshold_documents()
    min_id_by_shingles = {
        make_shingles(text, 2): doc_id for doc_id, text in sorted(rows, reverse=True)
    }
    ids = list(min_id_by_shingles.values())
    actual = collect_rows(
        JaccardJoin(corpora.create_df(spark, rows), 2, 80, boundary).links()
    )
    expected = [
        sorted((ids[left], ids[right]))
        for left, right in links(list(min_id_by_shingles), 80)
    ]
    assert sorted(sorted(row[:2]) for row in actual) == sorted(expected)


def test_groups_match_brute_force_without_broadcast(spark):
    rows = make_near_threshold_documents()
    with configured(spark, NO_BROADCAST_CONF):
        assert_rows_equal(
            find_near_duplicate_groups(corpora.create_df(spark, rows), 2, 87),
            groups(rows, 2, 87),
        )


def test_large_near_duplicate_cluster_avoids_all_pairs_verification(spark, monkeypatch):
    rng = random.Random(5)
    pair_counts = []
    original_verify = JaccardJoin._verified
    base_text = corpora.prose(rng, 150)
    rows = [
        (doc_id, corpora.apply_random_edits(rng, base_text, 1 + doc_id % 4))
        for doc_id in range(900)
    ]
    monkeypatch.setattr(
        jaccard_join.JaccardJoin,
        "_verified",
        lambda self, pairs: pair_counts.append(pairs.count())
        or original_verify(self, pairs),
    )
    assert_rows_equal(
        find_near_duplicate_groups(corpora.create_df(spark, rows)), groups(rows, 5, 80)
    )
    assert len(pair_counts) > 1 and sum(pair_counts) < 2 * len(rows)


def test_boundary_separates_small_sets_with_long_posting_lists_from_large_sets(spark):
    rng = random.Random(1)
    texts = [corpora.prose(rng, 8, vocabulary=9) for _ in range(400)] + [
        corpora.prose(rng, 900, 10**6)
    ] * 2
    assert (
        8
        < JaccardJoin(
            corpora.create_df(spark, list(enumerate(texts))), shingle=1
        ).boundary
        < 900
    )


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [
        (3, "a b"),
        (2, "A  b"),
        (2, "A  b"),
        (None, "a b"),
        (4, None),
        (5, ""),
        (None, "c"),
    ]
    deduped_df = drop_near_duplicates(
        corpora.with_clashing_columns(corpora.create_df(spark, rows))
    )
    assert_rows_equal(
        deduped_df.select("doc_id", "text"),
        [(2, "A  b"), (4, None), (5, ""), (None, "c")],
    )
    corpora.assert_extra_columns_preserved(deduped_df)


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(corpora.create_df(spark, [])).count() == 0
