"""Test that the data mix meets its per-source targets and follows the curriculum schedules."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from gistmill.cluster.session import configured
from gistmill.llm import queries
from gistmill.llm.curriculum import (
    assign_schedules_round_robin,
    plan_mix,
    build_training_order,
)
from tests.helpers import assert_rows_equal, collect_rows
from tests.llm import corpora

DOCUMENTS_WITH_SOURCE_SCHEMA = corpora.DOCUMENTS_SCHEMA.append(
    pa.field("source", pa.string())
)


def compute_source_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    capped_targets = {}
    while True:
        rate = (sum(sizes.values()) - sum(capped_targets.values())) / sum(
            weights.values()
        )
        over_cap = [
            source
            for source, weight in weights.items()
            if rate * weight > 3 * sizes[source]
        ]
        if not over_cap:
            return capped_targets | {
                source: rate * weight for source, weight in weights.items()
            }
        for source in over_cap:
            capped_targets[source] = 3.0 * sizes[source]
            del weights[source]


def test_targets_match_reference_and_are_met_within_tolerance(spark, folder):
    rows = corpora.stored(folder, "documents", "doc_id", "text", "source")
    rows = [
        (doc_id, len((text or "").encode().split()), source)
        for doc_id, text, source in rows
    ]
    sizes, sampled_words = Counter(), Counter()
    for _, size, source in rows:
        sizes[source] += size
    targets = compute_source_targets(sizes)
    actual = queries.source_mix(spark, folder).toArrow()
    expected = [
        (doc_id, size, sizes[source], targets[source]) for doc_id, size, source in rows
    ]
    assert_rows_equal(actual.select(range(4)), expected)
    assert len(set(sizes.values())) == len(sizes)
    for _, size, source_size, _, n_words, _ in collect_rows(actual):
        assert n_words in (0, size, 2 * size, 3 * size)
        sampled_words[source_size] += n_words
    for source, target in targets.items():
        assert (
            abs(sampled_words[sizes[source]] - target)
            <= max(size for _, size, doc_source in rows if doc_source == source) / 2
        )


def test_mix_plan_is_independent_of_partitioning(spark, odd_folder):
    with configured(
        spark,
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"},
    ):
        repartitioned_rows = collect_rows(queries.source_mix(spark, odd_folder))
    assert Counter(collect_rows(queries.source_mix(spark, odd_folder))) == Counter(
        repartitioned_rows
    )


def test_source_proportions_follow_schedules(spark):
    rng = random.Random(2)
    rows = [
        (n, corpora.prose(rng, 10), ("early", "late", "unscheduled")[n % 3])
        for n in range(1200)
    ]
    docs_df = corpora.with_clashing_columns(
        corpora.create_df(spark, rows, DOCUMENTS_WITH_SOURCE_SCHEMA)
    )
    schedules_df = spark.createDataFrame(
        [("early", [1.0, 0.0]), ("late", [0.0, 0.5, 1.0])], ["source", "schedule"]
    )
    mix_df = build_training_order(docs_df, plan_mix(docs_df, schedules_df))
    corpora.assert_extra_columns_preserved(mix_df, ["position"])
    mix_rows = mix_df.select("source", "position", "epoch").collect()
    assert [row.position for row in mix_rows] == sorted(
        row.position for row in mix_rows
    )
    assert Counter(row.epoch for row in mix_rows) == {0: 800, 1: 400}
    late_fractions = [
        sum(row.source == "late" for row in mix_rows[start : start + 300]) / 300
        for start in range(0, 1200, 300)
    ]
    assert late_fractions == pytest.approx([1 / 8, 3 / 8, 5 / 8, 7 / 8], abs=0.01)


def test_keeps_duplicate_rows_and_handles_empty_input(spark):
    for rows in ([(None, "a b", None)] * 2, []):
        docs_df = corpora.create_df(spark, rows, DOCUMENTS_WITH_SOURCE_SCHEMA)
        mix_df = build_training_order(
            docs_df, plan_mix(docs_df, assign_schedules_round_robin(docs_df, [[1, 1]]))
        )
        assert collect_rows(mix_df) == [
            (*row, 0, position) for row, position in zip(rows, (0.25, 0.75))
        ]


def test_rejects_negative_weight(spark):
    docs_df = corpora.create_df(spark, [(1, "a", "s")], DOCUMENTS_WITH_SOURCE_SCHEMA)
    with pytest.raises(Exception, match="weights of at least 0"):
        plan_mix(docs_df, assign_schedules_round_robin(docs_df, [[1, -1]]))
