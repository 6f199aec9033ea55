"""Test that benchmark n-gram matching is exact and runs without Python UDFs."""

import hashlib
import re
from collections import defaultdict

from gistmill.cluster.session import configured
from gistmill.llm import queries, sql
from gistmill.llm.decontamination import drop_contaminated, find_contamination
from tests.helpers import NO_BROADCAST_CONF, assert_rows_equal, get_physical_plan
from tests.llm import corpora


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_decontaminate(data_dir):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in corpora.stored(data_dir, "benchmark", "item_id", "text"):
        words = split_words(text)
        for start in range(max(len(words) - 9, bool(words))):
            item_ids_by_ngram[tuple(words[start : start + 10])].add(item_id)
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for doc_id, text in corpora.stored(data_dir, "documents", "doc_id", "text"):
        words = split_words(text)
        matched_positions = set()
        matched_ids = set()
        for n in ngram_sizes:
            for start in range(len(words) - n + 1):
                if item_ids := item_ids_by_ngram.get(tuple(words[start : start + n])):
                    matched_positions.update(range(start, start + n))
                    matched_ids.update(
                        str(item_id) for item_id in item_ids if item_id is not None
                    )
        digest = hashlib.sha256(",".join(sorted(matched_ids)).encode()).hexdigest()
        yield doc_id, len(words), len(matched_positions), len(
            matched_ids
        ), digest, bool(matched_positions)


def test_query_matches_brute_force_and_sql(spark, folder):
    result_df = queries.benchmark_contamination(spark, folder)
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(result_df))
    assert_rows_equal(actual := result_df.toArrow(), brute_force_decontaminate(folder))
    assert_rows_equal(
        actual, corpora.run_duckdb_query(sql.BENCHMARK_CONTAMINATION, folder)
    )


def test_query_matches_brute_force_without_broadcast(spark, odd_folder):
    with configured(spark, NO_BROADCAST_CONF):
        assert_rows_equal(
            queries.benchmark_contamination(spark, odd_folder),
            brute_force_decontaminate(odd_folder),
        )


def test_partial_containment_tolerates_one_changed_word(spark):
    benchmark_df = corpora.create_df(spark, [(1, "a b c d e f g h i j")]).toDF(
        "item_id", "text"
    )
    docs_df = corpora.create_df(
        spark,
        [
            (1, "x a b c d _ 5 f g h i j"),
            (2, "a b 3 d e f 7 h i j"),
            (3, "b c d e f g h i j"),
        ],
    )
    result_df = find_contamination(
        docs_df, benchmark_df, shingle=2, containment=0.7
    ).select("doc_id", "hits")
    assert_rows_equal(
        result_df, [(1, [{"start": 1, "end": 11, "item_id": 1}]), (2, []), (3, [])]
    )


def test_handles_extra_columns_and_empty_input(spark):
    docs_df = corpora.create_df(spark, [(1, "a b"), (2, "c")])
    empty_df = corpora.create_df(spark, [])
    benchmark_df = docs_df.limit(1).toDF("item_id", "text")
    wide_df = corpora.with_clashing_columns(docs_df)
    corpora.assert_extra_columns_preserved(
        find_contamination(wide_df, empty_df.toDF("item_id", "text")),
        ["hits", "n_words"],
    )
    assert_rows_equal(
        drop_contaminated(wide_df, benchmark_df),
        [(2, "c", *corpora.CONFLICTING_COLUMN_NAMES)],
    )
    assert find_contamination(empty_df, benchmark_df).count() == 0
