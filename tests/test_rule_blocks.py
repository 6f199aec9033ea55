"""Tests that models of any size are applied without sorting, materializing or shuffling token rows per feature."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from gistmill.cluster.session import configured
from gistmill.learning import annotator, rule_blocks
from gistmill.operators.annotation import tokenize
from gistmill.operators.summary_tables import SummaryCache
from gistmill.operators.tokens import flatten_tokens
from gistmill.plans import models
from gistmill.sources.tables import read_annotated_docs, read_table
from tests.helpers import (
    NO_BROADCAST_CONF,
    assert_rows_equal,
    get_physical_plan,
    collect_rows,
    collect_shuffle_stats,
)


@pytest.fixture(scope="module")
def learned(spark, odd, tmp_path_factory):
    return annotator.LearnedAnnotator.train(
        read_annotated_docs(spark, odd.folder), str(tmp_path_factory.mktemp("models"))
    )


def test_document_level_annotation_matches_token_level_annotation(
    spark, odd, learned, monkeypatch
):
    bodies = [" ".join(map(doc.display, doc.sentences)) for doc in odd.docs.values()]
    texts_df = spark.createDataFrame(
        list(enumerate([*bodies, None, " ", "Zq"])), "doc_id bigint, text string"
    )
    preceding_window = (
        Window.partitionBy("doc_id")
        .orderBy("word_idx")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    boundaries_df = annotator.predict_sentence_ends(
        tokenize(texts_df), learned.splitter
    )
    indexed_df = boundaries_df.select(
        "doc_id",
        "word_idx",
        F.count_if("predicted_end").over(preceding_window).alias("sent_idx"),
        "word",
    )
    tagged_df = annotator.predict_tags(indexed_df, learned.tagger).withColumnRenamed(
        "predicted_tag", "tag"
    )
    expected = collect_rows(annotator.predict_lemmas(tagged_df, learned.lemmatizer))

    monkeypatch.setattr(rule_blocks, "ROWS_PER_BLOCK", len(expected) // 10)
    with configured(spark, NO_BROADCAST_CONF):
        annotated_df = learned.annotate(texts_df)
        assert "Join [_clue" not in get_physical_plan(
            annotated_df
        ) and "Window" not in get_physical_plan(annotated_df)
        assert_rows_equal(
            flatten_tokens(annotated_df).drop("term", "is_noun"), expected
        )
        assert_rows_equal(
            annotator.predict_lemmas(tagged_df, learned.lemmatizer), expected
        )


def test_non_broadcast_splitter_avoids_token_joins_and_matches_broadcast_splitter(
    spark, odd, tmp_path
):
    with configured(spark, NO_BROADCAST_CONF):
        actual_df = models.train_sentence_splitter(spark, odd.folder)
    assert "Join [_clue" not in get_physical_plan(
        actual_df
    ) and "Window" not in get_physical_plan(actual_df)
    tokens_df = flatten_tokens(read_annotated_docs(spark, odd.folder))
    rules = annotator.train_splitter(
        tokens_df.filter("doc_id % 5 != 0"), str(tmp_path / "splitter")
    )
    expected_df = annotator.predict_sentence_ends(
        annotator.with_sentence_ends(tokens_df.filter("doc_id % 5 = 0")), rules
    )
    assert_rows_equal(actual_df, collect_rows(expected_df.select(actual_df.columns)))


def test_summary_cache_is_populated_without_checkpointing_token_rows(
    spark, odd, learned, tmp_path, monkeypatch
):
    fetches_df = read_table(spark, odd.folder, "article_fetches")
    checkpointed_columns = set()
    original_checkpoint = type(fetches_df).checkpoint
    monkeypatch.setattr(
        type(fetches_df),
        "checkpoint",
        lambda df: checkpointed_columns.update(df.columns) or original_checkpoint(df),
    )
    cache = SummaryCache(str(tmp_path), learned, spark=spark)
    with configured(spark, NO_BROADCAST_CONF):
        cache.summarize_incremental(fetches_df)
    assert "word_idx" not in checkpointed_columns
    expected = [(url, odd.summary(url).doc_word_count) for url in odd.cached]
    assert_rows_equal(cache.read().select("url", "doc_word_count"), expected)


@pytest.mark.parametrize("n_rows, n_rules", [(3000, 1000), (3000, 0), (1, 1000)])
def test_shuffles_at_most_one_row_per_block_and_rule_shard_pair(spark, n_rows, n_rules):
    blocked_df = rule_blocks.assign_blocks(spark.range(n_rows), F.col("id"), F.lit(1))
    n_blocks = blocked_df.schema[rule_blocks.BLOCK].metadata["count"]
    rules_df = spark.range(n_rules).selectExpr(
        "xxhash64(id * 3) clue", "string(id) label", "0.5d reliability"
    )
    labeled_df = rule_blocks.label_rows(
        rule_blocks.partition_by_block(blocked_df),
        [F.xxhash64("id")],
        rules_df,
        "found",
    )
    shuffle_row_counts = [
        n
        for columns, n in collect_shuffle_stats(labeled_df)
        if rule_blocks.BLOCK in columns and "id" not in columns
    ]
    assert len(shuffle_row_counts) == 2 and max(shuffle_row_counts) <= n_blocks**2
    expected = [
        (n, str(n // 3) if n % 3 == 0 and n_rules else None) for n in range(n_rows)
    ]
    assert_rows_equal(labeled_df.select("id", "found"), expected)
