"""Tests for joins, medians and physical plans on large or skewed data."""

import random
from collections import Counter
from statistics import median
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from gistmill import summarize, summarize_texts
from gistmill.cluster import joins, partitioning, workspace
from gistmill.cluster.ranking import exact_fraction_median
from gistmill.cluster.session import configured
from gistmill.operators.fetches import get_first_usable_fetches
from gistmill.operators.polls import assign_range_blocks
from gistmill.plans import corpus, forum, texts
from gistmill.sources.tables import read_table
from tests.brute_force import texts as slow_texts
from tests.helpers import (
    NO_BROADCAST_CONF,
    assert_rows_equal,
    get_physical_plan,
    collect_rows,
)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows have key 0 and some have a null key."""
    id_col = F.col("id")
    return spark.range(0, 3000, 1, 16).withColumn(
        "key", F.when(id_col % 3 == 0, 0).when(id_col % 50 > 0, id_col % 400)
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, skewed, how):
    lookup_df = spark.range(300).select(
        (F.col("id") % 200).alias("key"), F.col("id").alias("value")
    )
    with configured(spark, NO_BROADCAST_CONF):
        assert_rows_equal(
            joins.skew_join(skewed, lookup_df, ["key"], how),
            collect_rows(skewed.join(lookup_df, "key", how)),
        )


def test_only_hot_keys_are_salted(spark, skewed):
    with configured(spark, NO_BROADCAST_CONF):
        hot_keys = joins.SkewedKeys(skewed, ["key"])
    bucket_sizes = Counter(
        collect_rows(hot_keys.scatter(skewed).select("key", joins.SALT))
    )
    assert max(bucket_sizes.values()) < 400
    assert {key for key, salt in bucket_sizes if salt > 0} == {0}


def test_hot_key_in_single_partition_is_salted(spark, skewed):
    partitioned_df = skewed.repartition("key")
    with configured(spark, NO_BROADCAST_CONF):
        hot_keys = joins.SkewedKeys(partitioned_df, ["key"])
    assert (
        max(
            Counter(
                collect_rows(hot_keys.scatter(partitioned_df).select("key", joins.SALT))
            ).values()
        )
        < 400
    )


def test_broadcast_check_rejects_large_parquet_table_without_scanning(spark, tmp_path):
    spark.range(10_000).select(F.xxhash64("id").alias("id")).write.parquet(
        str(tmp_path / "large")
    )
    unreadable_df = spark.read.parquet(str(tmp_path / "large")).withColumn(
        "text", F.raise_error("read").cast("string")
    )
    with configured(spark, {joins.BROADCAST_BYTES_SETTING: "50000"}):
        assert not joins.fits_broadcast(unreadable_df)


def test_broadcast_check_respects_size_threshold(spark):
    df = spark.range(100).withColumn("text", F.repeat(F.lit("x"), 1000))
    with configured(spark, {joins.BROADCAST_BYTES_SETTING: "50000"}):
        assert not joins.fits_broadcast(df)
        assert joins.fits_broadcast(df.limit(10))


def test_medians_are_exact(spark):
    rng = random.Random(1)
    groups = {
        "one": [0.3],
        "apart": [0.0, 1.0],
        "copies": [0.5] * 9 + [0.1],
        "close": [0.5 + rng.random() / 1e5 for _ in range(100)],
        "wide": [rng.random() for _ in range(501)],
    }
    df = spark.createDataFrame(
        [(key, value) for key, values in groups.items() for value in values],
        "key string, value double",
    )
    assert_rows_equal(
        exact_fraction_median(df, "key", "value"),
        [(key, median(values)) for key, values in groups.items()],
    )


def test_table_with_one_file_per_core_is_not_repartitioned(spark, tmp_path):
    spark.range(0, 1000, 1, spark.sparkContext.defaultParallelism).write.parquet(
        str(tmp_path / "files")
    )
    assert "Exchange" not in get_physical_plan(
        partitioning.repartition_if_small(
            spark.read.parquet(str(tmp_path / "files")), "id"
        )
    )


def test_only_small_inputs_are_repartitioned(spark):
    assert "Exchange" in get_physical_plan(
        partitioning.repartition_if_small(
            spark.range(1000).select(F.hash("id").alias("key")), "key"
        )
    )
    assert "Exchange" not in get_physical_plan(
        partitioning.repartition_if_small(
            spark.range(10**12).select(F.hash("id").alias("key")), "key"
        )
    )


def test_temp_dirs_are_unique_and_under_shared_dir(spark):
    first_dir, second_dir = (workspace.create_temp_dir(spark, "test") for _ in range(2))
    assert first_dir != second_dir
    assert first_dir.startswith(
        workspace.resolve_hadoop_path(spark, workspace.get_shared_dir(spark))[
            1
        ].toString()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_shared_dir(master):
    unconfigured_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(unconfigured_spark)


def test_temp_table_resets_inflated_size_estimate(spark):
    joined_df = spark.range(100_000).join(spark.range(100_000), "id").filter("id < 10")
    assert (
        partitioning.estimate_size_bytes(workspace.write_temp_table(joined_df))
        < 100_000
        < partitioning.estimate_size_bytes(joined_df)
    )


def test_annotated_documents_are_summarized_without_shuffle(spark, sample):
    plan = get_physical_plan(
        summarize(
            read_table(spark, sample.folder, "annotated_docs").select(
                "doc_id", "sentences"
            )
        )
    )
    assert "Exchange" not in plan
    assert plan.count("ArrowEvalPython") == 2


def test_large_raw_text_table_is_summarized_without_shuffle(spark, sample, monkeypatch):
    monkeypatch.setattr(partitioning, "BYTES_PER_TASK", 1)
    plan = get_physical_plan(texts.summarize_documents(spark, sample.folder))
    assert "Exchange" not in plan
    assert "_pages" not in plan, "the lexicon must not be copied into every row"


def test_lexicon_too_large_to_broadcast_falls_back_to_join(spark, odd):
    with configured(
        spark, {**NO_BROADCAST_CONF, "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        assert_rows_equal(
            texts.summarize_documents(spark, odd.folder),
            slow_texts.summarize_documents(odd),
        )


def test_in_memory_and_large_lexicons_give_same_summaries_in_batch_and_streaming(
    spark, odd, tmp_path
):
    stored_df = read_table(spark, odd.folder, "lexicon")
    in_memory_df = spark.createDataFrame(stored_df.collect(), stored_df.schema)
    padding_df = spark.range(30_000).selectExpr(
        "'en'", "md5(string(id))", "'VB'", "hex(hash(id))"
    )
    stored_df.union(padding_df).write.parquet(f"{tmp_path}/lexicon")
    large_df = spark.read.parquet(f"{tmp_path}/lexicon")
    assert partitioning.estimate_size_bytes(large_df) > 1 << 20
    docs_df = read_table(spark, odd.folder, "documents")
    expected = list(slow_texts.summarize_documents(odd))
    stream_df = spark.readStream.schema(docs_df.schema).parquet(
        f"{odd.folder}/documents.*"
    )
    for name, lexicon_df in (("listed", in_memory_df), ("large", large_df)):
        assert_rows_equal(summarize_texts(docs_df, lexicon_df), expected)
        writer = summarize_texts(stream_df, lexicon_df).writeStream.trigger(
            availableNow=True
        )
        writer.start(
            f"{tmp_path}/{name}", checkpointLocation=f"{tmp_path}/{name}-checkpoint"
        ).awaitTermination()
        assert_rows_equal(spark.read.parquet(f"{tmp_path}/{name}"), expected)


@pytest.mark.parametrize(
    "number", ["id", "1704067200000 + id * 5000", "id * id * id * id"]
)
def test_hot_feed_is_split_into_few_balanced_blocks_for_any_poll_seq_distribution(
    spark, number
):
    polls_df = spark.range(9000).selectExpr(
        "if(id % 3 = 0, 0, id % 50) AS feed_id", f"{number} AS poll_seq"
    )
    block_sizes = Counter(
        collect_rows(
            assign_range_blocks(polls_df).filter("feed_id = 0").select("block")
        )
    )
    assert len(block_sizes) <= 64 and max(block_sizes.values()) < 400


@pytest.mark.parametrize(
    "job", [corpus.rank_sentences, corpus.title_focused_summary, corpus.extract_phrases]
)
def test_ranking_is_not_recomputed_for_filter(spark, sample, job):
    assert "Filter " not in get_physical_plan(job(spark, sample.folder))


def test_unused_phrase_ranking_is_pruned(spark, sample):
    assert (
        get_physical_plan(texts.gate_threshold_sweep(spark, sample.folder)).count(
            "ArrowEvalPython"
        )
        == 1
    )


def test_poll_scan_prunes_unused_nested_fields(spark, sample):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(forum.snapshot_diff(spark, sample.folder))
    assert "url:string" in plan and "title:string" not in plan


def test_fetches_are_limited_to_one_per_url_per_task_before_shuffle(spark, sample):
    plan = get_physical_plan(
        get_first_usable_fetches(read_table(spark, sample.folder, "article_fetches"))
    )
    assert plan.index("Exchange") < plan.index("1, Partial")


@pytest.mark.parametrize(
    "job",
    [
        corpus.top_phrases,
        corpus.sentence_edges,
        corpus.keyword_edges,
        texts.format_replies,
        forum.newest_posts,
        forum.poll_coverage,
    ],
)
def test_plans_avoid_cross_joins_and_row_at_a_time_udfs(spark, sample, job):
    plan = get_physical_plan(job(spark, sample.folder))
    assert not any(
        operator in plan
        for operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
    )
    assert plan.count("ArrowEvalPython") <= 2
