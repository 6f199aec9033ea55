"""Tests that the fetch index shuffles only the article texts a batch needs. All URLs and articles are synthetic."""

import pytest

from gistmill.cluster.session import configured
from gistmill.settings import FeedSettings
from gistmill.sources.schemas import TABLE_SCHEMAS
from gistmill.streaming.fetch_index import FetchIndex
from tests.helpers import assert_rows_equal, collect_rows, collect_shuffle_stats
from tests.odd_tables import START_TIME

ARTICLE_TEXT = "Rivers carry silt. " * 101


@pytest.fixture
def index(spark, tmp_path):
    return FetchIndex(
        spark,
        str(tmp_path),
        spark.createDataFrame([], TABLE_SCHEMAS["lexicon"]),
        FeedSettings(url_buckets=1),
    )


def fetches(spark, *rows):
    fetch_rows = [
        (fetch_id, url, START_TIME, 200, article) for fetch_id, url, article in rows
    ]
    return spark.createDataFrame(fetch_rows, TABLE_SCHEMAS["article_fetches"]).coalesce(
        1
    )


def test_shuffles_only_texts_for_urls_in_batch(spark, index, monkeypatch):
    index.add(
        fetches(
            spark, *((n, f"https://news.example/{n}", ARTICLE_TEXT) for n in range(50))
        ),
        0,
    )
    screened_df = spark.sql("select 'https://news.example/7' url, string(null) outcome")
    added_dfs = []
    monkeypatch.setattr(
        index.cache,
        "add",
        lambda df, original_add=index.cache.add: added_dfs.append(df)
        or original_add(df),
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert collect_rows(index.judge(screened_df).select("fetch_id", "outcome")) == [
            (7, "replied")
        ]
        assert max(n for _, n in collect_shuffle_stats(added_dfs[0])) == 1


def test_indexes_only_new_or_changed_entries_when_log_is_overwritten(
    spark, index, tmp_path
):
    old_rows = [
        (10, "same", ARTICLE_TEXT),
        (11, "earlier", ARTICLE_TEXT),
        (12, "longer", "A"),
        (13, "bare", None),
        (14, "filled", None),
    ]
    new_rows = [
        (20, "same", ARTICLE_TEXT),
        (1, "earlier", ARTICLE_TEXT),
        (22, "longer", "A b"),
        (23, "new", None),
        (24, "filled", ARTICLE_TEXT),
    ]
    for log_rows, expected_last_batch in (
        (old_rows, 0),
        (old_rows, 0),
        (old_rows + new_rows, 2),
    ):
        fetches(spark, *log_rows).write.parquet(f"{tmp_path}/log", "overwrite")
        index.catch_up(f"{tmp_path}/log")
        assert index.entries.last_batch() == expected_last_batch
    added_df = index.entries.read().exceptAll(index.entries.read(before=1))
    expected = [
        ("earlier", 303, 1),
        ("longer", 2, None),
        ("new", None, None),
        ("filled", 303, 24),
    ]
    assert_rows_equal(
        added_df.select("url", "raw_word_count", "usable.fetch_id"), expected
    )
