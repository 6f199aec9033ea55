"""Tests that ranking processes its input in bounded batches, regardless of the number of documents per task."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gistmill.cluster.session import ARROW_BATCH_SETTING, configured
from gistmill.graph import row_graphs
from gistmill.plans import corpus, models, texts
from tests.helpers import assert_rows_equal, collect_rows

JOBS = [
    corpus.noun_adjective_runs,
    corpus.rank_keywords,
    corpus.summarize_annotated,
    models.train_phrase_ranker,
    corpus.distinctive_keywords,
    corpus.related_articles,
    corpus.consecutive_runs,
    texts.summarize_documents,
]


def test_large_configured_arrow_batch_is_processed_in_chunks(spark):
    def count_keys_in_chunk(keys: pa.Array) -> pa.Array:
        return pa.array([len(keys.flatten())] * len(keys))

    df = spark.range(0, 3000, 1, 1)
    keys = F.array_repeat("id", 200)
    with configured(spark, {ARROW_BATCH_SETTING: "64m"}):
        chunk_sizes = dict(
            collect_rows(
                row_graphs._with_arrow_udf_column(
                    df, "seen", count_keys_in_chunk, "bigint", keys
                )
            )
        )
        assert spark.conf.get(ARROW_BATCH_SETTING) == "64m"
    assert len(chunk_sizes) == 3000 and max(chunk_sizes.values()) < 70_000


@pytest.mark.parametrize("job", JOBS)
def test_jobs_limit_batch_size_and_results_do_not_depend_on_chunk_size(
    spark, odd, job, monkeypatch
):
    spark.conf.unset(ARROW_BATCH_SETTING)
    expected = collect_rows(job(spark, odd.folder))
    assert spark.conf.get(ARROW_BATCH_SETTING) == str(2 << 20)
    monkeypatch.setattr(row_graphs, "ELEMENTS_PER_PIECE", 50)
    assert_rows_equal(job(spark, odd.folder), expected)
