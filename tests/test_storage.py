"""Tests that jobs write all their output tables and that reruns are idempotent."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from gistmill.operators.summary_tables import CurrentSummaries, SummaryCache
from gistmill.plans import corpus, forum, texts
from gistmill.sources.article_folder import write_text_files
from gistmill.sources.batch_log import BatchLog, url_bucket
from gistmill.sources.payloads import PollIngestor, parse_payloads
from gistmill.sources.stores import StoredTable
from gistmill.sources.tables import read_table, read_tables
from tests.brute_force import corpus as slow_corpus
from tests.brute_force import forum as slow_forum
from tests.brute_force import texts as slow_texts
from tests.helpers import assert_rows_equal, get_physical_plan, collect_rows
from tests.odd_tables import write_table


@pytest.fixture
def run_twice(spark, odd, tmp_path):
    """Provide a function that runs a job twice against one output directory and returns a reader for its tables."""

    def run(job):
        for _ in range(2):
            job(spark, odd.folder, str(tmp_path))
        return lambda table, *columns: spark.read.parquet(f"{tmp_path}/{table}").select(
            *columns
        )

    return run


def test_rerun_overwrites_summaries(odd, run_twice):
    assert_rows_equal(
        run_twice(corpus.summarize_annotated)("summaries", "*"),
        slow_corpus.summarize_annotated(odd),
    )


def test_phrase_index_contains_all_postings(odd, run_twice):
    postings = {(row[3].lower(), row[0]) for row in slow_corpus.extract_phrases(odd)}
    assert_rows_equal(
        run_twice(corpus.phrase_index)("phrase_index", "phrase", "doc_id"), postings
    )


def test_malformed_sentences_are_quarantined(odd, run_twice):
    counts = Counter(
        collect_rows(
            run_twice(corpus.validate_annotations)(
                "damaged_sentences", "doc_id", "reason"
            )
        )
    )
    for doc_id, _, n_dropped, n_truncated, *_ in slow_corpus.validate_annotations(odd):
        assert (counts[doc_id, "dropped"], counts[doc_id, "cut"]) == (
            n_dropped,
            n_truncated,
        )


def test_unusable_pages_are_written_to_skipped_pages(odd, run_twice):
    expected = [
        row[:3]
        for row in slow_texts.summarize_stored_pages(odd)
        if row[1] != "summarized"
    ]
    assert_rows_equal(
        run_twice(texts.summarize_stored_pages)("skipped_pages", "*"), expected
    )


def test_backfill_routes_posts_to_replies_skipped_and_quarantine(odd, run_twice):
    read_output = run_twice(forum.summarize_post_archive)
    outcomes = [(row[0], row[3]) for row in slow_forum.summarize_post_archive(odd)]
    assert_rows_equal(
        read_output("replies", "post_id"),
        [row[:1] for row in outcomes if row[1] == "replied"],
    )
    assert_rows_equal(
        read_output("skipped", "post_id", "reason"),
        [row for row in outcomes if row[1] in ("too_short", "low_reduction")],
    )
    assert_rows_equal(
        read_output("quarantine", "post_id", "reason"),
        [row for row in outcomes if row[1] in ("bad_url", "no_page", "no_text")],
    )


def test_unusable_posts_are_routed_to_skipped_and_quarantine(odd, run_twice):
    read_output = run_twice(forum.quarantine_posts)
    expected = list(slow_forum.quarantine_posts(odd))
    assert_rows_equal(
        read_output("skipped", "*"), [row for row in expected if row[3] == "too_short"]
    )
    assert_rows_equal(
        read_output("quarantine", "*"),
        [row[:4] for row in expected if row[3] != "too_short"],
    )


def test_summary_cache_is_unaffected_by_batching_and_replays(spark, odd, tmp_path):
    texts.summary_cache_merge(spark, odd.folder, str(tmp_path), runs=4)
    fetches_df, lexicon_df = read_tables(
        spark, odd.folder, "article_fetches", "lexicon"
    )
    # Use an empty lexicon so that any recomputed summary would differ from the cached one.
    cache = SummaryCache(f"{tmp_path}/summary_cache", lexicon_df.limit(0))
    cache.summarize_incremental(fetches_df)
    assert_rows_equal(cache.read(), slow_texts.summary_cache_merge(odd))


def test_append_ignores_uncommitted_files_from_killed_writer(spark, tmp_path):
    # Simulate the output of a completed task whose job never committed.
    spark.range(5).write.parquet(
        f"{tmp_path}/_temporary/0/task_202401010000000000_0001_m_000000"
    )
    table = StoredTable(spark, str(tmp_path), "id bigint")
    table.append(table.missing(spark.range(5), ["id"]))
    assert table.read().count() == 5


def test_upsert_ignores_stale_and_duplicate_fetches(spark, odd, tmp_path):
    texts.summary_refresh_upsert(spark, odd.folder, str(tmp_path), runs=4)
    fetches_df, lexicon_df = read_tables(
        spark, odd.folder, "article_fetches", "lexicon"
    )
    files_before = set(tmp_path.rglob("*.parquet"))
    summaries = CurrentSummaries(f"{tmp_path}/current_summaries", lexicon_df)
    summaries.refresh(fetches_df.filter("fetch_id < 20"))
    assert_rows_equal(summaries.read(), slow_texts.summary_refresh_upsert(odd))
    assert set(tmp_path.rglob("*.parquet")) == files_before


def test_crash_during_upsert_or_compaction_loses_no_summaries(
    spark, odd, tmp_path, monkeypatch
):
    def store_and_crash_before_commit(log, df, segment, original_store=BatchLog._store):
        original_store(log, df, segment)
        (tmp_path / segment.name / "_SUCCESS").unlink()
        raise OSError("made-up crash")

    fetches_df, lexicon_df = read_tables(
        spark, odd.folder, "article_fetches", "lexicon"
    )
    summaries = CurrentSummaries(str(tmp_path), lexicon_df)
    summaries.refresh(fetches_df.filter("fetch_id < 25"))
    for operation in (lambda: summaries.refresh(fetches_df), summaries.table.compact):
        rows_before = collect_rows(summaries.read())
        with monkeypatch.context() as patch, pytest.raises(
            OSError, match="made-up crash"
        ):
            patch.setattr(BatchLog, "_store", store_and_crash_before_commit)
            operation()
        assert_rows_equal(summaries.read(), rows_before)
        operation()
    assert_rows_equal(summaries.read(), slow_texts.summary_refresh_upsert(odd))


def test_compaction_deletes_only_own_segments_and_keeps_replays_idempotent(
    spark, tmp_path
):
    previous_log, log = (BatchLog(spark, str(tmp_path), "id bigint") for _ in range(2))
    previous_log.write(spark.range(3), 0)
    log.write(spark.range(3, 6), 1)
    log.compact()
    assert_rows_equal(log.write(spark.range(3, 6), 1), [(3,), (4,), (5,)])
    assert_rows_equal(log.read(), [(n,) for n in range(6)])
    assert sorted(segment_dir.name for segment_dir in tmp_path.iterdir()) == [
        "batch_id=0",
        "batch_id=0-1",
    ]
    assert log.superseded() == [f"{tmp_path}/batch_id=0"]


def test_compaction_merges_small_files_without_shuffle(spark, tmp_path, monkeypatch):
    log = BatchLog(spark, str(tmp_path), "id bigint")
    plans = []
    for start in (0, 4):
        log.append(spark.range(start, start + 4, 1, 4))

    def capture_plan_and_store(df, segment, original_store=log._store):
        plans.append(get_physical_plan(df))
        original_store(df, segment)

    monkeypatch.setattr(log, "_store", capture_plan_and_store)
    log.compact()
    assert "Exchange" not in plans[0] and len(log.read().inputFiles()) == 1
    assert_rows_equal(log.read(), [(n,) for n in range(8)])


def test_bucket_pruned_read_scans_same_file_count_as_history_grows(spark, tmp_path):
    def create_urls_df(start, end):
        return spark.range(start, end).select(F.col("id").cast("string").alias("url"))

    log = BatchLog(spark, str(tmp_path), "url string", url_bucket(8))
    log.append(create_urls_df(0, 70))
    buckets = log.parts_of(create_urls_df(0, 2))
    initial_file_count = len(log.read(parts=buckets).inputFiles())
    for batch in range(1, 8):
        log.append(create_urls_df(1000 * batch, 1000 * batch + 1000))
        log.tidy()
    assert log.read().count() == 7070 and len(
        log.read(parts=buckets).inputFiles()
    ) == initial_file_count == len(buckets)


def test_rerun_with_fewer_input_files_returns_no_stale_reports(spark, tmp_path):
    for file_names in (["a.txt", "b.txt"], ["a.txt"]):
        write_table(
            tmp_path,
            "article_files",
            [{"file_name": name, "body": "Rivers carry silt."} for name in file_names],
        )
        write_table(tmp_path, "lexicon", [])
        reports_df = texts.summarize_article_folder(
            spark, str(tmp_path), f"{tmp_path}/out"
        )
        assert sorted(row.file_name for row in reports_df.collect()) == file_names


def test_page_extraction_into_fetch_log_is_idempotent(spark, odd, tmp_path):
    texts.fetch_log_from_pages(spark, odd.folder, str(tmp_path))
    files_before = set(tmp_path.rglob("*.parquet"))
    assert_rows_equal(
        texts.fetch_log_from_pages(spark, odd.folder, str(tmp_path)),
        slow_texts.fetch_log_from_pages(odd),
    )
    assert files_before <= set(tmp_path.rglob("*.parquet"))


def test_any_integer_is_a_valid_creation_time(spark):
    expected_reasons = {
        "9" * 20: None,
        "-" + "9" * 50: None,
        "253402300800": None,
        '"5"': "invalid",
        "5.0": "invalid",
    }
    payloads = [
        (
            0,
            f'{{"feed_id":1,"poll_seq":1,"polled_at":1,"posts":[{{"created_at":{created_at}}}]}}',
        )
        for created_at in expected_reasons
    ]
    parsed_rows = parse_payloads(
        spark.createDataFrame(payloads, "payload_id bigint, payload string")
    ).collect()
    assert [row.reason for row in parsed_rows] == list(expected_reasons.values())
    assert [row.posts[0].created_at for row in parsed_rows[:3]] == [None] * 3


def test_polls_are_ingested_exactly_once_across_overlapping_loads(spark, odd, tmp_path):
    payloads_df = read_table(spark, odd.folder, "poll_payloads")
    ingestor = PollIngestor(spark, str(tmp_path))
    for batch_df in (payloads_df.filter("payload_id < 20"), payloads_df, payloads_df):
        ingestor.load(batch_df)
    expected = list(slow_forum.ingest_poll_payloads(odd))
    payload_by_id = {row.payload_id: row.payload for row in odd.table("poll_payloads")}
    assert_rows_equal(ingestor.ledger.read(), expected)
    ingested_df = read_table(spark, str(tmp_path), "feed_polls").select(
        "feed_id", "poll_seq", "polled_at", "posts.post_id"
    )
    assert_rows_equal(
        ingested_df, [row[2:] for row in expected if row[1] == "accepted"]
    )
    rejected_rows = [
        (payload_id, payload_by_id[payload_id], status)
        for payload_id, status, *_ in expected
        if status in ("malformed", "invalid")
    ]
    assert_rows_equal(ingestor.quarantine.read().drop("landed_at"), rejected_rows)


def test_numeric_overflow_marks_payload_invalid_without_failing_ingestion(spark):
    payloads = [
        f'{{"feed_id":{feed_id},"poll_seq":1,"polled_at":{polled_at}}}'
        for feed_id, polled_at in ((1, 2**62), (2**70, 1), (1, 1))
    ]
    parsed_df = parse_payloads(
        spark.createDataFrame(
            list(enumerate(payloads)), "payload_id bigint, payload string"
        )
    )
    assert [row[2] for row in sorted(collect_rows(parsed_df))] == [
        "invalid",
        "invalid",
        None,
    ]


def test_write_text_files_rejects_path_traversal(spark, tmp_path):
    files_df = spark.createDataFrame(
        [("../escaped.txt", "text")], "file_name string, text string"
    )
    with pytest.raises(Exception, match="not a plain file name"):
        write_text_files(files_df, "text", f"{tmp_path}/reports")
    assert not (tmp_path / "escaped.txt").exists()
