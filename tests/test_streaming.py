"""Tests that streaming results are independent of micro-batch boundaries and failure points."""

import json
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from gistmill.operators.summary_tables import SummaryCache
from gistmill.sources.batch_log import BatchLog
from gistmill.sources.tables import split_by_range, read_table, read_tables, table_path
from gistmill.streaming.feed import FeedJob
from gistmill.streaming.fetches import FetchSummaryJob
from gistmill.streaming.intake import LinkIntakeJob
from gistmill.streaming.matching import PostFetchMatchJob
from gistmill.streaming.phrase_counts import PhraseCountsJob
from gistmill.streaming.polls import NewPostsJob, read_poll_stream
from gistmill.streaming.raw_feed import RawFeedJob
from gistmill.streaming.replay import TableReplay, run_replay
from tests.brute_force import streams as slow
from tests.helpers import assert_rows_equal, collect_rows
from tests.odd_tables import START_TIME, write_table


def write_to_inbox(inbox, table, batch_id, rows):
    (inbox / str(batch_id)).mkdir(parents=True)
    write_table(inbox / str(batch_id), table, rows)


def make_poll(poll_seq, posts):
    return {
        "feed_id": 1,
        "poll_seq": poll_seq,
        "polled_at": START_TIME,
        "landed_at": START_TIME + timedelta(seconds=poll_seq),
        "posts": posts,
    }


def test_detects_posts_absent_from_previous_poll_across_restarts(spark, tmp_path):
    listings = ["ab", "cab", "cd", "ac", "", "cc", "ccc"]
    polls = [
        make_poll(poll_seq, [{"post_id": post_id} for post_id in post_ids])
        for poll_seq, post_ids in enumerate(listings)
    ]
    for batch_id, batch in enumerate((polls[:3], polls[1:5], polls[5:6], polls[4:])):
        write_to_inbox(tmp_path / "inbox", "feed_polls", batch_id, batch)
        job = NewPostsJob(spark, str(tmp_path))
        job.start(read_poll_stream(spark, f"{tmp_path}/inbox/*")).awaitTermination()
    expected = [
        (0, "a"),
        (0, "b"),
        (1, "c"),
        (2, "d"),
        (3, "a"),
        (5, "c"),
        (5, "c"),
        (6, "c"),
    ]
    assert_rows_equal(job.entries.read().select("poll_seq", "post_id"), expected)


def test_feed_job_recovers_from_failure_between_writes(
    spark, odd, tmp_path, monkeypatch
):
    def create_job():
        feeds, lexicon = read_tables(spark, odd.folder, "feeds", "lexicon")
        return FeedJob(
            str(tmp_path), feeds, table_path(odd.folder, "article_fetches"), lexicon
        )

    def write_or_fail(log, df, batch_id, original_write=BatchLog.write):
        if batch_id == 1 and log.path.endswith("skipped"):
            raise OSError("made-up storage failure")
        return original_write(log, df, batch_id)

    polls = TableReplay(
        spark, odd.folder, "feed_polls", F.col("poll_seq"), str(tmp_path), deliveries=4
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up storage failure"
    ):
        patch.setattr(BatchLog, "write", write_or_fail)
        run_replay(create_job().start, polls)
    job = create_job()
    run_replay(job.start, polls)

    expected = list(slow.summarize_feed_stream(odd))
    entry_columns = ["feed_id", "poll_seq", "pos", "post_id", "url", "reason"]
    assert_rows_equal(job.report(), expected)
    assert_rows_equal(job.outbox.read(), slow.reply_outbox_restart(odd))
    assert_rows_equal(
        job.skipped.read().select(entry_columns),
        [row[:6] for row in expected if row[5] in ("too_short", "low_reduction")],
    )
    assert_rows_equal(
        job.quarantine.read().select(entry_columns),
        [row[:6] for row in expected if row[5] in ("bad_url", "no_page", "no_text")],
    )
    assert_rows_equal(
        job.cache.read().select("url"),
        {(row[4],) for row in expected if row[6] is not None},
    )


def test_running_feed_job_reads_new_fetches_and_keeps_first_text(spark, odd, tmp_path):
    url = "https://late.example/"
    first_text = "Rivers carry silt. " * 101
    second_text = "Farms grow rice. " * 200
    feeds, lexicon, fetches = read_tables(
        spark, odd.folder, "feeds", "lexicon", "article_fetches"
    )
    job = FeedJob(f"{tmp_path}/job", feeds, f"{tmp_path}/log", lexicon)
    query = job.start(
        read_poll_stream(spark, f"{tmp_path}/inbox/*"), "100 milliseconds"
    )
    try:
        for poll_seq, article in enumerate((None, first_text, second_text)):
            if article:
                spark.createDataFrame(
                    [(poll_seq, url, START_TIME, 200, article)], fetches.schema
                ).write.parquet(f"{tmp_path}/log", "append")
            batch = [make_poll(poll_seq, [{"post_id": str(poll_seq), "url": url}])]
            spark.createDataFrame(
                batch, read_table(spark, odd.folder, "feed_polls").schema
            ).write.parquet(f"{tmp_path}/inbox/{poll_seq}")
            query.processAllAvailable()
    finally:
        query.stop()
    actual = job.report().select("post_id", "outcome", "doc_word_count")
    assert_rows_equal(
        actual, [("0", "no_page", None), ("1", "replied", 404), ("2", "replied", 404)]
    )


def test_no_reply_is_lost_when_fetch_log_is_overwritten_between_batches_and_restarts(
    spark, odd, tmp_path
):
    feeds, lexicon, fetches = read_tables(
        spark, odd.folder, "feeds", "lexicon", "article_fetches"
    )
    initial_job, restarted_job = (
        FeedJob(f"{tmp_path}/job", feeds, f"{tmp_path}/log", lexicon) for _ in range(2)
    )
    polls = TableReplay(
        spark, odd.folder, "feed_polls", F.col("poll_seq"), str(tmp_path)
    )
    for num_partitions, job in enumerate((initial_job, initial_job, restarted_job), 1):
        fetches.repartition(num_partitions).write.parquet(
            f"{tmp_path}/log", "overwrite"
        )
        job.start(polls.deliver()).awaitTermination()
    assert_rows_equal(restarted_job.outbox.read(), slow.reply_outbox_restart(odd))


def test_batch_fails_when_valid_url_has_no_summary(spark, odd, tmp_path, monkeypatch):
    feeds, lexicon, polls = read_tables(
        spark, odd.folder, "feeds", "lexicon", "feed_polls"
    )
    monkeypatch.setattr(SummaryCache, "add", lambda *_: None)
    with pytest.raises(Exception, match="no summary was stored"):
        FeedJob(
            str(tmp_path), feeds, table_path(odd.folder, "article_fetches"), lexicon
        ).handle(polls, 0)


def test_post_with_late_page_gets_exactly_one_reply_when_batches_are_replayed(
    spark, odd, tmp_path
):
    url = "https://late.example/"
    article = "Rivers carry silt. " * 101
    payload = json.dumps(
        {
            "feed_id": 1,
            "poll_seq": 1,
            "polled_at": 1,
            "posts": [{"post_id": "a", "url": url}],
        }
    )
    batches = [
        (
            [
                (1, START_TIME, payload, None, None, None),
                (2, START_TIME, "{", None, None, None),
            ],
            ["no_page"],
        ),
        ([(None, None, None, 1, url, "A teaser.")], ["too_short"]),
        (
            [
                (None, None, None, 2, url, article),
                (None, None, None, 3, url, article * 2),
            ],
            [],
        ),
    ]
    job = RawFeedJob(str(tmp_path), *read_tables(spark, odd.folder, "feeds", "lexicon"))
    schema = "payload_id bigint, landed_at timestamp, payload string, page_id bigint, url string, html string"
    for batch_id, (rows, expected_reasons) in enumerate(batches):
        for _ in range(2):
            job.handle(spark.createDataFrame(rows, schema).coalesce(1), batch_id)
        assert [row.reason for row in job.waiting().collect()] == expected_reasons
    assert_rows_equal(
        job.report().select("post_id", "outcome", "page_id"), [("a", "replied", 2)]
    )
    assert job.outbox.read().count() == job.ingest.quarantine.read().count() == 1


def test_fetch_summary_job_deduplicates_replayed_batches_and_rows(spark, odd, tmp_path):
    fetches, lexicon = read_tables(spark, odd.folder, "article_fetches", "lexicon")
    job = FetchSummaryJob(str(tmp_path), lexicon)
    for batch_id, batch in (
        (0, fetches.filter("fetch_id < 25")),
        (1, fetches),
        (1, fetches),
    ):
        job.handle(batch, batch_id)
    assert_rows_equal(job.answers.read(), slow.summarize_fetch_stream(odd))


def test_replayed_batch_does_not_double_count_phrases(spark, odd, tmp_path):
    docs = read_table(spark, odd.folder, "annotated_docs").dropna(subset="published_at")
    first_batch, second_batch = split_by_range(docs, F.col("doc_id"), 2)
    job = PhraseCountsJob(spark, str(tmp_path))
    for batch_id, batch in ((0, first_batch), (1, second_batch), (1, second_batch)):
        job.handle(batch, batch_id)
    assert_rows_equal(job.counts.read(), slow.phrase_counts_stream(odd))


@pytest.mark.parametrize("direction", [1, -1])
def test_matches_are_independent_of_stream_arrival_order(
    spark, odd, tmp_path, direction
):
    job = PostFetchMatchJob(spark, str(tmp_path))
    posts = TableReplay(
        spark,
        odd.folder,
        "submissions",
        direction * F.unix_micros("landed_at"),
        str(tmp_path),
    )
    fetches = TableReplay(
        spark,
        odd.folder,
        "article_fetches",
        -direction * F.unix_micros("fetched_at"),
        str(tmp_path),
    )
    run_replay(job.start, posts, fetches)
    assert_rows_equal(job.matches(), slow.post_fetch_match_stream(odd))


def test_intake_state_is_evicted_after_windows_close(spark, sample, tmp_path):
    job = LinkIntakeJob(spark, str(tmp_path))
    queries = []

    def start_query(posts):
        queries.append(job.start(posts))
        return queries[-1]

    run_replay(
        start_query,
        TableReplay(
            spark,
            sample.folder,
            "submissions",
            F.unix_micros("landed_at"),
            str(tmp_path),
            deliveries=5,
        ),
    )
    assert_rows_equal(job.counts(), slow.link_intake_stream(sample))
    num_state_rows = sum(
        operator.numRowsTotal for operator in queries[-1].lastProgress.stateOperators
    )
    assert num_state_rows < len(collect_rows(job.counts())) / 10
