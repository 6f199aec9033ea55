"""Tests that approximate jobs stay within their documented error bounds."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from gistmill.analytics.phrases import estimate_frequent_phrases
from gistmill.cluster.joins import BROADCAST_BYTES_SETTING
from gistmill.plans import corpus, forum, texts
from tests.brute_force import corpus as slow_corpus
from tests.brute_force import quality, ranking, text
from tests.brute_force.data import ReferenceDataset, group_by, week_start
from tests.helpers import parse_annotated_text, collect_rows
from tests.odd_tables import write_table


@pytest.fixture(params=["odd", "sample"])
def data(request):
    return request.getfixturevalue(request.param)


def create_keywords_df(spark, keywords):
    rows = [(doc_id, term) for doc_id, terms in keywords.items() for term in terms]
    return spark.createDataFrame(rows, "doc_id bigint, term string")


def assert_nearest_by_keywords(rows, keywords):
    suggestions = group_by(rows, lambda row: row[0])
    for doc_id, shared_counts in quality.count_shared_keywords(keywords).items():
        actual = suggestions.get(doc_id, [])
        assert len(actual) == len(set(actual))
        assert all(
            shared_counts[related_id] == count for _, related_id, count in actual
        )
        assert sorted(row[2] for row in actual) == sorted(shared_counts.values())[-5:]


def test_related_articles_share_the_most_keywords(spark, data):
    keywords = group_by(slow_corpus.distinctive_keywords(data), lambda row: row[0])
    actual = collect_rows(corpus.related_articles(spark, data.folder))
    assert_nearest_by_keywords(
        actual, {doc_id: {row[2] for row in rows} for doc_id, rows in keywords.items()}
    )


def test_approx_top_sentences_are_near_optimal(spark, data):
    min_ratio, overall_ratio = quality.quick_summary_score_ratios(
        data, collect_rows(corpus.approx_top_sentences(spark, data.folder))
    )
    assert min_ratio >= 0.85 and overall_ratio >= 0.98


def make_duplicate_hub_sentences():
    def make_nouns(prefix, count):
        return " ".join(f"*{prefix}_{n}" for n in range(count))

    lines = [make_nouns(f"lone{n}", 6) for n in range(600)]
    for hub in "ab":
        spokes = [
            f"*link{hub}_{n} {make_nouns(f'spoke{hub}{n}', 20)}" for n in range(30)
        ]
        lines += [
            f"{make_nouns(f'link{hub}', 30)} {make_nouns(f'own{hub}', 100)}",
            *spokes,
        ] * 2
    return lines + [
        line
        for star in "wxyz"
        for line in (make_nouns(star, 18), *make_nouns(star, 18).split())
    ]


def test_approx_top_sentences_handle_duplicates_and_trailing_hub_in_long_documents(
    spark, tmp_path
):
    rng = random.Random(1)
    body = [
        " ".join(f"*n{int(3000 ** rng.random())}" for _ in range(8)) for _ in range(560)
    ]
    duplicates = [" ".join(f"*r{n}" for n in range(40)) + " *n1"] * 30
    leaves = [f"*leaf{n}" for n in range(12)]
    long_docs = (
        body,
        body + duplicates,
        [*body, *leaves, " ".join(leaves)],
        make_duplicate_hub_sentences(),
    )
    parsed_docs = [parse_annotated_text("\n".join(lines)) for lines in long_docs]
    write_table(
        tmp_path,
        "annotated_docs",
        [
            {"doc_id": doc_id, "sentences": doc}
            for doc_id, doc in enumerate(parsed_docs)
        ],
    )
    min_ratio, overall_ratio = quality.quick_summary_score_ratios(
        ReferenceDataset(tmp_path),
        collect_rows(corpus.approx_top_sentences(spark, str(tmp_path))),
    )
    assert min_ratio >= 0.85 and overall_ratio >= 0.98


def test_frequent_phrases_within_error_bound(spark, data):
    noun_runs = [
        run
        for doc in data.docs.values()
        for run in ranking.find_consecutive_runs(doc.nouns)
        if len(run) > 1
    ]
    counts = Counter(" ".join(word.term for word in run) for run in noun_runs)
    total = len(noun_runs)
    actual = collect_rows(corpus.approx_frequent_phrases(spark, data.folder))
    assert {phrase for phrase, count in counts.items() if count >= 0.0005 * total} <= {
        row[0] for row in actual
    }
    for phrase, estimate, n_total in actual:
        assert (
            n_total == total
            and counts[phrase] >= 0.0004 * total
            and abs(estimate - counts[phrase]) <= 0.0001 * total
        )


def test_frequent_phrases_within_error_bound_when_sketches_overflow(spark):
    skewed_number = (
        F.pow(50_000.0, F.pmod(F.xxhash64("id"), F.lit(10**6)) / 1e6)
        .cast("int")
        .cast("string")
    )
    words = F.array(F.lit("no"), skewed_number)
    sentence = F.struct(
        words.alias("words"), F.lit(["NN", "NN"]).alias("tags"), words.alias("lemmas")
    )
    docs_df = spark.range(0, 100_000, 1, 20).select(
        F.array(sentence).alias("sentences")
    )
    counts = Counter(
        " ".join(row[0])
        for row in collect_rows(docs_df.select(F.col("sentences")[0]["words"]))
    )
    assert len(counts) > 5 * 12 / 0.004
    estimates = {
        row[0]: row[1]
        for row in collect_rows(
            estimate_frequent_phrases(docs_df, min_share=0.01, max_error=0.004)
        )
    }
    assert {phrase for phrase, count in counts.items() if count >= 1000} <= set(
        estimates
    )
    assert all(
        abs(estimate - counts[phrase]) <= 400 and counts[phrase] >= 600
        for phrase, estimate in estimates.items()
    )


def test_daily_and_cumulative_distinct_url_counts_within_error_bound(spark, data):
    posts = [
        post
        for post in data.table("submissions")
        if post.url is not None and post.created_at and not post.is_self
    ]
    posts_by_day = group_by(posts, lambda post: post.created_at.date())
    actual = sorted(collect_rows(forum.approx_cache_size(spark, data.folder)))
    seen_urls = set()
    assert [row[0] for row in actual] == sorted(posts_by_day)
    for day, *estimates in actual:
        urls = {post.url for post in posts_by_day[day]}
        seen_urls |= urls
        assert estimates == [
            pytest.approx(len(urls), rel=0.05, abs=2),
            pytest.approx(len(seen_urls), rel=0.05, abs=2),
        ]


def test_length_quantiles_within_error_bound(spark, data):
    fetches = [
        fetch for fetch in data.table("article_fetches") if fetch.article is not None
    ]
    fetches_by_week = group_by(fetches, lambda fetch: week_start(fetch.fetched_at))
    actual = sorted(collect_rows(texts.approx_length_quantiles(spark, data.folder)))
    assert [row[0] for row in actual] == sorted(fetches_by_week)
    for week, n_articles, n_short, *estimates in actual:
        word_counts = [
            text.word_count(fetch.article) for fetch in fetches_by_week[week]
        ]
        assert (n_articles, n_short) == (
            len(word_counts),
            sum(count <= 300 for count in word_counts),
        )
        for quantile, estimate in zip((0.1, 0.5, 0.9, 0.99), estimates, strict=True):
            assert estimate in word_counts
            assert sum(count < estimate for count in word_counts) <= (
                quantile + 0.005
            ) * len(word_counts)
            assert sum(count <= estimate for count in word_counts) >= (
                quantile - 0.005
            ) * len(word_counts)
