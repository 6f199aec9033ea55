"""Tests that each model outperforms its baseline on held-out data and can be reused after being saved."""

from statistics import mean

import pytest
from pyspark.sql import functions as F

from gistmill.cluster.session import configured
from gistmill.learning import decision_list, links
from gistmill.learning.annotator import LearnedAnnotator
from gistmill.learning.classifier import load_classifier, with_probability
from gistmill.plans import models, streams
from gistmill.sources.schemas import TABLE_SCHEMAS
from gistmill.sources.tables import read_annotated_docs
from tests.brute_force import quality, text
from tests.brute_force import streams as slow_streams
from tests.brute_force.ranking import Document
from tests.helpers import NO_BROADCAST_CONF, assert_rows_equal, collect_rows
from tests.odd_tables import write_table


def test_tagger_beats_baseline(spark, sample):
    errors, baseline = quality.tagger_errors(
        sample, collect_rows(models.train_pos_tagger(spark, sample.folder))
    )
    assert errors <= 0.25 * baseline


def test_lemmatizer_beats_baseline(spark, sample):
    unseen_errors, overall_errors = quality.lemmatizer_errors(
        sample, collect_rows(models.train_lemmatizer(spark, sample.folder))
    )
    assert (
        unseen_errors[0] <= 0.25 * unseen_errors[1]
        and overall_errors[0] <= 0.25 * overall_errors[1]
    )


def test_splitter_beats_baseline(spark, sample):
    errors, baseline = quality.splitter_errors(
        sample, collect_rows(models.train_sentence_splitter(spark, sample.folder))
    )
    assert errors <= 0.25 * baseline


def test_sentence_selector_beats_baselines(spark, large_sample):
    rows = collect_rows(models.train_sentence_selector(spark, large_sample.folder))
    hits, ranking_baseline, lead_baseline = quality.selector_hits(large_sample, rows)
    assert hits > max(ranking_baseline, lead_baseline)


def test_phrase_ranker_beats_baseline(spark, sample):
    hits, baseline = quality.phrase_ranker_hits(
        sample, collect_rows(models.train_phrase_ranker(spark, sample.folder))
    )
    assert hits > baseline


def test_link_model_beats_baseline_and_predicts_identically_after_reload(
    spark, large_sample, tmp_path
):
    rows = collect_rows(
        models.predict_usable_links(spark, large_sample.folder, str(tmp_path))
    )
    error, baseline = quality.link_errors(large_sample, rows)
    assert error <= 0.95 * baseline
    features_df = links.with_url_features(
        spark.createDataFrame([row[:1] for row in rows], "url string")
    )
    assert_rows_equal(
        with_probability(features_df, load_classifier(f"{tmp_path}/link_model")),
        [row[::2] for row in rows],
    )


def test_topic_cohesion_beats_baseline(spark, large_sample):
    cohesion, baseline = quality.topic_cohesion(
        large_sample, collect_rows(models.keyword_topics(spark, large_sample.folder))
    )
    assert cohesion >= 1.25 * baseline


@pytest.mark.parametrize(
    ("job", "check"),
    [
        (models.train_pos_tagger, quality.tagger_errors),
        (models.train_lemmatizer, quality.lemmatizer_errors),
        (models.train_sentence_splitter, quality.splitter_errors),
        (models.train_sentence_selector, quality.selector_hits),
        (models.train_phrase_ranker, quality.phrase_ranker_hits),
        (models.predict_usable_links, quality.link_errors),
        (models.keyword_topics, quality.topic_cohesion),
    ],
)
def test_edge_case_rows_have_non_null_predictions(spark, odd, job, check):
    rows = collect_rows(job(spark, odd.folder))
    check(odd, rows)
    assert rows and all(row[-1] is not None for row in rows)


def test_held_out_labels_do_not_leak_into_predictions(spark, odd, tmp_path):
    write_table(
        tmp_path, "annotated_docs", [vars(row) for row in odd.table("annotated_docs")]
    )
    write_table(
        tmp_path,
        "editor_marks",
        [vars(row) for row in odd.table("editor_marks") if row.doc_id % 5],
    )
    expected = collect_rows(
        models.train_sentence_selector(spark, str(tmp_path)).drop("picked")
    )
    assert_rows_equal(
        models.train_sentence_selector(spark, odd.folder).drop("picked"), expected
    )


def test_learned_annotator_beats_rule_based_annotator_on_summary_recall(
    spark, sample, tmp_path
):
    LearnedAnnotator.train(
        read_annotated_docs(spark, sample.folder).filter("doc_id % 5 != 0"),
        str(tmp_path),
    )
    gold_docs = {
        doc_id: doc
        for doc_id, doc in sample.docs.items()
        if quality.is_held_out(doc_id) and doc.tokens
    }
    raw_texts = {
        doc_id: " ".join(map(doc.display, doc.sentences))
        for doc_id, doc in gold_docs.items()
    }
    texts_df = spark.createDataFrame(
        [*raw_texts.items(), (-1, None)], "doc_id bigint, text string"
    )
    learned_annotations = dict(
        collect_rows(LearnedAnnotator.load(spark, str(tmp_path)).annotate(texts_df))
    )
    assert learned_annotations.pop(-1) == []

    def compute_summary_recall(annotations):
        summaries = {
            doc_id: Document(sentences).summary.summary
            for doc_id, sentences in annotations.items()
        }
        return mean(
            sentence in summaries[doc_id]
            for doc_id, doc in gold_docs.items()
            for sentence in doc.summary.summary
        )

    rule_based_recall = compute_summary_recall(
        {
            doc_id: text.annotate(body, sample.lexicon)
            for doc_id, body in raw_texts.items()
        }
    )
    assert compute_summary_recall(learned_annotations) > max(rule_based_recall, 0.8)


def test_every_usable_url_is_summarized_from_all_its_tokens(spark, odd):
    actual_df = models.summarize_with_learned_annotator(spark, odd.folder).select(
        "url", "fetch_id", "doc_word_count"
    )
    assert_rows_equal(
        actual_df,
        [
            (url, fetch.fetch_id, odd.summary(url).doc_word_count)
            for url, fetch in odd.cached.items()
        ],
    )


def test_no_rules_are_dropped_for_large_models_or_long_labels(spark, tmp_path):
    label = F.concat(F.col("id").cast("string"), F.repeat(F.lit("x"), 500))
    labeled_df = spark.range(5000).withColumn("truth", label)
    templates = [decision_list.FeatureTemplate(["id"], min_examples=1)]
    rules = decision_list.learn_rules(
        labeled_df, templates, F.col("truth"), str(tmp_path / "rules")
    )
    assert (
        decision_list.apply_rules(labeled_df, templates, rules, "guess")
        .filter("guess = truth")
        .count()
        == 5000
    )


def test_predictions_match_with_and_without_broadcast(spark, odd):
    with configured(spark, NO_BROADCAST_CONF):
        no_broadcast_rows = collect_rows(models.train_pos_tagger(spark, odd.folder))
    assert_rows_equal(models.train_pos_tagger(spark, odd.folder), no_broadcast_rows)


def test_feed_stream_uses_learned_annotator_without_retraining(
    spark, odd, tmp_path, monkeypatch
):
    summaries = {
        row[0]: row[2:]
        for row in collect_rows(
            models.summarize_with_learned_annotator(spark, odd.folder)
        )
    }

    def with_learned_summary(row):
        doc_words, summary_words, _, sentences, phrases = summaries[row[4]]
        return (
            *row[:5],
            "replied" if 2 * summary_words < doc_words else "low_reduction",
            doc_words,
            summary_words,
            sentences,
            phrases[:5],
        )

    expected = [
        row if row[6] is None else with_learned_summary(row)
        for row in slow_streams.summarize_feed_stream(odd)
    ]
    for _ in range(2):
        assert_rows_equal(
            streams.summarize_feed_learned_stream(spark, odd.folder, str(tmp_path)),
            expected,
        )
        monkeypatch.setattr(LearnedAnnotator, "train", None)


def test_learned_lexicon_is_readable_with_input_schema(spark, odd, tmp_path):
    entries = collect_rows(models.learn_lexicon(spark, odd.folder, str(tmp_path)))
    assert_rows_equal(
        spark.read.schema(TABLE_SCHEMAS["lexicon"]).parquet(
            f"{tmp_path}/learned_lexicon"
        ),
        [row[:4] for row in entries],
    )
