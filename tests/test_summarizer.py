"""Tests for the summarizer, using documents small enough to verify by hand."""

import pytest
from pyspark.sql import functions as F

from gistmill import (
    RankSettings,
    SummarySettings,
    english_lexicon,
    summarize,
    summarize_texts,
)
from gistmill.cluster.session import configured
from gistmill.operators import keywords, phrases, sentences, tokens
from gistmill.sources.tables import read_annotated_docs
from tests.helpers import (
    parse_annotated_text,
    assert_rows_equal,
    create_documents_df,
    collect_rows,
)

RIVERS_DOC = parse_annotated_text("""
    *Rivers carry *silt .
    It rained .
    The *river *delta traps *silt .
    *Delta *farms grow *rice .
    *Rice *prices fell .
    """)


def test_sentence_scores_ignore_edge_weights(spark):
    docs = create_documents_df(spark, RIVERS_DOC)
    similarities = {
        row[1:3]: round(row[4], 6)
        for row in collect_rows(sentences.sentence_edges(docs))
        if row[1] < row[2]
    }
    assert similarities == {(0, 2): 1.116221, (2, 3): 0.455120, (3, 4): 0.558111}
    ranked = [
        (round(score, 6), rank)
        for _, _, score, rank in sorted(collect_rows(sentences.rank_sentences(docs)))
    ]
    assert ranked == [
        (0.697430, 3),
        (0.15, 5),
        (1.288834, 1),
        (1.288834, 2),
        (0.697430, 4),
    ]


def test_summary_is_in_reading_order_with_distinct_phrases(spark):
    summary = [
        "Rivers carry silt.",
        "The river delta traps silt.",
        "Delta farms grow rice.",
    ]
    key_phrases = ["Delta farms", "river delta", "Rivers", "silt", "rice"]
    assert_rows_equal(
        summarize(create_documents_df(spark, RIVERS_DOC)),
        [(0, 22, 15, 7 / 22, summary, key_phrases)],
    )


@pytest.mark.parametrize(
    ("legacy", "expected"),
    [
        (
            False,
            [
                (13, 2.472171),
                (8, 2.374891),
                (0, 0.965236),
                (11, 0.960866),
                (2, 0.960866),
                (16, 0.598789),
            ],
        ),
        (
            True,
            [
                (13, 0.778450),
                (8, 0.778450),
                (11, 0.524375),
                (2, 0.524375),
                (0, 0.441262),
            ],
        ),
    ],
)
def test_phrase_scores_and_order(spark, legacy, expected):
    actual = phrases.extract_phrases(
        create_documents_df(spark, RIVERS_DOC), SummarySettings(legacy=legacy)
    ).orderBy("rank")
    assert [
        (start, round(score, 6))
        for start, score in collect_rows(actual.select("start_idx", "score"))
    ] == expected


def test_summary_includes_fourth_sentence_at_750_token_threshold(spark):
    def make_doc(n_tokens):
        return parse_annotated_text("a\n" * 4 + "a " * (n_tokens - 4))

    actual = summarize(
        create_documents_df(
            spark, make_doc(749), make_doc(750), parse_annotated_text("a\nb")
        )
    ).orderBy("doc_id")
    assert [len(summary) for (summary,) in collect_rows(actual.select("summary"))] == [
        3,
        4,
        2,
    ]


def test_documents_without_tokens_or_nouns_are_not_dropped(spark):
    actual = summarize(
        create_documents_df(spark, None, [], parse_annotated_text("a\nb\nc\nd"))
    )
    assert_rows_equal(
        actual,
        [
            (0, 0, 0, None, [], []),
            (1, 0, 0, None, [], []),
            (2, 4, 3, 0.25, ["a", "b", "c"], []),
        ],
    )


def test_untagged_sentence_advances_sentence_index_but_not_word_index(spark):
    first, second, third = parse_annotated_text("a b\nc\nd")
    actual = tokens.flatten_tokens(
        create_documents_df(spark, [first, second | {"tags": None}, third])
    )
    assert_rows_equal(
        actual.select("word_idx", "sent_idx", "word"),
        [(0, 0, "a"), (1, 0, "b"), (2, 2, "d")],
    )


def test_keyword_edges_cross_sentence_boundaries(spark):
    actual = keywords.keyword_edges(
        create_documents_df(spark, parse_annotated_text("*dam .\n*canal"))
    )
    assert_rows_equal(
        actual, [(0, "dam", "canal", "near"), (0, "canal", "dam", "near")]
    )


def test_term_with_two_lemmas_produces_single_self_loop(spark):
    doc = [
        {
            "words": ["Banks", "banks"],
            "tags": ["NNP", "NNS"],
            "lemmas": ["Banks", "bank"],
        }
    ]
    assert_rows_equal(
        keywords.keyword_edges(create_documents_df(spark, doc)),
        [(0, "banks", "banks", "near")],
    )


def test_scores_are_independent_of_arrow_batch_size(spark, odd):
    docs = read_annotated_docs(spark, odd.folder)
    for operator in (sentences.rank_sentences, keywords.rank_keywords):
        single_batch_rows = sorted(collect_rows(operator(docs.coalesce(1))))
        with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
            assert sorted(collect_rows(operator(docs))) == single_batch_rows


def test_summary_is_unchanged_when_document_exceeds_max_sentences_per_task(spark, odd):
    docs = read_annotated_docs(spark, odd.folder)
    assert_rows_equal(
        summarize(docs, SummarySettings(max_sentences_per_task=10)),
        collect_rows(summarize(docs)),
    )


def test_passthrough_columns_are_preserved_regardless_of_name(spark):
    passthrough_columns = ["keywords", "scores", "ranking", "a.b"]
    actual = summarize(
        create_documents_df(spark, RIVERS_DOC).withColumns(
            {name: F.lit(name) for name in passthrough_columns}
        )
    )
    assert (
        actual.columns[1:5] == list(collect_rows(actual)[0][1:5]) == passthrough_columns
    )


def test_summarizer_supports_streaming_input(spark, tmp_path):
    texts = spark.createDataFrame(
        [(0, "Rivers carry silt. It rained."), (1, None)], "doc_id bigint, text string"
    )
    texts.write.parquet(f"{tmp_path}/in")
    stream = summarize_texts(
        spark.readStream.schema(texts.schema).parquet(f"{tmp_path}/in"),
        english_lexicon(spark),
    )
    writer = stream.writeStream.option(
        "checkpointLocation", f"{tmp_path}/checkpoint"
    ).trigger(availableNow=True)
    writer.start(f"{tmp_path}/out").awaitTermination()
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out"),
        collect_rows(summarize_texts(texts, english_lexicon(spark))),
    )


@pytest.mark.parametrize(
    "wrong",
    [
        {"tag_prefixes": ()},
        {"tag_prefixes": "NN"},
        {"window": 0},
        {"long_doc_sentences": 0},
    ],
)
def test_rejects_invalid_summary_settings(wrong):
    with pytest.raises(ValueError):
        SummarySettings(**wrong)


@pytest.mark.parametrize("wrong", [{"reset": 0}, {"reset": 1}, {"tolerance": 0}])
def test_rejects_non_converging_rank_settings(wrong):
    with pytest.raises(ValueError):
        RankSettings(**wrong)


def test_rejects_empty_tag_filter(spark):
    with pytest.raises(ValueError):
        tokens.filter_pos(
            tokens.flatten_tokens(create_documents_df(spark, RIVERS_DOC)), []
        )


def test_edge_aggregation_partitions_scale_with_sentence_pairs(spark):
    docs = create_documents_df(
        spark,
        parse_annotated_text("\n".join(f"*pair{idx // 2}" for idx in range(7000))),
    )
    edges = sentences.sentence_edges(docs)
    assert edges.rdd.getNumPartitions() >= 24
    assert_rows_equal(edges, [(0, idx, idx ^ 1, 1, 1.0) for idx in range(7000)])


@pytest.mark.parametrize("window", [1, 3])
def test_keyword_graphs_contain_edges_and_terms_of_each_document(spark, odd, window):
    docs = read_annotated_docs(spark, odd.folder)
    settings = SummarySettings(window=window)
    graphs = keywords.keyword_graphs(docs, settings)
    is_near = F.col("kind") == "near"
    terms = [
        (*row[:2], None, "term")
        for row in collect_rows(keywords.distinct_terms(docs, settings))
    ]
    expected = [*collect_rows(keywords.keyword_edges(docs, settings)), *terms]
    assert_rows_equal(
        graphs.filter(is_near).distinct().union(graphs.filter(~is_near)), expected
    )
