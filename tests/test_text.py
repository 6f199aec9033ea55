"""Tokens, sentences, spacing, word counts, markup and rendering, on their borders."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gistmill.functions import links, rendering, text, tokenizer
from gistmill.functions.scores import is_publishable, reduction_ratio
from gistmill.operators.annotation import tag_and_lemmatize
from gistmill.operators.pages import extract_articles
from gistmill.sources.english import english_lexicon
from tests.brute_force import text as slow
from tests.helpers import assert_rows_equal, evaluate_column_function, collect_rows

TEXT_FRAGMENTS = [
    *"aBé𝐚1٣\u0301 .,!?'’‘\"“”()-`\n \ufeff",
    " ",
    ".",
    "Mr",
    "Mrs",
    "Inc",
    "n't",
    "'s",
    "'ll",
    "s",
]
HTML_FRAGMENTS = [
    *(
        "<",
        ">",
        " ",
        "x",
        "\n",
        "&",
        ";",
        "amp",
        "#65",
        "&lt;",
        "&nbsp;",
        "<!--",
        "-->",
        "<b a='>",
        "<BR/>",
    ),
    *(
        f"<{slash}{name}>"
        for slash in ("", "/")
        for name in ("p", "script", "NAV", "article", "main", "body")
    ),
]


def text_batch_strategy(pieces):
    return st.lists(
        st.lists(st.sampled_from(pieces), max_size=25).map("".join),
        min_size=60,
        max_size=60,
    )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(texts=text_batch_strategy(TEXT_FRAGMENTS))
def test_any_text_is_handled_as_by_the_literal_rules(spark, texts):
    def everything(value):
        functions = (
            tokenizer.tokens_of,
            tokenizer.sentences_of,
            text.repair_spacing,
            text.approx_word_count,
        )
        return F.struct(
            *(function(value).alias(function.__name__) for function in functions)
        )

    found = [
        tuple(result.values())
        for result in evaluate_column_function(spark, everything, texts)
    ]
    assert found == [
        (
            slow.tokenize(one),
            slow.split(one),
            slow.repair_quote_spacing(one),
            slow.word_count(one),
        )
        for one in texts
    ]


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(pages=text_batch_strategy(HTML_FRAGMENTS))
def test_any_markup_is_handled_as_by_the_literal_rules(spark, pages):
    frame = spark.createDataFrame(list(enumerate(pages)), "page_id bigint, html string")
    assert_rows_equal(
        extract_articles(frame),
        [(number, *slow.extract_article(page)) for number, page in enumerate(pages)],
    )


def test_sentences_survive_abbreviations_numbers_and_quotes(spark):
    [sentences] = evaluate_column_function(
        spark,
        tokenizer.sentences_of,
        ['Mr. Li of the U.S. paid $1,250.75. "It isn’t (cheap)!" he\nsaid'],
    )
    assert [" ".join(words) for words in sentences] == [
        "Mr. Li of the U.S. paid $ 1,250.75 .",
        "`` It is n't -LRB- cheap -RRB- ! ''",
        "he said",
    ]


def test_unknown_words_are_tagged_by_their_shape(spark):
    texts = spark.createDataFrame([("The Rivers bus boss 4x4s $",)], "text string")
    assert [
        row[2:]
        for row in collect_rows(
            tag_and_lemmatize(texts, english_lexicon(spark)).orderBy("word_idx")
        )
    ] == [
        ("The", "DT", "the"),
        ("Rivers", "NNS", "river"),
        ("bus", "NN", "bus"),
        ("boss", "NN", "boss"),
        ("4x4s", "CD", "4x4s"),
        ("$", "$", "$"),
    ]


def test_the_built_in_lexicon_has_each_word_once(spark):
    lexicon = english_lexicon(spark)
    assert lexicon.count() == lexicon.select("term").distinct().count()


def test_lost_spaces_are_restored_once(spark):
    repaired = 'end. Next said. " Then U.S.Army é. É'
    assert (
        evaluate_column_function(
            spark, text.repair_spacing, ['end.Next said."Then U.S.Army é.É', repaired]
        )
        == [repaired] * 2
    )


def test_raw_words_are_pieces_between_spaces(spark):
    assert evaluate_column_function(
        spark, text.approx_word_count, ["", "  ", "a b  ", " a  b", "a\nb", None]
    ) == [1, 0, 2, 4, 1, None]


def test_detokenizing_attaches_only_some_punctuation(spark):
    joined = "`` It is n't cheap -LRB- $ 5 -RRB- , '' she said : why ?"
    assert evaluate_column_function(spark, text.detokenize, [joined]) == [
        '"It isn\'t cheap ($ 5)," she said : why ?'
    ]


def test_exactly_half_is_not_enough_to_publish(spark):
    def published(pair):
        return is_publishable(reduction_ratio(pair[0], pair[1]), 0.5)

    assert evaluate_column_function(
        spark, published, [[50, 100], [49, 100], [0, 0]], "array<bigint>"
    ) == [False, True, False]


def test_percentages_take_exact_halves_up(spark):
    pairs = [[7, 16], [1999, 2000], [0, 0], [0, 5], [1, 3]]
    found = evaluate_column_function(
        spark,
        lambda pair: rendering.format_reduction_percent(pair[0], pair[1]),
        pairs,
        "array<bigint>",
    )
    assert found == ["56.3", "0.1", "0.0", "100.0", "66.7"]


@pytest.mark.parametrize(
    ("blocked", "expected"), [(["twitter"], [True, False, False]), ([], [False] * 3)]
)
def test_blocked_strings_match_anywhere_and_by_case(spark, blocked, expected):
    urls = ["https://x.example/twitter-ipo", "https://x.example/Twitter-ipo", None]
    assert (
        evaluate_column_function(
            spark, lambda url: links.is_blocked(url, blocked), urls
        )
        == expected
    )
