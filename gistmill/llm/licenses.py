"""License notice detection with a trained paragraph classifier, using only DataFrame operations.

A multinomial logistic regression on sparse word n-grams predicts each paragraph's most likely license
family. The odds against the ``UNKNOWN`` class are calibrated on held-out examples (Platt, 1999).
A prediction is confirmed if the paragraph also contains most of one of that family's templates.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gistmill.cluster.partitioning import repartition_if_small
from gistmill.cluster.workspace import write_temp_table
from gistmill.functions.arrays import bind, or_empty, make_struct, total
from gistmill.llm import license_texts
from gistmill.llm.columns import (
    document_key,
    select_evaluated_once,
    fresh_name,
    literal_table,
)

UNKNOWN = "unknown"
WORD_PATTERN = r"[\p{L}\p{N}]+"
PARAGRAPH_BREAK = r"\n"
# N-grams made up entirely of these words carry no signal about the license.
STOP_WORDS = frozenset(
    "a and any are as by can for in into is it may no not of or that the this to with you".split()
)
MIN_PROBABILITY = 0.5
MIN_SIMILARITY = 0.7
_EXAMPLES_PER_FAMILY = 200
_EXAMPLES_SCHEMA = "class string, text string, variants int"


@dataclass(frozen=True)
class LicenseModel:
    """A license classifier whose size depends only on its templates, not on the corpus.

    A feature is an index into ``vocabulary``. ``weights`` has one row per feature and, like
    ``intercepts``, one value per class; the first class is ``UNKNOWN``. ``templates`` holds each
    class's templates as lists of features, and ``calibration`` the slope and offset applied to the log odds.
    """

    classes: list[str]
    vocabulary: list[str]
    templates: list[list[list[int]]]
    weights: Sequence[Sequence[float]] = ()
    intercepts: Sequence[float] = ()
    calibration: tuple[float, float] = (1.0, 0.0)


def scan_licenses(
    docs: DataFrame, model: LicenseModel, paragraph_break: str = PARAGRAPH_BREAK
) -> DataFrame:
    """Add the ``notices`` detected in each row's ``text`` and a sorted list of confirmed ``licenses``.

    Each notice has a zero-based ``paragraph`` index, the ``family``, the calibrated ``probability`` of
    being a notice of any family, the ``similarity`` (the largest fraction of a template's n-grams it
    contains) and a ``confirmed`` flag. Paragraphs are split on the regex ``paragraph_break``; pass one
    that matches blank lines for hard-wrapped text. Null or empty text yields empty lists. Each row is
    classified on its own text, regardless of ``doc_id``. Ties between families follow the model's class order.
    """
    key_col = fresh_name("document")
    notices_col = fresh_name("notices")
    texts = select_evaluated_once(
        repartition_if_small(docs.select("doc_id", "text"), "doc_id"),
        **{key_col: document_key()},
        text=F.col("text"),
    )
    paragraphs = texts.select(
        key_col,
        F.posexplode(F.split("text", paragraph_break)).alias("paragraph", "text"),
    )
    predictions = _predict(
        _extract_features(paragraphs, model.vocabulary), model
    ).filter(F.col("probability") >= MIN_PROBABILITY)
    similarity = _max_template_similarity(
        _typed_literal(model.templates, "array<array<array<int>>>")[F.col("best")]
    )
    notice = make_struct(
        paragraph=F.col("paragraph"),
        family=F.lit(model.classes)[F.col("best")],
        probability=F.col("probability"),
        similarity=similarity,
        confirmed=similarity >= MIN_SIMILARITY,
    )
    notices_by_doc = predictions.groupBy(key_col).agg(
        F.sort_array(F.collect_list(notice)).alias(notices_col)
    )
    notices = or_empty(F.col(notices_col))
    licenses = F.sort_array(
        F.array_distinct(
            F.filter(notices, lambda notice: notice["confirmed"])["family"]
        )
    )
    joined = docs.withColumn(key_col, document_key()).join(
        notices_by_doc, key_col, "left"
    )
    return joined.withColumns({"licenses": licenses, "notices": notices}).drop(
        key_col, notices_col
    )


def train_license_model(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    max_background: int = 2000,
) -> LicenseModel:
    """Train a model on ``templates``, given as ``(family, notice)`` pairs and defaulting to the built-in ones.

    Each template is used both intact and with word dropout. ``UNKNOWN`` is learned from hard negatives
    and from at most ``max_background`` paragraphs of ``docs`` that are not similar to any template.
    A quarter of the examples is held out for calibration.
    """
    templates = sorted(templates or license_texts.templates())
    labeled_texts = [
        *templates,
        *((UNKNOWN, text) for text in license_texts.HARD_NEGATIVES),
    ]
    labels = [label for label, _ in labeled_texts]
    rows = [
        (label, text, _EXAMPLES_PER_FAMILY // labels.count(label) + 1)
        for label, text in labeled_texts
    ]
    seed_examples = literal_table(docs.sparkSession, rows, _EXAMPLES_SCHEMA)
    model = _init_model(seed_examples.filter(F.col("class") != UNKNOWN))
    background = _sample_background(docs, model, max_background)
    examples = write_temp_table(
        _extract_features(_augment_texts(seed_examples), model.vocabulary).unionByName(
            background
        )
    )
    examples = examples.withColumn(
        "label", F.array_position(F.lit(model.classes), F.col("class")) - 1
    )
    # The sample size is bounded, so use a single sorted partition to make training deterministic.
    examples = examples.coalesce(1).sortWithinPartitions("lot")
    is_held_out = F.pmod("lot", F.lit(4)) == 0

    feature_ids = [str(index) for index in range(len(model.vocabulary))]
    vectorizer = CountVectorizerModel.from_vocabulary(
        feature_ids, "numbers", "vector", binary=True
    )
    vectors = vectorizer.transform(
        examples.withColumn("numbers", F.col("features").cast("array<string>"))
    )
    regression = LogisticRegression(
        featuresCol="vector",
        family="multinomial",
        regParam=1e-4,
        standardization=False,
        maxIter=40,
    ).fit(vectors.filter(~is_held_out))
    weights = regression.coefficientMatrix.toArray().T
    intercepts = regression.interceptVector.toArray()
    model = replace(model, weights=weights.tolist(), intercepts=intercepts.tolist())

    calibration_df = _predict(examples.filter(is_held_out), model)
    calibration_df = calibration_df.select(
        array_to_vector(F.array("log_odds")).alias("features"),
        F.sign("label").alias("label"),
    )
    platt_model = LogisticRegression(regParam=1e-3, maxIter=15).fit(calibration_df)
    return replace(
        model, calibration=(float(platt_model.coefficients[0]), platt_model.intercept)
    )


def _words() -> Column:
    return F.regexp_extract_all(F.lower("text"), F.lit(WORD_PATTERN), 0)


def _typed_literal(value: Sequence, data_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), data_type)


def _init_model(templates: DataFrame) -> LicenseModel:
    """Build an untrained model with the templates' classes and a vocabulary of their unigrams and bigrams."""

    def extract_ngrams(words: list[str]) -> set[str]:
        ngrams = [*zip(words), *zip(words, words[1:])]
        return {" ".join(ngram) for ngram in ngrams if not STOP_WORDS.issuperset(ngram)}

    template_ngrams = [
        (family, extract_ngrams(words))
        for family, words in templates.select("class", _words()).collect()
    ]
    classes = [UNKNOWN, *sorted({family for family, _ in template_ngrams})]
    feature_ids = {
        ngram: index
        for index, ngram in enumerate(
            sorted(set().union(*(ngrams for _, ngrams in template_ngrams)))
        )
    }
    templates_by_class = [
        [
            sorted(map(feature_ids.get, ngrams))
            for family, ngrams in template_ngrams
            if family == name and ngrams
        ]
        for name in classes
    ]
    return LicenseModel(classes, list(feature_ids), templates_by_class)


def _extract_features(paragraphs: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """Replace ``text`` with ``features``. Paragraphs with no features are always unknown, so they are dropped."""
    key_cols = [name for name in paragraphs.columns if name != "text"]
    vocab_rows = enumerate(map(str.split, vocabulary))
    vocab_df = literal_table(
        paragraphs.sparkSession, vocab_rows, "feature int, run array<string>"
    )
    vocab_df = vocab_df.select(
        "feature", F.xxhash64(F.get("run", 0), F.get("run", 1)).alias("gram")
    )
    words = paragraphs.select(*key_cols, _words().alias("words"))
    words = words.select("*", F.posexplode_outer("words").alias("at", "word"))
    ngram_hashes = F.stack(
        F.lit(2),
        F.xxhash64("word"),
        F.xxhash64("word", F.get("words", F.col("at") + 1)),
    )
    matches = words.select(*key_cols, ngram_hashes.alias("gram")).join(
        F.broadcast(vocab_df), "gram"
    )
    return matches.groupBy(*key_cols).agg(
        F.sort_array(F.collect_set("feature")).alias("features")
    )


def _augment_texts(texts: DataFrame) -> DataFrame:
    """Generate variants of each text, dropping about 10% of the words from every other variant."""
    variants = texts.withColumn(
        "variant", F.explode(F.sequence(F.lit(0), F.col("variants")))
    )
    variant_hash = F.xxhash64("text", "variant")
    retained_words = F.filter(
        _words(),
        lambda _, i: (F.col("variant") % 2 == 0)
        | (F.xxhash64(variant_hash, i) % 10 != 0),
    )
    return variants.select(
        "class",
        variant_hash.alias("lot"),
        F.array_join(retained_words, " ").alias("text"),
    )


def _sample_background(docs: DataFrame, model: LicenseModel, limit: int) -> DataFrame:
    paragraphs = F.split("text", PARAGRAPH_BREAK)
    doc_hash = F.xxhash64("doc_id", "text")
    sampled_paragraph = F.get(
        paragraphs, F.pmod(doc_hash, F.size(paragraphs)).cast("int")
    )
    sample = (
        docs.filter(F.col("text") != "")
        .select(F.lit(UNKNOWN), doc_hash, sampled_paragraph)
        .toDF("class", "lot", "text")
    )
    similarity = _max_template_similarity(
        F.flatten(_typed_literal(model.templates, "array<array<array<int>>>"))
    )
    return _extract_features(
        sample.orderBy("lot").limit(limit), model.vocabulary
    ).filter(similarity < MIN_SIMILARITY / 2)


def _predict(paragraphs: DataFrame, model: LicenseModel) -> DataFrame:
    """Add the ``best`` class index, the ``log_odds`` of any family versus unknown, and the calibrated ``probability``."""
    weights = _typed_literal(model.weights, "array<array<double>>")
    logits = F.aggregate(
        "features",
        _typed_literal(model.intercepts, "array<double>"),
        lambda acc, feature: F.zip_with(
            acc, weights[feature], lambda logit, weight: logit + weight
        ),
    )
    margins = bind(
        logits,
        lambda values: F.transform(
            F.slice(values, 2, len(model.classes)), lambda x: x - values[0]
        ),
    )
    max_margin, (slope, offset) = F.array_max("margins"), model.calibration
    log_odds = max_margin + F.log(
        total(
            F.transform("margins", lambda margin: F.exp(margin - max_margin)), "double"
        )
    )
    return (
        paragraphs.withColumn("margins", margins)
        .withColumns(
            {
                "best": F.array_position("margins", max_margin).cast("int"),
                "log_odds": log_odds,
            }
        )
        .withColumn("probability", 1 / (1 + F.exp(-slope * F.col("log_odds") - offset)))
    )


def _max_template_similarity(templates: Column) -> Column:
    return F.array_max(
        F.transform(
            templates,
            lambda template: F.size(F.array_intersect(template, "features"))
            / F.size(template),
        )
    )
