"""A fastText-style quality classifier on averaged subword embeddings (Joulin, Grave, Bojanowski and Mikolov, 2017).

Every word, word bigram and character n-gram of a text is hashed to a learned embedding. The mean of
those embeddings goes through a linear layer and a softmax.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gistmill.cluster.partitioning import repartition_if_small
from gistmill.llm.textarrays import (
    GOLDEN_RATIO_64,
    LOW_BYTE_MASKS,
    TextBuffer,
    TokenizedTexts,
    mix64,
    concat_ranges,
    split_batches,
)

BUCKET_BITS = 18
CHAR_NGRAM_SIZES = range(2, 5)
# Two buckets are reserved: an end-of-text marker that occurs once per text, and one shared by all bigrams
# of a repeated word, so that what the model learns about repetition generalizes to unseen words.
_END_OF_TEXT, _DOUBLED_WORD = 0, 1


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters and sample limits.

    Training uses untruncated labeled texts in a deterministic random order, capped at ``max_rows`` rows and
    ``max_bytes`` in total; only this sample is sent to the training task. Each of the ``steps`` uses one text.
    """

    max_rows: int = 20_000
    max_bytes: int = 16 << 20
    dimensions: int = 8
    steps: int = 30_000
    learning_rate: float = 0.3
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """Model weights: one embedding per hash bucket, and an ``output`` layer with one column per label (0 and 1)."""

    embeddings: np.ndarray
    output: np.ndarray

    @property
    def is_trained(self) -> bool:
        """Whether the model was trained on at least one example."""
        return bool(self.embeddings.any())


def train_quality_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train a model on the ``text`` of ``docs`` and the ``label`` (0 or 1) of ``labels``, joined on ``doc_id``.

    Other label values, null ids and documents with conflicting labels are ignored. Rows are deduplicated,
    and null text is treated as empty. With no training examples, the model scores every text 0.5.
    """
    sample = _sample_training_data(docs, labels, config).groupBy(F.lit(True))
    weight_rows = sample.applyInArrow(
        lambda examples: _fit(examples, config), "embeddings binary, output binary"
    ).collect()
    layers = (
        weight_rows[0]
        if weight_rows
        else (bytes(4 * config.dimensions * size) for size in (1 << BUCKET_BITS, 2))
    )
    embeddings, output = (np.frombuffer(layer, np.float32) for layer in layers)
    return QualityModel(
        embeddings.reshape(-1, config.dimensions), output.reshape(-1, 2)
    )


def _fit(examples: pa.Table, config: TrainingConfig) -> pa.Table:
    """Minimize cross-entropy loss with SGD, decaying the learning rate linearly to 0."""
    examples = examples.sort_by("lot")
    bags = list(_build_feature_bags(examples))
    targets = np.eye(2, dtype=np.float32)[examples["label"].to_numpy()]
    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros((1 << BUCKET_BITS, config.dimensions), np.float32)
    output = rng.normal(size=(config.dimensions, 2)).astype(np.float32)
    epochs = [rng.permutation(len(bags)) for _ in range(config.steps // len(bags) + 1)]
    for step, example_idx in enumerate(np.concatenate(epochs)[: config.steps]):
        buckets, frequencies = bags[example_idx]
        vectors = embeddings.take(buckets, axis=0)
        hidden = frequencies @ vectors
        error = (targets[example_idx] - _softmax(hidden @ output)) * (
            config.learning_rate * (1 - step / config.steps)
        )
        embeddings[buckets] = vectors + np.outer(frequencies, output @ error)
        output += np.outer(hidden, error)
    return pa.table(
        {"embeddings": [embeddings.tobytes()], "output": [output.tobytes()]}
    )


def score_quality(
    docs: DataFrame, model: QualityModel, output_col: str = "score"
) -> DataFrame:
    """Add the predicted probability of label 1 for each row's full ``text``. Null text is treated as empty."""
    # The output layer is linear, so it can be applied before averaging, which cuts the broadcast to 2 MB.
    logits = docs.sparkSession.sparkContext.broadcast(
        np.ascontiguousarray((model.embeddings @ model.output).T)
    )

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        batches = split_batches([pa.record_batch({"text": texts})])
        return pa.array(
            np.concatenate(
                [
                    [],
                    *(
                        _predict_scores(TextBuffer(batch["text"]), logits.value)
                        for batch in batches
                    ),
                ]
            )
        )

    return repartition_if_small(docs, "doc_id").withColumn(output_col, score("text"))


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    label = F.col("label")
    consistent_labels = (
        labels.filter(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg(label).alias("label"))
        .filter(label.isin(0, 1))
    )
    text = F.coalesce("text", F.lit(""))
    texts = docs.select(
        "doc_id",
        F.xxhash64(F.lit(config.seed), "doc_id", text).alias("lot"),
        text.alias("text"),
    )
    sizes = (
        texts.select("doc_id", "lot", F.octet_length("text").alias("bytes"))
        .join(consistent_labels, "doc_id")
        .distinct()
    )
    candidates = (
        sizes.filter(F.col("bytes") <= config.max_bytes)
        .orderBy("lot")
        .limit(config.max_rows)
    )
    sample = candidates.withColumn("bytes", F.sum("bytes").over(Window.orderBy("lot")))
    sample = sample.filter(F.col("bytes") <= config.max_bytes)
    examples = texts.join(F.broadcast(sample), ["doc_id", "lot"]).dropDuplicates(
        ["lot"]
    )
    return examples.select("lot", "text", label.cast("int"))


def _extract_features(texts: TextBuffer) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each feature type, yield the feature count per text and the buckets concatenated in text order."""

    def select_ngrams_within_texts(
        offsets: np.ndarray, ngram_size: int, buckets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        counts = np.maximum(np.diff(offsets) - ngram_size + 1, 0)
        return counts, buckets[concat_ranges(offsets[:-1], counts)]

    yield np.ones(len(texts), np.int64), np.full(len(texts), _END_OF_TEXT)
    words = TokenizedTexts(texts)
    hashes = words.hashes()
    yield words.counts, _hash_to_bucket(hashes)
    bigram_buckets = _hash_to_bucket(mix64(hashes[:-1] * GOLDEN_RATIO_64 + hashes[1:]))
    yield select_ngrams_within_texts(
        words.offsets,
        2,
        np.where(hashes[:-1] == hashes[1:], _DOUBLED_WORD, bigram_buckets),
    )

    char_starts = np.flatnonzero(texts.data & 0xC0 != 0x80)
    characters = (
        texts.octets[char_starts]
        & LOW_BYTE_MASKS[np.minimum(np.diff(char_starts, append=len(texts.data)), 4)]
    )
    offsets = np.searchsorted(char_starts, texts.offsets)
    ngram_hashes = mix64(characters)
    for ngram_size in range(2, CHAR_NGRAM_SIZES.stop):
        ngram_hashes = (
            ngram_hashes[:-1] ^ characters[ngram_size - 1 :]
        ) * GOLDEN_RATIO_64
        if ngram_size in CHAR_NGRAM_SIZES:
            yield select_ngrams_within_texts(
                offsets, ngram_size, _hash_to_bucket(ngram_hashes)
            )


def _hash_to_bucket(hashes: np.ndarray) -> np.ndarray:
    return np.maximum((hashes >> 64 - BUCKET_BITS).view(np.int64), _DOUBLED_WORD + 1)


def _build_feature_bags(examples: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct buckets and their relative frequencies.

    The results are views into two large arrays, which, unlike many small ones, are returned to the OS when freed.
    """
    capacity = (len(CHAR_NGRAM_SIZES) + 1) * examples["text"].nbytes
    all_buckets = np.empty(capacity, np.int32)
    all_frequencies = np.empty(capacity, np.float32)
    offset = 0
    for batch in split_batches(examples.to_batches()):
        buckets_by_type = [
            np.split(buckets, np.cumsum(counts)[:-1])
            for counts, buckets in _extract_features(TextBuffer(batch["text"]))
        ]
        for text_buckets in zip(*buckets_by_type):
            buckets, counts = np.unique(
                np.concatenate(text_buckets).astype(np.int32), return_counts=True
            )
            bag_slice = slice(offset, offset := offset + len(buckets))
            all_buckets[bag_slice], all_frequencies[bag_slice] = (
                buckets,
                counts / counts.sum(),
            )
            yield all_buckets[bag_slice], all_frequencies[bag_slice]


def _predict_scores(texts: TextBuffer, logits: np.ndarray) -> np.ndarray:
    logit_sums = np.zeros((len(texts), len(logits)))
    feature_counts = np.zeros(len(texts))
    for counts, buckets in _extract_features(texts):
        starts = (np.cumsum(counts) - counts)[counts > 0]
        for label, label_logits in enumerate(logits):
            logit_sums[counts > 0, label] += np.add.reduceat(
                label_logits[buckets], starts, dtype=np.float64
            )
        feature_counts += counts
    return _softmax(logit_sums / feature_counts[:, None])[:, 1]


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
