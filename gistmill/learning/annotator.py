"""A statistical annotator: sentence splitter, tagger and lemmatizer, trained on annotated tokens.

All three operate on token rows with ``doc_id``, ``word_idx`` and ``word``. Rows exploded from whole
documents include neighbouring tokens as context columns, so reading them needs no shuffle or sort.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gistmill.cluster.partitioning import repartition_if_small
from gistmill.cluster.workspace import exists, write_temp_table
from gistmill.functions import arrays, documents
from gistmill.functions.arrays import make_struct
from gistmill.functions.text import approx_word_count
from gistmill.functions.tokenizer import tokens_of
from gistmill.learning.decision_list import (
    FeatureTemplate,
    apply_rules,
    hash_features,
    learn_rules,
    build_observations,
    read_rules,
    learn_rules_from_counts,
)
from gistmill.learning.rule_blocks import (
    BLOCK,
    partition_by_block,
    assign_blocks,
    label_groups,
)

DEFAULT_TAG = "NN"
SENTENCE_TERMINATORS = (".", "!", "?")
BOUNDARY_TOKEN = " "
DEFAULT_LEMMA_EDIT = "lower:0:"
# Maps (source column, token offset) to the context column that holds the precomputed lag or lead value.
_CONTEXT_COLUMNS = {
    ("word", -1): "_previous_word",
    ("word", 1): "_next_word",
    ("word", 2): "_second_word",
    ("sent_idx", -1): "_previous_sent_idx",
    ("sent_idx", 1): "_next_sent_idx",
}


def explode_document_tokens(docs: DataFrame) -> DataFrame:
    """Explode annotated documents into token rows with context columns, preserving any block assignment."""
    passthrough_cols = ["doc_id", BLOCK] if BLOCK in docs.columns else ["doc_id"]
    docs = docs if BLOCK in docs.columns else repartition_if_small(docs, "doc_id")
    flattened = documents.flatten_sentences(F.col("sentences"))
    token_fields = ["word", "tag", "lemma"]
    array_cols = {name: flattened[f"{name}s"] for name in token_fields}
    array_cols["word"] = F.transform(
        array_cols["word"], lambda word: F.coalesce(word, F.lit(""))
    )
    sent_idx = _token_sentence_indices(documents.sentence_lengths(F.col("sentences")))
    return _explode_tokens(
        docs, passthrough_cols, sent_idx=sent_idx, **array_cols
    ).fillna("", token_fields)


def assign_document_blocks(docs: DataFrame) -> DataFrame:
    """Partition annotated documents into blocks, so no model needs to shuffle their token rows."""
    n_tokens = arrays.total(documents.sentence_lengths(F.col("sentences")))
    return partition_by_block(assign_blocks(docs, F.col("doc_id"), n_tokens))


def _token_sentence_indices(lengths: Column) -> Column:
    return F.flatten(
        F.transform(lengths, lambda length, sent_idx: F.array_repeat(sent_idx, length))
    )


def _explode_tokens(
    docs: DataFrame, kept: list[str], **array_cols: Column
) -> DataFrame:
    """Explode each document's parallel arrays into one row per ``word_idx``, adding the ``_CONTEXT_COLUMNS``."""

    def shift_array(name: str, offset: int) -> Column:
        return F.slice(F.concat(F.array(F.lit(None)), name), offset + 2, F.size(name))

    context_cols = {
        context_name: shift_array(name, offset)
        for (name, offset), context_name in _CONTEXT_COLUMNS.items()
        if name in array_cols
    }
    with_arrays = docs.select(
        *kept, *(column.alias(name) for name, column in array_cols.items())
    ).withColumns(context_cols)
    tokens = with_arrays.select(
        *kept,
        F.posexplode(F.arrays_zip(*array_cols, *context_cols)).alias(
            "word_idx", "token"
        ),
    )
    return tokens.select(*kept, "word_idx", "token.*")


def _token_at_offset(tokens: DataFrame, name: str, offset: int) -> Column:
    """Return column ``name`` of the token at the given ``offset``, or null outside the document."""
    if _CONTEXT_COLUMNS[name, offset] in tokens.columns:
        return F.col(_CONTEXT_COLUMNS[name, offset])
    return F.lead(name, offset).over(Window.partitionBy("doc_id").orderBy("word_idx"))


def _word_shape(word: Column) -> Column:
    """Return "A" if capitalised, "a" if lowercase, "0" for a number, the first two characters for punctuation, else "x"."""
    first_char = F.substring(word, 1, 1)
    return (
        F.when(first_char != F.lower(first_char), "A")
        .when(first_char != F.upper(first_char), "a")
        .when(first_char.between("0", "9"), "0")
        .when(F.octet_length(first_char) == 1, F.substring(word, 1, 2))
        .otherwise("x")
    )


def _with_word_shape(tokens: DataFrame) -> DataFrame:
    return tokens.withColumn("_shape", _word_shape(F.col("word")))


def _word_suffix(word_col: str, length: int) -> Column:
    return F.substring(word_col, -length, length)


def with_sentence_ends(tokens: DataFrame) -> DataFrame:
    """Add ``is_end``: whether a token is the last of its annotated sentence."""
    return tokens.withColumn(
        "is_end", ~_token_at_offset(tokens, "sent_idx", 1).eqNullSafe(F.col("sent_idx"))
    )


def _with_context_features(tokens: DataFrame) -> DataFrame:
    prev_word, next_word, second_next_word = (
        _token_at_offset(tokens, "word", offset) for offset in (-1, 1, 2)
    )
    return _with_word_shape(tokens).withColumns(
        {
            "_shape_before": F.when(prev_word.isNull(), BOUNDARY_TOKEN).otherwise(
                _word_shape(prev_word)
            ),
            "_shape_after": F.when(next_word.isNotNull(), _word_shape(next_word)),
            "_after": next_word,
            "_further": F.coalesce(second_next_word, F.lit(BOUNDARY_TOKEN)),
        }
    )


def _splitter_features() -> list[FeatureTemplate]:
    return [
        FeatureTemplate(["_shape", "_shape_after"]),
        FeatureTemplate(["word", "_shape_after"]),
        FeatureTemplate(["_shape", "_after"]),
        FeatureTemplate(
            ["_shape_before", "_shape", "_shape_after", _word_suffix("_further", 2)]
        ),
    ]


def train_splitter(tokens: DataFrame, path: str) -> DataFrame:
    """Train and save rules that predict sentence boundaries."""
    examples = _with_context_features(with_sentence_ends(tokens)).filter(
        F.isnotnull("_after")
    )
    return learn_rules(
        examples, _splitter_features(), F.col("is_end").cast("string"), path
    )


def predict_sentence_ends(tokens: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``predicted_end``, using only the document's word sequence."""
    predictions = apply_rules(
        _with_context_features(tokens), _splitter_features(), rules, "_end"
    )
    is_end = F.col("_after").isNull() | F.coalesce(
        F.col("_end") == "true", F.col("word").isin(*SENTENCE_TERMINATORS)
    )
    return predictions.select(*tokens.columns, is_end.alias("predicted_end"))


def _with_previous_word(tokens: DataFrame) -> DataFrame:
    is_same_sentence = _token_at_offset(tokens, "sent_idx", -1) == F.col("sent_idx")
    prev_word = F.when(
        is_same_sentence, F.lower(_token_at_offset(tokens, "word", -1))
    ).otherwise(BOUNDARY_TOKEN)
    return _with_word_shape(tokens).withColumn("_before", prev_word)


def _tagger_features() -> list[FeatureTemplate]:
    base_features = ["_shape", F.col("_before") == BOUNDARY_TOKEN]
    return [
        FeatureTemplate(["word"], doubt=0.1, min_examples=1),
        FeatureTemplate(["word", _word_suffix("_before", 2)], doubt=0.2),
        FeatureTemplate([*base_features, _word_suffix("word", 4)]),
        FeatureTemplate([*base_features, _word_suffix("word", 2)]),
        FeatureTemplate(
            [*base_features, _word_suffix("word", 2), _word_suffix("_before", 3)]
        ),
    ]


def train_tagger(tokens: DataFrame, path: str) -> DataFrame:
    """Train and save rules that predict a token's tag from its word, its suffix and the previous word."""
    return learn_rules(
        _with_previous_word(tokens), _tagger_features(), F.col("tag"), path
    )


def predict_tags(tokens: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``predicted_tag``, using only words from the token's own sentence."""
    predictions = apply_rules(
        _with_previous_word(tokens), _tagger_features(), rules, "_tag"
    )
    return predictions.select(
        *tokens.columns, F.coalesce("_tag", F.lit(DEFAULT_TAG)).alias("predicted_tag")
    )


def _derive_lemma_edit(word: Column, lemma: Column) -> Column:
    """Encode the edit from a word to its lemma as ``<lower or keep>:<characters to drop>:<suffix to add>``."""
    case_mode = F.when(lemma == F.lower(lemma), "lower").otherwise("keep")
    base = F.when(case_mode == "lower", F.lower(word)).otherwise(word)
    prefix_lengths = F.sequence(F.lit(0), F.length(base))
    common_prefix_length = F.array_max(
        F.filter(prefix_lengths, lambda length: lemma.startswith(F.left(base, length)))
    )
    return F.concat_ws(
        ":",
        case_mode,
        F.length(base) - common_prefix_length,
        F.substr(lemma, common_prefix_length + 1),
    )


def _apply_lemma_edit(word: Column, edit: Column) -> Column:
    parts = F.split(edit, ":", 3)
    base = F.when(parts[0] == "lower", F.lower(word)).otherwise(word)
    return F.concat(F.left(base, F.length(base) - parts[1].cast("int")), parts[2])


def _lemmatizer_features() -> list[FeatureTemplate]:
    suffix_templates = [
        FeatureTemplate(["tag", "_shape", _word_suffix("word", length)])
        for length in range(5)
    ]
    return [
        FeatureTemplate(["word", "tag"], min_examples=1, precedence=1),
        *suffix_templates,
    ]


def count_word_forms(tokens: DataFrame) -> DataFrame:
    """Return the ``count`` of each distinct combination of word, tag and lemma."""
    return tokens.groupBy("word", "tag", "lemma").count()


def train_lemmatizer(form_counts: DataFrame, path: str) -> DataFrame:
    """Train and save exact-match rules for known word forms and suffix rules for all others.

    Frequent words tend to be irregular, so a form's weight grows only logarithmically with its count.
    """
    # Decimal sums are exact, so ties between labels are broken deterministically.
    weighted = form_counts.withColumn(
        "weight", (1 + F.log10("count")).cast("decimal(10, 8)")
    )
    return learn_rules(
        _with_word_shape(weighted),
        _lemmatizer_features(),
        _derive_lemma_edit(F.col("word"), F.col("lemma")),
        path,
    )


def predict_lemmas(tokens: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``predicted_lemma``, using only ``word`` and ``tag``."""
    predictions = apply_rules(
        _with_word_shape(tokens), _lemmatizer_features(), rules, "_edit"
    )
    lemma = F.coalesce(
        _apply_lemma_edit(F.col("word"), F.col("_edit")), F.lower("word")
    )
    return predictions.select(*tokens.columns, lemma.alias("predicted_lemma"))


def _words() -> Column:
    """Split a row's ``spaced`` text into tokens. An empty text yields one empty token, so its row is not dropped."""
    return F.split("spaced", " ")


def _parse_tags() -> Column:
    """Parse a row's ``tags``. They are serialized as JSON, which is far smaller than an array of short strings."""
    return F.from_json("tags", "array<string>")


def _explode_text_tokens(texts: DataFrame, **array_cols: Column) -> DataFrame:
    """Explode texts into token rows partitioned by block. Each text's first token holds the source row in ``group``."""
    group = F.array(F.struct(*texts.drop(BLOCK).columns))
    return _explode_tokens(
        partition_by_block(texts), [BLOCK], word=_words(), group=group, **array_cols
    )


def _predicted_lengths(labels: Column) -> Column:
    """Compute each sentence's token count from the splitter's per-token labels."""
    predicted_ends = arrays.positions_where(labels, lambda label, _: label == "true")
    return arrays.bind(
        F.array_union(predicted_ends, F.array(F.size(labels) - 1)),
        lambda ends: F.transform(
            ends, lambda end, i: end - F.coalesce(F.get(ends, i - 1), F.lit(-1))
        ),
    )


def _predicted_sentences(edits: Column) -> Column:
    """Split a row's ``spaced`` text, ``tags`` and lemmas into sentences of the given ``lengths``."""

    def lemmatize(word: Column, edit: Column) -> Column:
        return F.when(edit == DEFAULT_LEMMA_EDIT, F.lower(word)).otherwise(
            _apply_lemma_edit(word, edit)
        )

    def split_sentences(annotations: Column) -> Column:
        def slice_sentence(start: Column, length: Column) -> Column:
            return make_struct(
                **{
                    name: F.slice(annotations[name], start + 1, length)
                    for name in documents.ANNOTATION_LISTS
                }
            )

        return F.zip_with(
            arrays.start_offsets(F.col("lengths")), "lengths", slice_sentence
        )

    doc_annotations = make_struct(
        words=_words(),
        tags=_parse_tags(),
        lemmas=F.zip_with(_words(), edits, lemmatize),
    )
    return F.when(F.col("spaced") == "", F.array()).otherwise(
        arrays.bind(doc_annotations, split_sentences)
    )


@dataclass(frozen=True)
class LearnedAnnotator:
    """Combines the three trained models as a replacement for the rule-based annotator."""

    splitter: DataFrame
    tagger: DataFrame
    lemmatizer: DataFrame

    @classmethod
    def train(cls, docs: DataFrame, model_dir: str) -> LearnedAnnotator:
        """Train all three models in a single pass over annotated documents and save them to ``model_dir``."""

        def build_model_observations(
            model_name: str | Column, templates: list[FeatureTemplate], label: Column
        ) -> list[Column]:
            return [
                make_struct(model=F.lit(model_name), seen=observation, form=F.lit(None))
                for observation in build_observations(templates, label)
            ]

        observations = F.array(
            *build_model_observations(
                F.when(F.isnotnull("_after"), "splitter"),
                _splitter_features(),
                F.col("is_end").cast("string"),
            ),
            *build_model_observations("tagger", _tagger_features(), F.col("tag")),
            make_struct(
                model=F.lit("lemmatizer"),
                seen=F.lit(None),
                form=F.struct("word", "tag", "lemma"),
            ),
        )
        examples = _with_previous_word(
            _with_context_features(with_sentence_ends(explode_document_tokens(docs)))
        )
        counts = write_temp_table(
            examples.select(F.inline(observations))
            .groupBy("model", "seen", "form")
            .count()
        )

        def train_model(model_name: str, templates: list[FeatureTemplate]) -> DataFrame:
            model_counts = counts.filter(F.col("model") == model_name).select(
                "seen.*", F.col("count").alias("n")
            )
            return learn_rules_from_counts(
                model_counts, templates, f"{model_dir}/{model_name}"
            )

        return cls(
            train_model("splitter", _splitter_features()),
            train_model("tagger", _tagger_features()),
            train_lemmatizer(
                counts.filter(F.isnotnull("form")).select("form.*", "count"),
                f"{model_dir}/lemmatizer",
            ),
        )

    @staticmethod
    def is_stored(spark: SparkSession, model_dir: str) -> bool:
        """Return whether ``model_dir`` contains a completed training run."""
        return exists(spark, f"{model_dir}/lemmatizer/_SUCCESS")

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> LearnedAnnotator:
        """Load previously trained models from ``model_dir``."""
        return cls(
            *(
                read_rules(spark, f"{model_dir}/{name}")
                for name in ("splitter", "tagger", "lemmatizer")
            )
        )

    def annotate(self, texts: DataFrame, key: str = "doc_id") -> DataFrame:
        """Replace each row's ``text`` with its annotated ``sentences``. The ``key`` column must be unique.

        Each text is passed between models as a single row. Its token rows are never stored or shuffled.
        """
        row_struct = F.struct(*texts.drop("text").columns)
        spaced_text = F.array_join(tokens_of(F.col("text")), " ")
        tokenized = write_temp_table(
            texts.select(row_struct.alias("row"), spaced_text.alias("spaced"))
        )
        texts = assign_blocks(
            tokenized, F.col("row")[key], approx_word_count(F.col("spaced"))
        )
        labels = F.col("labels")

        tokens = _with_context_features(_explode_text_tokens(texts))
        is_terminator = F.col("word").isin(*SENTENCE_TERMINATORS).cast("string")
        texts = label_groups(
            tokens, hash_features(_splitter_features()), self.splitter, is_terminator
        )
        texts = texts.withColumn("lengths", _predicted_lengths(labels)).drop("labels")

        tokens = _with_previous_word(
            _explode_text_tokens(
                texts, sent_idx=_token_sentence_indices(F.col("lengths"))
            )
        )
        texts = label_groups(
            tokens, hash_features(_tagger_features()), self.tagger, F.lit(DEFAULT_TAG)
        )
        texts = texts.withColumn("tags", F.to_json(labels)).drop("labels")

        tokens = _with_word_shape(_explode_text_tokens(texts, tag=_parse_tags()))
        texts = label_groups(
            tokens,
            hash_features(_lemmatizer_features()),
            self.lemmatizer,
            F.lit(DEFAULT_LEMMA_EDIT),
        )
        return texts.select("row.*", _predicted_sentences(labels).alias("sentences"))
