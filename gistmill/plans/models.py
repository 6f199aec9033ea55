"""Jobs that train a model, save it, and return its predictions on a 20% holdout set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gistmill.cluster.joins import skew_join
from gistmill.cluster.workspace import materialize, create_temp_dir
from gistmill.functions.text import repair_spacing
from gistmill.learning import annotator, editors, lexicon, links, topics
from gistmill.learning.classifier import train_classifier, with_probability
from gistmill.operators.fetches import get_first_usable_fetches
from gistmill.operators.summaries import summarize
from gistmill.operators.tokens import flatten_tokens
from gistmill.sources.tables import read_annotated_docs, read_table, overwrite_table

HOLDOUT_MODULUS = 5


def _train_test_split(
    df: DataFrame, key: str = "doc_id"
) -> tuple[DataFrame, DataFrame]:
    """Split rows deterministically by ``key`` into training and test sets."""
    is_test = F.col(key) % HOLDOUT_MODULUS == 0
    return df.filter(~is_test), df.filter(is_test)


def _split_tokens(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    train_df, test_df = _train_test_split(
        read_table(spark, data_dir, "annotated_docs").select("doc_id", "sentences")
    )
    return annotator.explode_document_tokens(
        train_df
    ), annotator.explode_document_tokens(annotator.assign_document_blocks(test_df))


def learn_lexicon(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each term's most frequent (tag, lemma) pair to ``learned_lexicon`` for the rule-based tagger."""
    output_root = output_dir or create_temp_dir(spark, "lexicon")
    lexicon_df = materialize(
        lexicon.get_most_frequent_analyses(
            flatten_tokens(read_annotated_docs(spark, data_dir))
        )
    )
    overwrite_table(
        lexicon_df.select("lang", "term", "tag", "lemma"),
        f"{output_root}/learned_lexicon",
    )
    return lexicon_df


def train_pos_tagger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the ``tagger`` and predict POS tags for the test tokens."""
    output_root = output_dir or create_temp_dir(spark, "annotator")
    train_df, test_df = _split_tokens(spark, data_dir)
    predictions_df = annotator.predict_tags(
        test_df, annotator.train_tagger(train_df, f"{output_root}/tagger")
    )
    return predictions_df.select("doc_id", "word_idx", "word", "tag", "predicted_tag")


def train_lemmatizer(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the ``lemmatizer`` and predict lemmas for the test tokens, flagging word forms seen in training."""
    output_root = output_dir or create_temp_dir(spark, "annotator")
    train_df, test_df = (
        flatten_tokens(docs_df)
        for docs_df in _train_test_split(read_annotated_docs(spark, data_dir))
    )
    form_counts_df = materialize(annotator.count_word_forms(train_df))
    seen_forms_df = form_counts_df.select(
        "word", "tag", F.lit(True).alias("seen")
    ).distinct()
    flagged_df = skew_join(test_df, seen_forms_df, ["word", "tag"]).fillna(
        {"seen": False}
    )
    predictions_df = annotator.predict_lemmas(
        flagged_df,
        annotator.train_lemmatizer(form_counts_df, f"{output_root}/lemmatizer"),
    )
    return predictions_df.select(
        "doc_id", "word_idx", "word", "tag", "lemma", "seen", "predicted_lemma"
    )


def train_sentence_splitter(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the sentence ``splitter`` and predict sentence boundaries for the test documents."""
    output_root = output_dir or create_temp_dir(spark, "annotator")
    train_df, test_df = _split_tokens(spark, data_dir)
    splitter_rules = annotator.train_splitter(train_df, f"{output_root}/splitter")
    predictions_df = annotator.predict_sentence_ends(
        annotator.with_sentence_ends(test_df.drop("tag", "lemma")), splitter_rules
    )
    return predictions_df.select(
        "doc_id", "word_idx", "word", "is_end", "predicted_end"
    )


def summarize_with_learned_annotator(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the annotator on all annotated documents and use it to summarize each URL's first usable fetch."""
    output_root = output_dir or create_temp_dir(spark, "annotator")
    trained_annotator = annotator.LearnedAnnotator.train(
        read_annotated_docs(spark, data_dir), output_root
    )
    articles_df = get_first_usable_fetches(
        read_table(spark, data_dir, "article_fetches")
    )
    texts_df = articles_df.select(
        "url",
        F.col("fetch_id").alias("doc_id"),
        repair_spacing(F.col("article")).alias("text"),
    )
    return summarize(trained_annotator.annotate(texts_df)).withColumnRenamed(
        "doc_id", "fetch_id"
    )


def train_sentence_selector(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the ``sentence_selector`` on editor labels and flag the top three sentences per test document."""
    output_root = output_dir or create_temp_dir(spark, "sentence-selector")
    docs_df = read_annotated_docs(spark, data_dir, "title")
    labels_df = read_table(spark, data_dir, "editor_marks")
    train_df, test_df = _train_test_split(
        materialize(editors.build_sentence_examples(docs_df, labels_df))
    )
    model = train_classifier(train_df, "picked", f"{output_root}/sentence_selector")
    return editors.with_top_k_flag(with_probability(test_df, model), 3, "sent_idx")


def train_phrase_ranker(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the ``phrase_ranker`` on editor labels and flag the top five phrases per test document."""
    output_root = output_dir or create_temp_dir(spark, "phrase-ranker")
    docs_df = read_annotated_docs(spark, data_dir, "title")
    labels_df = read_table(spark, data_dir, "editor_marks")
    train_df, test_df = _train_test_split(
        materialize(editors.build_phrase_examples(docs_df, labels_df))
    )
    model = train_classifier(train_df, "is_gold", f"{output_root}/phrase_ranker")
    return editors.with_top_k_flag(with_probability(test_df, model), 5, "phrase")


def predict_usable_links(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the ``link_model`` and predict the probability that each test URL yields a usable article."""
    output_root = output_dir or create_temp_dir(spark, "link-model")
    labeled_urls_df = materialize(
        links.label_urls(read_table(spark, data_dir, "article_fetches"))
    )
    train_df, test_df = _train_test_split(
        links.with_url_features(labeled_urls_df), "first_fetch_id"
    )
    model = links.train_link_model(train_df, f"{output_root}/link_model")
    return with_probability(test_df, model).drop("first_fetch_id")


def keyword_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all documents into ten topics, each labeled with its top terms."""
    return topics.cluster_keyword_topics(read_annotated_docs(spark, data_dir))
