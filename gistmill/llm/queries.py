"""Queries that run each operator on the full tables of a data directory, with one compact result row per input row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gistmill.functions.arrays import total
from gistmill.llm.columns import ASCII_SPACE
from gistmill.llm.curriculum import assign_schedules_round_robin, plan_mix
from gistmill.llm.decontamination import find_contamination
from gistmill.llm.html_density import extract_main_text
from gistmill.llm.jaccard_join import find_near_duplicate_groups
from gistmill.llm.licenses import scan_licenses, train_license_model
from gistmill.llm.neighbors import nearest_neighbors
from gistmill.llm.quality import QualityModel, score_quality, train_quality_model
from gistmill.llm.substring_dedup import remove_repeated_passages
from gistmill.llm.suffix_dedup import remove_repeated_bytes
from gistmill.sources.tables import table_path

MIN_QUALITY = 0.7
QUERY_SAMPLE_INTERVAL = 50
# Weights at the start, middle and end of training. Their means are 5, 2 and 1.
SCHEDULES = ((6.0, 5.0, 4.0), (2.0, 2.0, 2.0), (0.5, 1.0, 1.5))


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory using its stored schema."""
    return spark.read.parquet(table_path(data_dir, table_name))


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents whose labels are held out from training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train a model on the documents that have a quality label and are not held out."""
    labels = (
        read(spark, data_dir, "labels")
        .filter(~is_held_out())
        .select("doc_id", F.col("quality").alias("label"))
    )
    return train_quality_model(_read_texts(spark, data_dir), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and held-out flag."""
    predicted = (F.col("score") >= MIN_QUALITY).cast("int")
    scored = score_quality(_read_texts(spark, data_dir), quality_model(spark, data_dir))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def embedding_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbors of every 50th embedding, searching the full table."""
    vectors = read(spark, data_dir, "embeddings")
    return nearest_neighbors(
        vectors, vectors.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0), k=5
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    extracted = extract_main_text(read(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the license families detected in each document and the paragraphs containing the notices."""
    docs = _read_texts(spark, data_dir)
    return scan_licenses(docs, train_license_model(docs)).select(
        "doc_id", "licenses", "notices"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark 10-grams, and summarize the matched benchmark items."""
    contamination = find_contamination(
        _read_texts(spark, data_dir), read(spark, data_dir, "benchmark"), window=10
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with at least 85% Jaccard similarity on four-word shingles."""
    return find_near_duplicate_groups(
        _read_texts(spark, data_dir), shingle=4, percent=85
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 200-byte substrings and return per-document removal counts and a digest of the remainder."""
    return remove_repeated_bytes(_read_texts(spark, data_dir), width=200).select(
        "doc_id",
        "n_bytes",
        total(
            F.transform("removed_spans", lambda span: span["end"] - span["start"])
        ).alias("n_removed"),
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a corpus-sized data mix, ordered by first use."""
    docs = read(spark, data_dir, "documents")
    plan = plan_mix(
        docs, assign_schedules_round_robin(docs, SCHEDULES), budget=1.0, max_epochs=3
    )
    summary = plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        F.get("positions", 0).alias("position"),
    )
    return summary.orderBy("position", "doc_id")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove later occurrences of 20-word windows and return per-document removal counts and a digest of the remainder."""
    whitespace_pattern = rf"[\x09-\x0D][{ASCII_SPACE}]*| [{ASCII_SPACE}]+"
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), whitespace_pattern, " ")
    )
    deduplicated = remove_repeated_passages(_read_texts(spark, data_dir), window=20)
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "documents").select("doc_id", "text")
