"""Build a training mix from raw documents: filter, deduplicate, decontaminate and order them.

Each stage takes a SparkSession, the output of the previous stage, and the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All stages but the last preserve their input columns.
Documents with null or blank text that pass the quality filter are kept until the mixing stage, which
excludes them. Duplicate rows are treated as near duplicates, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gistmill.cluster.joins import quoted_col
from gistmill.cluster.workspace import write_temp_table
from gistmill.llm import queries
from gistmill.llm.columns import fresh_name
from gistmill.llm.curriculum import (
    assign_schedules_round_robin,
    plan_mix,
    build_training_order,
)
from gistmill.llm.decontamination import drop_contaminated
from gistmill.llm.jaccard_join import drop_near_duplicates
from gistmill.llm.quality import score_quality
from gistmill.llm.substring_dedup import remove_repeated_passages


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in ``sf_dir``. Keep all if there are no labels."""
    model = queries.quality_model(spark, sf_dir)
    score_col = fresh_name("score")
    if not model.is_trained:
        return docs
    return (
        score_quality(docs, model, score_col)
        .filter(F.col(score_col) >= queries.MIN_QUALITY)
        .drop(score_col)
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (80% Jaccard similarity on five-word shingles)."""
    return drop_near_duplicates(docs, shingle=5, percent=80)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first occurrence of each 20-word passage, update ``n_chars`` and drop documents this empties."""
    passthrough_cols = [quoted_col(name) for name in docs.columns if name != "text"]
    deduped_docs = remove_repeated_passages(
        docs.select("doc_id", "text", F.struct(*passthrough_cols).alias("others")),
        window=20,
    )
    is_modified = F.col("n_removed") > 0
    output_cols = {
        name: F.col("text") if name == "text" else F.col("others")[name]
        for name in docs.columns
    }
    if "n_chars" in output_cols:
        output_cols["n_chars"] = F.when(is_modified, F.length("text")).otherwise(
            output_cols["n_chars"]
        )
    retained_docs = deduped_docs.filter(
        ~is_modified | (F.col("n_removed") < F.col("n_words"))
    )
    return retained_docs.select(
        *(column.alias(name) for name, column in output_cols.items())
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item."""
    return drop_contaminated(docs, queries.read(spark, sf_dir, "benchmark"), window=10)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the training order, sampling documents by source weight for at most three epochs."""
    return build_training_order(
        docs,
        plan_mix(
            docs,
            assign_schedules_round_robin(docs, queries.SCHEDULES),
            budget=1.0,
            max_epochs=3,
        ),
    )


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate_documents),
    ("repeated_passages", deduplicate_passages),
    ("decontamination", decontaminate),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` on the ``documents`` table, writing each stage's output to shared storage as Parquet."""
    docs = queries.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = write_temp_table(stage(spark, docs, sf_dir))
    return docs
