"""Topic clustering with spherical k-means over document keyword scores."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gistmill.analytics.keywords import term_scores
from gistmill.cluster.ranking import top_n_per_group
from gistmill.cluster.workspace import materialize
from gistmill.functions import arrays
from gistmill.settings import DEFAULT_SUMMARY_SETTINGS, SummarySettings

# Feature hashing keeps the centroids at this dimension regardless of vocabulary size.
NUM_FEATURES = 1 << 15
MAX_ITERATIONS = 20
SEED = 7


def _to_sparse_vector(weights: Column) -> Column:
    """Build an MLlib vector from ``struct<term, weight>`` entries. JSON is the only way to do this in the JVM."""

    def feature_index(entry: Column) -> Column:
        return F.pmod(F.hash(entry["term"]), F.lit(NUM_FEATURES))

    fields = arrays.bind(
        arrays.group_by(weights, feature_index),
        lambda buckets: arrays.make_struct(
            type=F.lit(0),
            size=F.lit(NUM_FEATURES),
            indices=F.transform(buckets, lambda bucket: feature_index(bucket[0])),
            values=F.transform(
                buckets, lambda bucket: arrays.total(bucket["weight"], "double")
            ),
        ),
    )
    return F.from_json(
        F.to_json(arrays.make_struct(vector=fields)),
        StructType().add("vector", VectorUDT()),
    )["vector"]


def _l2_normalize(terms: Column) -> Column:
    return arrays.bind(
        F.sqrt(
            arrays.total(
                F.transform(terms["score"], lambda score: score * score), "double"
            )
        ),
        lambda norm: F.transform(
            terms,
            lambda entry: arrays.make_struct(
                term=entry["term"], weight=entry["score"] / norm
            ),
        ),
    )


def cluster_keyword_topics(
    docs: DataFrame,
    n_topics: int = 10,
    n_terms: int = 5,
    settings: SummarySettings = DEFAULT_SUMMARY_SETTINGS,
) -> DataFrame:
    """Return each document's ``topic`` and that topic's highest-weighted terms as ``topic_terms``."""
    weights_df = term_scores(docs, settings).select(
        "doc_id", _l2_normalize(F.col("terms")).alias("weights")
    )
    vectors = materialize(
        weights_df.withColumn("features", _to_sparse_vector(F.col("weights")))
    )
    if vectors.isEmpty():
        clustered_df = vectors.withColumn("topic", F.lit(0))
    else:
        kmeans = KMeans(
            k=n_topics,
            distanceMeasure="cosine",
            maxIter=MAX_ITERATIONS,
            seed=SEED,
            predictionCol="topic",
        )
        clustered_df = kmeans.fit(vectors).transform(vectors)
    term_weights = (
        clustered_df.select("topic", F.inline("weights"))
        .groupBy("topic", "term")
        .agg(F.sum("weight").alias("weight"))
    )
    top_terms = (
        top_n_per_group(term_weights, ["topic"], [F.desc("weight"), "term"], n_terms)
        .groupBy("topic")
        .agg(arrays.collect_in_order("term", by="rank").alias("topic_terms"))
    )
    # Safe to broadcast: there is only one row per topic.
    return clustered_df.join(F.broadcast(top_terms), "topic").select(
        "doc_id", "topic", "topic_terms"
    )
