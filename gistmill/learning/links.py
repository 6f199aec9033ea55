"""Features and labels for predicting from a URL alone whether it will yield a usable article."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gistmill.functions.links import url_host
from gistmill.learning.classifier import train_classifier
from gistmill.operators.fetches import raw_word_count
from gistmill.settings import DEFAULT_FEED_SETTINGS, FeedSettings

NUM_HASHED_FEATURES = 1 << 17
# Prior variance of each weight. Regularization keeps the weights of hosts with few URLs small.
PRIOR_VARIANCE = 1.0


def label_urls(
    fetches: DataFrame, settings: FeedSettings = DEFAULT_FEED_SETTINGS
) -> DataFrame:
    """Return one row per ``url`` with its ``first_fetch_id`` and whether any fetch was ``usable``."""
    is_usable = F.coalesce(raw_word_count() > settings.min_words, F.lit(False))
    return fetches.groupBy("url").agg(
        F.bool_or(is_usable).alias("usable"), F.min("fetch_id").alias("first_fetch_id")
    )


def with_url_features(urls: DataFrame) -> DataFrame:
    """Add ``features``: the hashed host, site section, file type and path depth of each ``url``."""
    path = F.regexp_extract("url", r"://[^/?#]*([^?#]*)", 1)
    feature_cols = {
        "_host": url_host(F.col("url")),
        "_section": F.regexp_replace(
            F.regexp_extract(path, "^/([^/]*)/", 1), "[0-9]+", "0"
        ),
        "_file_type": F.lower(F.regexp_extract(path, r"\.(\w{1,5})$", 1)),
        "_depth": F.regexp_count(path, F.lit("/")).cast("string"),
    }
    hasher = FeatureHasher(
        inputCols=list(feature_cols),
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
    )
    return hasher.transform(urls.withColumns(feature_cols)).drop(*feature_cols)


def train_link_model(examples: DataFrame, path: str) -> LogisticRegressionModel | None:
    """Train a classifier on labelled URLs with ``features`` and save it to ``path``."""
    reg_param = 1 / (PRIOR_VARIANCE * max(examples.count(), 1))
    return train_classifier(examples, "usable", path, reg_param, standardize=False)
