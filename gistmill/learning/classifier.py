"""Train, load and apply binary classifiers."""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_ITERATIONS = 30


def train_classifier(
    examples: DataFrame,
    label_col: str,
    path: str,
    reg_param: float = 0.001,
    standardize: bool = True,
) -> LogisticRegressionModel | None:
    """Fit and save a logistic regression of boolean ``label_col`` on ``features``. Return None if no row is labelled."""
    labelled_df = examples.dropna(subset=label_col).select(
        "features", F.col(label_col).cast("double").alias("label")
    )
    if labelled_df.isEmpty():
        return None
    estimator = LogisticRegression(
        family="binomial",
        maxIter=MAX_ITERATIONS,
        tol=1e-4,
        regParam=reg_param,
        standardization=standardize,
    )
    model = estimator.fit(labelled_df)
    model.write().overwrite().save(path)
    return model


def load_classifier(path: str) -> LogisticRegressionModel:
    """Load a model saved by ``train_classifier``."""
    return LogisticRegressionModel.load(path)


def with_probability(df: DataFrame, model: Transformer | None) -> DataFrame:
    """Replace ``features`` with the positive-class ``probability``, or 0.5 if ``model`` is None."""
    passthrough_cols = df.drop("features").columns
    if model is None:
        return df.select(*passthrough_cols, F.lit(0.5).alias("probability"))
    return model.transform(df).select(
        *passthrough_cols, vector_to_array("probability")[1].alias("probability")
    )
