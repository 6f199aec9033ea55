"""Helpers for reading input tables from a data directory and overwriting result tables on each run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gistmill.cluster.partitioning import repartition_if_small
from gistmill.sources.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table: a Parquet file or directory named ``<name>.parquet``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def read_annotated_docs(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read ``doc_id``, the given columns and ``sentences`` from ``annotated_docs``, repartitioning small inputs."""
    return repartition_if_small(
        read_table(spark, data_dir, "annotated_docs").select(
            "doc_id", *columns, "sentences"
        ),
        "doc_id",
    )


def split_by_range(
    df: DataFrame, order_col: Column, num_slices: int
) -> list[DataFrame]:
    """Split ``df`` into similarly sized slices by a non-null numeric column. Equal values stay in the same slice."""
    upper_bounds = (
        df.agg(
            F.percentile_approx(
                order_col, [(n + 1) / num_slices for n in range(num_slices)]
            )
        ).first()[0]
        or [0] * num_slices
    )
    slices = []
    for upper_bound in upper_bounds[:-1]:
        slices.append(df.filter(order_col <= upper_bound))
        df = df.filter(order_col > upper_bound)
    return [*slices, df]


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
