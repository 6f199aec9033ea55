"""Per-group order statistics that avoid collecting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MEDIAN_BUCKETS = 4096


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based ``rank`` column.

    Spark pushes a constant limit on ``row_number`` below the shuffle, so each task shuffles at
    most ``limit`` rows per group, however large the group is.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= limit)


def exact_fraction_median(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Compute the exact ``median`` per key of a column with values between 0 and 1.

    Spark's built-in median collects all of a key's distinct values. This uses a histogram to find
    the buckets containing the two middle rows, then sorts only the distinct values in those buckets.
    """
    bucket = F.floor(F.col(value_col) * MEDIAN_BUCKETS).alias("bucket")
    value_counts = df.groupBy(key, bucket, value_col).agg(F.count("*").alias("n"))
    key_window = Window.partitionBy(key)
    median_positions = F.array(
        F.floor((F.col("size") + 1) / 2), F.floor(F.col("size") / 2) + 1
    )
    median_buckets = (
        value_counts.groupBy(key, "bucket")
        .agg(F.sum("n").alias("n"))
        .withColumns(
            {
                "before": F.sum("n").over(key_window.orderBy("bucket")) - F.col("n"),
                "size": F.sum("n").over(key_window),
            }
        )
        .select("*", F.posexplode(median_positions).alias("side", "place"))
        .withColumn("place", F.col("place") - F.col("before"))
        .filter(F.col("place").between(1, F.col("n")))
        .select(key, "bucket", "side", "place")
    )
    cumulative_count = F.sum("n").over(
        Window.partitionBy(key, "side").orderBy(value_col)
    )
    candidates_df = value_counts.join(median_buckets, [key, "bucket"]).withColumn(
        "reached", cumulative_count
    )
    is_middle = F.col("place").between(
        F.col("reached") - F.col("n") + 1, F.col("reached")
    )
    return (
        candidates_df.filter(is_middle)
        .groupBy(key)
        .agg(F.avg(value_col).alias("median"))
    )
