"""Parquet tables that are loaded incrementally across runs and support idempotent writes.

Each table expects one writer at a time.
"""

from __future__ import annotations

import secrets
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gistmill.cluster.workspace import exists
from gistmill.sources.tables import overwrite_table


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty and can prune from the query plan."""
    return (
        spark.range(1)
        .select(
            [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
        )
        .limit(0)
    )


@dataclass(frozen=True)
class StoredTable:
    """A Parquet table that reads as empty until it is first written."""

    spark: SparkSession
    path: str
    schema: str

    @cached_property
    def _fields(self) -> StructType:
        return StructType.fromDDL(self.schema)

    def _shaped(self, df: DataFrame) -> DataFrame:
        return df.select(self._fields.names)

    def read(self) -> DataFrame:
        """Read the table's current contents."""
        if exists(self.spark, self.path):
            return self._shaped(self.spark.read.schema(self.schema).parquet(self.path))
        return create_empty_df(self.spark, self._fields)

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and read it back."""
        return overwrite_table(self._shaped(df), self.path)

    def append(self, df: DataFrame) -> None:
        """Append rows. Filter them with ``missing`` first to make the write idempotent.

        Each append uses a random attempt ID, because Hadoop's output committer would also commit
        any files that a killed writer left under the same ID.
        """
        writer = self._shaped(df).write.option(
            "mapreduce.job.application.attempt.id", 1 + secrets.randbits(30)
        )
        writer.mode("append").parquet(self.path)

    def missing(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the rows of ``df`` whose key is not yet in the table."""
        return df.join(self.read().select(*key), list(key), "left_anti")

    def replace_partitions(self, df: DataFrame, partition_col: str) -> None:
        """Overwrite only the partitions present in ``df``, using dynamic partition overwrite."""
        writer = (
            self._shaped(df)
            .hint("rebalance", partition_col)
            .write.partitionBy(partition_col)
        )
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self.path
        )
