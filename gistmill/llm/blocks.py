"""Partition documents into blocks of a few megabytes for operators that make multiple passes over the text.

Results computed elsewhere in the corpus are sent to each block, so the text itself is
shuffled only once and Spark reuses that shuffle for every pass of the query.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gistmill.cluster.joins import quoted_col
from gistmill.cluster.partitioning import get_shuffle_partitions

BLOCK_BYTES_SETTING = "spark.gistmill.blockBytes"
DEFAULT_BLOCK_BYTES = 4 << 20
_ROW_OVERHEAD_BYTES = 64


class DocumentBlocks:
    """Splits ``docs`` into blocks of about ``block_bytes`` of text, which defaults to the session config.

    Rows are assigned by a hash of ``doc_id`` and ``text``, so duplicates and sources are distributed evenly.
    Each pass receives a block as an Arrow table with ``block``, ``doc_id``, ``text_hash`` and ``text``,
    in a deterministic order: by ``doc_id``, nulls last. A task needs about 40 times the block size in
    memory, and documents are never split.
    """

    def __init__(self, docs: DataFrame, block_bytes: int | None = None):
        spark = docs.sparkSession
        self.block_bytes = block_bytes or int(
            spark.conf.get(BLOCK_BYTES_SETTING, str(DEFAULT_BLOCK_BYTES))
        )
        total_bytes = (
            docs.agg(
                F.sum(
                    F.coalesce(F.octet_length("text"), F.lit(0)) + _ROW_OVERHEAD_BYTES
                )
            ).first()[0]
            or 0
        )
        self.count = max(
            total_bytes // self.block_bytes + 1,
            2 * spark.sparkContext.defaultParallelism,
        )
        self.partitions = max(get_shuffle_partitions(spark), self.count // 8)
        self._columns = docs.columns
        passthrough_cols = [
            quoted_col(name).alias(f"column_{i}")
            for i, name in enumerate(docs.columns)
            if name != "text"
        ]
        df = docs.select(
            F.col("doc_id").cast("bigint"),
            F.xxhash64("text").alias("text_hash"),
            "text",
            *passthrough_cols,
        )
        self._others = StructType(df.schema.fields[3:])
        self._rows = df.withColumn("block", self.block_of_row()).repartition(
            self.partitions, "block"
        )

    def block_of_row(self) -> Column:
        """Return the block ID computed from the ``doc_id`` and ``text_hash`` columns."""
        return F.pmod(F.hash("doc_id", "text_hash"), F.lit(self.count))

    def apply(self, func: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        """Apply ``func`` to each block and return the resulting rows."""
        return self._rows.groupBy("block").applyInArrow(
            lambda block: func(_sort_block(block)), schema
        )

    def apply_with(
        self,
        messages: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str | StructType,
    ) -> DataFrame:
        """Cogroup the documents with ``messages`` on ``block`` and apply ``func`` to each pair of groups."""
        blocks = self._rows.toDF(*self._rows.columns).groupBy("block")
        cogrouped = blocks.cogroup(
            messages.repartition(self.partitions, "block").groupBy("block")
        )
        return cogrouped.applyInArrow(
            lambda block, block_messages: func(_sort_block(block), block_messages),
            schema,
        )

    def with_columns(
        self,
        messages: DataFrame,
        func: Callable[[pa.Table, pa.Table], Mapping[str, pa.Array]],
        schema: str,
    ) -> DataFrame:
        """Add or replace the columns computed by ``func``. ``text`` is dropped unless it is one of them."""
        new_schema = StructType.fromDDL(schema)
        passthrough_cols = self._others.names

        def append_columns(block: pa.Table, block_messages: pa.Table) -> pa.Table:
            return pa.table(
                {
                    **{name: block[name] for name in passthrough_cols},
                    **func(block, block_messages),
                }
            )

        result_df = self.apply_with(
            messages, append_columns, StructType([*self._others, *new_schema])
        )
        existing_cols = [
            F.col(
                name.lower() if name.lower() in new_schema.names else f"column_{i}"
            ).alias(name)
            for i, name in enumerate(self._columns)
            if name != "text" or name in new_schema.names
        ]
        existing_names = {name.lower() for name in self._columns}
        return result_df.select(
            *existing_cols,
            *(name for name in new_schema.names if name not in existing_names),
        )


def _sort_block(block: pa.Table) -> pa.Table:
    return block.sort_by([("doc_id", "ascending"), ("text_hash", "ascending")])
