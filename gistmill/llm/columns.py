"""Column helpers shared by several operators."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from gistmill.functions.arrays import make_struct

ASCII_SPACE = r"\x20\x09-\x0D"


def fresh_name(label: str) -> str:
    """Return a unique temporary column name that will not collide with the caller's columns."""
    return f"{label}_{uuid.uuid4().hex}"


def document_key() -> Column:
    """Return a document key that handles null or duplicate ``doc_id`` values. Struct equality is null-safe."""
    # Match the key's stored type exactly, so joins need no cast and the next step can reuse the partitioning.
    return F.struct("doc_id", F.xxhash64("text")).cast(
        "struct<doc_id: bigint, text_hash: bigint>"
    )


def select_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Select ``columns``, evaluated once per input row. Spark would otherwise recompute them for each exploded row."""
    return df.select(F.inline(F.array(make_struct(**columns))))


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a small DataFrame of literals. Unlike ``createDataFrame`` on a list, reading it starts no Python worker."""
    row_type = StructType.fromDDL(schema)
    rows_json = json.dumps([dict(zip(row_type.names, row)) for row in rows])
    return spark.range(0, 1, 1, 1).select(
        F.inline(F.from_json(F.lit(rows_json), ArrayType(row_type)))
    )
