"""Skew-resistant joins that use broadcasting and key salting."""

from __future__ import annotations

from collections.abc import Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
    UserDefinedType,
    VariantType,
)

from gistmill.cluster.partitioning import get_shuffle_partitions, get_stored_bytes
from gistmill.cluster.workspace import materialize

BROADCAST_BYTES_SETTING = "spark.gistmill.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20
# Building a broadcast takes several times its size in memory, and several may be live at once.
HEAP_TO_BROADCAST_RATIO = 64
MIN_ROWS_PER_SALT_SETTING = "spark.gistmill.minSliceRows"
DEFAULT_MIN_ROWS_PER_SALT = 100_000
SALT = "_gistmill_salt"
_KEY = "_gistmill_key"
_SLICES = "_gistmill_slices"
_NESTED_TYPES = (ArrayType, MapType, StructType, VariantType, UserDefinedType)
_TABLE_SIZE_CACHE: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def quoted_col(name: str) -> Column:
    """Return a backtick-quoted column reference, so that dots in the name are taken literally."""
    return F.col("`" + name.replace("`", "``") + "`")


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the uncompressed size of ``df`` is within the broadcast limit.

    A table whose on-disk size already exceeds the limit is rejected without a scan. Otherwise
    the size is computed once and cached per DataFrame instance.
    """
    limit = _get_broadcast_limit(df.sparkSession)
    if df not in _TABLE_SIZE_CACHE:
        if get_stored_bytes(df) > limit:
            return False
        row_bytes = sum(
            (
                _estimate_field_bytes(quoted_col(field.name), field.dataType)
                for field in df.schema
            ),
            F.lit(8),
        )
        _TABLE_SIZE_CACHE[df] = df.agg(F.sum(row_bytes)).first()[0] or 0
    return _TABLE_SIZE_CACHE[df] <= limit


def _get_broadcast_limit(spark: SparkSession) -> int:
    heap_bytes = spark._jvm.java.lang.Runtime.getRuntime().maxMemory()
    return int(
        spark.conf.get(
            BROADCAST_BYTES_SETTING,
            str(min(DEFAULT_BROADCAST_BYTES, heap_bytes // HEAP_TO_BROADCAST_RATIO)),
        )
    )


def _estimate_field_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_field_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            F.lit(8),
        )
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return 8 + 8 * F.greatest(F.size(value), F.lit(0))
    if isinstance(data_type, _NESTED_TYPES):
        return 8 + F.octet_length(F.to_json(F.array(value)))
    if isinstance(data_type, (StringType, BinaryType)):
        return 8 + F.coalesce(F.octet_length(value), F.lit(0))
    return F.lit(8)


class SkewedKeys:
    """Detects and salts keys that have more rows than the target shuffle partition size.

    Each skewed key gets enough salt values to bring its rows per salt down to that target. There
    are fewer skewed keys than shuffle partitions, so the list is safe to broadcast.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        self._keys = list(keys)
        self._key = F.xxhash64(*keys)
        key_counts = df.groupBy(self._key.alias(_KEY)).count()
        min_rows_per_salt = int(
            df.sparkSession.conf.get(
                MIN_ROWS_PER_SALT_SETTING, str(DEFAULT_MIN_ROWS_PER_SALT)
            )
        )
        rows_per_partition = F.sum("count") / get_shuffle_partitions(df.sparkSession)
        rows_per_salt = key_counts.agg(
            F.greatest(rows_per_partition, F.lit(min_rows_per_salt))
        ).scalar()
        salt_counts = key_counts.select(
            _KEY, F.ceil(F.col("count") / rows_per_salt).alias(_SLICES)
        )
        self._slices = materialize(salt_counts.filter(F.col(_SLICES) > 1))

    def exist(self) -> bool:
        """Return whether any key is skewed."""
        return not self._slices.isEmpty()

    def scatter(self, df: DataFrame) -> DataFrame:
        """Assign each row one of its key's salt values in the ``SALT`` column.

        The salt depends on the row's values and partition ID, never on row order, so a retried
        task assigns the same salts.
        """
        hash_cols = [
            quoted_col(field.name)
            for field in df.schema
            if not isinstance(field.dataType, _NESTED_TYPES)
        ]
        salt = F.pmod(F.xxhash64(F.spark_partition_id(), *hash_cols), F.col(_SLICES))
        return self._with_slices(df).withColumn(SALT, salt).drop(_SLICES)

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per salt value of its key, adding the ``SALT`` column."""
        salts = F.explode(F.sequence(F.lit(0), F.col(_SLICES) - 1))
        return self._with_slices(df).withColumn(SALT, salts).drop(_SLICES)

    def join(self, df: DataFrame, lookup_df: DataFrame, how: str = "left") -> DataFrame:
        """Join ``df`` on the salted keys to ``lookup_df``, which should have few rows per key."""
        return (
            self.scatter(df)
            .join(self.replicate(lookup_df), [*self._keys, SALT], how)
            .drop(SALT)
        )

    def _with_slices(self, df: DataFrame) -> DataFrame:
        joined_df = df.withColumn(_KEY, self._key).join(
            F.broadcast(self._slices), _KEY, "left"
        )
        return joined_df.drop(_KEY).fillna({_SLICES: 1})


def semi_join(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose keys appear in the stored table ``lookup_df``.

    If the key hashes are small enough to broadcast, they prefilter ``df`` before the shuffle.
    """
    key_hashes = lookup_df.select(F.xxhash64(*keys).alias(_KEY))
    if fits_broadcast(key_hashes):
        df = df.join(
            F.broadcast(key_hashes), F.xxhash64(*keys) == F.col(_KEY), "left_semi"
        )
    return df.join(lookup_df, list(keys), "left_semi")


def skew_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a ``lookup_df`` with few rows per key.

    A small lookup table is broadcast. Otherwise both sides are shuffled, with the skewed keys
    salted. The size check scans ``lookup_df`` and salting scans the keys of ``df``, so pass stored
    or materialized inputs if they are expensive to recompute.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    return SkewedKeys(df, keys).join(df, lookup_df, how)
