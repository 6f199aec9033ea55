"""Apply a decision list of any size to rows partitioned by block.

Each block requests only the rules for its distinct features. Its rows are not reshuffled, a frequent
feature is sent once per block, and no task holds more rules than its block needs.
The rules are sharded, and each block-shard pair exchanges one request row and one response row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

BLOCK, _SHARD = "_block", "_shard"
ROWS_PER_BLOCK = 500_000
_PREDICTION_COLUMNS = ("reliability", "label")


def assign_blocks(df: DataFrame, key: Column, size: Column) -> DataFrame:
    """Assign rows to blocks by a hash of ``key``. Each represents ``size`` rows to label; summing that scans ``df`` once."""
    total_rows = df.agg(F.sum(size)).first()[0] or 0
    n_blocks = max(
        total_rows // ROWS_PER_BLOCK + 1,
        df.sparkSession.sparkContext.defaultParallelism,
    )
    block_id = (
        F.pmod(F.xxhash64(key), F.lit(n_blocks))
        .cast("int")
        .alias(BLOCK, metadata={"count": n_blocks})
    )
    return df.select("*", block_id)


def partition_by_block(df: DataFrame) -> DataFrame:
    """Repartition to one partition per block."""
    return df.repartitionById(df.schema[BLOCK].metadata["count"], BLOCK)


def label_rows(
    df: DataFrame, clues: Sequence[Column], rules: DataFrame, name: str
) -> DataFrame:
    """Add the most reliable label for the feature hashes ``clues``, or null. Expects ``partition_by_block`` output."""
    schema = StructType([*df.schema, StructField(name, StringType())])
    return _apply_rules_by_block(
        df,
        clues,
        rules,
        lambda block, labels: block.append_column(name, labels),
        schema,
    )


def label_groups(
    df: DataFrame, clues: Sequence[Column], rules: DataFrame, default: Column
) -> DataFrame:
    """Like ``label_rows``, but collapse exploded rows back into one row per group with a ``labels`` array.

    ``group`` must be a struct of the output columns on the first row of each group, and null on all others.
    """

    def collect_labels(block: pa.Table, labels: pa.Array) -> pa.Table:
        sort_indices = np.argsort(block["place"].to_numpy())
        group_starts = np.flatnonzero(
            block["group"].is_valid().to_numpy()[sort_indices]
        )
        labels = (
            pc.coalesce(labels, block["default"]).take(sort_indices).combine_chunks()
        )
        label_lists = pa.ListArray.from_arrays(
            np.append(group_starts, len(sort_indices)).astype(np.int32), labels
        )
        return (
            block.select([BLOCK, "group"])
            .take(sort_indices[group_starts])
            .append_column("labels", label_lists)
        )

    extra_cols = {
        "place": F.monotonically_increasing_id(),
        "default": default,
        **dict(zip(_feature_column_names(clues), clues)),
    }
    indexed_df = df.withColumns(extra_cols).select(BLOCK, "group", *extra_cols)
    schema = StructType(
        [*indexed_df.schema[:2], StructField("labels", ArrayType(StringType()))]
    )
    return _apply_rules_by_block(
        indexed_df,
        list(map(F.col, _feature_column_names(clues))),
        rules,
        collect_labels,
        schema,
    ).select(BLOCK, "group.*", "labels")


def _feature_column_names(clues: Sequence[Column]) -> list[str]:
    return [f"_clue{kind}" for kind in range(len(clues))]


def _shard_id(clues: np.ndarray | Column, shards: int) -> np.ndarray | Column:
    return (clues % shards + shards) % shards


def _distinct_features(clues: pa.Table, shards: int) -> np.ndarray:
    """Return a block's distinct feature hashes sorted by shard and then value, regardless of row order."""
    hashes = np.sort(
        pa.concat_arrays([column.unique() for column in clues.columns]).to_numpy()
    )
    return hashes[np.argsort(_shard_id(hashes, shards), kind="stable")]


def _lookup_rules(requests_df: DataFrame, rules: DataFrame, shards: int) -> DataFrame:
    """Replace each ``clues`` array with parallel ``reliability`` and ``label`` arrays, null where no rule matches."""

    def lookup_in_shard(requests: pa.Table, shard_rules: pa.Table) -> pa.Table:
        offsets = np.append(
            0, pc.list_value_length(requests["clues"]).to_numpy().cumsum()
        ).astype(np.int32)
        matched_rules = shard_rules.take(
            pc.index_in(
                pc.list_flatten(requests["clues"]), shard_rules["clue"].combine_chunks()
            )
        )
        predictions = {
            name: pa.ListArray.from_arrays(
                offsets, matched_rules[name].combine_chunks()
            )
            for name in _PREDICTION_COLUMNS
        }
        return pa.table(
            {BLOCK: requests[BLOCK], _SHARD: requests[_SHARD], **predictions}
        )

    sharded_rules = rules.select(
        _shard_id(F.col("clue"), shards).cast("int").alias(_SHARD),
        "clue",
        *_PREDICTION_COLUMNS,
    )
    grouped_requests, grouped_rules = (
        df.repartitionById(shards, _SHARD).groupBy(_SHARD)
        for df in (requests_df, sharded_rules)
    )
    schema = (
        f"{BLOCK} int, {_SHARD} int, reliability array<double>, label array<string>"
    )
    return grouped_requests.cogroup(grouped_rules).applyInArrow(lookup_in_shard, schema)


def _apply_rules_by_block(
    df: DataFrame,
    clues: Sequence[Column],
    rules: DataFrame,
    build_output: Callable[[pa.Table, pa.Array], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Request each block's rules, then label its rows. Both passes read all columns so that Spark reuses one shuffle."""
    feature_cols = _feature_column_names(clues)
    n_blocks = df.schema[BLOCK].metadata["count"]
    shards = max(n_blocks, rules.count() // ROWS_PER_BLOCK + 1)

    def build_requests(block: pa.Table) -> pa.Table:
        hashes = _distinct_features(block.select(feature_cols), shards)
        shard_ids, shard_starts = np.unique(
            _shard_id(hashes, shards).astype(np.int32), return_index=True
        )
        hash_lists = pa.ListArray.from_arrays(
            np.append(shard_starts, len(hashes)).astype(np.int32), hashes
        )
        return pa.table(
            {
                BLOCK: pa.repeat(block[BLOCK][0], len(shard_ids)),
                _SHARD: shard_ids,
                "clues": hash_lists,
            }
        )

    def predict_labels(block: pa.Table, responses: pa.Table) -> pa.Table:
        responses = responses.sort_by(_SHARD)
        predictions = {
            name: pc.list_flatten(responses[name]) for name in _PREDICTION_COLUMNS
        }
        matched_rules = pa.table(
            {
                "clue": _distinct_features(block.select(feature_cols), shards),
                **predictions,
            }
        ).drop_null()
        matched_rules = matched_rules.sort_by(
            [(name, "ascending") for name in _PREDICTION_COLUMNS]
        )
        best_indices = pc.max_element_wise(
            *(
                pc.index_in(block[name], matched_rules["clue"].combine_chunks())
                for name in feature_cols
            )
        )
        return build_output(
            block.drop_columns(feature_cols),
            matched_rules["label"].combine_chunks().take(best_indices.combine_chunks()),
        )

    keyed_df = df.withColumns(dict(zip(feature_cols, clues)))
    requests_df = keyed_df.groupBy(BLOCK).applyInArrow(
        build_requests, f"{BLOCK} int, {_SHARD} int, clues array<bigint>"
    )
    responses_df = _lookup_rules(requests_df, rules, shards).repartitionById(
        n_blocks, BLOCK
    )
    return (
        keyed_df.toDF(*keyed_df.columns)
        .groupBy(BLOCK)
        .cogroup(responses_df.groupBy(BLOCK))
        .applyInArrow(predict_labels, schema)
    )
