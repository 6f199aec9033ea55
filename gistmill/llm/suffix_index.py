"""An incremental index of sparse suffix arrays, built with the logarithmic method (Bentley and Saxe, 1980).

Each new batch of documents gets its own suffix array, which is merge-joined with every existing
level to find suffixes with a common prefix. Levels with the same batch count are then merged.
Both the number of levels and the number of rewrites per suffix are bounded by log2(batches) + 1.

The arrays are sparse. Every window of ``width`` bytes selects one position, its minimizer, based only
on content (winnowing; Schleimer, Wilkerson and Aiken, 2003). Only the selected suffixes are indexed,
sorted by their first ``depth`` bytes. Identical windows select identical suffixes, so no long match
is missed.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gistmill.cluster.partitioning import get_shuffle_partitions
from gistmill.cluster.workspace import resolve_hadoop_path, create_temp_dir
from gistmill.llm.textarrays import (
    TextBuffer,
    mix64,
    concat_ranges,
    run_start_mask,
    split_batches,
    window_hashes,
)

# A segment is the byte range covered by the windows that share a minimizer. In periodic text, subsequent
# segments that only repeat this one are omitted, and ``periodic_end`` records where they end.
SEGMENT_SCHEMA = (
    "doc_id bigint, text_hash bigint, start int, size int, periodic_end int"
)
_LOCATION_COLUMNS = ("doc_id", "text_hash", "start", "size", "periodic_end")
# A suffix already seen in the same task gets a nonzero salt, which spreads hot keys across partitions.
_JOIN_KEY = ["suffix", "salt"]


@dataclass(frozen=True)
class IndexLevel:
    """A suffix array stored as a table that is bucketed and sorted by suffix, so levels join without a shuffle."""

    table: str
    batches: int


class SuffixIndex:
    """A suffix index over all batches added so far, stored in the shared directory. Use it as a context manager.

    ``shards`` is the number of files per level and defaults to the session's shuffle partition count.
    """

    def __init__(
        self,
        spark: SparkSession,
        width: int = 200,
        depth: int = 32,
        shards: int | None = None,
    ):
        if width < 8 or depth < 8:
            raise ValueError("windows and suffixes have at least 8 bytes")
        self.width, self.depth = width, min(depth, width)
        self.levels: list[IndexLevel] = []
        self._spark = spark
        self._shards = shards or get_shuffle_partitions(spark)
        self._folder = create_temp_dir(spark, "suffixes")
        self._match_tables: list[str] = []

    def __enter__(self) -> SuffixIndex:
        return self

    def __exit__(self, *_: object) -> None:
        """Drop the level tables. The matches remain readable."""
        while self.levels:
            self._drop(self.levels.pop())

    def add(self, batch: DataFrame) -> None:
        """Index documents (``doc_id``, ``text``) and record matches within the batch and against earlier batches."""
        new_level = self._store(self._suffix_array(batch), batches=1)
        batch_matches = (
            self._spark.table(new_level.table)
            .filter("matched")
            .select("suffix", "place")
        )
        matches = reduce(
            DataFrame.union,
            (self._merge_scan(new_level, level) for level in self.levels),
            batch_matches,
        )
        path = f"{self._folder}/matches-{uuid.uuid4().hex}"
        matches.select(F.xxhash64("suffix").alias("seed"), "place.*").write.parquet(
            path, compression="zstd"
        )
        self._match_tables.append(path)
        self.levels.append(new_level)
        while (
            len(self.levels) > 1 and self.levels[-1].batches == self.levels[-2].batches
        ):
            self.levels[-2:] = [self._merge(*self.levels[-2:])]

    def matches(self) -> DataFrame:
        """Return every segment (``SEGMENT_SCHEMA``) whose suffix shares its indexed prefix with another.

        A segment may appear more than once. Segments with the same prefix have the same ``seed``.
        """
        return self._spark.read.schema(f"seed bigint, {SEGMENT_SCHEMA}").parquet(
            *self._match_tables
        )

    def _suffix_array(self, batch: DataFrame) -> DataFrame:
        texts = batch.select(
            F.col("doc_id").cast("bigint"),
            F.xxhash64("text").alias("text_hash"),
            "text",
        )
        # Sort for determinism, so a retried task salts the same suffixes.
        suffixes = texts.sortWithinPartitions("doc_id", "text_hash").mapInArrow(
            partial(_list_suffixes, width=self.width, depth=self.depth),
            f"suffix binary, matched boolean, is_first boolean, {SEGMENT_SCHEMA}",
        )
        salt = F.when(F.col("is_first"), 0).otherwise(
            F.hash(*_LOCATION_COLUMNS).bitwiseOR(1)
        )
        key_window = Window.partitionBy(*_JOIN_KEY).orderBy("salt")
        is_first = (F.col("salt") == 0) & F.lag("salt").over(key_window).isNull()
        is_matched = (
            F.col("matched") | ~is_first | F.lead("salt").over(key_window).isNotNull()
        )
        partitioned = suffixes.withColumn("salt", salt).repartition(
            self._shards, *_JOIN_KEY
        )
        return partitioned.select(
            *_JOIN_KEY,
            is_first.alias("leads"),
            is_matched.alias("matched"),
            F.struct(*_LOCATION_COLUMNS).alias("place"),
        )

    def _aligned(
        self, left_level: IndexLevel, right_level: IndexLevel, how: str
    ) -> DataFrame:
        """Sort-merge join two levels on the first occurrence of each suffix; its duplicates are already matched."""
        left, right = (
            self._spark.table(level.table)
            .filter("leads")
            .select(*_JOIN_KEY, F.struct("matched", "place").alias(name))
            for level, name in ((left_level, "one"), (right_level, "other"))
        )
        return left.hint("merge").join(right, _JOIN_KEY, how)

    def _merge_scan(self, new_level: IndexLevel, old_level: IndexLevel) -> DataFrame:
        occurrences = self._aligned(new_level, old_level, "inner").select(
            "suffix", F.inline(F.array("one", "other"))
        )
        return occurrences.filter(~F.col("matched")).select("suffix", "place")

    def _merge(self, left_level: IndexLevel, right_level: IndexLevel) -> IndexLevel:
        entry = F.coalesce("one", "other")
        in_both = F.col("one").isNotNull() & F.col("other").isNotNull()
        columns = {
            "leads": F.lit(True),
            "matched": in_both | entry["matched"],
            "place": entry["place"],
        }
        suffixes = (
            self._aligned(left_level, right_level, "full")
            .withColumns(columns)
            .drop("one", "other")
        )
        merged = self._store(suffixes, left_level.batches + right_level.batches)
        self._drop(left_level)
        self._drop(right_level)
        return merged

    def _store(self, suffixes: DataFrame, batches: int) -> IndexLevel:
        table = f"suffixes_{uuid.uuid4().hex}"
        writer = suffixes.write.bucketBy(self._shards, *_JOIN_KEY).sortBy(*_JOIN_KEY)
        writer.saveAsTable(
            table, format="parquet", path=f"{self._folder}/{table}", compression="zstd"
        )
        return IndexLevel(table, batches)

    def _drop(self, level: IndexLevel) -> None:
        self._spark.sql(f"DROP TABLE {level.table}")
        fs, path = resolve_hadoop_path(self._spark, f"{self._folder}/{level.table}")
        fs.delete(path, True)


def _list_suffixes(
    batches: Iterable[pa.RecordBatch], width: int, depth: int
) -> Iterator[pa.RecordBatch]:
    repeated_suffixes = pa.array([], pa.binary())
    for batch in split_batches(batches):
        texts = TextBuffer(batch["text"])
        rows, minimizers, starts, sizes, periodic_ends = _compute_segments(
            texts, width, depth
        )
        suffixes = texts.pieces(minimizers, np.full(len(minimizers), depth))
        codes = suffixes.dictionary_encode().indices.to_numpy()
        is_seen = pc.is_in(suffixes, repeated_suffixes).to_numpy(zero_copy_only=False)
        is_matched = is_seen | (np.bincount(codes)[codes] > 1)
        repeated_suffixes = suffixes.filter(is_matched).unique()
        row_offsets = texts.offsets[rows]
        yield pa.record_batch(
            {
                "suffix": suffixes,
                "matched": is_matched,
                "is_first": run_start_mask(np.maximum.accumulate(codes)) & ~is_seen,
                "doc_id": batch["doc_id"].take(rows),
                "text_hash": batch["text_hash"].take(rows),
                "start": (starts - row_offsets).astype(np.int32),
                "size": sizes.astype(np.int32),
                "periodic_end": pa.array(
                    periodic_ends - row_offsets,
                    pa.int32(),
                    mask=periodic_ends == starts + sizes,
                ),
            }
        )


def _compute_segments(
    texts: TextBuffer, width: int, depth: int
) -> tuple[np.ndarray, ...]:
    """Return the row and position of each minimizer, and the start, size and periodic end of its segment."""
    window_offsets = concat_ranges(
        texts.offsets[:-1], np.maximum(np.diff(texts.offsets) - width + 1, 0)
    )
    minimizers = _select_minimizers(texts, width, depth)[window_offsets]
    run_starts = np.flatnonzero(run_start_mask(minimizers))
    minimizers = minimizers[run_starts]
    starts = window_offsets[run_starts]
    run_lengths = np.diff(run_starts, append=len(window_offsets))
    rows = np.searchsorted(texts.offsets, starts, "right") - 1

    repeat_indices = np.flatnonzero(rows[1:] == rows[:-1])
    for offset in (*range(0, width - 8, 8), width - 8):
        repeat_indices = repeat_indices[
            texts.octets[starts[repeat_indices] + offset]
            == texts.octets[starts[repeat_indices + 1] + offset]
        ]
    # If three consecutive, evenly spaced segments start with the same window, the second duplicates the first.
    middle_indices = np.intersect1d(repeat_indices, repeat_indices + 1)
    retained = np.delete(
        np.arange(len(starts)),
        middle_indices[run_lengths[middle_indices] == run_lengths[middle_indices - 1]],
    )
    sizes = run_lengths + width - 1
    last_repeats = retained + np.diff(retained, append=len(starts)) - 1
    return (
        rows[retained],
        minimizers[retained],
        starts[retained],
        sizes[retained],
        (starts + sizes)[last_repeats],
    )


def _select_minimizers(texts: TextBuffer, width: int, depth: int) -> np.ndarray:
    """For the window at each byte offset, return the position of its leftmost lowest-hashing ``depth``-byte substring."""
    hashes = window_hashes(mix64(texts.octets), depth, covered=8)
    minima = (hashes << 32) | np.arange(len(hashes), dtype=np.uint64)
    covered = depth
    while covered < width:
        step = min(covered - depth + 1, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return (minima & 0xFFFFFFFF).view(np.int64)
