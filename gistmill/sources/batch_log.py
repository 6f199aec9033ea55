"""Tables written batch by batch, with idempotent writes, partition pruning and compaction."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gistmill.cluster.partitioning import packed
from gistmill.cluster.workspace import resolve_hadoop_path
from gistmill.sources.stores import create_empty_df

SEGMENTS_PER_COMPACTION = 8


def url_bucket(num_buckets: int) -> Column:
    """Return a hash partition expression for tables that are looked up by ``url``."""
    return F.pmod(F.xxhash64("url"), F.lit(num_buckets))


def latest_rows(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the highest ``batch_id``."""
    values = F.struct(*(name for name in rows.columns if name not in key))
    return (
        rows.groupBy(*key)
        .agg(F.max_by(values, "batch_id").alias("row"))
        .select(*key, "row.*")
    )


class Segment(NamedTuple):
    """A directory containing the rows of batches ``first`` through ``last``."""

    first: int
    last: int

    @property
    def name(self) -> str:
        return (
            f"batch_id={self.first}"
            if self.first == self.last
            else f"batch_id={self.first}-{self.last}"
        )


class BatchLog:
    """A single-writer Parquet table with one segment per batch. Replaying a batch overwrites its segment.

    Compaction merges several segments into one, which supersedes them as soon as it is committed, so
    an interruption never loses or duplicates rows. Superseded segments written by this instance are then
    deleted. Those from earlier runs are only ignored; ``superseded`` lists them for the table's owner to delete.

    Args:
        spark: The Spark session.
        path: The table's root directory.
        schema: The table schema as a DDL string.
        partition_expr: An integer expression that partitions rows into subdirectories, so that readers
            can prune partitions. It must stay the same for the life of the table.
        compaction_fn: A transform applied to the rows, including their ``batch_id``, when segments are merged.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_expr: Column | None = None,
        compaction_fn: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self.spark, self.path = spark, path
        self._fields = StructType.fromDDL(f"{schema}, batch_id bigint")
        self._part = partition_expr
        self._squeeze = compaction_fn
        self._written: set[Segment] = set()

    def write(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write one batch, unless a compacted segment already contains it, and return its stored rows."""
        compacted_segment = next(
            (
                segment
                for segment in self._complete("*-*")
                if segment.first <= batch_id <= segment.last
            ),
            None,
        )
        if compacted_segment is None:
            self._store(
                rows.withColumn("batch_id", F.lit(batch_id).cast("bigint")),
                Segment(batch_id, batch_id),
            )
        stored_df = self._rows(
            self._live() if compacted_segment else [Segment(batch_id, batch_id)]
        )
        return stored_df.filter(F.col("batch_id") == batch_id).drop("batch_id")

    def append(self, rows: DataFrame) -> None:
        """Atomically write ``rows`` as the next batch."""
        self.write(rows, self.last_batch() + 1)

    def last_batch(self) -> int:
        """Return the highest committed batch ID, or -1 if there is none."""
        return max((segment.last for segment in self._complete()), default=-1)

    def parts_of(self, rows: DataFrame) -> list[int]:
        """Return the distinct partition values of ``rows``: at most one per bucket or calendar day."""
        return [
            partition for (partition,) in rows.select(self._part).distinct().collect()
        ]

    def read(
        self, before: int | None = None, parts: Collection[int] | None = None
    ) -> DataFrame:
        """Read the table, optionally limited to batch IDs below ``before`` and to the partitions in ``parts``."""
        return self._batches(before, parts).drop("batch_id")

    def latest(
        self,
        key: Sequence[str],
        before: int | None = None,
        parts: Collection[int] | None = None,
    ) -> DataFrame:
        """Like ``read``, but keep only the row from the latest batch for each key."""
        return latest_rows(self._batches(before, parts), key).drop("batch_id")

    def compact(self) -> None:
        """Merge all segments into one. Call it between batches; DataFrames read earlier become stale."""
        self._merge(self._live())

    def tidy(self) -> None:
        """Run tiered compaction: to limit cost, merge recent segments only once several of similar span accumulate."""
        recent_segments: list[Segment] = []
        for segment in reversed(self._live()):
            if (
                recent_segments
                and segment.last - segment.first
                >= recent_segments[-1].last - segment.last
            ):
                break
            recent_segments.insert(0, segment)
        if len(recent_segments) >= SEGMENTS_PER_COMPACTION:
            self._merge(recent_segments)

    def superseded(self) -> list[str]:
        """Return the paths of segments that a compacted segment has replaced."""
        return [
            self._folder(segment)
            for segment in sorted(set(self._complete()) - set(self._live()))
        ]

    def _folder(self, segment: Segment) -> str:
        return f"{self.path}/{segment.name}"

    def _matches(self, pattern: str) -> Sequence:
        filesystem, path = resolve_hadoop_path(self.spark, pattern)
        return filesystem.globStatus(path) or []

    def _complete(self, batch_glob: str = "*") -> list[Segment]:
        success_markers = self._matches(f"{self.path}/batch_id={batch_glob}/_SUCCESS")
        batch_ranges = (
            marker.getPath().getParent().getName().removeprefix("batch_id=").split("-")
            for marker in success_markers
        )
        return [Segment(int(bounds[0]), int(bounds[-1])) for bounds in batch_ranges]

    def _live(self) -> list[Segment]:
        live_segments: list[Segment] = []
        for segment in sorted(
            self._complete(), key=lambda segment: (segment.first, -segment.last)
        ):
            if not live_segments or segment.first > live_segments[-1].last:
                live_segments.append(segment)
        return live_segments

    def _rows(
        self, segments: Sequence[Segment], parts: Collection[int] | None = None
    ) -> DataFrame:
        folders = [self._folder(segment) for segment in segments]
        if parts is not None:
            patterns = (
                f"{folder}/part={{{','.join(map(str, parts))}}}" for folder in folders
            )
            folders = [
                pattern for pattern in patterns if parts and len(self._matches(pattern))
            ]
        if not folders:
            return create_empty_df(self.spark, self._fields)
        return self.spark.read.schema(self._fields).parquet(
            *folders, recursiveFileLookup=True
        )

    def _batches(self, before: int | None, parts: Collection[int] | None) -> DataFrame:
        if before is None:
            return self._rows(self._live(), parts)
        earlier_segments = [
            segment for segment in self._live() if segment.first < before
        ]
        return self._rows(earlier_segments, parts).filter(F.col("batch_id") < before)

    def _store(self, rows: DataFrame, segment: Segment) -> None:
        rows = rows.select(self._fields.names)
        if self._part is None:
            writer = rows.write
        else:
            partitioned_df = rows.withColumn("part", self._part).hint(
                "rebalance", "part"
            )
            writer = partitioned_df.sortWithinPartitions(
                "part", rows.columns[0]
            ).write.partitionBy("part")
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.mode("overwrite").parquet(self._folder(segment))
        self._written.add(segment)

    def _merge(self, segments: Sequence[Segment]) -> None:
        if len(segments) < 2:
            return
        rows = (
            self._squeeze(self._rows(segments))
            if self._squeeze
            else self._rows(segments)
        )
        compacted_segment = Segment(segments[0].first, segments[-1].last)
        self._store(packed(rows) if self._part is None else rows, compacted_segment)
        for segment in self._written.intersection(segments):
            filesystem, folder = resolve_hadoop_path(self.spark, self._folder(segment))
            filesystem.delete(folder, True)
            self._written.remove(segment)
