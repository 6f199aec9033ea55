"""Replay stored tables through a streaming job, for backfills and test runs."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gistmill.cluster.workspace import exists
from gistmill.sources.tables import split_by_range, read_table
from gistmill.streaming.runner import read_stream

NUM_REPLAY_SLICES = 3


class TableReplay:
    """Writes an input table to a landing directory under ``folder``, one slice at a time in ``order_by`` order."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        table: str,
        order_by: Column,
        folder: str,
        deliveries: int = NUM_REPLAY_SLICES,
    ):
        self._spark = spark
        self._table = table
        self._inbox = f"{folder}/inbox/{table}"
        self.pending = deque(
            enumerate(
                split_by_range(read_table(spark, data_dir, table), order_by, deliveries)
            )
        )

    def deliver(self) -> DataFrame:
        """Write the next slice, unless a previous run already did, and return the landing directory as a stream."""
        slice_index, slice_df = self.pending.popleft()
        slice_path = f"{self._inbox}/{slice_index}"
        if not exists(self._spark, f"{slice_path}/_SUCCESS"):
            slice_df.write.mode("overwrite").parquet(slice_path)
        return read_stream(self._spark, f"{self._inbox}/*", self._table)


def run_replay(
    start_query: Callable[..., StreamingQuery], *replays: TableReplay
) -> None:
    """Write the next slice of each table and run the job until it catches up, repeating until no slices remain.

    ``start_query`` takes one stream per table. Each run resumes from the previous run's checkpoint.
    """
    while any(replay.pending for replay in replays):
        start_query(*(replay.deliver() for replay in replays)).awaitTermination()
