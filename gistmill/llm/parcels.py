"""Shuffle large numbers of small records between row groups, packing hundreds into each shuffle row.

In a large corpus, a direct all-to-all exchange would leave about one record per pair of groups. Above
``MAX_FAN_OUT`` groups, records therefore go through several shuffles and are repacked after each, as in
a radix sort: two shuffles cover a million groups, and three cover a billion.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from gistmill.llm.textarrays import run_start_mask

PACKED_RECORDS_SCHEMA = "block int, packed binary"
MAX_FAN_OUT = 1024


def unpack_records(packed_table: pa.Table, record_dtype: np.dtype) -> np.ndarray:
    """Unpack a ``PACKED_RECORDS_SCHEMA`` table. Records with the same source and destination keep their order."""
    chunks = [
        np.frombuffer(value, np.uint8).reshape(record_dtype.itemsize, -1)
        for value in packed_table["packed"].to_pylist()
    ]
    return np.frombuffer(b"".join(chunk.T.tobytes() for chunk in chunks), record_dtype)


@dataclass(frozen=True)
class ShuffleRouter:
    """Routes records between numbered groups. Each hop resolves one base-``fan_out`` digit of the destination."""

    hops: int
    fan_out: int
    partitions: int

    @classmethod
    def between(cls, num_groups: int, partitions: int) -> ShuffleRouter:
        """Create a router with the minimum number of hops for ``num_groups`` groups."""
        hops = max(math.ceil(math.log(num_groups, MAX_FAN_OUT)), 1)
        return cls(hops, math.ceil(num_groups ** (1 / hops)), partitions)

    def pack(
        self, records: np.ndarray, source_group: pa.Table, hop: int = 1
    ) -> pa.Table:
        """Pack records into ``PACKED_RECORDS_SCHEMA`` rows for the next hop from ``source_group`` to their ``to`` field.

        Payloads are byte-transposed (all first bytes, then all second bytes, etc.) to improve shuffle compression.
        """
        stride = self.fan_out ** (self.hops - hop)
        next_blocks = (
            records["to"] // stride * stride + source_group["block"][0].as_py() % stride
        )
        order = np.argsort(next_blocks, kind="stable")
        run_starts = np.flatnonzero(run_start_mask(next_blocks[order]))
        record_bytes = (
            np.asarray(records)
            .view(np.uint8)
            .reshape(-1, records.itemsize)
            .take(order, axis=0)
        )
        packed = [
            record_bytes[start:end].T.tobytes()
            for start, end in zip(run_starts, [*run_starts[1:], None])
        ]
        return pa.table(
            {
                "block": next_blocks[order[run_starts]],
                "packed": pa.array(packed, pa.binary()),
            }
        )

    def deliver(self, packed_df: DataFrame, record_dtype: np.dtype) -> DataFrame:
        """Run the remaining hops, so that each row's ``block`` is the destination of all its records."""

        def make_repack_fn(hop: int) -> Callable[[pa.Table], pa.Table]:
            return lambda group: self.pack(
                unpack_records(group, record_dtype), group, hop
            )

        for hop in range(2, self.hops + 1):
            packed_df = self._grouped(packed_df).applyInArrow(
                make_repack_fn(hop), PACKED_RECORDS_SCHEMA
            )
        return packed_df

    def answer(
        self,
        packed_df: DataFrame,
        request_dtype: np.dtype,
        response_dtype: np.dtype,
        handler: Callable[[np.ndarray], np.ndarray],
    ) -> DataFrame:
        """Route requests, call ``handler`` on all requests at each destination, and route its responses."""
        responses = self._grouped(self.deliver(packed_df, request_dtype)).applyInArrow(
            lambda group: self.pack(
                handler(unpack_records(group, request_dtype)), group
            ),
            PACKED_RECORDS_SCHEMA,
        )
        return self.deliver(responses, response_dtype)

    def _grouped(self, packed_df: DataFrame) -> GroupedData:
        return packed_df.repartition(self.partitions, "block").groupBy("block")
