"""A distributed count-min sketch (Cormode and Muthukrishnan, 2005) that scales with the corpus.

The hash space is split into shards. Each document block builds a sparse sketch of its items, as
32-bit keys with counts, and sends each shard the matching entries. A shard merges them into its dense
slice of the sketch and returns the estimates for each block's keys. The full sketch is therefore
never held in one place, and nothing is broadcast. Blocks pre-aggregate their counts before the
shuffle, so a hot key reaches its shard only once per block.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gistmill.llm.blocks import DocumentBlocks
from gistmill.llm.parcels import PACKED_RECORDS_SCHEMA, ShuffleRouter, unpack_records
from gistmill.llm.textarrays import mix64

DEPTH = 4
# With this many counters per key in each sketch row, about 1 in 400 items that occur once is overestimated.
COUNTERS_PER_KEY = 4
MAX_COUNT = np.iinfo(np.uint16).max
_COUNT_DTYPE = np.dtype(
    [("to", "<i4"), ("sender", "<i4"), ("key", "<u4"), ("count", "<u2")]
)
_ESTIMATE_DTYPE = np.dtype([("to", "<i4"), ("sender", "<i4"), ("count", "<u2")])


@dataclass(frozen=True)
class CountMinSketch:
    """Estimates the frequency of 64-bit hashes across all blocks. Never underestimates, but saturates at ``MAX_COUNT``."""

    shards: int
    routes: ShuffleRouter

    @classmethod
    def fitting(cls, blocks: DocumentBlocks) -> CountMinSketch:
        """Create a sketch with one shard per block."""
        return cls(blocks.count, ShuffleRouter.between(blocks.count, blocks.partitions))

    def shard_of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the shard ID of each hash."""
        return ((hashes >> 32) * np.uint64(self.shards)) >> 32

    def count(
        self, blocks: DocumentBlocks, get_hashes: Callable[[pa.Table], np.ndarray]
    ) -> DataFrame:
        """Count ``get_hashes(block)`` across all blocks and return per-block messages for ``estimates`` to decode."""

        def sketch_block(block: pa.Table) -> pa.Table:
            keys, counts = np.unique(self._keys(get_hashes(block)), return_counts=True)
            fields = [
                keys >> 32,
                np.full(len(keys), block["block"][0].as_py()),
                keys,
                np.minimum(counts, MAX_COUNT),
            ]
            return self.routes.pack(
                np.rec.fromarrays(fields, dtype=_COUNT_DTYPE), block
            )

        return self.routes.answer(
            blocks.apply(sketch_block, PACKED_RECORDS_SCHEMA),
            _COUNT_DTYPE,
            _ESTIMATE_DTYPE,
            _merge_and_estimate,
        )

    def estimates(self, hashes: np.ndarray, responses: pa.Table) -> np.ndarray:
        """Return the estimated count of each hash. ``hashes`` must be the ones the block submitted to ``count``."""
        records = unpack_records(responses, _ESTIMATE_DTYPE)
        counts_by_key = records["count"][np.argsort(records["sender"], kind="stable")]
        return counts_by_key[np.unique(self._keys(hashes), return_inverse=True)[1]]

    def _keys(self, hashes: np.ndarray) -> np.ndarray:
        return (self.shard_of(hashes) << 32) | (hashes & 0xFFFFFFFF)


def _merge_and_estimate(entries: np.ndarray) -> np.ndarray:
    keys = entries["key"].astype(np.uint64)
    counts = entries["count"].astype(np.float32)
    width = COUNTERS_PER_KEY * len(keys)
    estimates = np.full(len(keys), MAX_COUNT, np.float32)
    for row in range(DEPTH):
        indices = (
            ((mix64(keys | np.uint64(row << 32)) >> 32) * np.uint64(width)) >> 32
        ).view(np.int64)
        # Float counters are exact well beyond MAX_COUNT and cannot wrap around.
        counters = np.zeros(width, np.float32)
        np.add.at(counters, indices, counts)
        np.minimum(estimates, counters[indices], out=estimates)
    return np.rec.fromarrays(
        [entries["sender"], entries["to"], estimates], dtype=_ESTIMATE_DTYPE
    )
