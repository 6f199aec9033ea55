"""Vectorized tokenization, hashing and span utilities that run on the raw bytes of a text column within a task."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# SplitMix64 constants.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_LONG_WORD_BYTES = 32
# Number of hashes per chunk, chosen to fit in the CPU cache.
_CACHE_CHUNK_SIZE = 12_000


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to 64-bit integers. It is a bijection, so it introduces no collisions."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def window_hashes(hashes: np.ndarray, width: int, covered: int = 1) -> np.ndarray:
    """Hash every sliding window of ``width`` items, given input hashes that each cover ``covered`` items."""
    result = np.empty(max(len(hashes) - width + covered, 0), np.uint64)
    for start in range(0, len(result), _CACHE_CHUNK_SIZE):
        chunk = hashes[start : start + _CACHE_CHUNK_SIZE + width - covered]
        current_width = covered
        while current_width < width:
            step = min(current_width, width - current_width)
            chunk = mix64(chunk[:-step] * GOLDEN_RATIO_64 + chunk[step:])
            current_width = current_width + step
        result[start : start + _CACHE_CHUNK_SIZE] = chunk
    return result


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert sizes to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that start a run, i.e. differ from the previous row in any column."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def run_start_indices(is_run_start: np.ndarray) -> np.ndarray:
    """For each row, return the index of the first row in its run."""
    return np.flatnonzero(is_run_start)[np.cumsum(is_run_start) - 1]


def merge_spans(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each row. Return their rows, starts and ends in sorted order."""
    row_prefixes = rows.astype(np.int64) << 32
    starts = np.sort(row_prefixes + starts)
    ends = np.sort(row_prefixes + ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    starts = starts[is_boundary[:-1]]
    ends = ends[is_boundary[1:]]
    return starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF


def build_span_lists(
    row_count: int, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Group sorted spans into one list of (``start``, ``end``) structs per row."""
    spans = pa.StructArray.from_arrays(
        [starts.astype(np.int32), ends.astype(np.int32)], ["start", "end"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(row_count + 1)).astype(np.int32), spans
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = 1 << 18
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so that each has about ``target_bytes`` bytes in its ``text`` column."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        split_points = np.flatnonzero(
            run_start_mask(sizes_to_offsets(sizes)[:-1] // target_bytes)
        )
        for start, end in zip(split_points, [*split_points[1:], len(batch)]):
            yield batch.slice(start, end - start)


class TextBuffer:
    """A text column as contiguous UTF-8 bytes: row ``n`` is ``data[offsets[n]:offsets[n + 1]]``. Nulls become empty."""

    def __init__(self, column: pa.Array | pa.ChunkedArray):
        values = column.cast(pa.large_binary()).fill_null(b"")
        values = (
            values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
        )
        _, offsets, content = values.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            values.offset : values.offset + len(values) + 1
        ]
        self.offsets = offsets - offsets[0]
        padded = np.zeros(self.offsets[-1] + 8, np.uint8)
        self.data = padded[:-8]
        self.data[:] = np.frombuffer(content, np.uint8)[offsets[0] : offsets[-1]]
        # Overlapping view of the eight bytes at each offset as a little-endian uint64.
        self.octets = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def pieces(self, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
        """Return the given byte ranges of ``data`` as a binary array."""
        width = int(sizes.max(initial=1))
        windows = np.lib.stride_tricks.sliding_window_view(
            np.pad(self.data, (0, width)), width
        )[starts]
        return _to_binary_array(
            sizes_to_offsets(sizes), windows[np.arange(width) < sizes[:, None]]
        )

    def without(
        self, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> pa.Array:
        """Return the texts as a binary array with the given sorted, disjoint byte ranges of ``data`` removed."""
        boundaries = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(self.data)]]
        )
        keep_mask = np.repeat(
            np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries)
        )
        removed_sizes = np.bincount(rows, ends - starts, len(self)).astype(np.int64)
        return _to_binary_array(
            sizes_to_offsets(np.diff(self.offsets) - removed_sizes),
            self.data[keep_mask],
        )


def _to_binary_array(offsets: np.ndarray, content: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


class TokenizedTexts:
    """Texts split on ASCII whitespace: row ``n`` has the words from ``offsets[n]`` up to ``offsets[n + 1]``."""

    def __init__(self, texts: TextBuffer):
        self.texts = texts
        is_word_byte = (texts.data != 0x20) & (
            (texts.data < 0x09) | (texts.data > 0x0D)
        )
        is_continuation = np.zeros(len(is_word_byte) + 1, bool)
        is_continuation[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        is_continuation[texts.offsets] = False
        self.starts = np.flatnonzero(is_word_byte & ~is_continuation[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~is_continuation[1:]) + 1
        self.offsets = np.searchsorted(self.starts, texts.offsets)
        self.counts = np.diff(self.offsets)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each word. Different seeds give independent hashes."""
        octets = self.texts.octets
        sizes = self.ends - self.starts
        salts = mix64(
            np.arange(1, _LONG_WORD_BYTES + 2, dtype=np.uint64) + np.uint64(seed << 32)
        )
        hashes = mix64(
            salts[np.minimum(sizes, _LONG_WORD_BYTES)]
            ^ (octets[self.starts] & LOW_BYTE_MASKS[np.minimum(sizes, 8)])
        )
        pending = np.flatnonzero(sizes > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            chunks = (
                octets[self.starts[pending] + offset]
                & LOW_BYTE_MASKS[np.minimum(sizes[pending] - offset, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ chunks)
            pending = pending[sizes[pending] > offset + 8]
        for i in pending:
            word = self.texts.data[self.starts[i] : self.ends[i]]
            hashes[i] = int.from_bytes(
                hashlib.blake2b(word, digest_size=8, salt=bytes([seed])).digest()
            )
        return hashes
