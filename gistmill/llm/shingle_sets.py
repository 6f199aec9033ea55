"""Build each document's set of word shingles, ordered by ascending document frequency."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from gistmill.llm.blocks import DocumentBlocks
from gistmill.llm.count_min import CountMinSketch
from gistmill.llm.textarrays import (
    TextBuffer,
    TokenizedTexts,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    run_start_mask,
    window_hashes,
)

PARITY_WORDS = 8
_SCHEMA = (
    "doc_id bigint, text_hash bigint, size bigint, may_link boolean, digest struct<high: bigint, low: bigint>,"
    " n_unique bigint, shared array<bigint>, prefix array<bigint>, list_length bigint, parity array<bigint>"
)


def build_shingle_sets(
    blocks: DocumentBlocks, width: int, threshold_percent: int
) -> DataFrame:
    """Return one row per document with the set metadata needed for a Jaccard join at ``threshold_percent``.

    Document frequencies are count-min estimates over the corpus, so an estimate of 1 guarantees that a
    shingle is unique. ``may_link`` is true unless ``n_unique`` alone rules out a match. The following
    columns are populated only when it is true:

    - ``shared``: the 64-bit hashes of the non-unique shingles.
    - ``prefix``: the rarest of those, in order. Two matching sets share two prefix shingles, and
      still share one if each prefix drops its last element.
    - ``list_length``: the sum of the prefix shingles' document frequencies.
    - ``parity``: a 512-bit bitmap in which each shared shingle flips one bit. The Hamming distance of two
      bitmaps is a lower bound on the number of differing shingles (Sandes, Teodoro and Melo, 2020).

    Identical sets have the same ``digest``.
    """
    sketch = CountMinSketch.fitting(blocks)
    counts = sketch.count(blocks, lambda block: _extract_shingles(block, width)[1])
    return blocks.apply_with(
        counts,
        lambda block, sketch_counts: _build_set_metadata(
            block, sketch_counts, sketch, width, threshold_percent
        ),
        _SCHEMA,
    )


def _extract_shingles(block: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (row, shingle hash) pairs. A text shorter than ``width`` words is one shingle."""
    words = TokenizedTexts(TextBuffer(pc.ascii_lower(block["text"])))
    padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], width - 1), 0)
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    hashes = window_hashes(padded, width)[
        concat_ranges(words.offsets[:-1] + np.arange(len(block)) * (width - 1), counts)
    ]
    for row_hashes in np.split(hashes, sizes_to_offsets(counts)[1:-1]):
        row_hashes.sort()
    rows = np.repeat(np.arange(len(block)), counts)
    is_first_occurrence = run_start_mask(rows, hashes)
    return rows[is_first_occurrence], hashes[is_first_occurrence]


def _build_set_metadata(
    block: pa.Table,
    sketch_counts: pa.Table,
    sketch: CountMinSketch,
    width: int,
    threshold_percent: int,
) -> pa.Table:
    def count_per_row(
        rows: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(rows, weights, len(block)).astype(np.int64)

    def collect_per_row(rows: np.ndarray, values: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(
            sizes_to_offsets(count_per_row(rows)).astype(np.int32),
            values.view(np.int64),
        )

    rows, hashes = _extract_shingles(block, width)
    doc_freqs = sketch.estimates(hashes, sketch_counts)
    sizes = count_per_row(rows)
    n_unique = count_per_row(rows[doc_freqs == 1])
    max_unmatched = sizes * (100 - threshold_percent) // 100
    may_link = (sizes > 0) & (n_unique <= max_unmatched)

    shared_idx = np.flatnonzero(may_link[rows] & (doc_freqs > 1))
    shared_idx = shared_idx[np.lexsort((doc_freqs[shared_idx], rows[shared_idx]))]
    rows, hashes, doc_freqs = (
        rows[shared_idx],
        hashes[shared_idx],
        doc_freqs[shared_idx],
    )
    in_prefix = concat_ranges(n_unique, count_per_row(rows)) < max_unmatched[rows] + 2
    digest = np.zeros((2, len(block)), np.uint64)
    parity = np.zeros((len(block), PARITY_WORDS), np.uint64)
    np.add.at(digest[0], rows, hashes)
    np.add.at(digest[1], rows, mix64(hashes))
    # Add the text hash: a set with a unique shingle cannot equal another, even if their shared shingles match.
    digest[1] += np.where(n_unique > 0, block["text_hash"].to_numpy(), 0).view(
        np.uint64
    )
    np.bitwise_xor.at(
        parity, (rows, (hashes >> 6) % PARITY_WORDS), np.uint64(1) << (hashes & 63)
    )
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "text_hash": block["text_hash"],
            "size": sizes,
            "may_link": may_link,
            "digest": pa.StructArray.from_arrays(
                list(digest.view(np.int64)), ["high", "low"]
            ),
            "n_unique": n_unique,
            "shared": collect_per_row(rows, hashes),
            "prefix": collect_per_row(rows[in_prefix], hashes[in_prefix]),
            "list_length": count_per_row(rows[in_prefix], doc_freqs[in_prefix]),
            "parity": collect_per_row(
                np.repeat(np.flatnonzero(may_link), PARITY_WORDS),
                parity[may_link].ravel(),
            ),
        }
    )
