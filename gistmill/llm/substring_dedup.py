"""Passage-level deduplication that keeps the first occurrence, using a count-min sketch as a prefilter."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from gistmill.llm.blocks import DocumentBlocks
from gistmill.llm.count_min import CountMinSketch
from gistmill.llm.parcels import PACKED_RECORDS_SCHEMA, unpack_records
from gistmill.llm.textarrays import (
    TextBuffer,
    TokenizedTexts,
    run_start_indices,
    merge_spans,
    concat_ranges,
    run_start_mask,
    build_span_lists,
    window_hashes,
)

# A duplicate window: the destination block and the window's word offset within that block.
_DUPLICATE_DTYPE = np.dtype([("to", "<i4"), ("start", "<u4")])
# A candidate window with its 128-bit hash. ``is_first`` is false if it is already a duplicate within its block.
_CANDIDATE_DTYPE = np.dtype(
    [
        *_DUPLICATE_DTYPE.descr,
        ("sender", "<i4"),
        ("is_first", "?"),
        ("high", "<u8"),
        ("low", "<u8"),
        ("doc_id", "<i8"),
    ]
)
_RESULT_SCHEMA = "text string, n_words bigint, n_removed bigint, removed_spans array<struct<start: int, end: int>>"


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, block_bytes: int | None = None
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also occurs earlier.

    Text is split on ASCII whitespace and words are compared without normalization. An occurrence is
    earlier if it is in a document with a smaller ``doc_id`` or starts earlier in the same text;
    duplicates are detected on the original input. Each row of ``docs`` is returned with the
    deduplicated ``text``, ``n_words``, ``n_removed`` and ``removed_spans`` (zero-based, half-open
    ranges of removed words). Whitespace between retained words is preserved.

    The first pass counts all windows in a count-min sketch. The second groups those with an estimated
    count of at least two by 128-bit hash. The sketch never underestimates, so no duplicate is missed.
    Each block submits only its first occurrence of a window, so very common passages cause no skew.

    Null text stays null and has zero words. Text shorter than the window is unchanged. A null
    ``doc_id`` sorts last. Rows that share a ``doc_id``, identical or not, are not deduplicated
    against each other.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    blocks = DocumentBlocks(docs, block_bytes)
    sketch = CountMinSketch.fitting(blocks)
    estimates = sketch.count(blocks, lambda block: _Windows(block, window).hashes(0))
    candidates = blocks.apply_with(
        estimates,
        lambda block, responses: _find_candidates(block, responses, sketch, window),
        PACKED_RECORDS_SCHEMA,
    )
    duplicates = sketch.routes.answer(
        candidates, _CANDIDATE_DTYPE, _DUPLICATE_DTYPE, _find_duplicates
    )
    return blocks.with_columns(
        duplicates,
        lambda block, packed_duplicates: _remove_spans(
            block, packed_duplicates, window
        ),
        _RESULT_SCHEMA,
    )


class _Windows:
    """The sliding word windows of a block, each with its row index and block-level start offset in words."""

    def __init__(self, block: pa.Table, width: int):
        self.words = TokenizedTexts(TextBuffer(block["text"]))
        self.width = width
        counts = np.maximum(self.words.counts - width + 1, 0)
        self.rows = np.repeat(np.arange(len(block)), counts)
        self.starts = concat_ranges(self.words.offsets[:-1], counts)

    def hashes(self, seed: int) -> np.ndarray:
        return window_hashes(self.words.hashes(seed), self.width)[self.starts]


def _find_candidates(
    block: pa.Table, responses: pa.Table, sketch: CountMinSketch, width: int
) -> pa.Table:
    """Return a packed candidate record for each window in the block with an estimated count of at least two."""
    windows = _Windows(block, width)
    high, low = windows.hashes(0), windows.hashes(1)
    candidate_indices = np.flatnonzero(sketch.estimates(high, responses) > 1)
    candidate_indices = candidate_indices[
        np.lexsort((low[candidate_indices], high[candidate_indices]))
    ]
    high, low, rows, starts = (
        column[candidate_indices]
        for column in (high, low, windows.rows, windows.starts)
    )
    doc_ids = block["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()[rows]
    is_first = run_start_mask(high, low, rows) & (
        doc_ids == doc_ids[run_start_indices(run_start_mask(high, low))]
    )

    # Duplicates within the block need no grouping, so they round-trip through its own shard with zeroed hashes.
    block_ids = np.full(len(rows), block["block"][0].as_py(), np.uint64)
    shards = np.where(is_first, sketch.shard_of(high), block_ids)
    fields = [
        shards,
        starts,
        block_ids,
        is_first,
        high * is_first,
        low * is_first,
        doc_ids * is_first,
    ]
    return sketch.routes.pack(
        np.rec.fromarrays(fields, dtype=_CANDIDATE_DTYPE)[np.argsort(starts)], block
    )


def _find_duplicates(claims: np.ndarray) -> np.ndarray:
    """Return the candidates that are duplicates within their block or also occur in an earlier document."""
    order = np.lexsort((claims["doc_id"], claims["low"], claims["high"]))
    high, low, doc_ids = (claims[name][order] for name in ("high", "low", "doc_id"))
    is_duplicate = ~claims["is_first"]
    is_duplicate[order] |= (
        doc_ids > doc_ids[run_start_indices(run_start_mask(high, low))]
    )
    return np.rec.fromarrays(
        [claims["sender"][is_duplicate], claims["start"][is_duplicate]],
        dtype=_DUPLICATE_DTYPE,
    )


def _remove_spans(
    block: pa.Table, packed_duplicates: pa.Table, width: int
) -> dict[str, pa.Array]:
    texts = TextBuffer(block["text"])
    words = TokenizedTexts(texts)
    starts = unpack_records(packed_duplicates, _DUPLICATE_DTYPE)["start"].astype(
        np.int64
    )
    rows, starts, ends = merge_spans(
        np.searchsorted(words.offsets, starts, "right") - 1, starts, starts + width
    )
    byte_ends = np.minimum(
        np.append(words.starts, len(texts.data))[ends], texts.offsets[rows + 1]
    )
    deduplicated = texts.without(rows, words.starts[starts], byte_ends).view(
        pa.string()
    )
    return {
        "text": pc.if_else(block["text"].is_valid(), deduplicated, None),
        "n_words": pa.array(words.counts),
        "n_removed": pa.array(
            np.bincount(rows, ends - starts, len(block)).astype(np.int64)
        ),
        "removed_spans": build_span_lists(
            len(block), rows, starts - words.offsets[rows], ends - words.offsets[rows]
        ),
    }
