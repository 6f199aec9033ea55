"""Byte-level deduplication that removes long repeated substrings, using a suffix array index."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gistmill.cluster.joins import skew_join
from gistmill.cluster.partitioning import repartition_if_small
from gistmill.cluster.workspace import write_temp_table
from gistmill.llm.blocks import DocumentBlocks
from gistmill.llm.suffix_index import SuffixIndex
from gistmill.llm.textarrays import (
    GOLDEN_RATIO_64,
    TextBuffer,
    merge_spans,
    mix64,
    concat_ranges,
    run_start_mask,
    build_span_lists,
    window_hashes,
)

_DOCUMENT_KEY = ["doc_id", "text_hash"]
_RESULT_SCHEMA = (
    "kept binary, n_bytes bigint, removed_spans array<struct<start: int, end: int>>"
)


def remove_repeated_bytes(
    docs: DataFrame, width: int = 200, batches: int = 4, block_bytes: int | None = None
) -> DataFrame:
    """Remove every byte covered by a substring of ``width`` bytes that also occurs at another position.

    Documents are added to a ``SuffixIndex`` in ``batches`` batches; the batch count does not affect
    the result. For incremental deduplication, populate an index yourself and call ``remove_matches``,
    which also documents the output.
    """
    if batches < 1:
        raise ValueError("there is at least one batch")
    with SuffixIndex(docs.sparkSession, width) as index:
        for batch_id in range(batches):
            index.add(
                repartition_if_small(
                    docs.filter(
                        F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == batch_id
                    ),
                    "doc_id",
                )
            )
    return remove_matches(docs, index, block_bytes)


def remove_matches(
    docs: DataFrame, index: SuffixIndex, block_bytes: int | None = None
) -> DataFrame:
    """Extend the matches in ``index`` to exact spans and remove them from ``docs``, the full set of indexed documents.

    All occurrences are removed, including the first. They may overlap or be in the same document, but
    never cross a document boundary. Each row is returned with ``n_bytes``, ``removed_spans`` (maximal,
    zero-based, half-open byte ranges) and the remaining bytes as ``kept``, which replaces ``text``.
    A span boundary may split a multibyte character. Null text is treated as empty. Every row counts as
    a separate document regardless of ``doc_id``, so duplicate rows match each other.

    Only the segments around matched suffixes are shuffled. Segments with the same seed go to one task,
    which compares their windows by 128-bit hash. A skewed seed is split across several tasks, each of
    which emits one copy of every distinct window for comparison across tasks.
    """
    blocks = DocumentBlocks(docs, block_bytes)
    width = index.width
    matches = index.matches()
    segment_requests = _assign_groups(
        matches, max(blocks.block_bytes // (2 * width), 1)
    )
    segments = blocks.apply_with(
        segment_requests.withColumn("block", blocks.block_of_row()),
        _fetch_segments,
        "group bigint, is_split boolean, doc_id bigint, text_hash bigint, start int, content binary",
    )
    candidate_spans = (
        segments.repartition(blocks.partitions, "group")
        .groupBy("group")
        .applyInArrow(
            lambda group: _compare_windows(group, width),
            "doc_id bigint, text_hash bigint, start int, end int, high bigint, low bigint",
        )
    )
    is_confirmed = F.col("high").isNull()
    hash_window = Window.partitionBy(
        "high", "low", F.when(is_confirmed, F.hash(*_DOCUMENT_KEY))
    )
    is_repeated = is_confirmed | (F.count("*").over(hash_window) > 1)
    spans = (
        candidate_spans.withColumn("is_repeated", is_repeated)
        .filter("is_repeated")
        .select(*_DOCUMENT_KEY, "start", "end")
    )
    periodic_spans = matches.filter(F.col("periodic_end").isNotNull()).select(
        *_DOCUMENT_KEY, "start", "periodic_end"
    )
    return blocks.with_columns(
        spans.union(periodic_spans).withColumn("block", blocks.block_of_row()),
        _remove_spans,
        _RESULT_SCHEMA,
    )


def _assign_groups(matches: DataFrame, max_group_size: int) -> DataFrame:
    """Assign each match to a balanced ``group``. Matches with the same seed share a group unless ``is_split`` is set."""
    num_matches = matches.count()
    num_groups = max(
        num_matches // max_group_size,
        16 * matches.sparkSession.sparkContext.defaultParallelism,
    )
    slice_counts = matches.groupBy("seed").agg(
        F.ceil(F.count("*") / (num_matches // num_groups + 1)).alias("slices")
    )
    matches_with_slices = skew_join(
        matches, write_temp_table(slice_counts.filter(F.col("slices") > 1)), ["seed"]
    )
    slice_id = F.pmod(F.xxhash64(*_DOCUMENT_KEY, "start"), F.col("slices"))
    group = F.pmod(F.xxhash64("seed", slice_id), F.lit(num_groups))
    return matches_with_slices.select(
        group.alias("group"),
        slice_id.isNotNull().alias("is_split"),
        *_DOCUMENT_KEY,
        "start",
        "size",
    )


def _join_block_rows(block: pa.Table, records: pa.Table) -> tuple[np.ndarray, pa.Table]:
    """Join ``records`` to the block on the document key. Return the block row indices and the matching records."""
    block_keys, record_keys = (
        pa.table(
            {
                "doc_id": table["doc_id"].cast(pa.string()).fill_null(""),
                "text_hash": table["text_hash"],
                name: indices,
            }
        )
        for table, name, indices in (
            (block, "row", np.arange(len(block))),
            (records, "at", np.arange(len(records))),
        )
    )
    joined = record_keys.join(
        block_keys, _DOCUMENT_KEY, join_type="inner", use_threads=False
    )
    return joined["row"].to_numpy(), records.take(joined["at"])


def _fetch_segments(block: pa.Table, wanted: pa.Table) -> pa.Table:
    columns = ["group", "is_split", *_DOCUMENT_KEY, "start"]
    rows, wanted = _join_block_rows(
        block, wanted.group_by([*columns, "size"], use_threads=False).aggregate([])
    )
    texts = TextBuffer(block["text"])
    content = texts.pieces(
        texts.offsets[rows] + wanted["start"].to_numpy(), wanted["size"].to_numpy()
    )
    # Sort so that identical segments are adjacent and compress well in the shuffle.
    return wanted.select(columns).append_column("content", content).sort_by("content")


def _factorize(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the dictionary code of each value and a mask of first occurrences."""
    codes = values.dictionary_encode().indices.to_numpy()
    return codes, run_start_mask(np.maximum.accumulate(codes))


def _compare_windows(group: pa.Table, width: int) -> pa.Table:
    """Return the spans that repeat within the group, plus one copy of each distinct window from split seeds."""
    content_codes, is_first_segment = _factorize(group["content"].combine_chunks())
    distinct_rows = np.flatnonzero(is_first_segment)
    duplicate_rows = np.flatnonzero(~is_first_segment)
    texts = TextBuffer(group["content"].take(distinct_rows))
    window_counts = np.diff(texts.offsets) - width + 1
    rows = np.repeat(distinct_rows, window_counts)
    starts = concat_ranges(np.zeros_like(window_counts), window_counts)
    window_offsets = concat_ranges(texts.offsets[:-1], window_counts)
    hashes = np.column_stack(
        [
            window_hashes(mix64(texts.octets ^ salt), width, 8)[window_offsets]
            for salt in (GOLDEN_RATIO_64, ~GOLDEN_RATIO_64)
        ]
    )
    hash_codes, is_first_window = _factorize(
        pa.Array.from_buffers(pa.binary(16), len(hashes), [None, pa.py_buffer(hashes)])
    )
    is_repeated = (
        np.bincount(hash_codes, np.repeat(np.bincount(content_codes), window_counts))[
            hash_codes
        ]
        > 1
    )

    def build_spans(
        rows: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        hashes: np.ndarray | None = None,
    ) -> pa.Table:
        segments = group.select([*_DOCUMENT_KEY, "start"]).take(rows)
        segment_starts = segments["start"].to_numpy()
        high, low = (
            [pa.nulls(len(rows), pa.int64())] * 2
            if hashes is None
            else hashes.view(np.int64).T
        )
        bounds = {
            "start": (segment_starts + starts).astype(np.int32),
            "end": (segment_starts + ends).astype(np.int32),
        }
        return pa.table(
            {
                **{name: segments[name] for name in _DOCUMENT_KEY},
                **bounds,
                "high": high,
                "low": low,
            }
        )

    run_starts = np.flatnonzero(run_start_mask(rows, is_repeated))
    first_windows, last_windows = (
        indices[is_repeated[run_starts]]
        for indices in (run_starts, np.append(run_starts[1:], len(rows)) - 1)
    )
    split_windows = np.flatnonzero(is_first_window & group["is_split"].to_numpy()[rows])
    return pa.concat_tables(
        [
            build_spans(
                duplicate_rows,
                np.zeros_like(duplicate_rows),
                pc.binary_length(group["content"]).to_numpy()[duplicate_rows],
            ),
            build_spans(
                rows[first_windows], starts[first_windows], starts[last_windows] + width
            ),
            build_spans(
                rows[split_windows],
                starts[split_windows],
                starts[split_windows] + width,
                hashes[split_windows],
            ),
        ]
    )


def _remove_spans(block: pa.Table, spans: pa.Table) -> dict[str, pa.Array]:
    texts = TextBuffer(block["text"])
    rows, spans = _join_block_rows(block, spans)
    rows, starts, ends = merge_spans(
        rows, spans["start"].to_numpy(), spans["end"].to_numpy()
    )
    return {
        "kept": texts.without(
            rows, texts.offsets[rows] + starts, texts.offsets[rows] + ends
        ),
        "n_bytes": pa.array(np.diff(texts.offsets)),
        "removed_spans": build_span_lists(len(block), rows, starts, ends),
    }
