"""Tests that byte-level deduplication is exact regardless of how documents are batched."""

import hashlib
import random
import re
from collections import Counter

import pytest

from gistmill.llm import queries
from gistmill.llm.suffix_dedup import remove_matches, remove_repeated_bytes
from gistmill.llm.suffix_index import SuffixIndex
from tests.helpers import assert_rows_equal, get_physical_plan
from tests.llm import corpora


def brute_force_suffix_dedup(rows, width):
    """Yield each row's document ID, remaining bytes, original size in bytes and removed spans."""
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        hash(text[offset : offset + width])
        for _, text in encoded_docs
        for offset in range(len(text) - width + 1)
    )
    for doc_id, text in encoded_docs:
        duplicate_mask = bytearray(len(text))
        for offset in range(len(text) - width + 1):
            if counts[hash(text[offset : offset + width])] > 1:
                duplicate_mask[offset : offset + width] = b"x" * width
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", duplicate_mask)
        ]
        yield doc_id, bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        ), len(text), spans


def test_query_matches_brute_force(spark, folder):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, kept_bytes, n_bytes, spans in brute_force_suffix_dedup(
            corpora.stored(folder, "documents", "doc_id", "text"), 200
        )
    ]
    assert_rows_equal(queries.repeated_bytes(spark, folder), expected)


@pytest.mark.parametrize("width", [9, 50])
def test_handles_periodic_texts_and_seeds_split_across_tasks(spark, width):
    rng = random.Random(width)
    patterns = ["".join(rng.choices("ab", k=rng.randrange(1, 45))) for _ in range(6)]
    segments = [
        rng.choice(patterns) * rng.choice([1, 1, 7]) + rng.choice("cdé")
        for _ in range(240)
    ]
    rows = [(n, "".join(segments[n::60])) for n in range(60)]
    result_df = remove_repeated_bytes(
        corpora.create_df(spark, rows), width, batches=1, block_bytes=6 * width
    )
    assert_rows_equal(result_df, brute_force_suffix_dedup(rows, width))


def test_index_merges_equal_sized_levels_and_matches_across_batches(spark):
    rows = corpora.make_edge_case_documents()
    level_sizes = []
    with SuffixIndex(spark, width=64, shards=2) as index:
        for batch in range(5):
            index.add(corpora.create_df(spark, rows[batch::5]))
            level_sizes.append([level.batches for level in index.levels])
        assert "Exchange" not in get_physical_plan(index._merge_scan(*index.levels))
    assert level_sizes == [[1], [2], [2, 1], [4], [4, 1]]
    assert not spark.catalog.listTables(pattern="suffixes_*")
    assert_rows_equal(
        remove_matches(corpora.create_df(spark, rows), index),
        brute_force_suffix_dedup(rows, 64),
    )


def test_preserves_extra_columns_and_handles_empty_input(spark):
    docs_df = corpora.with_clashing_columns(corpora.create_df(spark, [(1, "a")]))
    corpora.assert_extra_columns_preserved(remove_repeated_bytes(docs_df, batches=1))
    assert remove_repeated_bytes(corpora.create_df(spark, []), batches=2).count() == 0
