"""Tests for exact substring deduplication and count-min sketch error bounds."""

import hashlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from gistmill.llm import parcels, queries, sql
from gistmill.llm.blocks import DocumentBlocks
from gistmill.llm.count_min import CountMinSketch
from gistmill.llm.substring_dedup import remove_repeated_passages
from gistmill.llm.textarrays import TextBuffer, TokenizedTexts
from tests.helpers import assert_rows_equal, get_physical_plan, collect_rows
from tests.llm import corpora


def brute_force_substring_dedup(rows, window):
    """Yield each row's document ID, original word count and the words left after deduplication."""
    tokenized_docs = [
        (float("inf") if doc_id is None else doc_id, (text or "").encode().split())
        for doc_id, text in rows
    ]
    first_seen = {}
    for sort_key, words in sorted(tokenized_docs):
        for start in range(len(words) - window + 1):
            first_seen.setdefault(tuple(words[start : start + window]), sort_key)
    for (doc_id, _), (sort_key, words) in zip(rows, tokenized_docs):
        removed, seen = set(), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if first_seen[ngram] < sort_key or ngram in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        yield doc_id, len(words), [
            word for i, word in enumerate(words) if i not in removed
        ]


def test_query_matches_brute_force_and_duckdb(spark, folder):
    expected = [
        (
            doc_id,
            n_words,
            n_words - len(kept_words),
            hashlib.sha256(b" ".join(kept_words)).hexdigest(),
        )
        for doc_id, n_words, kept_words in brute_force_substring_dedup(
            corpora.stored(folder, "documents", "doc_id", "text"), 20
        )
    ]
    actual = queries.repeated_passages(spark, folder).toArrow()
    assert_rows_equal(actual, expected)
    assert_rows_equal(actual, corpora.run_duckdb_query(sql.REPEATED_PASSAGES, folder))


@pytest.mark.parametrize(("window", "fan_out"), [(1, 1024), (3, 1024), (3, 4)])
def test_short_windows_with_many_blocks_and_multi_stage_shuffle(
    spark, monkeypatch, window, fan_out
):
    monkeypatch.setattr(parcels, "MAX_FAN_OUT", fan_out)
    rows = corpora.make_edge_case_documents()
    result_df = remove_repeated_passages(
        corpora.create_df(spark, rows), window, block_bytes=8000
    )
    actual = Counter(
        (row.doc_id, row.n_words, *(row.text or "").encode().split())
        for row in result_df.collect()
    )
    assert actual == Counter(
        (doc_id, n_words, *kept_words)
        for doc_id, n_words, kept_words in brute_force_substring_dedup(rows, window)
    )


def test_reports_removed_spans_and_preserves_whitespace(spark):
    rows = [(2, "x\na b  c\ty\n\nz a b c"), (1, "a b c"), (3, None)]
    spans = [{"start": 1, "end": 4}, {"start": 6, "end": 9}]
    expected = [
        (1, "a b c", 3, 0, []),
        (2, "x\ny\n\nz ", 9, 6, spans),
        (3, None, 0, 0, []),
    ]
    assert_rows_equal(
        remove_repeated_passages(corpora.create_df(spark, rows), 3), expected
    )


def test_preserves_extra_columns_and_handles_empty_input(spark):
    docs_df = corpora.with_clashing_columns(corpora.create_df(spark, [(1, "a")]))
    corpora.assert_extra_columns_preserved(
        remove_repeated_passages(docs_df), ["n_words"]
    )
    assert remove_repeated_passages(corpora.create_df(spark, [])).count() == 0


def test_documents_are_shuffled_once(spark, odd_folder):
    result_df = queries.repeated_passages(spark, odd_folder)
    result_df.collect()
    assert (
        get_physical_plan(result_df).split("== Initial Plan ==")[0].count("FileScan")
        == 1
    )


def test_sketch_never_underestimates_and_rarely_overestimates(spark):
    rows = [
        (doc_id, " ".join(f"{doc_id}.{i} {doc_id * i % 999} hot" for i in range(700)))
        for doc_id in range(100)
    ]
    blocks = DocumentBlocks(corpora.create_df(spark, rows))
    sketch = CountMinSketch.fitting(blocks)

    def hash_tokens(block):
        return TokenizedTexts(TextBuffer(block["text"])).hashes()

    def estimate_counts(block, responses):
        hashes = hash_tokens(block)
        return pa.table(
            {
                "hash": hashes.view(np.int64),
                "n": sketch.estimates(hashes, responses).astype(int),
            }
        )

    estimates = collect_rows(
        blocks.apply_with(
            sketch.count(blocks, hash_tokens), estimate_counts, "hash bigint, n bigint"
        )
    )
    exact_counts = Counter(token_hash for token_hash, _ in estimates)
    errors = [
        estimate - min(exact_counts[token_hash], 65535)
        for token_hash, estimate in set(estimates)
    ]
    assert (
        len(errors) == len(exact_counts)
        and min(errors) == 0
        and np.count_nonzero(errors) < 0.01 * len(errors)
    )
