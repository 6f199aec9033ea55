"""Detect benchmark contamination in a corpus with a prefix-filtered set join, using only DataFrame operations.

Each window of a benchmark item is a set of word shingles at known offsets. A document span that
contains enough of them must contain one of the rarest few, the window's prefix (Chaudhuri, Ganti
and Kaushik, 2006). Only prefixes are therefore joined with the corpus. A shingle's offset
determines the candidate span, and only that span is verified word by word.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gistmill.cluster.joins import skew_join
from gistmill.cluster.partitioning import repartition_if_small
from gistmill.cluster.workspace import write_temp_table
from gistmill.functions.arrays import or_empty, make_struct
from gistmill.llm.columns import document_key, select_evaluated_once, fresh_name

# ASCII letters and digits, plus all non-ASCII characters.
WORD_PATTERN = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]+"
# At most half a million 64-bit cells: 12 MB as a table, with few false positives up to a few million shingles.
_BLOOM_CELL_BITS = 19


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shingle: int = 5,
    containment: float = 1.0,
) -> DataFrame:
    """Annotate ``docs`` (``doc_id``, ``text``) with the matching windows of ``benchmark`` (``item_id``, ``text``).

    Text is tokenized with ``WORD_PATTERN`` after lowercasing A to Z. A window is ``window`` consecutive
    words of an item, or the whole item if it is shorter. It matches where a document has at least the
    fraction ``containment`` of its shingles at the same offsets; the default requires an exact match.
    Each row of ``docs`` is returned with:

    - ``n_words`` and ``n_hit``: the total word count and the number of words covered by a match.
    - ``hits``: each match's zero-based, half-open word range and its ``item_id``.
    - ``item_ids``: the distinct matching items, sorted.

    A null text has no words, in either input. An item with a null id produces hits but is excluded from
    ``item_ids``; items sharing an id count once. Each row is matched on its own text, regardless of ``doc_id``.
    """
    key_col, hits_col, size_col = map(fresh_name, ("document", "hits", "size"))
    matches = _find_matches(docs, benchmark, window, shingle, containment)
    matches = matches.groupBy(F.col("key").alias(key_col)).agg(
        F.sort_array(F.collect_set("hit")).alias(hits_col)
    )
    keyed_docs = docs.withColumns(
        {
            key_col: document_key(),
            size_col: F.regexp_count(
                F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN)
            ),
        }
    )
    doc_hits = or_empty(F.col(hits_col))
    covered_positions = F.flatten(
        F.transform(doc_hits, lambda hit: F.sequence(hit["start"], hit["end"] - 1))
    )
    columns = {
        "n_words": F.col(size_col).cast("bigint"),
        "n_hit": F.size(F.array_distinct(covered_positions)).cast("bigint"),
        "hits": doc_hits,
        "item_ids": F.sort_array(
            F.array_distinct(F.array_compact(doc_hits["item_id"]))
        ),
    }
    return (
        keyed_docs.join(matches, key_col, "left")
        .withColumns(columns)
        .drop(key_col, hits_col, size_col)
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shingle: int = 5,
    containment: float = 1.0,
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, for which ``find_contamination`` finds no match."""
    key_col = fresh_name("document")
    matched_keys = _find_matches(docs, benchmark, window, shingle, containment).select(
        F.col("key").alias(key_col)
    )
    return skew_join(
        docs.withColumn(key_col, document_key()),
        write_temp_table(matched_keys.distinct()),
        [key_col],
        "left_anti",
    ).drop(key_col)


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, window: int, shingle: int, containment: float
) -> DataFrame:
    """Return every ``hit`` with its document's ``key``. The result may contain duplicates."""
    if window < 1 or shingle < 1 or not 0 < containment <= 1:
        raise ValueError(
            "windows and shingles have at least one word, and containment lies above 0, up to 1"
        )
    benchmark_shingles = write_temp_table(
        _window_shingles(benchmark, window, shingle, containment)
    )
    postings = write_temp_table(
        _build_postings(docs, benchmark_shingles, window, shingle)
    )
    start = F.col("position") - F.col("offset")
    length = F.size("words")
    width = F.col("width")
    in_bounds = (start >= 0) & (start + length <= F.col("n_words"))
    matching_positions = F.filter(
        F.sequence(F.lit(1), length - width + 1),
        lambda pos: F.slice("context", start - F.col("context_start") + pos, width)
        == F.slice("words", pos, width),
    )
    candidates = skew_join(
        postings,
        _select_prefix_shingles(benchmark_shingles, postings),
        ["shingle"],
        "inner",
    )
    verified = candidates.filter(
        F.when(in_bounds, F.size(matching_positions)) >= F.col("needed")
    )
    return verified.select(
        "key",
        make_struct(start=start, end=start + length, item_id=F.col("item_id")).alias(
            "hit"
        ),
    )


def _words() -> Column:
    lowercased = F.translate(
        F.coalesce("text", F.lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0)


def _window_shingles(
    benchmark: DataFrame, window: int, shingle: int, containment: float
) -> DataFrame:
    """Explode each distinct window of an item into one row per ``shingle``, with its ``width`` and ``offset``."""
    items = benchmark.select("item_id", _words().alias("words")).filter(
        F.size("words") > 0
    )
    starts = F.explode(
        F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    )
    windows = items.withColumn("start", starts).select(
        "item_id", F.slice("words", "start", window).alias("words")
    )
    width = F.least(F.size("words"), F.lit(shingle))
    n_shingles = F.size("words") - width + 1
    min_matches = F.greatest(
        F.ceil(F.round(n_shingles * containment, 9)), F.lit(1)
    ).cast("int")
    return (
        windows.distinct()
        .withColumns(
            {
                "width": width,
                "needed": min_matches,
                "may_lack": n_shingles - min_matches,
            }
        )
        .withColumn("offset", F.explode(F.sequence(F.lit(0), n_shingles - 1)))
        .withColumn("shingle", _shingle_at("offset", shingle))
    )


def _shingle_at(position_col: str, width: int) -> Column:
    """Hash up to ``width`` consecutive elements of ``words``, starting at ``position_col``."""
    return F.xxhash64(*(F.get("words", F.col(position_col) + i) for i in range(width)))


def _build_postings(
    docs: DataFrame, benchmark_shingles: DataFrame, window: int, shingle: int
) -> DataFrame:
    """Return every corpus position of a benchmark shingle, with the surrounding words that a window could cover.

    Positions are prefiltered with a Bloom filter of bounded size, so the corpus is never shuffled,
    however large the benchmark. The few false positives are dropped by the later join.
    """
    widths = sorted(
        width for (width,) in benchmark_shingles.select("width").distinct().collect()
    ) or [1]
    tokenized = select_evaluated_once(
        repartition_if_small(docs.select("doc_id", "text"), "doc_id"),
        key=document_key(),
        words=_words(),
    )
    positions = tokenized.select(
        "key", "words", F.posexplode_outer("words").alias("position", "word")
    )
    hashes = [_shingle_at("position", width) for width in widths]
    positions = positions.withColumn(
        "shingle", F.explode(F.array(*hashes)) if len(hashes) > 1 else hashes[0]
    )

    cell = F.shiftrightunsigned("shingle", 64 - _BLOOM_CELL_BITS).alias("cell")
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(shingle, {6 * n}) & 63))" for n in range(3)
        )
    )
    bloom_filter = benchmark_shingles.groupBy(cell).agg(
        F.bit_or(bitmask).alias("set_bits")
    )
    candidates = positions.withColumn("cell", cell).join(
        F.broadcast(bloom_filter), "cell"
    )
    lookback = max(window - shingle, 0)
    context_start = F.greatest(F.col("position") - lookback, F.lit(0))
    return candidates.filter(bitmask.bitwiseAND(F.col("set_bits")) == bitmask).select(
        "key",
        "position",
        "shingle",
        F.size("words").alias("n_words"),
        context_start.alias("context_start"),
        F.slice("words", context_start + 1, lookback + window).alias("context"),
    )


def _select_prefix_shingles(
    benchmark_shingles: DataFrame, postings: DataFrame
) -> DataFrame:
    """Select each window's prefix: its rarest shingles in the corpus, one more than a match is allowed to miss."""
    with_counts = skew_join(
        benchmark_shingles,
        write_temp_table(postings.groupBy("shingle").count()),
        ["shingle"],
    )
    by_rarity = Window.partitionBy("item_id", "words").orderBy(
        F.col("count").asc_nulls_first(), "offset"
    )
    ranked = with_counts.withColumn("rarer", F.row_number().over(by_rarity) - 1)
    return write_temp_table(
        ranked.filter(
            (F.col("rarer") <= F.col("may_lack")) & F.col("count").isNotNull()
        )
    )
