"""Build keyword graphs and score keywords for annotated documents."""

from __future__ import annotations

from dataclasses import replace
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gistmill.functions import arrays, documents, keywords
from gistmill.graph.row_graphs import with_named_graph_scores
from gistmill.operators.sentences import with_ranking
from gistmill.settings import DEFAULT_SUMMARY_SETTINGS, SummarySettings


@cache
def document_candidates(settings: SummarySettings = DEFAULT_SUMMARY_SETTINGS) -> Column:
    """Return the keyword candidates from all of a row's ``sentences``, in document order."""
    return keywords.extract_candidates(
        documents.flatten_sentences(F.col("sentences")),
        F.lit(0),
        replace(settings, legacy=False),
    )


@cache
def _summary_candidates(settings: SummarySettings) -> Column:
    """Return the keyword candidates from a ranked row's chosen sentences, with document-level word indices."""

    def extract_sentence_candidates(sent_idx: Column) -> Column:
        return arrays.bind(
            arrays.total(F.slice("lengths", 1, sent_idx), "int"),
            lambda start_idx: keywords.extract_candidates(
                F.col("sentences")[sent_idx], start_idx, settings
            ),
        )

    return F.flatten(F.transform("chosen.sent_idx", extract_sentence_candidates))


@cache
def _links(window: int | str, legacy: bool) -> Column:
    return keywords.cooccurrence_links(
        F.col("keywords"),
        F.col(window) if isinstance(window, str) else F.lit(window),
        legacy,
    )


def score_keywords(
    docs: DataFrame,
    settings: SummarySettings = DEFAULT_SUMMARY_SETTINGS,
    window_column: str | None = None,
) -> DataFrame:
    """Add the term's ``score`` to each candidate in ``keywords``, and add the graph's ``n_edges`` column.

    ``n_occurrences`` holds the term's count on its first occurrence and 0 on later ones.
    ``window_column`` optionally names a column with a per-row co-occurrence window size.
    """
    words = F.col("keywords")
    links = _links(window_column or settings.window, settings.legacy)
    scored_words = F.zip_with(
        words,
        "vertices",
        lambda word, vertex: word.withField(
            "n_occurrences", vertex["n_items"]
        ).withField("score", vertex["score"]),
    )
    ranked_df = with_named_graph_scores(
        docs, words["term"], words["lemma"], links, settings.rank
    )
    return ranked_df.withColumn("keywords", F.array_compact(scored_words)).drop(
        "vertices"
    )


def with_keywords(
    docs: DataFrame, settings: SummarySettings = DEFAULT_SUMMARY_SETTINGS
) -> DataFrame:
    """Add ``keywords``: every candidate in the document with its score, in document order."""
    return score_keywords(
        docs.withColumn("keywords", document_candidates(settings)),
        replace(settings, legacy=False),
    )


def with_summary_keywords(
    ranked_df: DataFrame, settings: SummarySettings = DEFAULT_SUMMARY_SETTINGS
) -> DataFrame:
    """Add ``keywords``, scored on a graph built only from each ranked document's chosen sentences."""
    return score_keywords(
        ranked_df.withColumn("keywords", _summary_candidates(settings)), settings
    )


def distinct_terms(
    docs: DataFrame, settings: SummarySettings = DEFAULT_SUMMARY_SETTINGS
) -> DataFrame:
    """Return the vertices of each document's keyword graph, using each term's first occurrence."""
    terms_df = docs.select(
        "doc_id", F.inline(keywords.group_by_term(document_candidates(settings)))
    )
    return terms_df.select(
        "doc_id", "term", "lemma", F.col("word_idx").alias("first_idx"), "n_occurrences"
    )


def _cooccurrence_adjacency(words: Column, settings: SummarySettings) -> Column:
    """Build an adjacency list per term of the distinct terms that co-occur with it."""
    links = keywords.cooccurrence_links(words, F.lit(settings.window))
    word_neighbors = F.zip_with(
        words,
        links,
        lambda word, targets: arrays.make_struct(
            term=word["term"],
            targets=F.transform(targets, lambda idx: words[idx]["term"]),
        ),
    )
    linked_words = F.filter(word_neighbors, lambda word: F.size(word["targets"]) > 0)
    return F.transform(
        arrays.group_by(linked_words, lambda word: word["term"]),
        lambda group: _adjacency_struct(
            "near",
            F.array(group[0]["term"]),
            F.array_distinct(F.flatten(group["targets"])),
        ),
    )


def _lemma_adjacency(words: Column) -> Column:
    """Build an adjacency list per lemma, linking the terms whose first occurrences share it."""
    lemma_groups = arrays.group_by(
        keywords.group_by_term(words), lambda word: word["lemma"]
    )
    multi_term_groups = F.filter(lemma_groups, lambda group: F.size(group) > 1)
    return F.transform(
        multi_term_groups,
        lambda group: _adjacency_struct("lemma", group["term"], group["term"]),
    )


def _adjacency_struct(kind: str, sources: Column, targets: Column) -> Column:
    return arrays.make_struct(kind=F.lit(kind), sources=sources, targets=targets)


def _explode_edges(docs: DataFrame, adjacency_lists: Column) -> DataFrame:
    """Explode adjacency lists into one row per edge, without building the full edge list in any single row."""
    return (
        docs.select("doc_id", F.inline(adjacency_lists))
        .select("doc_id", "kind", "targets", F.explode("sources").alias("src"))
        .select("doc_id", "src", F.explode("targets").alias("dst"), "kind")
        .filter((F.col("kind") != "lemma") | (F.col("src") != F.col("dst")))
    )


def cooccurrence_edges(
    docs: DataFrame, settings: SummarySettings = DEFAULT_SUMMARY_SETTINGS
) -> DataFrame:
    """Return the 'near' edges, which link terms with different lemmas that co-occur within the window."""
    return _explode_edges(
        docs,
        arrays.bind(
            document_candidates(settings),
            lambda words: _cooccurrence_adjacency(words, settings),
        ),
    )


def common_stem_edges(
    docs: DataFrame, settings: SummarySettings = DEFAULT_SUMMARY_SETTINGS
) -> DataFrame:
    """Return the 'lemma' edges, which link distinct terms whose first occurrences share a lemma."""
    return _explode_edges(docs, _lemma_adjacency(document_candidates(settings)))


def keyword_edges(
    docs: DataFrame, settings: SummarySettings = DEFAULT_SUMMARY_SETTINGS
) -> DataFrame:
    """Return 'near' and 'lemma' edges in a single pass. Terms linked by both kinds get two parallel edges."""
    adjacency_lists = arrays.bind(
        document_candidates(settings),
        lambda words: F.concat(
            _cooccurrence_adjacency(words, settings), _lemma_adjacency(words)
        ),
    )
    return _explode_edges(docs, adjacency_lists)


def _group_terms_by_lemma(words: Column) -> Column:
    """Group terms by the lemma of their first occurrence, skipping single-term lemmas (the common case)."""

    def select_and_sort(items: Column, *fields: str) -> Column:
        return F.sort_array(
            F.transform(
                items,
                lambda item: arrays.make_struct(
                    **{name: item[name] for name in fields}
                ),
            )
        )

    def field_matches(items: Column, idx: Column, item: Column, name: str) -> Column:
        return F.get(items, idx)[name].eqNullSafe(item[name])

    def keep_first_occurrences(items: Column) -> Column:
        return F.filter(
            items, lambda item, idx: ~field_matches(items, idx - 1, item, "term")
        )

    def filter_shared_lemmas(items: Column) -> Column:
        return F.filter(
            items,
            lambda item, idx: field_matches(items, idx - 1, item, "lemma")
            | field_matches(items, idx + 1, item, "lemma"),
        )

    terms = arrays.bind(
        select_and_sort(words, "term", "word_idx", "lemma"), keep_first_occurrences
    )
    shared_lemma_terms = arrays.bind(
        select_and_sort(terms, "lemma", "term"), filter_shared_lemmas
    )
    lemma_groups = arrays.split_runs(
        shared_lemma_terms, lambda left, right: left["lemma"] == right["lemma"]
    )
    return F.transform(lemma_groups, lambda group: group["term"])


def keyword_graphs(
    docs: DataFrame, settings: SummarySettings = DEFAULT_SUMMARY_SETTINGS
) -> DataFrame:
    """Return the edges of ``keyword_edges`` plus one row of kind 'term' per vertex, in a single pass.

    Intended for merging the graphs of many documents, so a 'near' edge is emitted once per
    co-occurrence. Deduplicating edges within the row would cost more than emitting the duplicates.
    """
    words = F.col("words")
    lead_columns = {
        f"later{offset}": F.slice(words, offset + 1, F.size(words))
        for offset in range(1, settings.window + 1)
    }
    array_columns = {
        "terms": F.array_distinct(words["term"]),
        "families": _group_terms_by_lemma(words),
        **lead_columns,
    }
    arrays_df = docs.select(
        "doc_id", document_candidates(settings).alias("words")
    ).withColumns(array_columns)
    exploded_df = arrays_df.select(
        "doc_id",
        F.inline(F.arrays_zip("words", *array_columns)).alias(
            "word", "term", "family", *lead_columns
        ),
    )

    word, lemma_group = F.col("word"), F.col("family")
    vertex = _adjacency_struct(
        "term",
        F.when(F.isnotnull("term"), F.array("term")),
        F.array(F.lit(None).cast("string")),
    )
    adjacency_lists = [vertex, _adjacency_struct("lemma", lemma_group, lemma_group)]
    for neighbor in map(F.col, lead_columns):
        is_near = (neighbor["word_idx"] - word["word_idx"] <= settings.window) & (
            neighbor["lemma"] != word["lemma"]
        )
        for src, dst in ((word, neighbor), (neighbor, word)):
            adjacency_lists.append(
                _adjacency_struct(
                    "near", F.when(is_near, F.array(src["term"])), F.array(dst["term"])
                )
            )
    return _explode_edges(exploded_df, F.array(*adjacency_lists))


def rank_keywords(
    docs: DataFrame, settings: SummarySettings = DEFAULT_SUMMARY_SETTINGS
) -> DataFrame:
    """Return one row per distinct term in each full document, with its ``score`` and ``rank``."""
    ranked_terms = keywords.sort_words_by_score(
        keywords.deduplicate_terms(F.col("keywords"))
    )
    terms_df = (
        with_keywords(docs, settings)
        .select("doc_id", F.inline(ranked_terms))
        .withColumnRenamed("word_idx", "first_idx")
    )
    return terms_df.select(
        "doc_id", "term", "lemma", "first_idx", "n_occurrences", "score", "rank"
    )


def summary_keywords(
    docs: DataFrame, settings: SummarySettings = DEFAULT_SUMMARY_SETTINGS
) -> DataFrame:
    """Return one row per candidate occurrence in each summary, with its term's ``score`` and its ``rank``."""
    ranked_words = keywords.sort_words_by_score(F.col("keywords"))
    words_df = with_summary_keywords(with_ranking(docs, settings), settings).select(
        "doc_id", F.inline(ranked_words)
    )
    return words_df.select("doc_id", "word_idx", "word", "score", "rank")
