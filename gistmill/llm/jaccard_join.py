"""Exact Jaccard self-join on word shingles, based on the size-aware join of Deng, Tao and Li (2018).

Identical sets are deduplicated first. A small set is then indexed under every pair of shingles in its
prefix, which produces many entries but very short posting lists. A large set scans the posting lists
of its individual prefix shingles. The size boundary between the two minimizes their estimated cost.
Candidate pairs are filtered by positional and parity bounds, then verified on the full sets.
"""

from __future__ import annotations

import math
from collections import Counter
from itertools import accumulate, count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gistmill.cluster.joins import SkewedKeys, fits_broadcast, skew_join
from gistmill.cluster.workspace import write_temp_table
from gistmill.graph.components import connected_components
from gistmill.llm.blocks import DocumentBlocks
from gistmill.llm.columns import document_key, fresh_name
from gistmill.llm.shingle_sets import PARITY_WORDS, build_shingle_sets

# Storing and shuffling one posting list entry costs about as much as this many pairwise comparisons.
COMPARISONS_PER_ENTRY = 16
_SIZE_CLASS_RATIO = 1.25
_LISTS_PER_PROBE = 16
_RANDOM_DRAW_RANGE = 1 << 16
_PIVOT_KINDS = ("central", "drawn")


def find_near_duplicate_groups(
    docs: DataFrame, shingle: int = 5, percent: int = 80
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each row; see ``JaccardJoin.groups``."""
    return (
        JaccardJoin(docs, shingle, percent)
        .groups()
        .select("doc_id", "n_shingles", "component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 5, percent: int = 80
) -> DataFrame:
    """Keep one row of ``docs`` per near-duplicate group: the one with the smallest ``doc_id``, even if that id repeats."""
    key_col = fresh_name("document")
    canonical_docs = JaccardJoin(docs, shingle, percent).groups().filter("is_first")
    keyed_docs = docs.withColumn(key_col, document_key())
    canonical_rows = keyed_docs.join(
        canonical_docs.select(F.struct("doc_id", "text_hash").alias(key_col)),
        key_col,
        "left_semi",
    )
    return canonical_rows.dropDuplicates([key_col]).drop(key_col)


class JaccardJoin:
    """Link documents (``doc_id``, ``text``) whose shingle sets have a Jaccard similarity of at least ``percent`` percent.

    Text is split on ASCII whitespace, with A to Z lowercased. A set holds the distinct sequences of
    ``shingle`` consecutive words, or the whole text if it is shorter. A null or blank text has an empty
    set and no edges. Every row is a separate document, regardless of ``doc_id``. Sets with at least
    ``boundary`` shingles are treated as large; it defaults to a cost-based choice and never affects the result.
    """

    def __init__(
        self,
        docs: DataFrame,
        shingle: int = 5,
        percent: int = 80,
        boundary: float | None = None,
        block_bytes: int | None = None,
    ):
        if shingle < 1 or not 50 < percent <= 100:
            raise ValueError(
                "a shingle has at least one word, and percent lies above 50, up to 100"
            )
        self._percent = percent
        shingled_docs = build_shingle_sets(
            DocumentBlocks(docs.select("doc_id", "text"), block_bytes), shingle, percent
        )
        self._documents = write_temp_table(
            shingled_docs.withColumn("id", F.monotonically_increasing_id())
        )
        set_columns = ("size", "n_unique", "shared", "prefix", "list_length", "parity")
        set_aggs = [F.first(name).alias(name) for name in set_columns]
        self._sets = write_temp_table(
            self._documents.filter("may_link")
            .groupBy("digest")
            .agg(
                F.min("id").alias("id"),
                F.min(_canonical_sort_key()).alias("first"),
                *set_aggs,
            )
        )
        self.boundary = self._cheapest_boundary() if boundary is None else boundary

    def groups(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` in its component.

        A null ``doc_id`` sorts last. ``is_first`` marks the canonical document of each group.

        Connected components need only a spanning forest of the edges. A sample of posting lists therefore
        selects two pivots each, and every set is verified against just one pivot. Lists that now lie within
        one component are resolved, and pivot selection repeats while the remaining lists are long. Finally,
        all pairs that could still merge two components are verified. A large cluster of near duplicates
        costs about one verified pair per member.
        """
        sampled_entries = self._entries().filter(
            (F.col("at") < 2) | (F.col("signature") % _LISTS_PER_PROBE == 0)
        )
        edges = self._verified(
            _UnresolvedPostingLists(sampled_entries).pairs_with_nominees(self._percent)
        )
        posting_lists = None
        prev_comparisons = math.inf
        for iteration in count(1):
            entries = self._entries(connected_components(edges))
            posting_lists = _UnresolvedPostingLists(
                posting_lists.narrowed(entries) if posting_lists else entries, iteration
            )
            if (
                posting_lists.comparisons <= COMPARISONS_PER_ENTRY * posting_lists.size
                or 2 * posting_lists.comparisons > prev_comparisons
            ):
                break
            edges = edges.union(
                self._verified(posting_lists.pairs_with_nominees(self._percent))
            )
            prev_comparisons = posting_lists.comparisons
        edges = edges.union(
            self._verified(posting_lists.pairs_between_groups(self._percent))
        )
        return self._named_groups(connected_components(edges))

    def links(self) -> DataFrame:
        """Return every edge between distinct sets as ``doc_id``, ``other_id``, ``jaccard``, using each set's smallest id.

        A cluster of near duplicates has quadratically many edges, so prefer ``groups`` when components suffice.
        """
        edges = self._verified(
            _UnresolvedPostingLists(self._entries()).pairs_between_groups(self._percent)
        )
        for endpoint, output_col in (("src", "doc_id"), ("dst", "other_id")):
            edges = skew_join(
                edges,
                self._sets.select(
                    F.col("id").alias(endpoint), F.col("first.doc_id").alias(output_col)
                ),
                [endpoint],
            )
        return edges.select("doc_id", "other_id", "jaccard")

    def _cheapest_boundary(self) -> float:
        """Return the size boundary with the lowest estimated cost.

        Each strategy's cost depends on its entry count and posting list lengths. For subset signatures,
        the lengths are estimated from a sample of the lists.
        """

        def find_best_boundary(cost_by_class: Counter) -> float:
            classes = sorted(cost_by_class)
            boundaries = [
                0.0,
                *(_SIZE_CLASS_RATIO ** (class_index + 1) for class_index in classes),
            ]
            return min(
                zip(
                    accumulate(map(cost_by_class.get, classes), initial=0.0), boundaries
                )
            )[1]

        prefix_length = F.size("prefix").cast("double")
        size_class = F.floor(F.log(_SIZE_CLASS_RATIO, "size")).alias("class")
        large_set_cost = (
            prefix_length - 1 + F.col("list_length") / COMPARISONS_PER_ENTRY
        )
        extra_costs = Counter(
            dict(
                self._sets.groupBy(size_class)
                .agg(F.sum(prefix_length * (prefix_length - 1) / 2 - large_set_cost))
                .collect()
            )
        )
        # Skip sampling sets whose subset signatures would be too costly even with empty posting lists.
        sampled_prefix = F.filter(
            "prefix", lambda shingle: shingle % math.isqrt(_LISTS_PER_PROBE) == 0
        )
        sampled_entries = _subset_signatures(
            self._sets.filter(
                F.col("size") < find_best_boundary(extra_costs)
            ).withColumn("prefix", sampled_prefix)
        )
        counts = sampled_entries.groupBy("signature", size_class).count()
        n_other_entries = F.sum("count").over(Window.partitionBy("signature")) - 1
        costs = counts.withColumn(
            "cost",
            n_other_entries
            * (_LISTS_PER_PROBE / COMPARISONS_PER_ENTRY)
            * F.col("count"),
        )
        extra_costs.update(dict(costs.groupBy("class").sum("cost").collect()))
        return find_best_boundary(extra_costs)

    def _entries(self, labels: DataFrame | None = None) -> DataFrame:
        """Return the entries of all posting lists. Two entries are compared only if at least one has ``scans`` set."""
        sets = (
            self._sets.withColumn("component", F.col("id"))
            if labels is None
            else _with_component(self._sets, labels)
        )
        is_small = F.col("size") < self.boundary
        # Index a small set by single shingles only if it is close enough in size to match a large set.
        singles = _single_signatures(
            sets.filter(100 * F.col("size") >= self._percent * self.boundary),
            self._percent,
        )
        subsets = _subset_signatures(sets.filter(is_small)).withColumn(
            "scans", F.lit(True)
        )
        columns = [
            "signature",
            "reach",
            "scans",
            "at",
            "id",
            "component",
            "size",
            "n_unique",
            "parity",
        ]
        return subsets.select(columns).union(
            singles.withColumn("scans", ~is_small).select(columns)
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        pairs = write_temp_table(pairs)
        endpoints = pairs.select(F.explode(F.array("src", "dst")).alias("id"))
        sets = self._sets.select("id", F.struct("size", "shared").alias("set"))
        sets = skew_join(sets, endpoints.distinct(), ["id"], "left_semi")
        skewed_keys = SkewedKeys(endpoints, ["id"])
        for endpoint in ("src", "dst"):
            pairs = skewed_keys.join(
                pairs.withColumn("id", F.col(endpoint)), sets, "inner"
            ).withColumnRenamed("set", f"{endpoint}_set")
        overlap = F.size(F.array_intersect("src_set.shared", "dst_set.shared")).cast(
            "bigint"
        )
        union_size = F.col("src_set.size") + F.col("dst_set.size") - overlap
        edges = pairs.filter(100 * overlap >= self._percent * union_size)
        return write_temp_table(
            edges.select("src", "dst", (overlap / union_size).alias("jaccard"))
        )

    def _named_groups(self, labels: DataFrame) -> DataFrame:
        sets = write_temp_table(
            _with_component(self._sets.select("id", "digest", "first"), labels)
        )
        canonical_by_component = sets.groupBy("component").agg(
            F.min("first").alias("first")
        )
        canonical_by_digest = write_temp_table(
            skew_join(sets.drop("first"), canonical_by_component, ["component"]).select(
                "digest", "first"
            )
        )
        documents = skew_join(
            self._documents.select("doc_id", "text_hash", "size", "digest"),
            canonical_by_digest,
            ["digest"],
        )
        canonical_key = F.coalesce("first", _canonical_sort_key())
        return documents.select(
            "doc_id",
            "text_hash",
            F.col("size").alias("n_shingles"),
            canonical_key["doc_id"].alias("component_id"),
            (canonical_key == _canonical_sort_key()).alias("is_first"),
        )


def _explode_prefixes(sets: DataFrame) -> DataFrame:
    """Return one row per prefix shingle. ``reach`` is the maximum overlap with a set that shares no rarer signature."""
    shingles = sets.select("*", F.posexplode("prefix").alias("at", "signature"))
    return shingles.withColumn("reach", F.col("size") - F.col("n_unique") - F.col("at"))


def _single_signatures(sets: DataFrame, percent: int) -> DataFrame:
    return _explode_prefixes(sets).filter(
        100 * F.col("reach") >= percent * F.col("size")
    )


def _subset_signatures(sets: DataFrame) -> DataFrame:
    pairs = _explode_prefixes(sets).withColumn(
        "rarer", F.explode(F.slice("prefix", 1, F.col("at")))
    )
    return pairs.withColumns(
        {"signature": F.xxhash64("rarer", "signature"), "reach": F.col("reach") + 1}
    )


def _canonical_sort_key() -> Column:
    return F.struct(F.col("doc_id").isNull().alias("is_unnamed"), "doc_id", "text_hash")


def _with_component(df: DataFrame, labels: DataFrame) -> DataFrame:
    return skew_join(df, labels, ["id"]).withColumn(
        "component", F.coalesce("component", "id")
    )


class _UnresolvedPostingLists:
    """Posting lists whose entries span more than one ``component``.

    Only two kinds of entries are materialized: those outside a list's largest component, and the list's
    pivots. The pivots are the set with the fewest rarer shingles and a pseudorandom set, seeded by ``lot``.
    """

    def __init__(self, entries: DataFrame, lot: int = 0):
        random_rank = F.pmod(
            F.hash("signature", "id", F.lit(lot)), F.lit(_RANDOM_DRAW_RANGE)
        )
        centrality_rank = (
            F.col("size") - F.col("reach")
        ) * _RANDOM_DRAW_RANGE + F.pmod(F.hash("id"), F.lit(_RANDOM_DRAW_RANGE))
        ranked = entries.withColumns(dict.fromkeys(_PIVOT_KINDS, F.col("id")))
        ranked = ranked.withColumns(
            {
                f"{kind}_by": rank
                for kind, rank in zip(_PIVOT_KINDS, (centrality_rank, random_rank))
            }
        )
        shared_aggs = [F.bool_or("scans").alias("scans")]
        for kind in _PIVOT_KINDS:
            shared_aggs += [
                F.min_by(kind, f"{kind}_by").alias(kind),
                F.min(f"{kind}_by").alias(f"{kind}_by"),
            ]
        size_aggs = F.sum("n").alias("n"), (F.sum("n") - F.max("n")).alias("outsiders")
        list_stats = write_temp_table(
            ranked.groupBy("signature", "component")
            .agg(F.count("*").alias("n"), *shared_aggs)
            .groupBy("signature")
            .agg(*size_aggs, F.max_by("component", "n").alias("majority"), *shared_aggs)
            .filter((F.col("outsiders") > 0) & F.col("scans"))
        )
        totals = list_stats.agg(
            F.sum("n"), F.sum(F.col("n").cast("double") * F.col("outsiders"))
        ).first()
        self.size, self.comparisons = (total or 0 for total in totals)

        is_minority = F.col("component") != F.col("majority")
        is_pivot = F.col("id").isin(*map(F.col, _PIVOT_KINDS))
        unresolved_entries = skew_join(
            entries,
            list_stats.select("signature", "majority", *_PIVOT_KINDS),
            ["signature"],
            "inner",
        )
        materialized = write_temp_table(
            unresolved_entries.filter(is_minority | is_pivot)
        )
        self._outsiders = materialized.filter(is_minority)
        self._nominees = materialized.filter(is_pivot)
        self._entries = entries
        self._signatures = list_stats.select("signature")

    def narrowed(self, entries: DataFrame) -> DataFrame:
        """Drop the entries of resolved lists, if that needs no shuffle. A resolved list always stays resolved."""
        can_broadcast = fits_broadcast(self._signatures)
        return (
            skew_join(entries, self._signatures, ["signature"], "left_semi")
            if can_broadcast
            else entries
        )

    def pairs_with_nominees(self, percent: int) -> DataFrame:
        """Pair each set with one candidate pivot from the lists in which it is outside the largest component."""
        # Cap the score so that all sets prefer the same pivot among those well above the threshold,
        # which merges a cluster of near duplicates into one component.
        capped_score = F.least("best_case", F.lit(percent + (100 - percent) / 4))
        best_pivot = F.min(F.struct(-capped_score, "other.n_unique", "other.id"))["id"]
        pairs = _find_candidate_pairs(
            self._outsiders, _as_join_candidates(self._nominees), percent
        )
        return pairs.groupBy(F.col("id").alias("src")).agg(best_pivot.alias("dst"))

    def pairs_between_groups(self, percent: int) -> DataFrame:
        """Return all pairs that could merge two components. A list's largest component is not compared with itself."""
        minority_entries = _as_join_candidates(self._outsiders)
        entries = (
            self._entries
            if fits_broadcast(minority_entries)
            else self.narrowed(self._entries)
        )
        endpoints = F.least("id", "other.id").alias("src"), F.greatest(
            "id", "other.id"
        ).alias("dst")
        return (
            _find_candidate_pairs(entries, minority_entries, percent)
            .select(*endpoints)
            .distinct()
        )


def _as_join_candidates(entries: DataFrame) -> DataFrame:
    fields = F.struct("id", "component", "scans", "size", "reach", "n_unique", "parity")
    return entries.select("signature", fields.alias("other"))


def _find_candidate_pairs(
    entries: DataFrame, candidates: DataFrame, percent: int
) -> DataFrame:
    """Join entries to candidates on ``signature``, keeping pairs whose similarity bound ``best_case`` reaches ``percent``."""
    other = F.col("other")
    total_size = F.col("size") + other["size"]
    hamming_distance = sum(
        F.bit_count(F.col("parity")[i].bitwiseXOR(other["parity"][i]))
        for i in range(PARITY_WORDS)
    )
    min_symmetric_diff = F.col("n_unique") + other["n_unique"] + hamming_distance
    max_overlap = F.least(
        "reach", other["reach"], F.shiftright(total_size - min_symmetric_diff, 1)
    )
    pairs = skew_join(entries, candidates, ["signature"], "inner")
    return pairs.withColumn(
        "best_case", 100 * max_overlap / (total_size - max_overlap)
    ).filter(
        (F.col("component") != other["component"])
        & (F.col("scans") | other["scans"])
        & (100 * max_overlap >= percent * (total_size - max_overlap))
    )
