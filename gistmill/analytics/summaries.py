"""Summary coverage and reduction metrics by document, summary length and publisher."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gistmill.cluster.ranking import exact_fraction_median
from gistmill.cluster.workspace import materialize
from gistmill.functions import arrays
from gistmill.functions.scores import is_publishable, reduction_ratio
from gistmill.graph.row_graphs import with_overlap_structure
from gistmill.operators.sentences import (
    lead_sentence_indices,
    sentence_graph,
    with_ranking,
    with_summary,
)
from gistmill.settings import (
    DEFAULT_FEED_SETTINGS,
    DEFAULT_SUMMARY_SETTINGS,
    FeedSettings,
    SummarySettings,
)

LEAD_SENTENCES = 3


def find_sentence_components(
    docs: DataFrame, settings: SummarySettings = DEFAULT_SUMMARY_SETTINGS
) -> DataFrame:
    """Return one row per connected component of each document's sentence graph, with its summary sentence count."""
    vertices = F.transform(
        "ranking",
        lambda sentence: arrays.make_struct(
            place=F.col("structure")[sentence["sent_idx"]],
            n_tokens=sentence["n_tokens"],
            is_chosen=(sentence["rank"] <= F.size("chosen")).cast("int"),
        ),
    )
    components = F.transform(
        arrays.group_by(vertices, lambda vertex: vertex["place"]["component"]),
        lambda members: arrays.make_struct(
            first_sent=members[0]["place"]["component"],
            n_sentences=F.size(members),
            n_links=F.shiftright(arrays.total(members["place"]["degree"]), 1),
            n_tokens=arrays.total(members["n_tokens"]),
            n_chosen=arrays.total(members["is_chosen"], "int"),
        ),
    )
    docs_with_structure = with_overlap_structure(
        with_ranking(docs, settings), sentence_graph(settings)
    )
    return docs_with_structure.select("doc_id", F.inline(components))


def sweep_summary_lengths(
    docs: DataFrame,
    max_sentences: int = 6,
    settings: FeedSettings = DEFAULT_FEED_SETTINGS,
) -> DataFrame:
    """Compute the corpus's mean reduction and lemma coverage for summaries of ``k`` = 1 to ``max_sentences`` sentences."""

    def compute_metrics_by_length(graph: Column, n_lemmas: Column) -> Column:
        def compute_metrics(top_sentences: Column) -> Column:
            covered_lemmas = F.array_distinct(
                F.flatten(
                    F.transform(top_sentences["sent_idx"], lambda idx: graph[idx])
                )
            )
            return arrays.make_struct(
                reduction=reduction_ratio(
                    arrays.total(top_sentences["n_tokens"]), F.col("doc_word_count")
                ),
                coverage=F.size(covered_lemmas) / n_lemmas,
            )

        top_k_summaries = F.array(
            *(F.slice("ranking", 1, k) for k in range(1, max_sentences + 1))
        )
        return F.when(n_lemmas > 0, F.transform(top_k_summaries, compute_metrics))

    metrics_by_length = arrays.bind(
        sentence_graph(settings.summary),
        lambda graph: arrays.bind(
            F.size(F.array_distinct(F.flatten(graph))),
            lambda n_lemmas: compute_metrics_by_length(graph, n_lemmas),
        ),
    )

    def aggregate_metrics(k: int) -> Column:
        metrics = F.col("trade_offs")[k - 1]
        return arrays.make_struct(
            k=F.lit(k),
            n_docs=F.count(metrics),
            mean_reduction=F.avg(metrics["reduction"]),
            mean_coverage=F.avg(metrics["coverage"]),
            n_publishable=F.count_if(
                is_publishable(metrics["reduction"], settings.min_reduction)
            ),
        )

    doc_metrics = with_ranking(docs, settings.summary).select(
        metrics_by_length.alias("trade_offs")
    )
    return doc_metrics.agg(
        F.array(*(aggregate_metrics(k) for k in range(1, max_sentences + 1))).alias(
            "rows"
        )
    ).select(F.inline("rows"))


def profile_site_summaries(
    docs: DataFrame, settings: FeedSettings = DEFAULT_FEED_SETTINGS
) -> DataFrame:
    """Compute, per ``site``, reduction statistics and the share of summary sentences taken from the article's lead."""
    chosen_lead_indices = F.array_intersect(
        "chosen.sent_idx", lead_sentence_indices(LEAD_SENTENCES)
    )
    doc_metrics = materialize(
        with_summary(
            with_ranking(docs.filter(F.isnotnull("site")), settings.summary)
        ).select(
            "site",
            "doc_word_count",
            "summ_word_count",
            "reduction",
            F.size("chosen").alias("n_chosen"),
            F.size(chosen_lead_indices).alias("n_leading"),
        )
    ).filter(F.col("doc_word_count") > 0)
    totals = doc_metrics.groupBy("site").agg(
        F.count("*").alias("n_docs"),
        F.count_if(is_publishable(F.col("reduction"), settings.min_reduction)).alias(
            "n_publishable"
        ),
        F.sum("doc_word_count").alias("doc_tokens"),
        F.sum("summ_word_count").alias("summ_tokens"),
        (F.sum("n_leading") / F.sum("n_chosen")).alias("lead_share"),
    )
    profile = totals.join(
        exact_fraction_median(doc_metrics, "site", "reduction"), "site"
    )
    return profile.select(
        *totals.columns[:-1], F.col("median").alias("median_reduction"), "lead_share"
    )
