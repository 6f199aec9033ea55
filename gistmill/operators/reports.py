"""Batch job that writes a summary report and a key-phrase report for each plain-text article."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gistmill.cluster.workspace import resolve_hadoop_path, materialize
from gistmill.functions import rendering
from gistmill.operators.phrases import with_phrases
from gistmill.operators.sentences import with_summary
from gistmill.settings import DEFAULT_SUMMARY_SETTINGS, SummarySettings
from gistmill.sources.article_folder import (
    read_articles,
    write_phrase_reports,
    write_summary_reports,
)


def render_reports(
    docs: DataFrame, settings: SummarySettings = DEFAULT_SUMMARY_SETTINGS
) -> DataFrame:
    """Render the ``summary_report`` and ``phrase_report`` text columns for each annotated document."""
    summary_report = rendering.format_summary_report(
        F.col("summ_word_count"), F.col("doc_word_count"), F.col("summary")
    )
    phrase_report = rendering.format_phrase_report(F.col("scored_phrases"))
    summarized = with_summary(with_phrases(docs, settings))
    return summarized.select(
        "doc_id",
        summary_report.alias("summary_report"),
        phrase_report.alias("phrase_report"),
    )


def summarize_folder(
    spark: SparkSession,
    input_dir: str,
    summaries_dir: str,
    phrases_dir: str,
    annotator: Callable[[DataFrame], DataFrame],
    settings: SummarySettings = DEFAULT_SUMMARY_SETTINGS,
) -> None:
    """Write both reports for each file in ``input_dir`` under the same file name, overwriting existing reports.

    ``annotator`` transforms rows of ``doc_id`` and ``text`` into rows of ``doc_id`` and ``sentences``.
    """
    if (
        len(
            {
                resolve_hadoop_path(spark, folder)[1].toString()
                for folder in (input_dir, summaries_dir, phrases_dir)
            }
        )
        < 3
    ):
        raise ValueError(
            "reports take their articles' names, so the three folders must differ"
        )
    articles = read_articles(spark, input_dir).withColumnRenamed("file_name", "doc_id")
    reports = materialize(
        render_reports(annotator(articles), settings)
    ).withColumnRenamed("doc_id", "file_name")
    write_summary_reports(reports, summaries_dir)
    write_phrase_reports(reports, phrases_dir)
