"""Jobs that process raw text: article files, document tables, stored pages and the fetch log."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gistmill.analytics import gates
from gistmill.cluster.partitioning import repartition_if_small
from gistmill.cluster.workspace import create_temp_dir
from gistmill.operators import annotation, fetches, layout, pages, reports, summaries
from gistmill.operators.summary_tables import CurrentSummaries, SummaryCache
from gistmill.sources.article_folder import read_file_text, write_text_files
from gistmill.sources.schemas import TABLE_SCHEMAS
from gistmill.sources.stores import StoredTable
from gistmill.sources.tables import split_by_range, read_table, overwrite_table


def _read_article_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        read_table(spark, data_dir, "article_files").withColumnRenamed("body", "text"),
        "file_name",
    )


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "stored_pages"), "page_id")


def _read_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "article_fetches")


def _lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lexicon")


def tokenize_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each article file into Treebank-style tokens."""
    return annotation.tokenize(_read_article_files(spark, data_dir))


def split_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each article file into sentences."""
    return annotation.split_sentences(_read_article_files(spark, data_dir))


def tag_and_lemmatize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the part-of-speech tag and lemma of each token in the article files."""
    return annotation.tag_and_lemmatize(
        _read_article_files(spark, data_dir), _lexicon(spark, data_dir)
    )


def summarize_article_folder(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the articles to a temporary folder, write their summary and phrase reports, and read the reports back."""
    root = output_dir or create_temp_dir(spark, "reports")
    input_dir = create_temp_dir(spark, "articles")
    files_df = _read_article_files(spark, data_dir)
    write_text_files(files_df, "text", input_dir)
    annotator = partial(annotation.annotate, lexicon=_lexicon(spark, data_dir))
    reports.summarize_folder(
        spark, input_dir, f"{root}/summaries", f"{root}/phrases", annotator
    )
    return files_df.select(
        "file_name",
        read_file_text(spark, f"{root}/summaries").alias("summary_report"),
        read_file_text(spark, f"{root}/phrases").alias("phrase_report"),
    )


def summarize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary and key phrases of each raw document, using language-specific tagging."""
    return summaries.summarize_texts(
        read_table(spark, data_dir, "documents"), _lexicon(spark, data_dir)
    )


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text from each stored page's ``article``, ``main`` or ``body`` element."""
    return pages.extract_articles(_pages(spark, data_dir).select("page_id", "html"))


def fetch_log_from_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract unprocessed pages and append them to ``article_fetches``, so the feed job needs no extraction service."""
    root = output_dir or create_temp_dir(spark, "fetch-log")
    fetch_log = StoredTable(
        spark, f"{root}/article_fetches", TABLE_SCHEMAS["article_fetches"]
    )
    processed_ids_df = fetch_log.read().select(F.col("fetch_id").alias("page_id"))
    fetch_log.append(
        pages.to_fetch_log(
            _pages(spark, data_dir).join(processed_ids_df, "page_id", "left_anti")
        )
    )
    return fetch_log.read()


def extract_articles_any_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each stored page's main content using text density and site templates instead of element names."""
    return layout.extract_stories(_pages(spark, data_dir))


def summarize_stored_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize stored pages into ``page_summaries``, and list the unusable ones in ``skipped_pages``."""
    root = output_dir or create_temp_dir(spark, "page-summaries")
    summaries_df = pages.summarize_pages(
        _pages(spark, data_dir), _lexicon(spark, data_dir)
    )
    stored_df = overwrite_table(summaries_df, f"{root}/page_summaries")
    skipped_df = stored_df.filter(F.col("status") != "summarized")
    overwrite_table(
        skipped_df.select("page_id", F.col("status").alias("reason"), "raw_word_count"),
        f"{root}/skipped_pages",
    )
    return stored_df


def route_by_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each fetched article and flag whether it is long enough to summarize."""
    return fetches.route_by_length(_read_fetches(spark, data_dir))


def annotate_articles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Annotate each fetched article and write it to ``annotated_articles`` for reuse by downstream jobs."""
    root = output_dir or create_temp_dir(spark, "annotated-articles")
    articles_df = fetches.get_fetched_articles(_read_fetches(spark, data_dir))
    annotated_df = fetches.annotate_articles(articles_df, _lexicon(spark, data_dir))
    n_tokens = F.size(F.flatten("sentences.words")).cast("bigint").alias("n_tokens")
    return overwrite_table(
        annotated_df.select("fetch_id", n_tokens, "sentences"),
        f"{root}/annotated_articles",
    )


def format_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format a Markdown reply for each fetched URL whose summary qualifies for publishing."""
    return summaries.format_replies(
        fetches.summarize_urls(
            _read_fetches(spark, data_dir), _lexicon(spark, data_dir)
        )
    )


def summary_cache_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, runs: int = 2
) -> DataFrame:
    """Incrementally load the fetch log into ``summary_cache``, oldest batch first, summarizing each URL once."""
    root = output_dir or create_temp_dir(spark, "summary-cache")
    cache = SummaryCache(f"{root}/summary_cache", _lexicon(spark, data_dir))
    for batch_df in split_by_range(
        _read_fetches(spark, data_dir), F.unix_micros("fetched_at"), runs
    ):
        cache.summarize_incremental(batch_df)
    return cache.read()


def summary_refresh_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, runs: int = 2
) -> DataFrame:
    """Upsert the fetch log into ``current_summaries`` in batches, keeping the summary of each URL's latest text."""
    root = output_dir or create_temp_dir(spark, "current-summaries")
    current_summaries = CurrentSummaries(
        f"{root}/current_summaries", _lexicon(spark, data_dir)
    )
    for batch_df in split_by_range(
        _read_fetches(spark, data_dir), F.col("fetch_id"), runs
    ):
        current_summaries.refresh(batch_df)
    current_summaries.table.compact()
    return current_summaries.read()


def stale_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cached summaries whose article was revised, and flag whether the revision is significant."""
    return gates.find_stale_summaries(
        _read_fetches(spark, data_dir), _lexicon(spark, data_dir)
    )


def gate_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the articles that would pass alternative length and reduction thresholds."""
    return gates.sweep_filter_thresholds(
        _read_fetches(spark, data_dir), _lexicon(spark, data_dir)
    )


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate article length quantiles per week."""
    return gates.estimate_length_quantiles(_read_fetches(spark, data_dir))
