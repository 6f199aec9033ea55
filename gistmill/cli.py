"""Summarize articles on Spark: a folder of files, a live feed of link posts, or a folder of tables."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence
from functools import partial

from pyspark.sql import SparkSession

from gistmill.cluster.session import build_session
from gistmill.learning.annotator import LearnedAnnotator
from gistmill.operators.annotation import Annotator, annotate
from gistmill.operators.reports import summarize_folder
from gistmill.plans import discover_jobs
from gistmill.settings import (
    DEFAULT_FEED_SETTINGS,
    DEFAULT_SUMMARY_SETTINGS,
    FeedSettings,
    SummarySettings,
    WatchSettings,
)
from gistmill.sources.english import english_lexicon
from gistmill.sources.schemas import TABLE_SCHEMAS
from gistmill.sources.tables import overwrite_table
from gistmill.streaming.feed import FeedJob
from gistmill.streaming.polls import read_poll_stream
from gistmill.streaming.raw_feed import RawFeedJob
from gistmill.streaming.runner import read_stream


def _build_summary_settings(options: argparse.Namespace) -> SummarySettings:
    return SummarySettings(
        window=options.window,
        tag_prefixes=tuple(options.tag_prefixes),
        legacy=options.legacy,
    )


def _build_feed_settings(options: argparse.Namespace) -> FeedSettings:
    return FeedSettings(
        min_words=options.min_words,
        min_reduction=options.min_reduction,
        n_phrases=options.n_phrases,
        summary=_build_summary_settings(options),
        url_buckets=options.url_buckets,
    )


def _annotator(spark: SparkSession, options: argparse.Namespace) -> Annotator:
    if options.models:
        return LearnedAnnotator.load(spark, options.models)
    return (
        spark.read.schema(TABLE_SCHEMAS["lexicon"]).parquet(options.lexicon)
        if options.lexicon
        else english_lexicon(spark)
    )


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in discover_jobs().items():
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")


def _run_job(options: argparse.Namespace) -> None:
    job = discover_jobs()[options.job]
    job_kwargs = (
        {"output_dir": options.output}
        if "output_dir" in inspect.signature(job).parameters
        else {}
    )
    overwrite_table(
        job(build_session(), options.data, **job_kwargs), f"{options.output}/result"
    )


def _run_folder(options: argparse.Namespace) -> None:
    spark = build_session()
    annotator = partial(annotate, lexicon=_annotator(spark, options))
    summarize_folder(
        spark,
        options.input,
        options.summaries,
        options.phrases,
        annotator,
        _build_summary_settings(options),
    )


def _run_feed(options: argparse.Namespace) -> None:
    spark = build_session()
    feeds = spark.read.schema(TABLE_SCHEMAS["feeds"]).parquet(options.feeds)
    watch_settings = (
        None
        if options.watch is None
        else WatchSettings(tuple(options.watch), options.look_back, options.poll_size)
    )
    job = FeedJob(
        options.output,
        feeds,
        options.fetches,
        _annotator(spark, options),
        _build_feed_settings(options),
        watch_settings,
    )
    polls = read_poll_stream(spark, options.polls, options.max_files)
    job.start(polls, None if options.once else options.interval).awaitTermination()


def _run_raw_feed(options: argparse.Namespace) -> None:
    spark = build_session()
    feeds = spark.read.schema(TABLE_SCHEMAS["feeds"]).parquet(options.feeds)
    job = RawFeedJob(
        options.output, feeds, _annotator(spark, options), _build_feed_settings(options)
    )
    poll_payloads = read_stream(
        spark, options.lines, "poll_payloads", options.max_files
    )
    pages = read_stream(spark, options.pages, "stored_pages", options.max_files)
    job.start(
        poll_payloads, pages, None if options.once else options.interval
    ).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    summary_parser = argparse.ArgumentParser(add_help=False)
    summary_parser.add_argument(
        "--lexicon",
        help="the tagger's lexicon table (default: built-in English function words)",
    )
    summary_parser.add_argument(
        "--models",
        help="a learned annotator's folder, to use in place of rules and lexicon",
    )
    summary_parser.add_argument(
        "--window",
        type=int,
        default=DEFAULT_SUMMARY_SETTINGS.window,
        help="the keyword window",
    )
    summary_parser.add_argument(
        "--tag-prefixes",
        nargs="+",
        default=DEFAULT_SUMMARY_SETTINGS.tag_prefixes,
        help="keyword tags",
    )
    summary_parser.add_argument(
        "--legacy", action="store_true", help="reproduce the legacy key phrases"
    )

    parser = argparse.ArgumentParser(prog="gistmill", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="name the jobs that 'run' takes").set_defaults(
        command=_list_jobs
    )

    run_parser = subparsers.add_parser(
        "run", help="run one job over a folder of tables"
    )
    run_parser.add_argument(
        "job", choices=discover_jobs(), metavar="JOB", help="a name that 'list' prints"
    )
    run_parser.add_argument("--data", required=True, help="the folder of input tables")
    run_parser.add_argument(
        "--output",
        required=True,
        help="gets the table 'result' and whatever else the job stores",
    )
    run_parser.set_defaults(command=_run_job)

    folder_parser = subparsers.add_parser(
        "folder", parents=[summary_parser], help="write two reports per text file"
    )
    folder_parser.add_argument(
        "--input", required=True, help="the folder of UTF-8 articles"
    )
    folder_parser.add_argument(
        "--summaries", required=True, help="the folder for summary reports"
    )
    folder_parser.add_argument(
        "--phrases", required=True, help="the folder for key-phrase reports"
    )
    folder_parser.set_defaults(command=_run_folder)

    stream_parser = argparse.ArgumentParser(add_help=False, parents=[summary_parser])
    stream_parser.add_argument(
        "--feeds", required=True, help="the table of feed settings"
    )
    stream_parser.add_argument(
        "--output",
        required=True,
        help="holds the checkpoint, the cache and the output tables",
    )
    stream_parser.add_argument(
        "--interval", default="5 seconds", help="how often to look for new files"
    )
    stream_parser.add_argument(
        "--once", action="store_true", help="handle what has landed, then end"
    )
    stream_parser.add_argument(
        "--max-files", type=int, help="the most files of a stream in one micro-batch"
    )
    stream_parser.add_argument(
        "--min-words",
        type=int,
        default=DEFAULT_FEED_SETTINGS.min_words,
        help="the length gate",
    )
    stream_parser.add_argument(
        "--min-reduction",
        type=float,
        default=DEFAULT_FEED_SETTINGS.min_reduction,
        help="the reduction gate",
    )
    stream_parser.add_argument(
        "--n-phrases",
        type=int,
        default=DEFAULT_FEED_SETTINGS.n_phrases,
        help="key phrases per reply",
    )
    stream_parser.add_argument(
        "--url-buckets",
        type=int,
        default=DEFAULT_FEED_SETTINGS.url_buckets,
        help="fixed for one --output",
    )

    feed_parser = subparsers.add_parser(
        "feed",
        parents=[stream_parser],
        help="answer the new link posts of a stream of polls",
    )
    feed_parser.add_argument(
        "--polls", required=True, help="the folder in which poll files land"
    )
    feed_parser.add_argument(
        "--fetches", required=True, help="the log of fetched articles"
    )
    feed_parser.add_argument(
        "--watch",
        nargs="*",
        metavar="COMMUNITY",
        help="narrow polls to these communities, or to any",
    )
    feed_parser.add_argument(
        "--look-back",
        type=int,
        default=WatchSettings.look_back,
        help="with --watch: a post's top age",
    )
    feed_parser.add_argument(
        "--poll-size",
        type=int,
        default=WatchSettings.poll_size,
        help="with --watch: posts per poll",
    )
    feed_parser.set_defaults(command=_run_feed)

    raw_feed_parser = subparsers.add_parser(
        "raw-feed",
        parents=[stream_parser],
        help="do so from raw poll lines and raw web pages",
    )
    raw_feed_parser.add_argument(
        "--lines", required=True, help="the folder in which files of poll lines land"
    )
    raw_feed_parser.add_argument(
        "--pages", required=True, help="the folder in which files of web pages land"
    )
    raw_feed_parser.set_defaults(command=_run_raw_feed)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    options.command(options)
