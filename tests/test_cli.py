"""Tests for the command-line interface."""

import pytest

from gistmill.cli import main
from gistmill.plans import discover_jobs
from gistmill.sources.tables import read_table, table_path
from tests.brute_force import corpus, streams
from tests.helpers import assert_rows_equal

ARTICLE = "Rivers have silt. It was so. The river delta has silt. Delta farms have rice. Rice prices were"
SUMMARY_REPORT = "15 of 22 words (31.8% less)\n\nRivers have silt.\nThe river delta has silt.\nDelta farms have rice."


def test_list_describes_every_job(capsys):
    main(["list"])
    assert [
        line.split(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(discover_jobs())


def test_run_writes_result_alongside_job_tables(spark, odd, tmp_path):
    main(
        ["run", "validate_annotations", "--data", odd.folder, "--output", str(tmp_path)]
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/result"), corpus.validate_annotations(odd)
    )
    assert (tmp_path / "damaged_sentences").is_dir()


def test_folder_overwrites_reports_when_article_changes(spark, tmp_path):
    articles_dir, summaries_dir, phrases_dir = (
        tmp_path / name for name in ("my articles", "summaries", "phrases")
    )
    articles_dir.mkdir()
    for text in ("An earlier and much longer version. " * 50, ARTICLE):
        (articles_dir / "1.txt").write_text(text)
        main(
            [
                "folder",
                "--input",
                str(articles_dir),
                "--summaries",
                str(summaries_dir),
                "--phrases",
                str(phrases_dir),
            ]
        )
    assert [file.read_text() for file in summaries_dir.iterdir()] == [SUMMARY_REPORT]
    assert (phrases_dir / "1.txt").read_text().splitlines()[:2] == [
        "(2.472171,Delta farms)",
        "(2.374891,river delta)",
    ]


def test_folder_rejects_same_input_and_output_dir(spark, tmp_path):
    with pytest.raises(ValueError, match="must differ"):
        main(
            [
                "folder",
                "--input",
                str(tmp_path),
                "--summaries",
                f"{tmp_path}/",
                "--phrases",
                f"{tmp_path}/phrases",
            ]
        )


def test_feed_writes_replies_for_available_polls(spark, odd, tmp_path):
    read_table(spark, odd.folder, "feed_polls").write.parquet(f"{tmp_path}/polls")
    table_by_option = {
        "--feeds": "feeds",
        "--fetches": "article_fetches",
        "--lexicon": "lexicon",
    }
    table_args = [
        arg
        for option, name in table_by_option.items()
        for arg in (option, table_path(odd.folder, name))
    ]
    main(
        [
            "feed",
            "--polls",
            f"{tmp_path}/polls",
            "--output",
            f"{tmp_path}/job",
            "--once",
            *table_args,
        ]
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/job/outbox").drop("batch_id"),
        streams.reply_outbox_restart(odd),
    )
