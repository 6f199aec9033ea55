"""Read and write folders that contain one UTF-8 text file per article or report."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gistmill.cluster.partitioning import BYTES_PER_TASK
from gistmill.cluster.workspace import resolve_hadoop_path, materialize

NAMES_PER_BATCH = 10_000


def _resolve_folder(spark: SparkSession, folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve ``folder`` as Spark does and return a PyArrow filesystem and path for use in Python workers."""
    uri = resolve_hadoop_path(spark, folder)[1].toUri()
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri.toASCIIString()))


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List a flat folder on an executor and return a materialized manifest of ``file_name`` and ``size``."""
    filesystem, root = _resolve_folder(spark, folder)

    def list_file_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _ in batches:
            files = (
                entry
                for entry in filesystem.get_file_info(fs.FileSelector(root))
                if entry.is_file
            )
            while chunk := [
                {"file_name": file.base_name, "size": file.size}
                for file in islice(files, NAMES_PER_BATCH)
            ]:
                yield pa.RecordBatch.from_pylist(chunk)

    return materialize(
        spark.range(0, 1, 1, 1).mapInArrow(
            list_file_batches, "file_name string, size bigint"
        )
    )


def read_file_text(spark: SparkSession, folder: str) -> Column:
    """Return a column with the full text of the file in ``folder`` named by each row's ``file_name``."""
    filesystem, root = _resolve_folder(spark, folder)

    def read_bytes(file_name: str) -> bytes:
        with filesystem.open_input_stream(
            f"{root}/{file_name}", compression=None
        ) as file:
            return file.read()

    @F.arrow_udf("binary")
    def file_content(file_names: pa.Array) -> pa.Array:
        return pa.array(map(read_bytes, file_names.to_pylist()), pa.binary())

    return F.make_valid_utf8(
        file_content.asNondeterministic()("file_name").cast("string")
    )


def read_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Read a flat folder into one row per file, with its ``file_name`` and full ``text``.

    Spark's built-in file source skips empty files and certain file names, and keeps the whole
    listing in driver memory, so tasks read the files from a manifest instead.
    """
    manifest_df = list_files(spark, folder)
    total_bytes = manifest_df.agg(F.sum("size")).first()[0] or 0
    num_partitions = max(
        total_bytes // BYTES_PER_TASK, spark.sparkContext.defaultParallelism
    )
    return manifest_df.repartition(num_partitions, "file_name").select(
        "file_name", read_file_text(spark, folder).alias("text")
    )


def write_text_files(df: DataFrame, text_col: str, folder: str) -> None:
    """Write each row's ``text_col`` to the file ``file_name`` in ``folder``, overwriting any existing file.

    Spark's writers generate their own file names, so tasks write the files directly. Task retries
    are idempotent because they rewrite the same bytes.
    """
    filesystem, root = _resolve_folder(df.sparkSession, folder)
    filesystem.create_dir(root)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, text in zip(*batch.to_pydict().values()):
                if "/" in name or name in ("", ".", ".."):
                    raise ValueError(f"not a plain file name: {name!r}")
                with filesystem.open_output_stream(
                    f"{root}/{name}", compression=None
                ) as file:
                    file.write(text.encode())
            yield batch.select([0])

    written_df = df.select("file_name", text_col).mapInArrow(
        write_files, "file_name string"
    )
    written_df.write.format("noop").mode("append").save()


def write_summary_reports(reports_df: DataFrame, folder: str) -> None:
    """Write each article's ``summary_report`` under the article's file name."""
    write_text_files(reports_df, "summary_report", folder)


def write_phrase_reports(reports_df: DataFrame, folder: str) -> None:
    """Write each article's ``phrase_report`` under the article's file name."""
    write_text_files(reports_df, "phrase_report", folder)
