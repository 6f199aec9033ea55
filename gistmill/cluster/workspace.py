"""Scratch space and checkpoints in the shared folder named by ``spark.checkpoint.dir``.

Nothing is kept on an executor's own disk, so losing an executor never loses a result.
"""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import uuid
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local mode falls back to a temp directory if it is unset."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="gistmill-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, truncating its lineage."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def write_temp_table(df: DataFrame) -> DataFrame:
    """Write ``df`` to a temporary Parquet table and read it back, giving Spark accurate size statistics.

    The checkpoint made by ``materialize`` keeps its plan's size estimate, and joins multiply estimates.
    With iterative self-joins, the estimate's digit count doubles each iteration until the planner stalls.
    """
    path = f"{create_temp_dir(df.sparkSession, 'table')}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_temp_dir(spark: SparkSession, prefix: str) -> str:
    """Create a unique subdirectory of the shared directory that is deleted when the application exits."""
    fs, path = resolve_hadoop_path(
        spark, f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
    )
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return path.toString()


def resolve_hadoop_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and fully qualified ``Path`` for ``location``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(path)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    fs, path = resolve_hadoop_path(spark, location)
    return fs.exists(path)
