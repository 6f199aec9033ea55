"""Helpers for reading streams and starting streaming queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gistmill.sources.schemas import TABLE_SCHEMAS

BatchHandler = Callable[[DataFrame, int], None]


def read_stream(
    spark: SparkSession,
    input_path: str,
    table: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read the Parquet files in ``input_path`` as a stream, using the declared schema of ``table``."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table])
    return (
        reader.option("maxFilesPerTrigger", max_files_per_trigger)
        if max_files_per_trigger
        else reader
    ).parquet(input_path)


def start_foreach_batch(
    stream: DataFrame,
    batch_handler: BatchHandler,
    folder: str,
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start or resume a streaming query that passes each micro-batch to ``batch_handler``.

    With a ``trigger_interval`` such as ``"5 seconds"``, the query runs until it is stopped.
    Without one, it processes all available data and terminates.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{folder}/checkpoint"
    )
    return writer.foreachBatch(batch_handler).trigger(**trigger).start()
