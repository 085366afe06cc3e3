"""Helpers for reading landed files as a stream and starting streaming queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from meterloom.schemas import TABLE_SCHEMAS

# Cap the input per micro-batch so a backlog after long downtime is split into normal-sized batches.
BATCH_BYTES = 16 * 1024**3


def read_landed(
    spark: SparkSession, path: str, table: str, batch_bytes: int | None = BATCH_BYTES
) -> DataFrame:
    """Stream the Parquet files under ``path`` recursively, using the schema of ``table``."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table])
    if batch_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    return reader.parquet(path, recursiveFileLookup=True)


def start(
    writer: DataStreamWriter, checkpoint: str, interval: str | None
) -> StreamingQuery:
    """Start a query that triggers every ``interval``; if unset, process available data and stop."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def append_files(
    df: DataFrame, path: str, checkpoint: str, interval: str | None, *partition_by: str
) -> StreamingQuery:
    """Append a stream to a Parquet directory with exactly-once semantics."""
    writer = df.writeStream.format("parquet").option("path", path)
    return start(writer.partitionBy(*partition_by), checkpoint, interval)


def for_each_batch(
    df: DataFrame,
    write_batch: Callable[[DataFrame, int], object],
    checkpoint: str,
    interval: str | None,
) -> StreamingQuery:
    """Call ``write_batch`` on each micro-batch of new or updated rows. Batches may be replayed."""
    return start(
        df.writeStream.outputMode("update").foreachBatch(write_batch),
        checkpoint,
        interval,
    )
