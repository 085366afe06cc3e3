"""Streaming ingestion of scheduled runs and API replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterloom.functions.periods import period_start_ms
from meterloom.functions.times import micros_between
from meterloom.operators.flatten import RecordSchema, align_sparse_records
from meterloom.operators.records import invalid_bodies
from meterloom.operators.rows import responses_to_rows
from meterloom.schemas import (
    ENTITY_SCHEMA,
    PERIOD_START,
    RAW_COLUMN,
    SPACE_PERIOD,
    TABLE_SCHEMAS,
)
from meterloom.sinks.change_log import ChangeLog
from meterloom.sinks.period_table import collect_period_keys
from meterloom.sources.http import TIMEOUT
from meterloom.sources.replies import is_accepted, with_outcome_and_count
from meterloom.storage import cached
from meterloom.streaming.runner import append_files, for_each_batch


def ingest_stream(
    responses: DataFrame,
    schema: RecordSchema,
    path: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Flatten new responses and append the rows, each with its source response's timestamp."""
    return append_files(
        responses_to_rows(responses, schema), path, checkpoint, interval
    )


def quarantine_stream(
    responses: DataFrame, path: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Quarantine the responses that ``ingest_stream`` cannot flatten."""
    return append_files(invalid_bodies(responses), path, checkpoint, interval)


def route_replies(
    replies: DataFrame, path: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Write deduplicated replies to ``area=landing`` if accepted, otherwise ``area=quarantine``."""
    classified = with_outcome_and_count(replies.dropDuplicates(["run_id"]))
    area = F.when(is_accepted(), "landing").otherwise("quarantine")
    return append_files(
        classified.withColumn("area", area), path, checkpoint, interval, "area"
    )


def read_routed_replies(spark: SparkSession, path: str) -> DataFrame:
    """Read both ``area`` partitions written by ``route_replies``.

    Spark skips uncommitted files only when reading from the root directory.
    """
    schema = f"{TABLE_SCHEMAS['api_replies']}, record_count bigint, outcome string, area string"
    return spark.read.schema(schema).parquet(path)


def match_runs_with_replies(
    runs: DataFrame,
    replies: DataFrame,
    table: ChangeLog,
    checkpoint: str,
    timeout: int = TIMEOUT,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain a table recording whether each run was ``answered`` within ``timeout`` seconds.

    Replies are sometimes logged hours after they arrive, and a watermarked join would drop them.
    Instead, a run is written as unanswered immediately, then upserted if an on-time reply appears.
    """
    events = align_sparse_records(
        runs.select("run_id", "space_id", "started_at"),
        replies.select("run_id", "finished_at", "http_status"),
    )
    value_columns = ("space_id", "started_at", "finished_at", "http_status")
    merged = events.groupBy("run_id").agg(
        *(F.max(name).alias(name) for name in value_columns)
    )
    latency = micros_between("started_at", "finished_at")
    within_timeout = latency.between(0, timeout * 1_000_000)
    run_statuses = merged.filter(F.col("started_at").isNotNull()).select(
        "run_id",
        "space_id",
        "started_at",
        F.coalesce(within_timeout, F.lit(False)).alias("answered"),
        F.when(within_timeout, F.col("http_status")).alias("http_status"),
        F.when(within_timeout, latency).alias("latency_us"),
        period_start_ms("started_at").alias(PERIOD_START),
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch, ["run_id"], batch_id)

    return for_each_batch(run_statuses, write_batch, checkpoint, interval)


def serve_latest_snapshots(
    responses: DataFrame,
    table: ChangeLog,
    checkpoint: str,
    schema: RecordSchema = ENTITY_SCHEMA,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the latest non-empty snapshot per space and period, fully replacing older ones."""
    latest_first = [F.desc("ingested_at"), F.desc("response_id")]

    def get_latest_snapshots(df: DataFrame) -> DataFrame:
        rank = F.rank().over(Window.partitionBy(*SPACE_PERIOD).orderBy(*latest_first))
        latest = df.withColumn("_rank", rank).filter(F.col("_rank") == 1).drop("_rank")
        return latest.dropDuplicates([*SPACE_PERIOD, "entity_index"])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        flattened = responses_to_rows(batch, schema, carry=["response_id"])
        with cached(
            flattened.filter(F.col("entity_index") >= 0).drop(RAW_COLUMN)
        ) as incoming:
            existing = table.read_touched(
                incoming, SPACE_PERIOD, collect_period_keys(incoming)
            )
            latest = get_latest_snapshots(existing.unionByName(incoming))
            table.revise(existing, latest, [*SPACE_PERIOD, "entity_index"], batch_id)

    return for_each_batch(responses, write_batch, checkpoint, interval)
