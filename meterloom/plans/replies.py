"""Queries that flatten, archive and profile landed API responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom.functions import envelopes
from meterloom.functions.documents import parse_json_strict
from meterloom.functions.times import utc_literal
from meterloom.jobs import responses as loads
from meterloom.operators import flatten, records
from meterloom.plans import NEXT_PERIOD
from meterloom.reports import replies
from meterloom.schemas import RAW_COLUMN, TABLE_SCHEMAS
from meterloom.sinks import json_export
from meterloom.sinks.period_table import PeriodTable
from meterloom.sources.tables import read_table
from meterloom.storage import materialize, spread, work_folder

# Broadcast the row counts for up to this many responses to avoid shuffling the response bodies.
_BROADCAST_COUNTS = 4_000_000


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "responses")


def _read_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(_read_responses(spark, data_dir).select("response_id", "body"))


def _extract_record_ids(
    spark: SparkSession, data_dir: str, records_col: Column
) -> DataFrame:
    exploded = records.explode_records(_read_bodies(spark, data_dir), records_col).drop(
        "body"
    )
    return flatten.flatten_nested(exploded, "record", "id bigint")


def extract_root_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the index and ID of each record in responses that are top-level JSON arrays."""
    return _extract_record_ids(
        spark, data_dir, envelopes.extract_root_array(parse_json_strict("body"))
    )


def extract_priority_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the index and ID of each record under a known envelope key."""
    return _extract_record_ids(
        spark, data_dir, envelopes.extract_priority_key(parse_json_strict("body"))
    )


def extract_record_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the index and ID of each ``recordMap`` record, indexed in document order."""
    return _extract_record_ids(spark, data_dir, envelopes.extract_record_map("body"))


def index_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the index and ID of each record in every response, regardless of envelope type."""
    return _extract_record_ids(spark, data_dir, envelopes.extract_records("body"))


def extract_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each response's records as JSON, with their index and envelope type."""
    return replies.extract_items(_read_responses(spark, data_dir))


def fallback_raw_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each response's record indexes, or its raw body at index -1 if it has no records."""
    parsed = records.with_records(_read_bodies(spark, data_dir))
    return records.explode_records_with_fallback(parsed).select(
        "response_id", "entity_index", RAW_COLUMN
    )


def flatten_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every response's records into one column per leaf path, at any depth."""
    parsed = records.with_records(_read_bodies(spark, data_dir)).drop("body")
    return flatten.flatten_nested(materialize(records.explode_records(parsed)))


def responses_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten landed responses into rows and quarantine responses without a valid body."""
    return loads.flatten_landed(
        _read_responses(spark, data_dir), work_folder(spark, "quarantine")
    )


def responses_to_inferred_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a wide table with one column per inferred field, and describe those columns."""
    work_dir = work_folder(spark, "inferred")
    responses = _read_responses(spark, data_dir)
    table = loads.load_inferred_table(
        responses, f"{work_dir}/table", f"{work_dir}/quarantine"
    )
    return loads.describe_leaf_columns(table)


def sink_raw_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the landed responses as JSON Lines, and read the archive back."""
    archive_dir = work_folder(spark, "archive")
    json_export.sink_raw_json(_read_responses(spark, data_dir), archive_dir)
    return json_export.read_raw_json(spark, archive_dir, TABLE_SCHEMAS["responses"])


def raw_archive_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the responses in two batches and rebuild the flat table from the archive alone."""
    work_dir = work_folder(spark, "replay")
    responses = _read_responses(spark, data_dir)
    is_before_cutoff = F.col("ingested_at") < utc_literal(NEXT_PERIOD)
    for batch in (
        responses.filter(is_before_cutoff),
        responses.filter(~is_before_cutoff),
    ):
        json_export.sink_raw_json(batch, f"{work_dir}/archive")

    table = PeriodTable(spark, f"{work_dir}/table")
    archived = loads.replay_archive(spark, f"{work_dir}/archive", table)
    row_counts = (
        table.read().groupBy("response_id").agg(F.count("*").alias("rebuilt_rows"))
    )
    if responses.count() <= _BROADCAST_COUNTS:
        row_counts = F.broadcast(row_counts)
    with_counts = archived.join(row_counts, "response_id", "left").fillna(
        0, "rebuilt_rows"
    )
    return with_counts.withColumnRenamed("copies", "archived_copies")


def flatten_to_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per leaf field of every record, at any depth."""
    return replies.leaf_cells(_read_responses(spark, data_dir))


def infer_record_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every field path in the responses with its column name, type and frequency."""
    return replies.field_catalogue(_read_responses(spark, data_dir))


def column_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find responses whose fields would flatten to duplicate or reserved column names."""
    return replies.name_collisions(_read_responses(spark, data_dir))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the days on which the API added a field, removed one or changed its type."""
    return replies.schema_drift(_read_responses(spark, data_dir))


def mistyped_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report values loaded as null because their JSON type does not match the declared type."""
    return replies.mistyped_values(_read_responses(spark, data_dir))


def envelope_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count responses, fallbacks and responses at the record limit by day and envelope type."""
    return replies.envelope_census(_read_responses(spark, data_dir))
