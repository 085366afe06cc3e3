"""Queries that export flat tables, CSV files and JSON documents, and import legacy exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom.functions import documents
from meterloom.jobs.entities import typed_records_snapshot
from meterloom.jobs.responses import import_csv_exports
from meterloom.operators import flatten, metadata
from meterloom.operators.rows import responses_to_rows
from meterloom.plans import RUN_TIME
from meterloom.schemas import ENTITY_SCHEMA, SNAPSHOT
from meterloom.sinks import csv_export, tables
from meterloom.sinks.json_export import sink_json_documents
from meterloom.sources.csv_texts import align_records, validate_csv_texts
from meterloom.sources.json_files import source_json_documents
from meterloom.sources.tables import read_table
from meterloom.storage import materialize, spread, unique_name, work_folder


def _read_landed_rows(spark: SparkSession, data_dir: str, *carry: str) -> DataFrame:
    responses = spread(read_table(spark, data_dir, "responses"))
    return responses_to_rows(responses, ENTITY_SCHEMA, carry=carry)


def _read_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "csv_exports"))


def sink_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the landed responses, export them as CSV, and read the export back."""
    output_dir = work_folder(spark, "csv")
    schema = csv_export.sink_csv(_read_landed_rows(spark, data_dir), output_dir)
    return csv_export.read_csv_export(spark, output_dir, schema)


def sink_table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append flattened landed responses to a table created on first write, and read it back."""
    df = _read_landed_rows(spark, data_dir)
    table_name = unique_name("usage")
    tables.sink_table_append(df, table_name, location=work_folder(spark, "table"))
    return tables.read_appended(spark, table_name, df.schema)


def csv_exports_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import legacy CSV exports into a table with a unified schema; quarantine malformed files."""
    output_dir = work_folder(spark, "csv_import")
    csv_files = _read_csv_exports(spark, data_dir)
    return import_csv_exports(
        csv_files, f"{output_dir}/table", f"{output_dir}/quarantine"
    )


def order_metadata_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return legacy CSV records in flat-table column order, with metadata columns first."""
    records = align_records(validate_csv_texts(_read_csv_exports(spark, data_dir)))
    return metadata.order_metadata_first(records)


def align_sparse_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the entity rows from the history, landed responses and legacy CSV exports."""
    history = read_table(spark, data_dir, "snapshot_history")
    return flatten.align_sparse_records(
        history.withColumn("tags", documents.serialize_json("tags")),
        _read_landed_rows(spark, data_dir, "response_id"),
        align_records(validate_csv_texts(_read_csv_exports(spark, data_dir))),
    )


def serialize_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize the entity attributes of each history row as a JSON document."""
    entity_json = documents.serialize_json(
        F.struct("id", "title", "kind", "author_team", "tags")
    )
    history = read_table(spark, data_dir, "snapshot_history")
    return history.select(*SNAPSHOT, "entity_index", entity_json.alias("entity_json"))


def normalize_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each entity's numeric metrics and explode to one row per recent spend value."""
    entities = flatten.normalize_values(read_table(spark, data_dir, "entity_records"))
    return entities.select(
        "entity_id",
        "profile.metrics.success_rate",
        F.col("profile.metrics.spend.mean").alias("mean_spend"),
        F.posexplode_outer("profile.metrics.spend.recent").alias("spend_no", "spend"),
    )


def flatten_typed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the nested entity records as a flat table with run metadata, and read it back."""
    snapshot = typed_records_snapshot(
        read_table(spark, data_dir, "entity_records"), RUN_TIME
    )
    derived_cols = {
        "recent_max": F.array_max("metrics_spend_recent"),
        "tags_json": documents.serialize_json("tags"),
    }
    materialized_df = materialize(snapshot, work_folder(spark, "entity_snapshot"))
    return materialized_df.withColumns(derived_cols).drop(
        "metrics_spend_recent", "tags"
    )


def entity_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export entity records as JSON, then read back each document with its ID and three fields."""
    output_dir = work_folder(spark, "entity_json")
    sink_json_documents(
        spread(read_table(spark, data_dir, "entity_records")), output_dir
    )

    def extract_field(data_type: str, *field_path: str) -> Column:
        return documents.member("document", field_path, data_type).alias(field_path[-1])

    return source_json_documents(spark, output_dir).select(
        extract_field("bigint", "entity_id"),
        F.col("raw_text").alias("document"),
        extract_field("string", "created_at"),
        extract_field("string", "profile", "title"),
        extract_field("double", "profile", "metrics", "success_rate"),
    )
