"""Read folders of raw JSON responses without a schema."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom.functions.documents import json_type, parse_json_strict
from meterloom.functions.envelopes import INVALID_ENVELOPE, extract_parsed_records
from meterloom.functions.periods import service_period_bounds
from meterloom.functions.times import utc_literal
from meterloom.operators.records import with_evaluated


def source_json_documents(
    spark: SparkSession, path: str, whole_file: bool = False
) -> DataFrame:
    """Read one row per line, or per file, with its ``raw_text`` and parsed ``document``.

    A document may have any root type. Invalid JSON is parsed as null, so a malformed line does not
    affect other rows. Blank lines are skipped.
    """
    raw_df = spark.read.text(path, wholetext=whole_file).select(
        F.col("value").alias("raw_text")
    )
    non_blank_df = raw_df.filter(F.trim("raw_text") != "")
    return with_evaluated(non_blank_df, "document", parse_json_strict("raw_text"))


def as_responses(
    documents: DataFrame, space_id: str | Column, ingested_at: datetime | None = None
) -> DataFrame:
    """Convert raw documents to responses by adding the run metadata required for flattening."""
    ingestion_ts = utc_literal(ingested_at)
    return documents.withColumn("period", service_period_bounds(ingestion_ts)).select(
        ingestion_ts.alias("ingested_at"),
        F.lit(space_id).alias("space_id"),
        "period.*",
        F.col("raw_text").alias("body"),
    )


def describe_documents(documents: DataFrame) -> DataFrame:
    """Return each document's raw text, ``root_type`` (or ``invalid``) and ``record_count``."""
    document = F.col("document")
    records = F.when(document.isNotNull(), extract_parsed_records("raw_text", document))
    return documents.select(
        "raw_text",
        F.coalesce(json_type(document), F.lit(INVALID_ENVELOPE)).alias("root_type"),
        F.array_size(records).cast("bigint").alias("record_count"),
    )
