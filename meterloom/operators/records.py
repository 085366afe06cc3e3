"""Parse responses and explode them into one row per record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterloom.functions.columns import ColumnOrName, as_column
from meterloom.functions.documents import is_valid_json
from meterloom.functions.envelopes import RECORD_KEYS, extract_records
from meterloom.functions.leaves import record_leaves
from meterloom.schemas import FALLBACK_INDEX, RAW_COLUMN


def with_evaluated(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column that is evaluated once per row, even if it is filtered on later.

    Predicate pushdown would copy a regular expression into the filter, but not a generator.
    """
    return df.withColumn(name, F.explode(F.array(value)))


def with_records(responses: DataFrame, keys: Sequence[str] = RECORD_KEYS) -> DataFrame:
    """Return the responses whose ``body`` is valid JSON, each with its ``records`` array."""
    parsed = with_evaluated(responses, "records", extract_records("body", keys))
    return parsed.filter(F.col("records").isNotNull())


def body_error_reason(is_valid: Column) -> Column:
    """Return ``missing_body``, ``invalid_json``, or null if the body is valid."""
    return F.when(F.col("body").isNull(), "missing_body").when(
        ~is_valid, "invalid_json"
    )


def invalid_bodies(responses: DataFrame) -> DataFrame:
    """Return the responses that ``with_records`` filters out, each with a ``reason``."""
    reason = body_error_reason(is_valid_json("body"))
    return with_evaluated(responses, "reason", reason).filter(
        F.col("reason").isNotNull()
    )


def explode_records(df: DataFrame, records: ColumnOrName = "records") -> DataFrame:
    """Return one row per ``record``, with a zero-based ``entity_index``.

    Order and duplicates are preserved.
    """
    other_columns = df.drop(records).columns if isinstance(records, str) else df.columns
    items = F.posexplode(records).alias("entity_index", "record")
    exploded = df.select(*map(as_column, other_columns), items)
    return exploded.withColumn("entity_index", F.col("entity_index").cast("bigint"))


def explode_records_with_fallback(
    df: DataFrame, records: str = "records", body: str = "body"
) -> DataFrame:
    """Like ``explode_records``, but an empty array produces one fallback row with the raw body.

    This keeps the run recorded and recoverable even if its envelope was not recognized.
    """
    raw_body = F.when(F.array_size(records) == 0, F.col(body))
    # Drop the body before exploding to avoid copying it to every record.
    without_body = df.withColumn(RAW_COLUMN, raw_body).drop(body)
    exploded = without_body.select(
        "*", F.posexplode_outer(records).alias("entity_index", "record")
    )
    index = F.coalesce("entity_index", F.lit(FALLBACK_INDEX)).cast("bigint")
    return exploded.withColumn("entity_index", index).drop(records)


def explode_leaves(df: DataFrame, record: str = "record") -> DataFrame:
    """Return one row per leaf of each record, with its ``path`` and ``value``."""
    return df.select("*", F.inline(record_leaves(record))).drop(record)


def explode_leaves_by_shape(
    df: DataFrame, record: str = "record", *keys: str
) -> DataFrame:
    """Explode the leaves of one record per schema and ``keys``, with the group size in ``records``.

    Records with the same schema have the same paths and types, and a service sends few distinct
    schemas. This gives exact path and type information at a fraction of the cost.
    """
    representatives = df.groupBy(*keys, F.schema_of_variant(record)).agg(
        F.any_value(record).alias(record), F.count("*").alias("records")
    )
    return explode_leaves(representatives.select(*keys, "records", record), record)
