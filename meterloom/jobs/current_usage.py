"""Maintain a table of the latest usage per entity and period through upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterloom.operators.rows import responses_to_rows
from meterloom.schemas import ENTITY_SCHEMA, SPACE_PERIOD
from meterloom.sinks.period_table import PeriodTable

_MERGE_KEYS = (*SPACE_PERIOD, "id")
_VALUE_COLUMNS = ("ingested_at", "entity_index", "title", "usage_amount", "usage_runs")


def _get_latest_records(rows: DataFrame) -> DataFrame:
    """Return the latest record for each merge key.

    Ties prefer responses over seeded history, then the lowest ``entity_index``. The result is
    independent of batching, so late or repeated merges are safe.
    """
    precedence = F.struct("ingested_at", "response_id", -F.col("entity_index"))
    return (
        rows.filter(F.col("id").isNotNull())
        .groupBy(*_MERGE_KEYS)
        .agg(
            F.max_by(F.struct(*_VALUE_COLUMNS, "response_id"), precedence).alias(
                "winner"
            ),
            F.bool_or("seeded").alias("seeded"),
        )
        .select(*_MERGE_KEYS, "winner.*", "seeded")
    )


def seed_current_usage(history: DataFrame, table: PeriodTable) -> None:
    lineage_columns = {"response_id": F.lit(None).cast("bigint"), "seeded": F.lit(True)}
    table.replace(_get_latest_records(history.withColumns(lineage_columns)))


def upsert_responses(responses: DataFrame, table: PeriodTable) -> None:
    """Upsert landed responses. A late-arriving older response never overwrites a newer row."""
    rows = responses_to_rows(responses, ENTITY_SCHEMA, carry=["response_id"])
    table.merge(
        _get_latest_records(rows.withColumn("seeded", F.lit(False))),
        _get_latest_records,
    )


def read_current_usage(table: PeriodTable) -> DataFrame:
    """Read the table, adding ``merge_action`` to show how each row has changed since seeding."""
    action = (
        F.when(F.col("response_id").isNull(), "kept")
        .when(F.col("seeded"), "updated")
        .otherwise("inserted")
    )
    return table.read().select(
        *_MERGE_KEYS, *_VALUE_COLUMNS, action.alias("merge_action")
    )
