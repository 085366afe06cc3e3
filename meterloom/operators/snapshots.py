"""Operators for querying the append-only snapshot history.

Each run stores cumulative period-to-date usage, so select or diff snapshots; never sum them.
Reruns may have appended duplicate rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterloom.functions.numbers import finite_or_null
from meterloom.functions.times import parse_time
from meterloom.operators.records import with_evaluated
from meterloom.operators.scans import GroupScan
from meterloom.schemas import FALLBACK_INDEX, RUN_COLUMNS, SNAPSHOT, SPACE_PERIOD


def clean_entity_rows(history: DataFrame) -> DataFrame:
    """Drop rows with a null entity ID and replace non-finite usage amounts with null."""
    return history.filter(F.col("id").isNotNull()).withColumn(
        "usage_amount", finite_or_null("usage_amount")
    )


def with_run_time(df: DataFrame) -> DataFrame:
    """Parse ``ingested_at`` into ``run_time``, dropping rows without a valid timestamp."""
    parsed_df = with_evaluated(df, "run_time", parse_time("ingested_at"))
    return parsed_df.filter(F.col("run_time").isNotNull())


def deduplicate_snapshot_entries(
    df: DataFrame, *value_cols: str, scan: GroupScan | None = None
) -> DataFrame:
    """Deduplicate by snapshot and ``id``, keeping the entry with the lowest ``entity_index``.

    ``scan`` determines the partition count and partition keys. If omitted, snapshot sizes are
    estimated with an extra pass over the key columns of ``df``.
    """
    scan = scan or GroupScan.sized_on(df, SNAPSHOT)
    return scan.aggregate(
        df,
        (*SNAPSHOT, "id"),
        F.min("entity_index").alias("entity_index"),
        *(F.min_by(column, "entity_index").alias(column) for column in value_cols),
    )


def get_latest_snapshot_keys(
    df: DataFrame, keys: Sequence[str] = SPACE_PERIOD
) -> DataFrame:
    """Return the ``keys`` and ``ingested_at`` of each group's latest snapshot.

    A fallback-only run is selected only if no run in the group has entity rows.
    """
    runs = df.groupBy(*keys, "ingested_at").agg(
        F.max("entity_index").alias("last_index")
    )
    latest_with_entities = F.max(F.when(F.col("last_index") >= 0, F.col("ingested_at")))
    latest_ingested_at = F.coalesce(latest_with_entities, F.max("ingested_at"))
    return runs.groupBy(*keys).agg(latest_ingested_at.alias("ingested_at"))


def filter_latest_snapshots(
    df: DataFrame, keys: Sequence[str] = SPACE_PERIOD
) -> DataFrame:
    """Filter to the snapshots selected by ``get_latest_snapshot_keys``."""
    # Spark will not split a skewed join whose partitioning a later aggregate could reuse. A single
    # struct join key prevents that reuse, so a large snapshot is always split across tasks.
    join_key = F.struct(*keys, "ingested_at")
    latest_keys = get_latest_snapshot_keys(df, keys).select(join_key.alias("newest"))
    return df.join(latest_keys, join_key == F.col("newest"), "left_semi")


def get_latest_entries(history: DataFrame, *value_cols: str) -> DataFrame:
    """Return deduplicated entries of the latest snapshot with entity IDs per space and period."""
    entities = clean_entity_rows(history)
    return deduplicate_snapshot_entries(
        filter_latest_snapshots(entities),
        *value_cols,
        scan=GroupScan.sized_on(entities, SNAPSHOT),
    )


def latest_snapshots(history: DataFrame) -> DataFrame:
    """Return the distinct, unmodified rows of the latest snapshot per space and period."""
    return filter_latest_snapshots(history).select(*history.columns).distinct()


def run_summary(df: DataFrame) -> DataFrame:
    """Count total, distinct and fallback rows per run, space and period."""
    # Duplicates share an index. Packing indexes into 64-bit bitmaps shuffles few rows per snapshot.
    bitmaps = df.groupBy(*RUN_COLUMNS, F.shiftright("entity_index", 6)).agg(
        F.count("*").alias("rows"),
        F.bit_or(F.expr("shiftleft(1L, int(entity_index & 63))")).alias("indexes"),
        F.count_if(F.col("entity_index") == FALLBACK_INDEX).alias("fallbacks"),
    )
    return bitmaps.groupBy(*RUN_COLUMNS).agg(
        F.sum("rows").alias("row_count"),
        F.sum(F.bit_count("indexes")).alias("distinct_rows"),
        F.sum("fallbacks").alias("fallback_rows"),
    )
