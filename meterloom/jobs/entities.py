"""Build snapshots from parsed, nested entity records."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterloom.operators.flatten import flatten_nested, normalize_values
from meterloom.operators.metadata import stamp_snapshot
from meterloom.operators.scans import GroupScan, agg_preceding


def typed_records_snapshot(
    entities: DataFrame, run_time: datetime, struct_col: str = "profile"
) -> DataFrame:
    """Flatten ``struct_col``, index rows by ``entity_id`` per space and add snapshot metadata."""
    flattened = flatten_nested(
        entities.select("space_id", "entity_id", struct_col), struct_col
    )
    indexed = GroupScan.sized_on(entities, ["space_id"]).apply(
        normalize_values(flattened),
        ["entity_id"],
        entity_index=agg_preceding(F.sum, F.lit(1)),
    )
    return stamp_snapshot(indexed.fillna(0, "entity_index"), run_time)
