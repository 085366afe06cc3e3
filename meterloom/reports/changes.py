"""Reports on entity changes between consecutive snapshots or periods."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterloom.functions.numbers import coalesce_zero
from meterloom.functions.periods import is_period_start, shift_months_ms
from meterloom.operators.scans import GroupScan, agg_following, agg_preceding, agg_group
from meterloom.operators.snapshots import (
    clean_entity_rows,
    get_latest_entries,
    deduplicate_snapshot_entries,
)
from meterloom.operators.versions import compare_versions, has_changed, presence_label
from meterloom.schemas import PERIOD_START, SNAPSHOT, SPACE_PERIOD
from meterloom.storage import materialize

ATTRIBUTES = ("title", "kind", "author_team")


def usage_increments(history: DataFrame) -> DataFrame:
    """Compute each entity's usage delta between runs. Unlike snapshots, deltas are additive."""
    entity_rows = clean_entity_rows(history)
    scan = GroupScan.sized_on(entity_rows, (*SPACE_PERIOD, "id"))
    entries = deduplicate_snapshot_entries(
        entity_rows, "usage_amount", scan=scan
    ).dropna(subset="usage_amount")
    scanned = scan.apply(
        entries,
        ["ingested_at"],
        previous=agg_preceding(F.max, F.struct("ingested_at", "usage_amount")),
    )
    usage_delta = F.col("usage_amount") - coalesce_zero("previous.usage_amount")
    return scanned.select(
        *SPACE_PERIOD,
        "id",
        "ingested_at",
        "usage_amount",
        F.col("previous.ingested_at").alias("previous_at"),
        usage_delta.alias("usage_added"),
        (F.col("previous").isNotNull() & (usage_delta < 0)).alias("corrected"),
    )


def top_list_changes(history: DataFrame) -> DataFrame:
    """Find entities that entered, left or changed rank in a space's list between runs."""
    entity_rows = clean_entity_rows(history)
    snapshots = entity_rows.select(*SNAPSHOT).distinct()
    linked_snapshots = GroupScan.sized_on(snapshots, SPACE_PERIOD).apply(
        snapshots,
        ["ingested_at"],
        previous=agg_preceding(F.max, "ingested_at"),
        next=agg_following(F.min, "ingested_at"),
    )
    compared = compare_versions(
        entity_rows, linked_snapshots, SPACE_PERIOD, "ingested_at", "id", "entity_index"
    )
    return compared.filter(has_changed()).select(
        *SNAPSHOT,
        "id",
        F.col("previous").alias("previous_at"),
        presence_label("entered", "left", "moved").alias("change_type"),
        F.col("value_before").alias("index_before"),
        F.col("value_after").alias("index_after"),
        (F.col("value_before") - F.col("value_after")).alias("places_gained"),
    )


def entity_versions(history: DataFrame) -> DataFrame:
    """Build an SCD Type 2 dimension that tracks each entity's title, kind and team."""
    entity_rows = clean_entity_rows(history)
    scan = GroupScan.sized_on(entity_rows, ("space_id", "id"))
    order_by = ["ingested_at", PERIOD_START]
    attributes = F.struct(*ATTRIBUTES)
    observations = scan.apply(
        deduplicate_snapshot_entries(entity_rows, *ATTRIBUTES, scan=scan),
        order_by,
        previous=agg_preceding(
            F.max, F.struct(*order_by, attributes.alias("attributes"))
        ),
        position=agg_preceding(F.sum, F.lit(1)),
        total=agg_group(F.sum, F.lit(1)),
    ).fillna(0, "position")
    versions = scan.apply(
        observations.filter(~attributes.eqNullSafe(F.col("previous.attributes"))).drop(
            "previous"
        ),
        order_by,
        earlier_versions=agg_preceding(F.sum, F.lit(1)),
        next=agg_following(F.min, F.struct("position", "ingested_at")),
    )
    return versions.select(
        "space_id",
        "id",
        (coalesce_zero("earlier_versions") + 1).alias("version_no"),
        *ATTRIBUTES,
        F.col("ingested_at").alias("valid_from"),
        F.col("next.ingested_at").alias("valid_to"),
        (F.coalesce("next.position", "total") - F.col("position")).alias("sightings"),
    )


def period_over_period(history: DataFrame) -> DataFrame:
    """Compare each entity's latest reported usage with the prior period, if both have data."""
    history = history.filter(is_period_start(PERIOD_START))
    period_window = Window.partitionBy("space_id").orderBy(PERIOD_START)

    def get_adjacent_period(offset_months: int) -> Column:
        adjacent_start = F.lead(PERIOD_START, offset_months).over(period_window)
        return F.when(
            adjacent_start == shift_months_ms(PERIOD_START, offset_months),
            adjacent_start,
        )

    periods = clean_entity_rows(history).select(*SPACE_PERIOD).distinct()
    linked_periods = periods.withColumns(
        {"previous": get_adjacent_period(-1), "next": get_adjacent_period(1)}
    )
    entries = materialize(
        get_latest_entries(history, "usage_amount").drop("ingested_at")
    )
    compared = compare_versions(
        entries, linked_periods, ["space_id"], PERIOD_START, "id", "usage_amount"
    )
    previous_amount = F.col("value_before")
    usage_delta = coalesce_zero("value_after") - coalesce_zero(previous_amount)
    return compared.select(
        *SPACE_PERIOD,
        "id",
        presence_label("new", "dropped", "both").alias("presence"),
        F.col("value_after").alias("usage_amount"),
        previous_amount.alias("previous_amount"),
        usage_delta.alias("usage_change"),
        F.when(previous_amount > 0, usage_delta / previous_amount).alias(
            "change_ratio"
        ),
    )
