"""Fit a linear usage trend to each entity's snapshots within a period."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterloom.functions.numbers import REPORT_DIGITS
from meterloom.functions.periods import DAY_MS
from meterloom.functions.times import epoch_seconds, utc_day
from meterloom.operators.scans import GroupScan
from meterloom.operators.snapshots import (
    clean_entity_rows,
    deduplicate_snapshot_entries,
    with_run_time,
)
from meterloom.schemas import PERIOD_END, PERIOD_START, SPACE_PERIOD


def entity_usage_trend(history: DataFrame, min_days: int = 3) -> DataFrame:
    """Return each entity's least-squares ``daily_rate`` and its projected usage at period end.

    Entities with usage amounts on fewer than ``min_days`` distinct days are excluded.
    """
    rows = clean_entity_rows(history)
    entity_scan = GroupScan.sized_on(rows, (*SPACE_PERIOD, "id"))
    entries = deduplicate_snapshot_entries(
        rows, "usage_amount", PERIOD_END, scan=entity_scan
    )
    points = with_run_time(entries.filter(F.col("usage_amount").isNotNull()))
    start_ms = F.col(PERIOD_START).cast("decimal(20,0)")
    elapsed_days = (epoch_seconds("run_time") * 1000 - start_ms).cast("double") / DAY_MS
    fitted = (
        points.withColumn("days", elapsed_days)
        .groupBy(*SPACE_PERIOD, "id")
        .agg(
            F.count("*").alias("point_count"),
            F.count_distinct(utc_day("run_time")).alias("dates"),
            F.regr_slope("usage_amount", "days").alias("slope"),
            F.regr_intercept("usage_amount", "days").alias("intercept"),
            F.max(PERIOD_END).alias(PERIOD_END),
        )
    )
    period_days = (F.col(PERIOD_END) - start_ms).cast("double") / DAY_MS
    projected_usage = F.col("intercept") + F.col("slope") * period_days
    return fitted.filter(F.col("dates") >= min_days).select(
        *SPACE_PERIOD,
        "id",
        "point_count",
        F.round("slope", REPORT_DIGITS).alias("daily_rate"),
        F.round(projected_usage, REPORT_DIGITS).alias("projected_usage"),
    )
