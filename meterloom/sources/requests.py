"""Build usage service requests for scheduled runs.

A run is a row with ``run_id``, ``space_id``, ``started_at`` and an optional ``as_of`` string.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom.functions.periods import (
    ANCHOR_DAY,
    period_dates,
    period_start_ms,
    shift_months_ms,
)
from meterloom.functions.times import iso_timestamp, parse_time, to_utc, utc_literal
from meterloom.operators.usage import DIRECTION, ENTITY_TABLE, LIST_LIMIT
from meterloom.schemas import PERIOD_END, PERIOD_START, SPACE_PERIOD


@dataclass(frozen=True)
class ListRequest:
    """Parameters of the entity list request for a space and period."""

    entity_table: str = ENTITY_TABLE
    limit: int = LIST_LIMIT
    direction: str = DIRECTION
    anchor_day: int = ANCHOR_DAY

    def __post_init__(self) -> None:
        if self.limit < 1:
            raise ValueError(f"limit must be at least 1, not {self.limit}.")
        if self.direction not in ("asc", "desc"):
            raise ValueError(
                f"direction must be 'asc' or 'desc', not {self.direction!r}."
            )

    def body(self) -> Column:
        """Build the JSON request body for a row's space and period, using the API's field names."""
        return F.to_json(
            F.struct(
                F.col("space_id").alias("spaceId"),
                F.col(PERIOD_START).alias("servicePeriodStart"),
                F.col(PERIOD_END).alias("servicePeriodEnd"),
                F.lit(self.limit).alias("limit"),
                F.lit(self.direction).alias("sortDirection"),
                F.lit(self.entity_table).alias("entityTable"),
            )
        )


def create_runs_for_spaces(
    spark: SparkSession, space_ids: Sequence[str], started_at: datetime | None = None
) -> DataFrame:
    """Create one run per space for a small list of unscheduled spaces, starting now by default."""
    spaces = spark.range(1).select(
        F.explode(F.lit(sorted(set(space_ids)))).alias("space_id")
    )
    start_ts = utc_literal(started_at)
    return spaces.select(
        F.xxhash64("space_id", start_ts).alias("run_id"),
        "space_id",
        start_ts.alias("started_at"),
        F.lit(None).cast("string").alias("as_of"),
    )


def resolve_runs(runs: DataFrame, anchor_day: int = ANCHOR_DAY) -> DataFrame:
    """Add each run's ``instant`` and period bounds, all null if ``as_of`` cannot be parsed.

    The period is resolved once, here, so a request and its resulting rows always agree on it.
    """
    instant = F.when(F.col("as_of").isNull(), F.col("started_at")).otherwise(
        parse_time("as_of")
    )
    return (
        to_utc(runs, "started_at")
        .withColumn("instant", instant)
        .withColumn(PERIOD_START, period_start_ms("instant", anchor_day))
        .withColumn(PERIOD_END, shift_months_ms(PERIOD_START, 1))
    )


def resolve_valid_runs(runs: DataFrame, anchor_day: int = ANCHOR_DAY) -> DataFrame:
    """Resolve runs and drop those without a valid period."""
    return resolve_runs(runs, anchor_day).filter(F.col("instant").isNotNull())


def run_periods(runs: DataFrame, anchor_day: int = ANCHOR_DAY) -> DataFrame:
    """Return each run's as-of time as a UTC string, with its period bounds, dates and label."""
    resolved = resolve_runs(runs, anchor_day)
    with_dates = resolved.withColumn("days", period_dates(PERIOD_START, PERIOD_END))
    as_of_utc = iso_timestamp("instant").alias("as_of_utc")
    return with_dates.select("run_id", as_of_utc, PERIOD_START, PERIOD_END, "days.*")


def request_plan(runs: DataFrame, request: ListRequest = ListRequest()) -> DataFrame:
    """Build one request per distinct space and period, with the number of runs that need it."""
    grouped = resolve_valid_runs(runs, request.anchor_day).groupBy(
        *SPACE_PERIOD, PERIOD_END
    )
    return grouped.agg(
        F.count("*").alias("run_count"), request.body().alias("request_json")
    )
