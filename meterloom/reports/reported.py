"""Reports on the latest service-reported usage: by day, by team and across spaces."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterloom.functions.numbers import REPORT_DIGITS, coalesce_zero
from meterloom.functions.periods import epoch_ms_to_date, is_period_start
from meterloom.functions.times import utc_day
from meterloom.operators.ranking import top_k
from meterloom.operators.snapshots import (
    clean_entity_rows,
    get_latest_entries,
    deduplicate_snapshot_entries,
    with_run_time,
)
from meterloom.operators.usage import LIST_LIMIT
from meterloom.schemas import PERIOD_START, SNAPSHOT, SPACE_PERIOD
from meterloom.storage import materialize

UNASSIGNED = "unassigned"


def _with_space_name(df: DataFrame, workspaces: DataFrame) -> DataFrame:
    return df.join(workspaces.select("space_id", "space_name"), "space_id", "left")


def daily_reported_usage(history: DataFrame) -> DataFrame:
    """Return each space's period-to-date usage by day, forward-filling days without a run."""
    entity_rows = clean_entity_rows(history).filter(is_period_start(PERIOD_START))
    snapshots = (
        deduplicate_snapshot_entries(entity_rows, "usage_amount")
        .groupBy(*SNAPSHOT)
        .agg(
            F.count("*").alias("entity_count"),
            F.round(F.sum(coalesce_zero("usage_amount")), REPORT_DIGITS).alias(
                "usage_to_date"
            ),
        )
    )
    first_day = epoch_ms_to_date(PERIOD_START)
    period_end = F.add_months(first_day, 1)
    run_day = utc_day("run_time")
    snapshot = F.struct(
        "ingested_at", "entity_count", "usage_to_date", run_day.alias("run_day")
    )
    latest_per_day = (
        with_run_time(snapshots)
        .filter(run_day < period_end)
        .groupBy(*SPACE_PERIOD, F.greatest(run_day, first_day).alias("from_day"))
        .agg(F.max(snapshot).alias("snapshot"))
    )

    day_window = Window.partitionBy(*SPACE_PERIOD).orderBy("from_day")
    effective_ranges = latest_per_day.withColumns(
        {
            "snapshot": F.max("snapshot").over(day_window),
            "to_day": F.date_sub(
                F.coalesce(F.lead("from_day").over(day_window), period_end), 1
            ),
        }
    )
    days = F.explode(F.sequence("from_day", "to_day")).alias("usage_day")
    return (
        effective_ranges.select(*SPACE_PERIOD, days, "snapshot.*")
        .withColumn("stale_days", F.datediff("usage_day", "run_day"))
        .drop("run_day")
    )


def _normalize_team(team_column: str) -> Column:
    name = F.lower(F.trim(team_column))
    return F.when(name != "", name).otherwise(UNASSIGNED)


def team_chargeback(history: DataFrame, workspaces: DataFrame) -> DataFrame:
    """Compute each team's usage and share from the latest snapshot of each space and period."""
    team_totals = materialize(
        get_latest_entries(history, "author_team", "usage_amount")
        .groupBy(*SNAPSHOT, _normalize_team("author_team").alias("team"))
        .agg(
            F.count("*").alias("entity_count"),
            F.sum(coalesce_zero("usage_amount")).alias("used"),
        )
    )
    space_totals = team_totals.groupBy(*SNAPSHOT).agg(
        F.sum("used").alias("used_by_all")
    )
    joined = team_totals.join(space_totals, list(SNAPSHOT))
    team_usage = F.round("used", REPORT_DIGITS)
    space_usage = F.round("used_by_all", REPORT_DIGITS)
    return _with_space_name(joined, workspaces).select(
        "space_id",
        "space_name",
        PERIOD_START,
        "team",
        "entity_count",
        team_usage.alias("usage_total"),
        F.when(space_usage > 0, team_usage / space_usage).alias("usage_share"),
    )


def global_top_entities(
    history: DataFrame, workspaces: DataFrame, limit: int = LIST_LIMIT
) -> DataFrame:
    """Return the top entities per period across the latest snapshots of all spaces."""
    history = history.filter(is_period_start(PERIOD_START))
    entries = get_latest_entries(history, "title", "usage_amount")
    order_by = [F.desc_nulls_last("usage_amount"), "space_id", "id"]
    ranked = top_k(entries, [PERIOD_START], order_by, limit, "global_index")
    return _with_space_name(ranked, workspaces).select(
        PERIOD_START,
        "global_index",
        "space_id",
        "space_name",
        "id",
        "title",
        "usage_amount",
        "entity_index",
    )
