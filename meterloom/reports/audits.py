"""Data quality checks on the snapshot history: completeness, cadence and reconciliation."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterloom.functions.numbers import (
    REPORT_DIGITS,
    exact_sum,
    finite_or_null,
    coalesce_zero,
)
from meterloom.functions.periods import DAY_MS, is_period_start, shift_months_ms
from meterloom.functions.times import epoch_ms, utc_day, utc_literal
from meterloom.operators.flatten import align_sparse_records
from meterloom.operators.joins import join_evenly
from meterloom.operators.ranking import top_k
from meterloom.operators.scans import GroupScan, agg_preceding
from meterloom.operators.snapshots import clean_entity_rows, with_run_time
from meterloom.operators.usage import (
    filter_attributed_facts,
    deduplicate_facts,
    filter_scope,
)
from meterloom.schemas import PERIOD_END, PERIOD_START, SNAPSHOT, SPACE_PERIOD
from meterloom.sources.requests import ListRequest
from meterloom.storage import checkpoint


def snapshot_audit(history: DataFrame) -> DataFrame:
    """Find snapshots with duplicate or missing rows or ids, missing amounts or ranking errors."""
    is_entity = F.col("entity_index") >= 0
    scan = GroupScan.sized_on(history, SNAPSHOT)
    deduplicated = scan.aggregate(
        history,
        (*SNAPSHOT, "entity_index"),
        F.count("*").alias("copies"),
        F.max(F.when(is_entity, F.col("id"))).alias("id"),
        F.max(F.when(is_entity, finite_or_null("usage_amount"))).alias("amount"),
    )
    ranked_amount = F.when(
        F.col("amount").isNotNull(), F.struct("entity_index", "amount")
    )
    scanned = scan.apply(
        deduplicated, ["entity_index"], above=agg_preceding(F.max, ranked_amount)
    )

    entity_count = F.count_if(is_entity)
    violation_counts = {
        "extra_copies": F.sum("copies") - F.count("*"),
        "missing_indexes": F.greatest(F.max("entity_index"), F.lit(-1))
        - entity_count
        + 1,
        "missing_ids": entity_count - F.count("id"),
        "repeated_ids": F.count("id") - F.count_distinct("id"),
        "missing_amounts": entity_count - F.count("amount"),
        "order_breaks": F.count_if(F.col("amount") > F.col("above.amount")),
    }
    summary = scanned.groupBy("ingested_at", *SPACE_PERIOD).agg(
        *(count.alias(name) for name, count in violation_counts.items())
    )
    return summary.filter(F.greatest(*violation_counts) > 0)


def collection_gaps(history: DataFrame, workspaces: DataFrame) -> DataFrame:
    """Find gaps in a scheduled space's snapshots that exceed its polling interval."""
    days = with_run_time(history.select("space_id", "ingested_at").distinct())
    days = days.select("space_id", utc_day("run_time").alias("last_day")).distinct()
    history_end = days.agg(F.max("last_day")).scalar()
    next_day = F.lead("last_day").over(
        Window.partitionBy("space_id").orderBy("last_day")
    )
    schedules = workspaces.filter(F.col("poll_days") >= 1).select(
        "space_id", "poll_days"
    )
    return (
        days.withColumn("next_day", next_day)
        .withColumn(
            "gap_days", F.datediff(F.coalesce("next_day", history_end), "last_day")
        )
        .join(schedules, "space_id")
        .filter(F.col("gap_days") > F.col("poll_days"))
    )


def closing_requests(
    history: DataFrame, now: datetime, request: ListRequest = ListRequest()
) -> DataFrame:
    """Build a final request for each space and closed period not collected since it ended.

    Runs request the current period, so usage between a period's last run and its end is missing
    from the history unless that period is requested again. Only snapshots that contain entities
    count as collected, because a fallback row may come from a run that crossed a period boundary.
    """
    aligned = history.filter(is_period_start(PERIOD_START, request.anchor_day))
    uncollected_ms = F.col(PERIOD_END) - F.coalesce(
        epoch_ms("last_collected_at"), PERIOD_START
    )
    is_entity = (F.col("entity_index") >= 0).alias("is_listing")
    return (
        with_run_time(aligned.select(*SNAPSHOT, is_entity).distinct())
        .groupBy(*SPACE_PERIOD)
        .agg(
            shift_months_ms(PERIOD_START, 1).alias(PERIOD_END),
            F.max(F.when(F.col("is_listing"), F.col("run_time"))).alias(
                "last_collected_at"
            ),
        )
        .filter(
            (F.col(PERIOD_END) <= epoch_ms(utc_literal(now))) & (uncollected_ms > 0)
        )
        .withColumns({"unseen_ms": uncollected_ms, "request_json": request.body()})
    )


def _week_bucket(timestamp_ms: Column) -> Column:
    """Return a week number to use as a join key. Pre-1970 times map to week 0 to bound ranges."""
    return F.floor(F.greatest(timestamp_ms, F.lit(0)) / (7 * DAY_MS))


def reported_vs_metered(history: DataFrame, facts: DataFrame) -> DataFrame:
    """Reconcile each workflow's latest reported usage with its metered usage up to that report."""
    entity_rows = clean_entity_rows(history)
    snapshots = with_run_time(
        entity_rows.groupBy(*SNAPSHOT).agg(F.max(PERIOD_END).alias(PERIOD_END))
    )
    latest_snapshots = checkpoint(
        top_k(snapshots, SPACE_PERIOD, [F.desc("ingested_at")], 1)
    )

    # Add the week to the join key so a fact is not joined to every snapshot of its space.
    cutoff_ms = F.least(F.col(PERIOD_END), epoch_ms("run_time"))
    snapshot_weeks = latest_snapshots.filter(
        F.col(PERIOD_START) <= cutoff_ms
    ).withColumn(
        "week",
        F.explode(
            F.sequence(_week_bucket(F.col(PERIOD_START)), _week_bucket(cutoff_ms))
        ),
    )
    unique_facts = deduplicate_facts(
        filter_scope(filter_attributed_facts(facts)),
        "space_id",
        "entity_id",
        "ts",
        "amount",
    )
    event_ms = F.col("used_ms")
    bucketed_facts = unique_facts.withColumn("used_ms", epoch_ms("ts")).withColumn(
        "week", _week_bucket(event_ms)
    )
    metered = (
        join_evenly(bucketed_facts, snapshot_weeks, ["space_id", "week"], "fact_id")
        .filter((event_ms >= F.col(PERIOD_START)) & (event_ms < F.col(PERIOD_END)))
        .filter(F.col("ts") < F.col("run_time"))
        .select(*SNAPSHOT, "entity_id", "fact_id", "amount")
    )
    reported = entity_rows.join(latest_snapshots, list(SNAPSHOT), "left_semi").select(
        *SNAPSHOT, F.col("id").alias("entity_id"), "entity_index", "usage_amount"
    )

    presence = (
        F.when(F.count("fact_id") == 0, "reported_only")
        .when(F.count("entity_index") == 0, "metered_only")
        .otherwise("both")
    )
    return (
        align_sparse_records(reported, metered)
        .groupBy(*SPACE_PERIOD, "entity_id", "ingested_at")
        .agg(
            presence.alias("presence"),
            F.min_by("usage_amount", "entity_index").alias("reported"),
            exact_sum("amount").alias("metered"),
        )
        .withColumn(
            "difference",
            F.round(
                coalesce_zero("reported") - coalesce_zero("metered"), REPORT_DIGITS
            ),
        )
    )
