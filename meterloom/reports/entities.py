"""Reports on which entities drive metered usage and which are idle."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterloom.functions.numbers import exact_sum, coalesce_zero
from meterloom.functions.periods import period_bounds_utc
from meterloom.functions.times import utc_day, utc_literal
from meterloom.operators.hierarchy import resolve_roots
from meterloom.operators.scans import GroupScan, agg_preceding, agg_group
from meterloom.operators.usage import (
    ENTITY_TABLE,
    LIST_LIMIT,
    filter_attributed_facts,
    deduplicate_facts,
    entity_totals,
    fact_period,
    filter_scope,
)
from meterloom.schemas import SPACE_PERIOD


def top_list_coverage(facts: DataFrame, entity_table: str = ENTITY_TABLE) -> DataFrame:
    """Measure each space's usage concentration and the usage excluded by the list limit."""
    scoped_facts = filter_scope(
        filter_attributed_facts(facts), entity_table=entity_table
    )
    totals = entity_totals(scoped_facts).select(
        *SPACE_PERIOD, "entity_id", coalesce_zero("usage_total").alias("used")
    )
    usage = F.col("used")
    total_usage = F.col("used_by_all")
    ranked = GroupScan.sized_on(
        scoped_facts.select("space_id", fact_period()), SPACE_PERIOD
    ).apply(
        totals,
        [-usage, "entity_id"],
        above=agg_preceding(F.sum, F.lit(1)),
        used_above=agg_preceding(F.sum, usage),
        used_by_all=agg_group(F.sum, usage),
    )
    rank = coalesce_zero("above") + 1

    def sum_usage_if(condition: Column) -> Column:
        return exact_sum(F.when(condition, usage).otherwise(0))

    reaches_80_percent = (total_usage > 0) & (
        (coalesce_zero("used_above") + usage) * 5 >= total_usage * 4
    )
    return ranked.groupBy(*SPACE_PERIOD).agg(
        F.count("*").alias("entity_count"),
        exact_sum(usage).alias("usage_total"),
        sum_usage_if(rank <= 10).alias("top_10_usage"),
        sum_usage_if(rank <= LIST_LIMIT).alias(f"top_{LIST_LIMIT}_usage"),
        sum_usage_if(rank > LIST_LIMIT).alias("hidden_usage"),
        F.min(F.when(reaches_80_percent, rank)).alias("entities_for_80pct"),
    )


def idle_entities(
    entities: DataFrame,
    facts: DataFrame,
    as_of: datetime,
    entity_table: str = ENTITY_TABLE,
) -> DataFrame:
    """Find enabled entities that predate the period containing ``as_of`` but were unused in it."""
    period_start, period_end = period_bounds_utc(utc_literal(as_of))
    predates_period = F.col("created_at").isNull() | (
        F.col("created_at") < period_start
    )
    candidates = filter_scope(entities, entity_table=entity_table).filter(
        F.col("profile.enabled") & predates_period
    )
    unique_facts = deduplicate_facts(
        filter_attributed_facts(facts).filter(F.col("ts") < period_end),
        "entity_id",
        "ts",
        "amount",
    )
    usage = unique_facts.groupBy("entity_id").agg(
        F.max("ts").alias("last_used_at"), exact_sum("amount").alias("earlier_usage")
    )
    return (
        candidates.select("entity_id", "space_id", "profile.title")
        .join(usage, "entity_id", "left")
        .filter(F.col("last_used_at").isNull() | (F.col("last_used_at") < period_start))
        .fillna(0, "earlier_usage")
    )


def usage_spikes(
    facts: DataFrame, baseline_days: int = 14, min_active_days: int = 7, factor: int = 5
) -> DataFrame:
    """Find days when a space used over ``factor`` times its trailing mean, with the top entity."""
    unique_facts = deduplicate_facts(
        facts, "space_id", utc_day("ts").alias("usage_day"), "entity_id", "amount"
    )
    sort_key = F.struct((-F.col("used")).alias("negated"), "entity_id")
    daily_usage = (
        unique_facts.groupBy("space_id", "usage_day", "entity_id")
        .agg(F.sum(coalesce_zero("amount")).alias("used"))
        .groupBy("space_id", "usage_day")
        .agg(
            F.sum("used").alias("used"),
            F.min(F.when(F.col("entity_id").isNotNull(), sort_key)).alias("top"),
        )
    )
    day_window = Window.partitionBy("space_id").orderBy(F.unix_date("usage_day"))
    baseline_window = day_window.rangeBetween(-baseline_days, -1)
    baseline_total = F.col("used_before")
    return (
        daily_usage.withColumns(
            {
                "used_before": F.sum("used").over(baseline_window),
                "active_days": F.count("*").over(baseline_window),
            }
        )
        .filter((F.col("active_days") >= min_active_days) & (baseline_total > 0))
        .filter(F.col("used") * baseline_days > baseline_total * factor)
        .select(
            "space_id",
            "usage_day",
            F.col("used").cast("double").alias("day_usage"),
            (baseline_total.cast("double") / baseline_days).alias("baseline"),
            F.col("top.entity_id").alias("top_entity_id"),
            (-F.col("top.negated")).cast("double").alias("top_entity_usage"),
        )
    )


def usage_by_root_entity(entities: DataFrame, facts: DataFrame) -> DataFrame:
    """Return each entity's own usage and the total usage rolled up to its root entity."""
    unique_facts = deduplicate_facts(
        filter_attributed_facts(facts), "entity_id", "amount"
    )
    usage = unique_facts.groupBy("entity_id").agg(F.sum("amount").alias("used"))
    # Entities in a cycle have no root. Key each by its own id so they don't share one null group.
    hierarchy = resolve_roots(entities).withColumn(
        "tree", F.coalesce("root_id", "entity_id")
    )
    with_tree_totals = GroupScan.sized_on(hierarchy, ["tree"]).apply(
        hierarchy.join(usage, "entity_id", "left").withColumn(
            "used", coalesce_zero("used")
        ),
        ["entity_id"],
        used_by_tree=agg_group(F.sum, "used"),
    )
    root_usage = F.when(F.col("root_id").isNotNull(), F.col("used_by_tree"))
    return with_tree_totals.select(
        "entity_id",
        "root_id",
        "chain_depth",
        F.col("used").cast("double").alias("own_usage"),
        root_usage.cast("double").alias("root_usage"),
    )
