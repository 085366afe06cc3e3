"""Billing reports over metered facts. All sums are exact and redelivered facts are deduplicated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterloom.functions.numbers import exact_sum, coalesce_zero
from meterloom.functions.periods import (
    ANCHOR_DAY,
    LAST_ANCHOR_DAY,
    epoch_ms_to_date,
    period_bounds_utc,
    period_start_ms,
    shift_months_ms,
)
from meterloom.functions.times import utc_day
from meterloom.operators.usage import (
    filter_attributed_facts,
    deduplicate_facts,
    fact_period,
)
from meterloom.schemas import PERIOD_END, PERIOD_START, SPACE_PERIOD


def _daily_usage(facts: DataFrame) -> DataFrame:
    """Aggregate usage by space and day, reducing even the busiest space to one row per day."""
    unique_facts = deduplicate_facts(
        facts, "space_id", utc_day("ts").alias("usage_day"), "amount"
    )
    return unique_facts.groupBy("space_id", "usage_day").agg(
        F.count("*").alias("facts"), F.sum("amount").alias("used")
    )


def _has_valid_anchor_day() -> Column:
    return F.col("anchor_day").between(1, LAST_ANCHOR_DAY)


def invalid_anchor_days(workspaces: DataFrame) -> DataFrame:
    """Return the spaces whose anchor day does not occur in every month."""
    return workspaces.filter(~_has_valid_anchor_day()).select("space_id", "anchor_day")


def usage_by_own_anchor_day(facts: DataFrame, workspaces: DataFrame) -> DataFrame:
    """Sum usage by each space's own billing period, excluding spaces in ``invalid_anchor_days``."""
    return (
        _daily_usage(facts)
        .join(workspaces.select("space_id", "anchor_day"), "space_id", "left")
        .fillna(ANCHOR_DAY, "anchor_day")
        .filter(_has_valid_anchor_day())
        .withColumn(PERIOD_START, period_start_ms("usage_day", F.col("anchor_day")))
        .groupBy("space_id", "anchor_day", PERIOD_START)
        .agg(
            shift_months_ms(PERIOD_START, 1).alias(PERIOD_END),
            F.sum("facts").alias("fact_count"),
            exact_sum("used").alias("usage_total"),
        )
    )


def usage_rollup(facts: DataFrame) -> DataFrame:
    """Roll up facts, usage and entities by period, space and table, with subtotals and a total."""
    period = PERIOD_START
    space = "space_id"
    table = "entity_table"
    per_entity = (
        deduplicate_facts(facts, fact_period(), space, table, "entity_id", "amount")
        .groupBy(period, space, table, "entity_id")
        .agg(F.count("*").alias("facts"), F.sum("amount").alias("used"))
    )
    grouping_sets = [
        (period, space, table),
        (period, space),
        (period, table),
        (period,),
        (),
    ]
    labels = {period: "period", space: "space", table: "table"}
    grain = F.concat_ws(
        "_", *(F.when(F.grouping(c) == 0, label) for c, label in labels.items())
    )
    summary = per_entity.groupingSets(grouping_sets, period, space, table).agg(
        F.when(F.grouping(period) == 0, grain).otherwise("all").alias("grain"),
        F.sum("facts").alias("fact_count"),
        exact_sum("used").alias("usage_total"),
        F.count_distinct("entity_id").alias("entity_count"),
    )
    return summary.select("grain", *labels, "fact_count", "usage_total", "entity_count")


def credit_burn_down(facts: DataFrame, workspaces: DataFrame) -> DataFrame:
    """Compute period-to-date usage, remaining credits and projected usage per space and day."""
    running_total = F.sum("used").over(
        Window.partitionBy(*SPACE_PERIOD).orderBy("usage_day")
    )
    first_day = epoch_ms_to_date(PERIOD_START)
    usage_to_date = F.col("to_date")
    period_days = F.datediff(F.add_months(first_day, 1), first_day)
    elapsed_days = F.datediff("usage_day", first_day) + 1
    return (
        _daily_usage(facts)
        .withColumns(
            {PERIOD_START: period_start_ms("usage_day"), "used": coalesce_zero("used")}
        )
        .withColumn("to_date", running_total)
        .join(workspaces.select("space_id", "credit_limit"), "space_id", "left")
        .select(
            *SPACE_PERIOD,
            "usage_day",
            F.col("used").cast("double").alias("day_usage"),
            usage_to_date.cast("double").alias("usage_to_date"),
            (F.col("credit_limit") - usage_to_date)
            .cast("double")
            .alias("credits_left"),
            ((usage_to_date * period_days).cast("double") / elapsed_days).alias(
                "projected_usage"
            ),
        )
    )


def late_usage_restatement(facts: DataFrame) -> DataFrame:
    """Restate billed entity totals to include facts that arrived after their period closed."""
    _, period_end = period_bounds_utc(F.col("ts"))
    late_received_at = F.when(F.col("received_at") >= period_end, F.col("received_at"))
    unique_facts = deduplicate_facts(
        filter_attributed_facts(facts),
        "space_id",
        fact_period(),
        "entity_id",
        coalesce_zero("amount").alias("amount"),
        late_received_at.alias("received_late"),
    )
    is_late = F.col("received_late").isNotNull()
    amount = F.col("amount")
    restated = unique_facts.groupBy(*SPACE_PERIOD, "entity_id").agg(
        exact_sum(F.when(is_late, 0).otherwise(amount)).alias("usage_at_close"),
        exact_sum(F.when(is_late, amount).otherwise(0)).alias("late_usage"),
        exact_sum(amount).alias("usage_total"),
        F.count("received_late").alias("late_facts"),
        F.max("received_late").alias("last_received_at"),
    )
    return restated.filter(F.col("late_facts") > 0)
