"""Approximate reports using mergeable sketches: facts are scanned once, only sketches shuffle."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterloom.functions.periods import period_start_ms
from meterloom.functions.times import utc_day
from meterloom.operators.usage import filter_attributed_facts, fact_period
from meterloom.schemas import PERIOD_START

# Keeping the 2 ** 14 smallest hashes gives distinct counts a standard error of 0.8%. Unlike with
# HyperLogLog sketches, the estimate does not depend on row order or duplicates.
_HASH_SAMPLE_BITS = 14
# The relative rank error of a quantile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2_000


def active_counts(facts: DataFrame) -> DataFrame:
    """Estimate period-to-date distinct counts of active spaces, entities and actors per day."""
    id_cols = {
        "active_spaces": "space_id",
        "active_entities": "entity_id",
        "active_actors": "actor_id",
    }
    daily = facts.groupBy(utc_day("ts").alias("usage_day")).agg(
        *(
            F.theta_sketch_agg(col, _HASH_SAMPLE_BITS).alias(name)
            for name, col in id_cols.items()
        )
    )
    window = Window.partitionBy(PERIOD_START).orderBy("usage_day")
    sketches = daily.select(
        "usage_day", period_start_ms("usage_day").alias(PERIOD_START), *id_cols
    )
    merged = {
        name: F.theta_union_agg(name, _HASH_SAMPLE_BITS).over(window)
        for name in id_cols
    }
    return sketches.withColumns(
        {name: F.theta_sketch_estimate(merged[name]) for name in id_cols}
    )


def amount_quantiles(facts: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 amount of delivered facts per period and entity table."""
    valid_facts = facts.dropna(subset=["entity_table", "amount"])
    amount = F.col("amount").cast("double")
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = F.percentile_approx(amount, list(quantiles.values()), _RANK_ACCURACY)
    return valid_facts.groupBy(fact_period(), "entity_table").agg(
        F.count("*").alias("amount_count"),
        F.min(amount).alias("min_amount"),
        F.max(amount).alias("max_amount"),
        *(estimates[i].alias(name) for i, name in enumerate(quantiles)),
    )


def heavy_entities(facts: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find heavy hitters: entities with at least ``min_share`` of a period's delivered rows.

    A frequent-items sketch with ``m`` counters has an error of at most ``3.5 / m`` of the rows. It
    is sized to keep this below a quarter of ``min_share``, and results are filtered at three
    quarters, so entities with less than half of ``min_share`` are never returned.
    """
    num_counters = math.ceil(3.5 / (min_share / 4))
    max_items = F.lit(math.ceil(2 / min_share))
    top_items = F.call_function(
        "approx_top_k", F.col("entity_id"), max_items, F.lit(num_counters)
    )
    estimates = F.inline("frequent").alias("entity_id", "estimated_rows")
    return (
        filter_attributed_facts(facts)
        .groupBy(fact_period())
        .agg(top_items.alias("frequent"), F.count("*").alias("period_rows"))
        .select(PERIOD_START, estimates, "period_rows")
        .filter(F.col("estimated_rows") >= 0.75 * min_share * F.col("period_rows"))
    )
