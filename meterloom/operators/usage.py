"""Operators for filtering, aggregating and ranking metered usage facts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterloom.functions.columns import ColumnOrName
from meterloom.functions.periods import (
    ANCHOR_DAY,
    period_bounds_utc,
    period_start_ms,
    shift_months_ms,
)
from meterloom.functions.times import utc_literal
from meterloom.operators.ranking import top_k
from meterloom.schemas import PERIOD_END, PERIOD_START, SPACE_PERIOD

# By default, a usage list contains the top 500 workflows by usage.
ENTITY_TABLE = "workflow"
LIST_LIMIT = 500
DIRECTION = "desc"

LIST_KEYS = (*SPACE_PERIOD, "entity_table")


def deduplicate_facts(facts: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Select ``fact_id`` and the given columns, and deduplicate redelivered facts.

    Projecting first prunes unused columns from the scan and the shuffle.
    """
    return facts.select("fact_id", *columns).distinct()


def fact_period(anchor_day: int = ANCHOR_DAY) -> Column:
    """Return the start of a fact's billing period, based on event time, not arrival time."""
    return period_start_ms("ts", anchor_day).alias(PERIOD_START)


def filter_attributed_facts(facts: DataFrame) -> DataFrame:
    """Filter to facts with a non-null ``entity_id``."""
    return facts.filter(F.col("entity_id").isNotNull())


def filter_scope(
    facts: DataFrame,
    space_id: str | None = None,
    entity_table: str | None = ENTITY_TABLE,
) -> DataFrame:
    """Filter by exact match on ``space_id`` and ``entity_table``. ``None`` disables a filter."""
    if space_id is not None:
        facts = facts.filter(F.col("space_id") == space_id)
    if entity_table is not None:
        facts = facts.filter(F.col("entity_table") == entity_table)
    return facts


def in_period(as_of: datetime | None = None, anchor_day: int = ANCHOR_DAY) -> Column:
    """Check if ``ts`` is in the period of ``as_of``. Constant bounds allow predicate pushdown."""
    start, end = period_bounds_utc(utc_literal(as_of), anchor_day)
    return (F.col("ts") >= start) & (F.col("ts") < end)


def filter_period(
    facts: DataFrame, as_of: datetime | None = None, anchor_day: int = ANCHOR_DAY
) -> DataFrame:
    """Filter facts to the billing period containing ``as_of`` (default: the current period)."""
    return facts.filter(in_period(as_of, anchor_day))


def _aggregate_by_entity(
    facts: DataFrame, anchor_day: int, *extra_cols: str, **aggregates: Column
) -> DataFrame:
    keys = (*LIST_KEYS, "entity_id")
    columns = (
        "space_id",
        fact_period(anchor_day),
        "entity_table",
        "entity_id",
        "amount",
        *extra_cols,
    )
    aggregates = {"usage_total": F.sum("amount"), **aggregates}
    agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    period_end = shift_months_ms(PERIOD_START, 1).alias(PERIOD_END)
    return (
        deduplicate_facts(facts, *columns)
        .groupBy(*keys)
        .agg(*agg_exprs)
        .select(*SPACE_PERIOD, period_end, "entity_table", "entity_id", *aggregates)
    )


def entity_totals(facts: DataFrame, anchor_day: int = ANCHOR_DAY) -> DataFrame:
    """Compute the decimal ``usage_total`` per space, period, entity table and entity."""
    return _aggregate_by_entity(facts, anchor_day)


def usage_by_entity(facts: DataFrame, anchor_day: int = ANCHOR_DAY) -> DataFrame:
    """Compute total usage, fact count, and first and last usage times per entity and period."""
    totals = _aggregate_by_entity(
        facts,
        anchor_day,
        "ts",
        fact_count=F.count("*"),
        first_used_at=F.min("ts"),
        last_used_at=F.max("ts"),
    )
    return with_double_total(totals)


def with_double_total(usage: DataFrame) -> DataFrame:
    return usage.withColumn("usage_total", F.col("usage_total").cast("double"))


def usage_order(direction: str = DIRECTION) -> list[Column]:
    """Return sort expressions for ``usage_total`` (nulls last), breaking ties by ``entity_id``."""
    if direction not in ("asc", "desc"):
        raise ValueError(f"direction must be 'asc' or 'desc', not {direction!r}.")
    sort_func = F.desc_nulls_last if direction == "desc" else F.asc_nulls_last
    return [sort_func("usage_total"), F.asc("entity_id")]


def top_entities(
    usage: DataFrame,
    limit: int = LIST_LIMIT,
    direction: str = DIRECTION,
    partition_by: Sequence[str] = LIST_KEYS,
) -> DataFrame:
    """Return the first ``limit`` entities per group by usage, with a 0-based ``entity_index``."""
    return with_double_total(
        top_k(usage, partition_by, usage_order(direction), limit, "entity_index")
    )
