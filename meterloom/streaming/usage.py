"""Streaming top-N rankings and hourly aggregates of usage facts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterloom.functions.columns import ColumnOrName
from meterloom.functions.times import floor_to_minutes
from meterloom.operators.usage import (
    filter_attributed_facts,
    fact_period,
    filter_scope,
    top_entities,
)
from meterloom.schemas import SPACE_PERIOD
from meterloom.sinks.change_log import ChangeLog
from meterloom.sinks.period_table import collect_period_keys
from meterloom.sources.requests import ListRequest
from meterloom.streaming.runner import append_files, for_each_batch

LATE_AFTER_HOURS = 24
# Summing widens a decimal, so totals that are stored and re-aggregated start at maximum precision.
RUNNING_TOTAL = "decimal(38,2)"


def deduplicate_fact_stream(facts: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Select ``fact_id`` and ``columns`` and deduplicate by ID. State holds every ID seen."""
    return facts.select("fact_id", *columns).dropDuplicates(["fact_id"])


def maintain_top_entities(
    facts: DataFrame,
    totals: ChangeLog,
    rankings: ChangeLog,
    checkpoint: str,
    request: ListRequest = ListRequest(),
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the top entities per space and period in ``rankings``.

    ``totals`` holds every entity, since a refund can move any of them back into the top N. Each
    micro-batch reranks only the affected spaces and writes only the positions that changed.
    """
    keys = (*SPACE_PERIOD, "entity_id")
    columns = (*SPACE_PERIOD, "entity_index", "entity_id", "usage_total", "fact_count")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        totals.upsert(batch, keys, batch_id)
        _, changed = totals.last_changes()
        read_args = (changed, SPACE_PERIOD, collect_period_keys(changed))
        candidates = totals.read_touched(*read_args)
        ranked = top_entities(
            candidates, request.limit, request.direction, SPACE_PERIOD
        )
        rankings.revise(
            rankings.read_touched(*read_args),
            ranked.select(*columns),
            columns[:3],
            batch_id,
        )

    unique_facts = deduplicate_fact_stream(
        filter_scope(filter_attributed_facts(facts), entity_table=request.entity_table),
        "space_id",
        fact_period(request.anchor_day),
        "entity_id",
        "amount",
    )
    entity_totals = unique_facts.groupBy(*keys).agg(
        F.sum("amount").alias("usage_total"), F.count("*").alias("fact_count")
    )
    return for_each_batch(entity_totals, write_batch, checkpoint, interval)


def _is_late(hours: int) -> Column:
    return F.col("received_at") > F.col("ts") + F.make_dt_interval(hours=F.lit(hours))


def publish_hourly_usage(
    facts: DataFrame,
    table: ChangeLog,
    checkpoint: str,
    late_after_hours: int = LATE_AFTER_HOURS,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert the hourly count, decimal total and maximum amount per space, excluding late facts."""
    keys = (*SPACE_PERIOD, "hour_start")
    on_time = facts.filter(~_is_late(late_after_hours))
    hour = floor_to_minutes("ts", 60).alias("hour_start")
    unique_facts = deduplicate_fact_stream(
        on_time, "space_id", fact_period(), hour, "amount"
    )
    hourly_usage = unique_facts.groupBy(*keys).agg(
        F.count("*").alias("fact_count"),
        F.sum("amount").alias("usage_total"),
        F.max("amount").alias("max_amount"),
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch, keys, batch_id)

    return for_each_batch(hourly_usage, write_batch, checkpoint, interval)


def quarantine_late_facts(
    facts: DataFrame,
    path: str,
    checkpoint: str,
    late_after_hours: int = LATE_AFTER_HOURS,
    interval: str | None = None,
) -> StreamingQuery:
    """Deduplicate and quarantine the late facts that ``publish_hourly_usage`` excludes."""
    late_facts = facts.filter(_is_late(late_after_hours)).dropDuplicates(["fact_id"])
    return append_files(late_facts, path, checkpoint, interval)
