"""Compute top-k entity lists directly from usage facts, without calling the service."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, datetime
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterloom.functions.periods import period_key, period_start_ms
from meterloom.functions.times import utc_literal
from meterloom.operators.flatten import align_sparse_records
from meterloom.operators.metadata import stamp_snapshot
from meterloom.operators.ranking import top_k_per_slot
from meterloom.operators.scans import GroupScan, agg_following, agg_preceding, agg_group
from meterloom.operators.usage import (
    DIRECTION,
    LIST_LIMIT,
    filter_attributed_facts,
    deduplicate_facts,
    entity_totals,
    fact_period,
    filter_period,
    filter_scope,
    in_period,
    top_entities,
    usage_order,
    with_double_total,
)
from meterloom.schemas import FALLBACK_INDEX, PERIOD_END, SPACE_PERIOD
from meterloom.sinks.period_table import PeriodTable
from meterloom.sinks.tables import read_appended, sink_table_append
from meterloom.sources.requests import ListRequest, resolve_valid_runs
from meterloom.storage import cached, materialize


def top_entities_snapshot(
    facts: DataFrame,
    run_time: datetime | None = None,
    request: ListRequest = ListRequest(),
    space_id: str | None = None,
) -> DataFrame:
    """Return the top entities for the period containing ``run_time``, with snapshot metadata.

    Covers every space unless ``space_id`` is given.
    """
    run_time = run_time or datetime.now(UTC)
    scoped = filter_scope(
        filter_attributed_facts(facts), space_id, request.entity_table
    )
    totals = entity_totals(
        filter_period(scoped, run_time, request.anchor_day), request.anchor_day
    )
    ranked = top_entities(totals, request.limit, request.direction)
    return stamp_snapshot(ranked, run_time, request.anchor_day)


def top_entities_job(
    facts: DataFrame,
    table: str,
    run_time: datetime | None = None,
    request: ListRequest = ListRequest(),
    space_id: str | None = None,
    table_location: str | None = None,
) -> DataFrame:
    """Append a snapshot of the top entities to ``table`` and return the full table."""
    with cached(top_entities_snapshot(facts, run_time, request, space_id)) as snapshot:
        sink_table_append(snapshot, table, location=table_location)
    return read_appended(facts.sparkSession, table, snapshot.schema)


def all_top_lists(
    facts: DataFrame, limit: int = LIST_LIMIT, direction: str = DIRECTION
) -> DataFrame:
    """Return the top entities for every space, period and entity table."""
    valid_facts = filter_attributed_facts(facts).filter(
        F.col("entity_table").isNotNull()
    )
    return top_entities(entity_totals(valid_facts), limit, direction).select(
        *SPACE_PERIOD,
        PERIOD_END,
        "entity_table",
        "entity_index",
        "entity_id",
        "usage_total",
    )


def backfill_top_lists(
    facts: DataFrame,
    table: PeriodTable,
    as_of: Sequence[datetime] = (),
    limit: int = LIST_LIMIT,
) -> None:
    """Rebuild the periods containing the ``as_of`` timestamps, or the whole table if omitted."""
    if not as_of:
        table.replace(all_top_lists(facts, limit))
        return
    period_filter = reduce(or_, (in_period(timestamp) for timestamp in as_of))
    keys = [period_key(period_start_ms(utc_literal(timestamp))) for timestamp in as_of]
    periods = list(facts.sparkSession.range(1).select(*keys).first())
    table.replace(all_top_lists(facts.filter(period_filter), limit), periods)


def _assign_run_slots(runs: DataFrame, facts: DataFrame, scan: GroupScan) -> DataFrame:
    """Assign each run a zero-based slot within its space and period, ordered by start time.

    Each fact gets the slot of the first run it was visible to. Facts are then summed per entity
    and slot.
    """
    run_starts = runs.select(
        *SPACE_PERIOD, "run_id", F.col("started_at").alias("received_at")
    )
    is_run = F.col("run_id").isNotNull().cast("int")
    timeline = scan.apply(
        align_sparse_records(facts, run_starts),
        ["received_at", "run_id", "fact_id"],
        slot=agg_preceding(F.sum, is_run),
        slots=agg_group(F.sum, is_run),
    ).fillna(0, "slot")
    return (
        timeline.filter(F.col("slot") < F.col("slots"))
        .groupBy(*SPACE_PERIOD, "slots", "slot", "run_id", "entity_id")
        .agg(F.sum("amount").alias("added"))
    )


def top_entities_as_of_runs(
    runs: DataFrame, facts: DataFrame, request: ListRequest = ListRequest()
) -> DataFrame:
    """Return the top entities as of each run's start, or one row with index -1 if it has none.

    An entity's total only changes when a fact arrives, so it is valid for an interval of runs.
    Ranking the intervals directly avoids joining each run to every fact or entity in its space.
    """
    runs = resolve_valid_runs(runs, request.anchor_day)
    scoped = filter_scope(
        filter_attributed_facts(facts), entity_table=request.entity_table
    )
    scoped = scoped.select("*", fact_period(request.anchor_day))
    events = scoped.select(*SPACE_PERIOD).unionByName(runs.select(*SPACE_PERIOD))
    period_scan = GroupScan.sized_on(events, SPACE_PERIOD)
    # An entity's total changes at most once per run of its space and period.
    entity_scan = replace(
        GroupScan.sized_on(runs, SPACE_PERIOD), keys=(*SPACE_PERIOD, "entity_id")
    )

    unique_facts = deduplicate_facts(
        scoped, *SPACE_PERIOD, "entity_id", "received_at", "amount"
    )
    with_slots = materialize(_assign_run_slots(runs, unique_facts, period_scan))
    running_totals = entity_scan.apply(
        filter_attributed_facts(with_slots),
        ["slot"],
        earlier=agg_preceding(F.sum, "added"),
        next=agg_following(F.min, "slot"),
    )
    intervals = running_totals.select(
        *SPACE_PERIOD,
        "entity_id",
        F.coalesce(F.col("earlier") + F.col("added"), "earlier", "added").alias(
            "usage_total"
        ),
        F.col("slot").alias("from_slot"),
        F.coalesce("next", "slots").alias("to_slot"),
    )
    order = usage_order(request.direction)
    max_runs = entity_scan.largest_group
    ranked = top_k_per_slot(
        intervals, SPACE_PERIOD, order, request.limit, "entity_index", max_runs
    )
    slots = with_slots.filter(F.col("run_id").isNotNull()).select(
        "run_id", *SPACE_PERIOD, "slot"
    )
    # Force a sort-merge join: Spark underestimates the intervals' fan-out and could broadcast them.
    joined = slots.join(
        with_double_total(ranked).hint("merge"), [*SPACE_PERIOD, "slot"], "left"
    )
    return joined.fillna(FALLBACK_INDEX, "entity_index").select(
        "run_id", *SPACE_PERIOD, "entity_index", "entity_id", "usage_total"
    )
