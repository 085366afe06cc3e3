"""Sessionize usage facts to detect bursts of activity that indicate a runaway entity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterloom.functions.columns import ColumnOrName
from meterloom.functions.numbers import coalesce_zero
from meterloom.functions.periods import period_start_ms
from meterloom.functions.times import floor_to_minutes
from meterloom.operators.usage import filter_attributed_facts, with_double_total
from meterloom.schemas import PERIOD_START
from meterloom.sinks.change_log import ChangeLog
from meterloom.sinks.period_table import collect_period_keys
from meterloom.storage import cached
from meterloom.streaming.runner import for_each_batch
from meterloom.streaming.usage import RUNNING_TOTAL, deduplicate_fact_stream

GAP_MINUTES = 10
MIN_FACTS = 5

_ENTITY_KEYS = ("space_id", "entity_id")
_SESSION_KEYS = (*_ENTITY_KEYS, "last_ts")


def _aggregate_sessions(sessions: DataFrame, group_key: ColumnOrName) -> DataFrame:
    """Merge sessions by entity and ``group_key``, assigning each to the period in which it ends."""
    merged = sessions.groupBy(*_ENTITY_KEYS, group_key).agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("fact_count").alias("fact_count"),
        F.sum("usage_total").cast(RUNNING_TOTAL).alias("usage_total"),
    )
    period = period_start_ms("last_ts").alias(PERIOD_START)
    return merged.select(
        *_ENTITY_KEYS, "first_ts", "last_ts", "fact_count", "usage_total", period
    )


def sessionize_by_time_bucket(
    facts: DataFrame, gap_minutes: int = GAP_MINUTES
) -> DataFrame:
    """Pre-aggregate facts into one session per entity and time bucket.

    A bucket is no longer than the gap, so its facts always belong to the same session. This leaves
    only one row per bucket to sort, even for high-volume entities.
    """
    fact_sessions = facts.select(
        *_ENTITY_KEYS,
        F.col("ts").alias("first_ts"),
        F.col("ts").alias("last_ts"),
        F.lit(1).alias("fact_count"),
        coalesce_zero("amount").alias("usage_total"),
    )
    return _aggregate_sessions(fact_sessions, floor_to_minutes("first_ts", gap_minutes))


def merge_sessions(sessions: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Merge an entity's sessions that overlap or are at most ``gap_minutes`` apart."""
    window = Window.partitionBy(*_ENTITY_KEYS).orderBy("first_ts", "last_ts")
    prev_max_end = F.max("last_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.col("first_ts") > prev_max_end + F.make_dt_interval(
        mins=F.lit(gap_minutes)
    )
    df = sessions.withColumn("is_apart", is_new_session)
    return _aggregate_sessions(
        df.withColumn("burst", F.count_if("is_apart").over(window)), "burst"
    )


def detect_bursts(
    facts: DataFrame,
    sessions: ChangeLog,
    bursts: ChangeLog,
    checkpoint: str,
    gap_minutes: int = GAP_MINUTES,
    min_facts: int = MIN_FACTS,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``bursts``: entity sessions with at least ``min_facts`` facts.

    A gap longer than ``gap_minutes`` ends a session. ``sessions`` also stores those with fewer
    facts, because a late-arriving fact can extend or merge any of them.
    """

    def get_affected_periods(new_df: DataFrame) -> list[int]:
        """Return the stored periods whose sessions may change.

        Sessions that end more than one gap before the earliest new session are unaffected.
        """
        earliest = F.col("first_ts") - F.make_dt_interval(mins=F.lit(gap_minutes))
        periods = collect_period_keys(
            new_df.select(period_start_ms(earliest).alias(PERIOD_START))
        )
        return [
            period for period in sessions.periods() if periods and period >= periods[0]
        ]

    def filter_bursts(df: DataFrame) -> DataFrame:
        return with_double_total(df.filter(F.col("fact_count") >= min_facts))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(sessionize_by_time_bucket(batch_df, gap_minutes)) as new_df:
            existing_df = sessions.read_touched(
                new_df, _ENTITY_KEYS, get_affected_periods(new_df)
            )
            merged_df = merge_sessions(existing_df.unionByName(new_df), gap_minutes)
            sessions.revise(existing_df, merged_df, _SESSION_KEYS, batch_id)
        bursts.revise(
            *map(filter_bursts, sessions.last_changes()), _SESSION_KEYS, batch_id
        )

    deduped = deduplicate_fact_stream(
        filter_attributed_facts(facts), *_ENTITY_KEYS, "ts", "amount"
    )
    return for_each_batch(deduped, process_batch, checkpoint, interval)
