"""Maintenance jobs for the snapshot history: compaction and data repair."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from meterloom.functions.columns import let
from meterloom.functions.documents import array_at, parse_json_strict
from meterloom.functions.periods import period_start_ms, shift_months_ms
from meterloom.functions.times import epoch_ms, parse_time, utc_literal
from meterloom.operators.flatten import (
    Keys,
    RecordSchema,
    align_sparse_records,
    flatten_nested,
)
from meterloom.operators.names import to_json_pointer
from meterloom.operators.records import explode_records, with_evaluated
from meterloom.operators.snapshots import filter_latest_snapshots
from meterloom.schemas import (
    ENTITY_SCHEMA,
    FALLBACK_INDEX,
    PERIOD_END,
    PERIOD_START,
    RAW_COLUMN,
    RUN_COLUMNS,
    SNAPSHOT,
    SPACE_PERIOD,
)
from meterloom.sinks.period_table import PeriodTable
from meterloom.storage import materialize

_STORED_PERIOD_KEYS = (*SPACE_PERIOD, PERIOD_END)

# JSON paths where record arrays have been seen in unrecognized responses, in priority order.
RECOVERY_PATHS: tuple[Keys, ...] = (
    ("items",),
    ("Results",),
    ("data",),
    ("data", "results"),
    ("data", "entities"),
    ("data", "topEntities"),
)


def _is_closed(now: datetime) -> Column:
    return F.col(PERIOD_END) <= epoch_ms(utc_literal(now))


def compact_history(history: DataFrame, table: PeriodTable, now: datetime) -> None:
    """Overwrite ``table`` with deduplicated history, keeping the latest snapshot per closed period.

    ``history`` may be read from ``table`` itself. Compaction is idempotent.
    """
    is_closed = _is_closed(now)
    latest_snapshots = filter_latest_snapshots(
        history.filter(is_closed), _STORED_PERIOD_KEYS
    )
    table.replace(history.filter(~is_closed).unionByName(latest_snapshots).distinct())


def compaction_report(before: DataFrame, after: DataFrame, now: datetime) -> DataFrame:
    """Return snapshot and row counts per space and period, before and after compaction."""

    def count_by_period(df: DataFrame, stage: str) -> DataFrame:
        return df.groupBy(*_STORED_PERIOD_KEYS).agg(
            F.count_distinct("ingested_at").alias(f"snapshots_{stage}"),
            F.count("*").alias(f"rows_{stage}"),
            F.max("ingested_at").alias("newest_kept"),
        )

    before_counts = count_by_period(before, "before").select(
        *_STORED_PERIOD_KEYS,
        _is_closed(now).alias("closed"),
        "snapshots_before",
        "rows_before",
    )
    return before_counts.join(
        count_by_period(after, "after"), list(_STORED_PERIOD_KEYS), "left"
    )


def extract_fallback_records(
    history: DataFrame,
    paths: Sequence[Keys] = RECOVERY_PATHS,
    schema: RecordSchema = ENTITY_SCHEMA,
) -> DataFrame:
    """Extract entities from fallback rows' raw responses, with their JSON path in ``found_at``."""

    def find_first_nonempty_array(doc: Column) -> Column:
        def match_path(keys: Keys) -> Column:
            records = array_at(doc, keys)
            found = F.struct(
                records.alias("records"), F.lit(to_json_pointer(keys)).alias("found_at")
            )
            return F.when(F.array_size(records) > 0, found)

        return F.coalesce(*map(match_path, paths))

    is_fallback = F.col("entity_index") == FALLBACK_INDEX
    parsed_keys = history.filter(~is_fallback).select(*SNAPSHOT).distinct()
    fallbacks = history.filter(is_fallback).select(*RUN_COLUMNS, RAW_COLUMN)
    unparsed = fallbacks.dropDuplicates(list(SNAPSHOT)).join(
        parsed_keys, list(SNAPSHOT), "left_anti"
    )
    extracted = with_evaluated(
        unparsed, "found", let(parse_json_strict(RAW_COLUMN), find_first_nonempty_array)
    )
    rows = flatten_nested(
        explode_records(extracted.select(*RUN_COLUMNS, "found.*")), "record", schema
    )
    return rows.select(*rows.drop("found_at").columns, "found_at")


def recover_fallbacks(
    history: DataFrame, repaired_path: str, paths: Sequence[Keys] = RECOVERY_PATHS
) -> DataFrame:
    """Write a new history with recoverable fallback rows replaced; return the recovered rows."""
    recovered = materialize(extract_fallback_records(history, paths))
    is_fallback = F.col("entity_index") == FALLBACK_INDEX
    recovered_snapshots = recovered.filter(F.col("entity_index") == 0)
    unrecovered = history.filter(is_fallback).join(
        recovered_snapshots, list(SNAPSHOT), "left_anti"
    )
    repaired = align_sparse_records(
        history.filter(~is_fallback), unrecovered, recovered
    )
    repaired.drop("found_at").write.parquet(repaired_path)
    return recovered


def _with_expected_period(df: DataFrame) -> DataFrame:
    with_start = with_evaluated(
        df, "right_start_ms", period_start_ms(parse_time("ingested_at"))
    )
    return with_start.withColumn("right_end_ms", shift_months_ms("right_start_ms", 1))


def find_mislabelled_runs(history: DataFrame) -> DataFrame:
    """Return runs whose period does not match their run time, with the reason in ``fault``."""
    start = F.col(PERIOD_START)
    end = F.col(PERIOD_END)
    expected_start = F.col("right_start_ms")
    fault = (
        F.when(expected_start.isNull(), "unreadable_time")
        .when(
            (start == shift_months_ms(expected_start, -1)) & (end == expected_start),
            "stale_period",
        )
        .when(
            (start != expected_start) | (end != F.col("right_end_ms")), "wrong_bounds"
        )
    )
    runs = _with_expected_period(
        history.groupBy(*RUN_COLUMNS).agg(F.count("*").alias("row_count"))
    )
    return runs.filter(fault.isNotNull()).select(
        *RUN_COLUMNS,
        fault.alias("fault"),
        "right_start_ms",
        "right_end_ms",
        "row_count",
    )


def repair_period_labels(
    history: DataFrame, repaired_path: str, quarantine_path: str
) -> DataFrame:
    """Write a new history with corrected period bounds and return the mislabelled runs.

    Rows with an unparseable timestamp cannot be assigned a period and are quarantined.
    """
    with_expected = _with_expected_period(history)
    observation = Observation()
    is_valid = F.col("right_start_ms").isNotNull()
    expected_bounds = {
        PERIOD_START: F.col("right_start_ms"),
        PERIOD_END: F.col("right_end_ms"),
    }
    valid_rows = with_expected.observe(
        observation, F.count_if(~is_valid).alias("others")
    ).filter(is_valid)
    valid_rows.withColumns(expected_bounds).select(*history.columns).write.parquet(
        repaired_path
    )
    # Unparseable timestamps are rare, so only rescan the history if the first pass found any.
    invalid_rows = with_expected.filter(
        ~is_valid & F.lit(observation.get["others"] > 0)
    )
    invalid_rows.select(*history.columns).write.mode("append").parquet(quarantine_path)
    return find_mislabelled_runs(history)
