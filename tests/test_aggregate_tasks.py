"""Test that aggregations over a large history keep task sizes bounded, even with a hot key."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from meterloom.operators.scans import GROUP_LIMIT_SETTING, GroupScan
from meterloom.operators.snapshots import deduplicate_snapshot_entries
from meterloom.reports.audits import snapshot_audit
from meterloom.reports.changes import ATTRIBUTES, entity_versions, usage_increments
from tests.compare import assert_same_rows, frame
from tests.workload import (
    ROWS,
    SMALL_TASKS,
    TASK_ROWS,
    make_large_history,
    rows_per_task,
)

HOT_KEY_ROWS = 3 * TASK_ROWS


@pytest.fixture
def busy_history(spark, settings):
    """Synthetic skewed history: one entity appears in many runs, its first row heavily duplicated."""
    settings({**SMALL_TASKS, GROUP_LIMIT_SETTING: TASK_ROWS})
    runs_df = spark.range(-HOT_KEY_ROWS, HOT_KEY_ROWS).selectExpr(
        "greatest(id, 0) AS run"
    )
    hot_key_df = runs_df.selectExpr(
        "format_string('2024-01-22T00:00:00.%06d+00:00', run) AS ingested_at",
        "'busy' AS space_id",
        "0L AS service_period_start_ms",
        "0L AS entity_index",
        "7L AS id",
        "double(run + 1) AS usage_amount",
    )
    attributes = dict.fromkeys(ATTRIBUTES, F.lit("same"))
    return make_large_history(spark).unionByName(hot_key_df).withColumns(attributes)


@pytest.mark.parametrize("report", [usage_increments, entity_versions, snapshot_audit])
def test_hot_key_does_not_skew_tasks_before_scan(busy_history, monkeypatch, report):
    scan_inputs, original_apply = [], GroupScan.apply

    def spy_apply(scan, df, order, **measures):
        scan_inputs.append(df)
        return original_apply(scan, df, order, **measures)

    monkeypatch.setattr(GroupScan, "apply", spy_apply)
    report(busy_history)
    task_sizes = rows_per_task(scan_inputs[0])
    assert sum(task_sizes) == ROWS + HOT_KEY_ROWS and max(task_sizes) < 2 * TASK_ROWS


def test_hot_key_usage_is_counted_once_per_run(busy_history):
    increments_df = usage_increments(busy_history).filter(F.col("space_id") == "busy")
    assert_same_rows(
        increments_df.groupBy("usage_added").count(), [(1.0, HOT_KEY_ROWS)]
    )


def test_snapshot_deduplication_bounds_task_size_on_large_history(spark, settings):
    settings(SMALL_TASKS)
    task_sizes = rows_per_task(
        deduplicate_snapshot_entries(make_large_history(spark), "usage_amount")
    )
    assert sum(task_sizes) == ROWS and max(task_sizes) < 2 * TASK_ROWS


@pytest.mark.parametrize("group_limit", [0, 20, 70, 1000])
def test_aggregates_are_exact_for_rare_frequent_and_null_values(
    spark, settings, group_limit
):
    settings({GROUP_LIMIT_SETTING: group_limit})
    rows = [
        (key, at) for key in ("hot", None) for at in [*range(30), 5, *[7, None] * 40]
    ]
    rows += [("cold", None), ("cold", 7)]
    df = frame(spark, rows, "key string, at int")
    counts_df = GroupScan.sized_on(df, ["key"]).aggregate(
        df, ["key", "at"], F.count("*")
    )
    assert_same_rows(counts_df, [(*row, count) for row, count in Counter(rows).items()])
