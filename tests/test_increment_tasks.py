import pytest

from meterloom.operators.scans import GROUP_LIMIT_SETTING
from meterloom.reports.changes import usage_increments
from tests.workload import (
    ROWS,
    SMALL_TASKS,
    TASK_ROWS,
    make_large_history,
    rows_per_task,
)


@pytest.mark.parametrize("group_limit", [0, 1000])
def test_usage_increments_bounds_task_size_on_large_history(
    spark, settings, group_limit
):
    settings({**SMALL_TASKS, GROUP_LIMIT_SETTING: group_limit})
    task_sizes = rows_per_task(usage_increments(make_large_history(spark)))
    assert sum(task_sizes) == ROWS and max(task_sizes) < 2 * TASK_ROWS
