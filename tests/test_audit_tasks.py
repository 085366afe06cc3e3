from meterloom.reports.audits import snapshot_audit
from tests.workload import (
    ROWS,
    SMALL_TASKS,
    TASK_ROWS,
    make_large_history,
    rows_per_task,
)


def test_snapshot_audit_bounds_task_size_on_large_history(spark, settings):
    settings(SMALL_TASKS)
    snapshots_per_task = rows_per_task(snapshot_audit(make_large_history(spark)))
    assert (
        sum(snapshots_per_task) * 10 == ROWS
        and max(snapshots_per_task) * 10 < 2 * TASK_ROWS
    )
