from pyspark.sql import functions as F

from meterloom.reports.changes import top_list_changes
from meterloom.schemas import SNAPSHOT
from tests.workload import (
    ROWS,
    SMALL_TASKS,
    TASK_ROWS,
    make_large_history,
    rows_per_task,
)


def test_top_list_changes_bounds_task_size_without_splitting_snapshots(spark, settings):
    settings({**SMALL_TASKS, "spark.sql.autoBroadcastJoinThreshold": -1})
    changes_df = top_list_changes(make_large_history(spark))
    task_sizes = rows_per_task(changes_df)
    assert sum(task_sizes) == ROWS * 9 // 10 and max(task_sizes) < 2 * TASK_ROWS
    assert changes_df.select(
        *SNAPSHOT, F.spark_partition_id()
    ).distinct().count() * 10 == sum(task_sizes)
