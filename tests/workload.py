"""Helpers to generate a synthetic history of many small snapshots and measure partition sizes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom.storage import materialize

ROWS, TASK_ROWS = 40_000, 1_000
SMALL_TASKS = {"spark.meterloom.rowsPerTask": TASK_ROWS}


def make_large_history(spark: SparkSession) -> DataFrame:
    """Generate ten snapshots per space, each containing ten entities.

    Every entity changes position between runs, and positions do not match the usage ranking.
    """
    history_df = spark.range(ROWS).selectExpr(
        "concat('2024-01-2', id DIV 10 % 10, 'T00:00:00+00:00') AS ingested_at",
        "concat('s', id DIV 100) AS space_id",
        "0L AS service_period_start_ms",
        "id % 10 AS entity_index",
        "(id + id DIV 10) % 10 AS id",
        "double(id) AS usage_amount",
    )
    return materialize(history_df)


def rows_per_task(df: DataFrame) -> list[int]:
    with_partition_id = df.select("*", F.spark_partition_id().alias("task")).toArrow()
    return with_partition_id["task"].value_counts().field("counts").to_pylist()
