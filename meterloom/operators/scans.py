"""Skew-tolerant window aggregates: running sums, previous values and group totals.

A standard window sorts each group in a single task, so ``GroupScan`` uses one only after checking
that every group is small. Otherwise it range-partitions the rows into evenly sized blocks, scans
each block independently, and uses one summary row per block to carry partial aggregates across
block boundaries. Both strategies are exact.

Spark sizes shuffle partitions by compressed bytes, and rows with long repeated keys compress so
well that one task could receive millions of them. Partition counts for repartitioning, aggregation
and block scans are therefore based on row counts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from meterloom.functions.columns import ColumnOrName, as_column
from meterloom.storage import checkpoint

# Session config key for the maximum number of rows in one group that a single task may sort.
GROUP_LIMIT_SETTING = "spark.meterloom.maxGroupRowsPerTask"
_DEFAULT_GROUP_LIMIT = 100_000
# Sampling this many rows from a group at the limit estimates its size to within a few percent.
_SAMPLE_ROWS_AT_LIMIT = 5_000
# Session config key for the target number of rows per task, across all groups.
TASK_ROWS_SETTING = "spark.meterloom.rowsPerTask"
_DEFAULT_TASK_ROWS = 200_000

_AggFunc = Callable[[ColumnOrName], Column]
_WindowFactory = Callable[[Sequence[str], Sequence[Column]], WindowSpec]

# Maps each supported aggregate to the function that merges two of its partial results.
_MERGE_FUNCS: dict[_AggFunc, Callable[[Column, Column], Column]] = {
    F.sum: lambda left, right: F.coalesce(left + right, left, right),
    F.min: F.least,
    F.max: F.greatest,
}


def _preceding_window(keys: Sequence[str], order_by: Sequence[Column]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _following_window(keys: Sequence[str], order_by: Sequence[Column]) -> WindowSpec:
    # Reverse the sort: expanding frames run in linear time in Spark, shrinking frames in quadratic.
    return _preceding_window(keys, [column.desc() for column in order_by])


def _full_window(keys: Sequence[str], order_by: Sequence[Column]) -> WindowSpec:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class WindowAggregate:
    fold: _AggFunc
    value: ColumnOrName
    frame: _WindowFactory


def agg_preceding(agg_func: _AggFunc, column: ColumnOrName) -> WindowAggregate:
    """Define ``F.sum``, ``F.min`` or ``F.max`` over the group's preceding rows (null if none)."""
    return WindowAggregate(agg_func, column, _preceding_window)


def agg_following(agg_func: _AggFunc, column: ColumnOrName) -> WindowAggregate:
    """Define ``F.sum``, ``F.min`` or ``F.max`` over the group's following rows (null if none)."""
    return WindowAggregate(agg_func, column, _following_window)


def agg_group(agg_func: _AggFunc, column: ColumnOrName) -> WindowAggregate:
    """Define ``F.sum``, ``F.min`` or ``F.max`` over the entire group."""
    return WindowAggregate(agg_func, column, _full_window)


@dataclass(frozen=True)
class GroupScan:
    """Computes per-group window aggregates, splitting skewed groups across tasks."""

    keys: tuple[str, ...]
    largest_group: int
    group_limit: int
    tasks: int

    @classmethod
    def sized_on(cls, df: DataFrame, keys: Sequence[str]) -> GroupScan:
        """Create a scan from the estimated row count and largest group size of ``df``.

        The estimates affect only the execution strategy, not the result. ``df`` may be any
        DataFrame with groups at least as large as those to be scanned. The raw input is usually
        the cheapest to sample.
        """
        group_limit = int(
            df.sparkSession.conf.get(GROUP_LIMIT_SETTING, str(_DEFAULT_GROUP_LIMIT))
        )
        size_stats = (
            _estimate_group_sizes(df, keys, group_limit)
            .agg(F.max("_rows"), F.sum("_rows"))
            .first()
        )
        max_group_rows, total_rows = (count or 0 for count in size_stats)
        rows_per_task = int(
            df.sparkSession.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS))
        )
        return cls(
            tuple(keys), max_group_rows, group_limit, ceil(total_rows / rows_per_task)
        )

    @property
    def in_blocks(self) -> bool:
        return self.largest_group > self.group_limit

    def gather(self, df: DataFrame) -> DataFrame:
        """Repartition by key if all groups are small, so an aggregate and scan share a shuffle."""
        return (
            df if self.in_blocks else df.repartition(*self._partitions(df), *self.keys)
        )

    def aggregate(
        self, df: DataFrame, group_by: Sequence[str], *agg_exprs: Column
    ) -> DataFrame:
        """Run ``df.groupBy(*group_by).agg(*agg_exprs)`` with partitions sized by row count.

        ``group_by`` must include the scan's keys. A standard aggregation holds every distinct
        grouping key of an input split in one task, so this method shuffles first. Only hot keys,
        which have too many rows for one task, are pre-aggregated map-side. There is at most one
        hot key per ``group_limit`` rows.
        """
        if not self.in_blocks:
            return self.gather(df).groupBy(*group_by).agg(*agg_exprs)

        group_key = F.struct(*group_by)
        group_sizes = _estimate_group_sizes(df, group_by, self.group_limit)
        skewed_groups = group_sizes.filter(F.col("_rows") > max(self.group_limit, 1))
        # Group sizes are sampled, so checkpoint the hot keys to give both joins the same set.
        hot_keys = F.broadcast(
            checkpoint(skewed_groups.select(group_key.alias("_busy")))
        )
        is_hot_key = group_key == F.col("_busy")
        non_skewed_df = df.join(hot_keys, is_hot_key, "left_anti").repartition(
            *self._partitions(df), *group_by
        )
        skewed_df = df.join(hot_keys, is_hot_key, "left_semi")
        return (
            non_skewed_df.groupBy(*group_by)
            .agg(*agg_exprs)
            .unionByName(skewed_df.groupBy(*group_by).agg(*agg_exprs))
        )

    def _partitions(self, df: DataFrame) -> tuple[int, ...]:
        """Return ``(num_partitions,)``, or an empty tuple if all rows fit in one task."""
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        return (max(self.tasks, parallelism),) if self.tasks > 1 else ()

    def apply(
        self,
        df: DataFrame,
        order_by: Sequence[ColumnOrName],
        **aggregates: WindowAggregate,
    ) -> DataFrame:
        """Add one column per aggregate. ``order_by`` is ascending and must be unique per group."""
        order_by = [as_column(column) for column in order_by]
        if self.in_blocks:
            return self._scan_blocks(df, order_by, aggregates)
        return df.withColumns(_build_window_columns(self.keys, order_by, aggregates))

    def _scan_blocks(
        self,
        df: DataFrame,
        order_by: Sequence[Column],
        aggregates: dict[str, WindowAggregate],
    ) -> DataFrame:
        # Range boundaries are sampled, so checkpoint the blocks to keep both reads consistent.
        partitioned_df = df.repartitionByRange(
            *self._partitions(df), *self.keys, *order_by
        )
        blocks = checkpoint(partitioned_df.withColumn("_block", F.spark_partition_id()))
        block_keys = (*self.keys, "_block")

        carry_exprs = (
            agg.fold(name)
            .over(agg.frame(self.keys, [F.col("_block")]))
            .alias(f"_carried_{name}")
            for name, agg in aggregates.items()
        )
        block_count = F.count("*").over(_full_window(self.keys, [F.col("_block")]))
        carry_df = (
            blocks.groupBy(*block_keys)
            .agg(*(agg.fold(agg.value).alias(name) for name, agg in aggregates.items()))
            .select(
                F.struct(*block_keys).alias("_piece"),
                block_count.alias("_pieces"),
                *carry_exprs,
            )
            .filter(F.col("_pieces") > 1)
        )

        def merge_partials(name: str, aggregate: WindowAggregate) -> Column:
            merge_func = (
                F.coalesce
                if aggregate.frame is _full_window
                else _MERGE_FUNCS[aggregate.fold]
            )
            return merge_func(F.col(f"_carried_{name}"), F.col(name)).alias(name)

        # Only a block's first and last groups can span blocks, so at most two rows per block are broadcast.
        return (
            blocks.repartition(*self._partitions(df), *block_keys)
            .withColumns(
                {
                    **_build_window_columns(block_keys, order_by, aggregates),
                    "_piece": F.struct(*block_keys),
                }
            )
            .join(F.broadcast(carry_df), "_piece", "left")
            .select(
                *map(as_column, df.columns),
                *(merge_partials(*item) for item in aggregates.items()),
            )
        )


def _estimate_group_sizes(
    df: DataFrame, keys: Sequence[str], group_limit: int
) -> DataFrame:
    """Estimate each sampled group's size as ``_rows``, accurate at or above ``group_limit``."""
    scale_factor = max(group_limit // _SAMPLE_ROWS_AT_LIMIT, 1)
    sample_df = df.select(*keys).sample(1 / scale_factor, seed=0)
    return sample_df.groupBy(*keys).agg((F.count("*") * scale_factor).alias("_rows"))


def _build_window_columns(
    keys: Sequence[str],
    order_by: Sequence[Column],
    aggregates: dict[str, WindowAggregate],
) -> dict[str, Column]:
    return {
        name: agg.fold(agg.value).over(agg.frame(keys, order_by))
        for name, agg in aggregates.items()
    }
