"""Select the top-k rows per group without sorting a large group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterloom.functions.columns import ColumnOrName, as_column

# An interval is split into at most 2 ** 6 subintervals between shuffles.
_LEVELS_PER_STEP = 6


def _rank_and_limit(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
    limit: int,
) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter(F.col("_rank") <= limit)


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
    index_column: str | None = None,
) -> DataFrame:
    """Return the top ``limit`` rows per group, with a zero-based rank in ``index_column`` if given.

    Each task applies the limit locally before the shuffle. Spark does this automatically up to a
    threshold; for larger limits, the groups are salted and limited in a separate pass first.
    """
    if limit < 1:
        raise ValueError(f"limit must be at least 1, not {limit}.")
    conf = df.sparkSession.conf
    if limit > int(conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        num_salts = int(conf.get("spark.sql.shuffle.partitions"))
        salt = F.pmod(F.xxhash64(*map(as_column, df.columns)), F.lit(num_salts))
        df = _rank_and_limit(df, [*keys, salt], order_by, limit)
    ranked = _rank_and_limit(df, keys, order_by, limit)
    if index_column is not None:
        ranked = ranked.withColumn(index_column, (F.col("_rank") - 1).cast("bigint"))
    return ranked.drop("_rank")


def _shift_right(value: Column, num_bits: Column) -> Column:
    return F.call_function("shiftright", value, num_bits)


def _shift_left(value: Column, num_bits: Column) -> Column:
    return F.call_function("shiftleft", value, num_bits)


def _dyadic_intervals(start: Column, end: Column) -> Column:
    """Decompose ``start <= slot < end`` into the minimum number of dyadic intervals.

    Interval ``(level, index)`` covers the ``2 ** level`` slots starting at ``index * 2 ** level``.
    """

    def intervals_at_level(level: Column) -> Column:
        start_index = -_shift_right(-start, level)
        end_index = _shift_right(end, level)

        def build_interval(boundary: Column, index: Column) -> Column:
            is_needed = (start_index < end_index) & (boundary % 2 == 1)
            return F.when(
                is_needed, F.struct(level.alias("_level"), index.alias("slot"))
            )

        return F.array(
            build_interval(start_index, start_index),
            build_interval(end_index, end_index - 1),
        )

    levels = F.sequence(F.lit(0), F.length(F.bin(end - start)) - 1)
    return F.array_compact(F.flatten(F.transform(levels, intervals_at_level)))


def _split_intervals(intervals: DataFrame, level: int) -> DataFrame:
    """Split intervals above ``level`` into subintervals at that level."""
    shift = F.greatest(F.col("_level") - level, F.lit(0))
    subintervals = F.sequence(
        _shift_left(F.col("slot"), shift), _shift_left(F.col("slot") + 1, shift) - 1
    )
    return intervals.withColumn("slot", F.explode(subintervals)).withColumn(
        "_level", F.col("_level") - shift
    )


def top_k_per_slot(
    ranges: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
    index_column: str,
    max_slots: int,
) -> DataFrame:
    """For each ``slot``, return the top ``limit`` rows with ``from_slot <= slot < to_slot``.

    Exploding each row into all its slots would be quadratic for a large group. Instead, each range
    is split into aligned intervals, as in a segment tree. Only an interval's top ``limit`` rows can
    rank in any of its slots, so only those are propagated to its subintervals. ``max_slots``, the
    slot count of the largest group, sets the number of iterations and does not affect the result.
    """
    start = F.col("from_slot").cast("bigint")
    end = F.col("to_slot").cast("bigint")
    intervals = ranges.filter(start < end).select(
        "*", F.inline(_dyadic_intervals(start, end))
    )
    intervals = intervals.drop("from_slot", "to_slot")
    for level in reversed(range(0, max(max_slots, 1).bit_length(), _LEVELS_PER_STEP)):
        intervals = _split_intervals(
            top_k(intervals, [*keys, "_level", "slot"], order_by, limit), level
        )
    return top_k(
        intervals.drop("_level"), [*keys, "slot"], order_by, limit, index_column
    )
