"""Operators for diffing consecutive versions of a dataset."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterloom.operators.scans import GroupScan


def compare_versions(
    df: DataFrame,
    version_links: DataFrame,
    keys: Sequence[str],
    version_col: str,
    item_col: str,
    value_col: str,
) -> DataFrame:
    """Diff each version against the previous one, returning a row per item present in either.

    ``version_links`` has one row per ``keys`` and ``version_col``, with the nullable ``previous``
    and ``next`` versions to compare against. The result adds ``previous``, the ``in_before`` and
    ``in_after`` flags, and ``value_before`` and ``value_after`` (the minimum for duplicate items).

    To avoid a self-join, each row is emitted for both of its comparisons and then aggregated.
    Partition sizing takes an extra pass over the keys, so materialize ``df`` first if it is
    expensive to compute. Unless a version is very large, the rows of a comparison are shuffled to
    the same partition, where their keys compress well.
    """

    def build_side(before_col: str, after_col: str, is_after: bool) -> Column:
        return F.struct(
            F.col(before_col).alias("previous"),
            F.col(after_col).alias(version_col),
            F.lit(is_after).alias("is_after"),
        )

    sides = F.array(
        build_side("previous", version_col, True),
        build_side(version_col, "next", False),
    )
    is_after = F.col("is_after")
    scan = GroupScan.sized_on(df, [*keys, version_col])
    exploded_df = (
        scan.gather(df)
        .join(version_links, [*keys, version_col])
        .select(*keys, item_col, value_col, F.inline(sides))
        .filter(F.col("previous").isNotNull() & F.col(version_col).isNotNull())
    )
    return scan.aggregate(
        exploded_df,
        (*keys, version_col, item_col, "previous"),
        F.bool_or(~is_after).alias("in_before"),
        F.bool_or(is_after).alias("in_after"),
        F.min(F.when(~is_after, F.col(value_col))).alias("value_before"),
        F.min(F.when(is_after, F.col(value_col))).alias("value_after"),
    )


def presence_label(added_label: str, removed_label: str, retained_label: str) -> Column:
    """Label an item by whether it was added, removed or present in both versions."""
    change_label = F.when(~F.col("in_before"), added_label).when(
        ~F.col("in_after"), removed_label
    )
    return change_label.otherwise(retained_label)


def has_changed() -> Column:
    return ~F.col("value_before").eqNullSafe(F.col("value_after"))
