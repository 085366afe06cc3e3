"""Skew-resistant join for data in which a hot key, such as the busiest space, has most rows."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterloom.storage import checkpoint

# A table of at most this many rows is broadcast.
BROADCAST_ROWS = 100_000
# Target number of rows per salt bucket of a hot key.
LANE_ROWS = 500_000


def _find_hot_keys(rows: DataFrame, key: Column) -> DataFrame:
    """Return the most frequent ``_key`` values, each with its salt bucket count in ``_lanes``.

    The number of hot keys is capped at the number of shuffle partitions, so no key beyond the cap
    has more rows than an average partition.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = F.least(F.ceil(F.col("count") / LANE_ROWS), F.lit(num_partitions))
    key_counts = (
        rows.groupBy(key.alias("_key")).count().filter(F.col("count") > LANE_ROWS)
    )
    return (
        key_counts.orderBy(F.desc("count"))
        .limit(num_partitions)
        .select("_key", num_salts.alias("_lanes"))
    )


def fits_broadcast(table: DataFrame) -> bool:
    return table.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS


def join_evenly(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: Literal["inner", "left"] = "inner",
) -> DataFrame:
    """Skew-resistant ``rows.join(table, keys, how)`` for a narrow ``table`` with few rows per key.

    The table is counted, and broadcast if it is small. Otherwise rows with a hot key are salted by
    hashing the ``salt_by`` column, and only the table rows for those keys are replicated.
    Null keys never match, but are salted like any other key.
    """
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), list(keys), how)

    key_hash = F.xxhash64(*keys)
    num_salts = F.coalesce("_lanes", F.lit(1))
    # Checkpoint so that both sides use the same salt buckets even if a stage is recomputed.
    hot_keys = F.broadcast(checkpoint(_find_hot_keys(rows, key_hash)))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = df.withColumn("_key", key_hash).join(
            hot_keys, "_key", "left"
        )
        return with_salt_counts.withColumn("_lane", salt).drop("_key", "_lanes")

    salted_rows = add_salt(rows, F.pmod(F.xxhash64(salt_by), num_salts))
    replicated_table = add_salt(table, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return salted_rows.join(replicated_table, [*keys, "_lane"], how).drop("_lane")
