"""Row keys and salted joins for skewed data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterloom.functions.columns import as_column
from meterloom.storage import materialize

# Ids may be null or duplicated, so rows are keyed by an id hash and a content hash.
ROW_KEY = ["id_hash", "content_hash"]
BROADCAST_BYTES = 16 << 20
# Row keys with at most this many duplicates are left unsalted and processed by a single task.
REPEATS_PER_TASK = 1000

_LANE_KEY = [*ROW_KEY, "_lane"]


def content_hash(*col_names: str) -> Column:
    """Return a 64-bit hash of the given columns that distinguishes nulls from non-null values."""
    columns = [as_column(name) for name in col_names]
    return F.xxhash64(
        *(part for c in columns for part in (c.isNull(), c.cast("string")))
    )


def row_key(id_col: str, content_cols: Sequence[str]) -> list[Column]:
    """Return the ``ROW_KEY`` columns, which match for rows with the same id and content."""
    return [
        F.xxhash64(as_column(id_col)).alias("id_hash"),
        content_hash(*content_cols).alias("content_hash"),
    ]


def _lanes(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _salt_hot_keys(rows: DataFrame) -> tuple[DataFrame, Column]:
    """Return the rows with a ``_lane`` salt column, and a predicate that matches the hot keys.

    Duplicate rows have no distinguishing column, so hot keys are salted by input partition id and
    all other keys get salt 0. The number of hot keys is capped at the number of salts; any key
    excluded by that cap holds no more than one shuffle partition's share of the rows.
    """
    num_salts = _lanes(rows)
    key = F.xxhash64(*ROW_KEY)
    hot_keys = (
        rows.groupBy(key.alias("key")).count().filter(F.col("count") > REPEATS_PER_TASK)
    )
    is_hot_key = key.isin(
        [row.key for row in hot_keys.orderBy(F.desc("count")).take(num_salts)]
    )
    salt = F.when(is_hot_key, F.spark_partition_id() % num_salts).otherwise(0)
    return rows.withColumn("_lane", salt), is_hot_key


def _replicate_for_salts(table: DataFrame, is_hot_key: Column) -> DataFrame:
    max_salt = F.when(is_hot_key, _lanes(table) - 1).otherwise(0)
    return table.withColumn("_lane", F.explode(F.sequence(F.lit(0), max_salt)))


def join_by_row_key(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left join ``rows`` to ``lookup`` on ``ROW_KEY``, salting hot keys to avoid skew."""
    salted, is_hot_key = _salt_hot_keys(rows)
    return salted.join(
        _replicate_for_salts(lookup, is_hot_key), _LANE_KEY, "left"
    ).drop("_lane")


def fetch_rows(selected: DataFrame, source: DataFrame, id_col: str) -> DataFrame:
    """Join ``selected`` to ``source`` on ``ROW_KEY``, adding the source row as the struct ``row``.

    Source rows are deduplicated map-side, and deduplication shares one shuffle with the join.
    Rows with hot keys are replicated across all salts.
    """
    salted, is_hot_key = _salt_hot_keys(materialize(selected))
    row_struct = F.struct(*map(as_column, source.columns)).alias("row")
    keyed = source.select(*row_key(id_col, source.columns), row_struct)
    combined = keyed.filter(~is_hot_key).union(
        keyed.filter(is_hot_key).dropDuplicates(ROW_KEY)
    )
    rows = _replicate_for_salts(combined, is_hot_key).dropDuplicates(_LANE_KEY)
    return salted.join(rows, _LANE_KEY).drop("_lane")


def skew_safe_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "left",
    table_bytes: int | None = None,
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup ``table`` that has few rows per join key.

    The table is broadcast if ``table_bytes`` is given and at most ``BROADCAST_BYTES``. Otherwise
    the rows are salted by a hash of ``salt_cols``, and each lookup row is replicated for every
    salt that occurs with its key.
    """
    if table_bytes is not None and table_bytes <= BROADCAST_BYTES:
        return rows.join(F.broadcast(table), list(keys), how)
    salted = rows.withColumn(
        "_lane", F.pmod(F.xxhash64(*salt_cols), F.lit(_lanes(rows)))
    )
    salted_lookup = salted.select(*keys, "_lane").distinct().join(table, list(keys))
    return salted.join(salted_lookup, [*keys, "_lane"], how).drop("_lane")
