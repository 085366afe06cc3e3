"""Shared vector search utilities: cleaning, sharding and running query blocks against shards."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from meterloom.functions.columns import as_column
from meterloom.llm.tasks import Columns, map_groups
from meterloom.storage import materialize

QUERY_BLOCK_SIZE = 8192


@dataclass(frozen=True)
class Shards:
    """A DataFrame whose ``shard`` column ranges from 0 to ``count`` - 1."""

    rows: DataFrame
    count: int


def finite_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Return one ``vector`` of doubles per ``id``, dropping rows with null or non-finite values.

    Duplicate ids are resolved by keeping the smallest vector in array order.
    """

    def is_finite(x: Column) -> Column:
        return F.coalesce(F.abs(x) < float("inf"), F.lit(False))

    return (
        df.select(
            as_column(id_col).cast("long").alias("id"),
            as_column(vector_col).cast("array<double>").alias("vector"),
        )
        .filter(F.col("id").isNotNull() & F.forall("vector", is_finite))
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )


def shard_vectors(vectors: DataFrame, shard_size: int) -> Shards:
    """Materialize vectors and assign them to shards of about ``shard_size`` rows.

    Shards are assigned by id hash, so identical vectors are distributed evenly.
    """
    materialized = materialize(vectors)
    num_shards = max(1, ceil(materialized.count() / shard_size))
    shard_id = F.pmod(F.xxhash64("id"), F.lit(num_shards)).cast("int")
    return Shards(materialized.withColumn("shard", shard_id), num_shards)


def group_by_bucket(df: DataFrame, bucket_col: str, num_buckets: int) -> GroupedData:
    """Group by a bucket id below ``num_buckets``, distributing groups evenly across partitions."""
    num_partitions = min(
        num_buckets, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return df.repartitionById(num_partitions, bucket_col).groupBy(bucket_col)


def as_matrix(vectors: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Stack vectors as rows, zero-padded to the longest, or padded or truncated to ``width``."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    padded_width = max(lengths.max(initial=1), width or 0)
    matrix = np.zeros((len(lengths), padded_width), values.dtype)
    matrix[np.arange(padded_width) < lengths[:, None]] = values
    return matrix[:, :width]


def search_shards(
    shards: Shards,
    queries: DataFrame,
    search: Callable[[pa.Table, pa.Table], Columns],
    score_type: str,
    k: int,
    query_block_size: int = QUERY_BLOCK_SIZE,
) -> DataFrame:
    """Run every query block against every shard and return the top ``k`` matches per query.

    ``search(rows, queries)`` returns query ids, row ids and scores. Matches on a query's own id
    are excluded.
    """
    blocks = shard_vectors(queries, query_block_size)

    def explode_range(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    index_df = shards.rows.withColumn("block", explode_range(blocks.count))
    query_df = blocks.rows.withColumnRenamed("shard", "block")
    query_df = query_df.withColumn("shard", explode_range(shards.count))
    cells = (
        index_df.withColumn("is_query", F.lit(False))
        .unionByName(
            query_df.withColumn("is_query", F.lit(True)), allowMissingColumns=True
        )
        .withColumn("cell", F.col("shard") * blocks.count + F.col("block"))
    )

    def search_cell(cell: pa.Table) -> Columns:
        rows = cell.filter(pc.invert(cell["is_query"]))
        query_rows = cell.filter(cell["is_query"])
        return (
            search(rows, query_rows) if len(rows) and len(query_rows) else ([], [], [])
        )

    candidates = map_groups(
        group_by_bucket(cells, "cell", shards.count * blocks.count),
        search_cell,
        f"query_id long, vec_id long, score {score_type}",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return (
        candidates.filter(F.col("query_id") != F.col("vec_id"))
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(F.col("rank") <= k)
    )
