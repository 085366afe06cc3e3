"""Deduplicate wide rows with few duplicates, without shuffling the whole dataset."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterloom.functions.columns import as_column
from meterloom.storage import reads_one_file, spread

# Maximum number of 64-bit blocks in the Bloom filter, which bounds its broadcast size.
FILTER_BLOCKS = 1 << 22
# A file of this size fits in one task, even if all its rows have the same key.
SMALL_FILE_BYTES = 16 << 20


def _bloom_block_and_mask(key: str) -> tuple[Column, Column]:
    key_hash = F.xxhash64(key)
    one = F.lit(1).cast("long")
    bit_positions = (
        F.shiftrightunsigned(key_hash, shift).cast("int") % 64 for shift in (52, 58)
    )
    first_bit, second_bit = (
        F.call_function("shiftleft", one, pos) for pos in bit_positions
    )
    return F.pmod(key_hash, F.lit(FILTER_BLOCKS)), first_bit.bitwiseOR(second_bit)


def _merge_duplicates(df: DataFrame, key: str) -> DataFrame:
    first_values = (
        F.first(as_column(name)).alias(name) for name in df.columns if name != key
    )
    merged = df.groupBy(key).agg(F.count("*").alias("copies"), *first_values)
    return merged.select(*map(as_column, df.columns), "copies")


def _split_duplicate_candidates(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` is definitely unique and possible duplicates."""
    block, mask = _bloom_block_and_mask(key)
    duplicate_keys = df.groupBy(key).count().filter(F.col("count") > 1)
    bloom = duplicate_keys.groupBy(block.alias("_block")).agg(
        F.bit_or(mask).alias("_bits")
    )
    in_bloom = (block == F.col("_block")) & (F.col("_bits").bitwiseAND(mask) == mask)
    return df.join(F.broadcast(bloom), in_bloom, "anti"), df.join(
        F.broadcast(bloom), in_bloom, "semi"
    )


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Return one row per ``key``, with its number of occurrences in ``copies``.

    Rows that share a key must be identical. Duplicate keys are found from the key column alone and
    added to a Bloom filter, and only matching rows are shuffled. False positives increase the
    shuffle size but never change the result.
    """
    unique_rows, candidates = _split_duplicate_candidates(df, key)
    return unique_rows.withColumn("copies", F.lit(1).cast("long")).unionByName(
        _merge_duplicates(candidates, key)
    )


def distinct_rows(df: DataFrame, key: str) -> DataFrame:
    """Equivalent to ``df.distinct()``, but shuffles only rows whose ``key`` may be duplicated."""
    unique_rows, candidates = _split_duplicate_candidates(df, key)
    return unique_rows.unionByName(candidates.distinct())


def deduplicate_and_repartition(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate like ``deduplicate_by_key`` and repartition across all cores.

    Use this before expensive per-row work. A single small file needs a shuffle for parallelism
    anyway, so one shuffle by key handles both steps.
    """
    if reads_one_file(df, SMALL_FILE_BYTES):
        return _merge_duplicates(
            df.repartition(df.sparkSession.sparkContext.defaultParallelism, key), key
        )
    return spread(deduplicate_by_key(df, key))
