"""Allocate exact quotas across shards using a tree of multivariate hypergeometric splits.

This is equivalent to shuffling all blocks and partitioning them evenly, but operates only on counts
(Sanders et al., 2018). All sampling uses Column expressions with hash-based randomness, so retries
are deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterloom.functions.columns import let

_LEVELS_PER_TASK = 8


def _uniform(*seeds: Column) -> Column:
    return (F.shiftrightunsigned(F.xxhash64(*seeds), 12) + 0.5) / 2.0**52


def sample_hypergeometric(
    population: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample the number of successes in ``draws`` draws without replacement.

    Uses the Gumbel-max trick: add Gumbel noise to each log probability and take the argmax.
    Outcomes more than 5 * sqrt(min(draws, successes)) from the mean are skipped, as their combined
    probability is below 1e-21.
    """
    mean = F.coalesce(
        F.try_divide(draws.cast("double") * successes, population), F.lit(0.0)
    )
    max_deviation = 5 * F.sqrt(F.least(draws, successes))
    low = F.greatest(
        F.lit(0), draws + successes - population, F.floor(mean - max_deviation)
    )
    high = F.least(draws, successes, F.ceil(mean + max_deviation))

    def make_state(log_odds: Column, score: Column, outcome: Column) -> Column:
        return F.struct(
            log_odds.alias("log_odds"), score.alias("score"), outcome.alias("outcome")
        )

    def update_state(acc: Column, k: Column) -> Column:
        score = acc.log_odds - F.ln(-F.ln(_uniform(seed, k)))
        pmf_ratio = (
            (successes - k)
            / (k + 1)
            * (draws - k)
            / (population - successes - draws + k + 1)
        )
        outcome = F.when(score > acc.score, k).otherwise(acc.outcome)
        return make_state(
            acc.log_odds + F.ln(pmf_ratio), F.greatest(score, acc.score), outcome
        )

    initial_state = make_state(F.lit(0.0), F.lit(float("-inf")), low)
    return F.aggregate(F.sequence(low, high), initial_state, update_state).outcome


def _prefix_sum_at(prefix_sums: Column, num_sources: Column) -> Column:
    """Return the cumulative total of the first ``num_sources`` sources."""
    return F.coalesce(F.get(prefix_sums, num_sources - 1), F.lit(0))


def _sample_half(totals: Column, levels: int, seed: Column) -> Column:
    """Sample half of the blocks. Input and output are prefix sums over 2 ** ``levels`` sources.

    The draws are split between the two halves of the sources, then recursively within each half.
    """

    def refine(sampled: Column, width: Column) -> Column:
        def split(end: Column, i: Column) -> Column:
            low, middle, high = (
                _prefix_sum_at(totals, (2 * i + j) * width) for j in range(3)
            )
            start = _prefix_sum_at(sampled, i)
            left = sample_hypergeometric(
                high - low, middle - low, end - start, F.xxhash64(seed, width, i)
            )
            return F.array(start + left, end)

        return F.flatten(F.transform(sampled, split))

    widths = F.lit([2**level for level in reversed(range(levels))]).cast("array<int>")
    return F.aggregate(
        widths, F.array(F.shiftright(F.element_at(totals, -1), 1)), refine
    )


def assign_blocks_to_shards(
    quotas: DataFrame, num_sources: int, depth: int, seed: int
) -> DataFrame:
    """Assign each ``block`` of each ``source_index`` to one of 2 ** ``depth`` shards.

    ``quotas`` holds the ``blocks`` count for each ``source_index`` from 0 to ``num_sources`` - 1.
    Shard sizes differ by at most one block. Each tree node stores two prefix sums over the sources:
    its own block counts, and the counts already assigned to earlier shards.
    """
    levels = max(num_sources - 1, 0).bit_length()
    prefix_sums = quotas.select(
        F.sum("blocks").over(Window.orderBy("source_index")).alias("total")
    )
    padding = F.array_repeat(
        F.coalesce(F.max("total"), F.lit(0)), 2**levels - num_sources
    )
    nodes = prefix_sums.agg(
        F.lit(0).cast("long").alias("shard"),
        F.concat(F.sort_array(F.collect_list("total")), padding).alias("held"),
        F.array_repeat(F.lit(0).cast("long"), 2**levels).alias("taken"),
    )
    shard = F.col("shard")
    counts = F.col("held")
    offsets = F.col("taken")

    def make_node(*values: Column) -> Column:
        return F.struct(
            *(value.alias(name) for value, name in zip(values, nodes.columns))
        )

    def make_children(left: Column) -> Column:
        right = F.zip_with(counts, left, lambda total, left_count: total - left_count)
        right_offsets = F.zip_with(
            offsets, left, lambda offset, left_count: offset + left_count
        )
        return F.array(
            make_node(2 * shard, left, offsets),
            make_node(2 * shard + 1, right, right_offsets),
        )

    for level in range(1, depth + 1):
        left = _sample_half(
            counts, levels, F.xxhash64(F.lit(seed), F.lit(level), shard)
        )
        nodes = nodes.select(F.inline(let(left, make_children)))
        if level % _LEVELS_PER_TASK == 0:
            nodes = nodes.repartition(2**_LEVELS_PER_TASK, "shard")

    def get_count(totals: Column) -> Column:
        return _prefix_sum_at(totals, F.col("source_index") + 1) - _prefix_sum_at(
            totals, F.col("source_index")
        )

    return (
        nodes.withColumn(
            "source_index", F.explode(F.sequence(F.lit(0), F.lit(2**levels - 1)))
        )
        .select(
            "shard",
            "source_index",
            get_count(offsets).alias("first"),
            get_count(counts).alias("blocks"),
        )
        .filter(F.col("blocks") > 0)
        .withColumn(
            "block",
            F.explode(F.sequence("first", F.col("first") + F.col("blocks") - 1)),
        )
        .select("source_index", "block", "shard")
    )
