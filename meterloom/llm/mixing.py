"""Mix sources by target weight into shuffled shards, using only built-in Spark functions.

Each source is read as a stream of whole documents, reshuffled every epoch, until it reaches its
target word count. The stream is split into fixed-size blocks, a splitting tree assigns the blocks
to shards, and each shard is shuffled independently. No step sorts a whole source in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterloom.functions.columns import ColumnOrName, as_column
from meterloom.llm.joins import (
    ROW_KEY,
    content_hash,
    fetch_rows,
    skew_safe_join,
    row_key,
)
from meterloom.llm.splitting_tree import assign_blocks_to_shards
from meterloom.storage import materialize

_SOURCE_BYTES = 128
# Rows whose row numbers differ only in this many low-order bits belong to the same input chunk.
_CHUNK_BITS = 16


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a data mix.

    ``documents`` has one row per input row: its ``number``, ``id``, ``size``, ``source_size`` and
    ``target``. ``draws`` has one row per sampled occurrence of a document: its ``number``, row key
    and ``size``, the ``epoch``, the ``shard``, and a random sort key, ``position``.
    """

    documents: DataFrame
    draws: DataFrame


def word_count(text: ColumnOrName) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    num_words = F.regexp_count(as_column(text), F.lit(r"[^\x20\x09-\x0D]+"))
    return F.coalesce(num_words, F.lit(0)).cast("long")


def cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], source_col: str = "source"
) -> DataFrame:
    """Assign each ``source`` the next ``weight`` in ``cycle``, in code point order, nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.get(F.lit([float(value) for value in cycle]), source_index % len(cycle))
    sources = docs.select(as_column(source_col).alias("source")).distinct()
    return sources.select("source", weight.alias("weight"))


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, share: float, max_repeats: int
) -> DataFrame:
    """Compute each source's target word count by weighted water-filling with per-source caps."""
    weights = (
        weights.filter((F.col("weight") > 0) & (F.col("weight") < float("inf")))
        .groupBy(content_hash("source").alias("source_key"))
        .agg(F.max("weight").cast("double").alias("weight"))
    )
    sources = (
        doc_sizes.groupBy("source_key")
        .agg(
            F.sum("size").alias("source_size"),
            F.ceil(F.sqrt(F.count("*"))).alias("lanes"),
        )
        .join(weights, "source_key", "left")
    )
    weight = F.col("weight")
    cap = F.col("source_size") * max_repeats
    window = Window.orderBy((cap / weight).asc_nulls_last(), "source_key")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def sum_preceding(value: Column) -> Column:
        return F.coalesce(F.sum(value).over(preceding_window), F.lit(0))

    # Sources reach their caps in window order. Assuming only the preceding sources are capped gives
    # a lower bound on the level (words per unit weight), which is exact for one source.
    remaining_words = share * F.sum("source_size").over(full_window) - sum_preceding(
        cap
    )
    level = F.try_divide(
        remaining_words, F.sum(weight).over(full_window) - sum_preceding(weight)
    )
    target = F.when(
        weight.isNotNull(), F.least(cap, weight * F.max("level").over(full_window))
    )
    return sources.withColumn("level", F.when(weight.isNotNull(), level)).select(
        "source_key",
        "source_size",
        "lanes",
        (F.row_number().over(window) - 1).alias("source_index"),
        F.coalesce(target, F.lit(0.0)).alias("target"),
    )


def _number_duplicates(doc_sizes: DataFrame) -> DataFrame:
    """Add a ``copy`` index that numbers duplicate rows within, then across, input chunks."""
    chunk_key = [*ROW_KEY, "stretch"]
    rows = doc_sizes.withColumn("stretch", F.shiftright("number", _CHUNK_BITS))
    running_count = F.sum("count").over(Window.partitionBy(*ROW_KEY).orderBy("stretch"))
    chunk_ends = (
        rows.groupBy(*chunk_key).count().select(*chunk_key, running_count.alias("end"))
    )
    row_num = F.row_number().over(Window.partitionBy(*chunk_key).orderBy("number"))
    return rows.join(chunk_ends, chunk_key).select(
        *doc_sizes.columns, (F.col("end") - row_num).alias("copy")
    )


def _build_source_streams(documents: DataFrame, seed: int) -> DataFrame:
    """Return each sampled occurrence with its word offset (``before``) in its source's stream.

    A source's n documents are hashed into about sqrt(n) buckets (``lane``), which keeps the window
    partitions small for the running sums both within and across buckets.
    """
    num_epochs = F.ceil(F.try_divide("target", "source_size"))
    samples = (
        documents.filter((F.col("size") > 0) & (F.col("target") > 0))
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), num_epochs - 1)))
        .withColumn("luck", F.xxhash64(*ROW_KEY, "copy", "epoch", F.lit(seed)))
        .withColumn("lane", F.col("epoch") * F.col("lanes") + F.pmod("luck", "lanes"))
    )
    bucket_key = ["source_index", "lane"]
    source_cumsum = F.sum("size").over(
        Window.partitionBy("source_index").orderBy("lane")
    )
    offsets = samples.groupBy(*bucket_key).agg(F.sum("size").alias("size"))
    offsets = offsets.select(
        *bucket_key, (source_cumsum - F.col("size")).alias("start")
    )

    bucket_cumsum = F.sum("size").over(
        Window.partitionBy(*bucket_key).orderBy("luck", "number")
    )
    return (
        samples.join(offsets, bucket_key)
        .withColumn("before", F.col("start") + bucket_cumsum - F.col("size"))
        .filter(F.col("before") + F.col("size") / 2 <= F.col("target"))
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_repeats: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    shard_words: int = 1 << 22,
    block_words: int = 1 << 14,
    seed: int = 0,
) -> MixPlan:
    """Plan how often each document is sampled and into which shards, without shuffling text.

    ``weights`` has ``source`` and ``weight`` columns. It is a small config table, and its rows are
    ranked in a single task. The budget, ``share`` times the total word count, is allocated by
    weight. Each source is capped at ``max_repeats`` times its size, and the excess is redistributed
    by weight. Documents are never split, so a source misses its target by at most half a document.
    The plan is deterministic across runs.

    A null source is treated as a regular source. Sources without a positive, finite weight are not
    sampled, and duplicate weights resolve to the maximum. Null and empty texts have size 0 and are
    never sampled. Duplicate rows and rows with a null id are treated as separate documents. Other
    columns only contribute to the row key, and empty input returns an empty mix.
    """
    doc_sizes = materialize(
        docs.select(
            F.monotonically_increasing_id().alias("number"),
            *row_key(id_col, docs.columns),
            as_column(id_col).alias("id"),
            content_hash(source_col).alias("source_key"),
            word_count(text_col).alias("size"),
        )
    )
    sources = materialize(
        _compute_source_targets(doc_sizes, weights, share, max_repeats)
    )
    num_sources, target_words = sources.agg(F.count("*"), F.sum("target")).first()
    rows = materialize(_number_duplicates(doc_sizes))
    documents = skew_safe_join(
        rows, sources, ["source_key"], ["number"], "inner", num_sources * _SOURCE_BYTES
    )

    quotas = sources.select(
        "source_index", F.ceil(F.col("target") / block_words).alias("blocks")
    )
    depth = (ceil((target_words or 1) / shard_words) - 1).bit_length()
    draws = (
        _build_source_streams(documents, seed)
        .withColumn("block", F.floor(F.col("before") / block_words))
        # Force a sort-merge join: the tree is generated from a single row, so Spark would
        # underestimate its size and broadcast it.
        .join(
            assign_blocks_to_shards(quotas, num_sources, depth, seed).hint("merge"),
            ["source_index", "block"],
        )
        .select(
            "number",
            *ROW_KEY,
            "size",
            "epoch",
            "shard",
            F.xxhash64("luck").alias("position"),
        )
    )
    return MixPlan(
        documents.select("number", "id", "size", "source_size", "target"), draws
    )


def mix_report(plan: MixPlan, id_col: str = "doc_id") -> DataFrame:
    """Report per-document id, ``size``, ``source_size``, ``target``, words ``taken`` and ``shards``."""
    doc_shards = plan.draws.groupBy("number").agg(
        F.sort_array(F.collect_list("shard")).alias("shards")
    )
    shards = F.coalesce("shards", F.array().cast("array<long>"))
    return plan.documents.join(doc_shards, "number", "left").select(
        F.col("id").alias(id_col),
        "size",
        "source_size",
        "target",
        (F.size(shards) * F.col("size")).alias("taken"),
        shards.alias("shards"),
    )


def apply_mix(plan: MixPlan, docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Return one ``docs`` row per draw, partitioned by shard and in the planned random order."""
    rows = fetch_rows(plan.draws.select(*ROW_KEY, "shard", "position"), docs, id_col)
    return (
        rows.repartition("shard")
        .sortWithinPartitions("shard", "position")
        .select("row.*")
    )
