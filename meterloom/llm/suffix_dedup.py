"""Exact substring deduplication across a corpus using suffix arrays.

Only suffixes that share their first ``window`` bytes need to be compared, so the corpus's suffix
array is built in independent shards:

1. Each window of text is assigned an anchor, its substring with the minimum hash (a minimizer).
   Identical windows have identical anchors. Consecutive windows sharing an anchor form a segment.
2. Segments whose anchor occurs only once cannot match and are dropped. The rest are deduplicated,
   keeping a copy count, and partitioned into shards by anchor.
3. Each shard sorts its suffixes by the difference-cover algorithm and compares adjacent prefixes.

If an anchor has too many distinct segments for one shard, they are re-split using longer anchors.
Hashes only determine partitioning; duplicates are confirmed by comparing bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from meterloom.functions.columns import as_column
from meterloom.llm.joins import ROW_KEY, join_by_row_key, skew_safe_join, row_key
from meterloom.llm.suffix_array import equal_prefixes, suffix_array
from meterloom.llm.tasks import Columns, as_bytes, map_batches, map_groups, text_chunks
from meterloom.storage import materialize

WINDOW = 200
SHARD_BYTES = 1 << 17

_WINDOWS_PER_BATCH = 1 << 16
# Periodic text keeps the same anchor indefinitely, so segments are also split at this byte interval.
_MAX_RUN_LENGTH = 256
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MASK = np.uint64(0xFFFFFFFF)
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _materialize_with_shuffle_cleanup(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and let Spark delete its shuffle files as soon as the write finishes."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _rolling_reduce(values: np.ndarray, width: int, combine) -> np.ndarray:
    """Reduce each sliding window of ``width`` values in O(log width) array operations."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return ((left ^ left >> 29) + right + right) * _HASH_MULTIPLIER


def split_segments(text: bytes, window: int, anchor_bytes: int) -> np.ndarray:
    """Return each segment's start, end, anchor hash and anchor occurrence count as four rows."""
    segments = [np.empty((4, 0), np.int64)]
    for offset in range(0, len(text) - window + 1, _WINDOWS_PER_BATCH):
        data = np.frombuffer(
            text[offset : offset + _WINDOWS_PER_BATCH + window - 1], np.uint8
        )
        hashes = _rolling_reduce(
            (data + np.uint64(1)) * _HASH_MULTIPLIER, anchor_bytes, _combine_hashes
        )
        packed = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        minima = _rolling_reduce(packed, window - anchor_bytes + 1, np.minimum)

        changes = np.concatenate([[True], minima[1:] != minima[:-1], [True]]).nonzero()[
            0
        ]
        positions = (minima[changes[:-1]] & _POSITION_MASK).view(np.int64)
        anchors = hashes.view(np.int64)[positions]
        block_ids = positions // _MAX_RUN_LENGTH
        is_boundary = (anchors[1:] != anchors[:-1]) | (block_ids[1:] != block_ids[:-1])
        boundary_idx = np.concatenate([[True], is_boundary, [True]]).nonzero()[0]
        bounds = offset + changes[boundary_idx]
        counts = boundary_idx[1:] - boundary_idx[:-1]
        segments.append(
            (bounds[:-1], bounds[1:] + window - 1, anchors[boundary_idx[:-1]], counts)
        )
    return np.concatenate(segments, axis=1)


def _find_shared_segments(
    texts: DataFrame, window: int, anchor_bytes: int
) -> DataFrame:
    """Return the segments whose anchor occurs more than once. Only their bytes are shuffled."""

    def extract_anchors(batches: Iterator[pa.RecordBatch]):
        for chunk, values in text_chunks(batches):
            segments = [
                split_segments(text, window, anchor_bytes) for text in as_bytes(values)
            ]
            row_indices = np.repeat(
                np.arange(len(segments)), [s.shape[1] for s in segments]
            )
            starts, _, anchors, counts = np.concatenate(segments, axis=1)
            keys = [chunk[name].take(row_indices) for name in ROW_KEY]
            yield [
                *keys,
                starts,
                anchors,
                counts * chunk["copies"].to_numpy()[row_indices],
            ]

    def extract_shared_segments(batches: Iterator[pa.RecordBatch]):
        for chunk, values in text_chunks(batches):
            rows = []
            for row_idx, (text, unique_starts) in enumerate(
                zip(as_bytes(values), chunk["lonely"])
            ):
                skipped = set(
                    unique_starts.values.to_numpy().tolist()
                    if unique_starts.is_valid
                    else ()
                )
                for start, end, anchor, _ in split_segments(
                    text, window, anchor_bytes
                ).T.tolist():
                    if start not in skipped:
                        rows.append((row_idx, start, anchor, text[start:end]))
            if rows:
                row_indices, *columns = map(list, zip(*rows))
                yield [
                    *(chunk[name].take(row_indices) for name in [*ROW_KEY, "copies"]),
                    *columns,
                ]

    # Aggregation already gives a unique anchor's location, so frequent anchors are never joined.
    key_schema = "id_hash long, content_hash long"
    unique_anchors = (
        map_batches(
            texts, extract_anchors, f"{key_schema}, start int, anchor long, times long"
        )
        .groupBy("anchor")
        .agg(
            F.sum("times").alias("times"),
            *(F.min(c).alias(c) for c in [*ROW_KEY, "start"]),
        )
        .filter(F.col("times") == 1)
        .repartition(*ROW_KEY)
        .groupBy(*ROW_KEY)
        .agg(F.collect_list("start").alias("lonely"))
    )
    joined = _deduplicate_texts(texts).join(unique_anchors, ROW_KEY, "left")
    schema = f"{key_schema}, copies long, start int, anchor long, text binary"
    return map_batches(joined, extract_shared_segments, schema).withColumn(
        "digest", F.xxhash64("text")
    )


def _deduplicate_texts(texts: DataFrame) -> DataFrame:
    return texts.groupBy(*ROW_KEY, "text").agg(F.sum("copies").alias("copies"))


def find_repeats_in_shard(
    texts: list[bytes], copies: np.ndarray, window: int
) -> Columns:
    """Return the text index, start and end of each run of repeated windows, counting copies."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    ends = np.cumsum(sizes) - 1
    text_indices = np.repeat(np.arange(len(texts)), sizes)
    data = np.frombuffer(b"\0".join([*texts, b""]), np.uint8)
    # Terminate each text with a unique sentinel so that matches cannot cross text boundaries.
    symbols = data.astype(np.int64) + 1
    symbols[ends] = 257 + np.arange(len(texts))

    suffixes = suffix_array(symbols)
    suffixes = suffixes[(ends[text_indices] - np.arange(len(data)) >= window)[suffixes]]
    groups = np.cumsum(np.append(False, ~equal_prefixes(data, suffixes, window)))
    is_repeated = np.zeros(len(data), bool)
    is_repeated[suffixes] = (
        np.bincount(groups, copies[text_indices][suffixes])[groups] > 1
    )

    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    )
    run_text_indices = text_indices[run_starts]
    offsets = (ends - sizes + 1)[run_text_indices]
    return run_text_indices, run_starts - offsets, run_ends - offsets + window - 1


def _merge_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping spans. Both starts and ends must be in ascending order."""

    def is_run_start(span: Column, i: Column) -> Column:
        return F.coalesce(span.start > F.get(spans, i - 1).end, F.lit(True))

    def is_run_end(span: Column, i: Column) -> Column:
        return F.coalesce(span.end < F.get(spans, i + 1).start, F.lit(True))

    def build_span(first: Column, last: Column) -> Column:
        return F.struct(first.start.alias("start"), last.end.alias("end"))

    return F.zip_with(
        F.filter(spans, is_run_start), F.filter(spans, is_run_end), build_span
    )


def _find_repeated_spans(
    texts: DataFrame, window: int, anchor_sizes: list[int], shard_bytes: int
) -> DataFrame:
    """Return the row key of each text with repeated windows and the ``spans`` they cover."""
    segments = _materialize_with_shuffle_cleanup(
        _find_shared_segments(texts, window, anchor_sizes[0])
    )
    segment_texts = segments.select(
        F.col("anchor").alias("id_hash"),
        F.col("digest").alias("content_hash"),
        "copies",
        "text",
    )
    deduped = _materialize_with_shuffle_cleanup(
        _deduplicate_texts(segment_texts).withColumn("size", F.length("text"))
    )

    # At the last size an anchor spans the whole window, leaving too few segments to cause skew.
    is_skewed = (F.col("size") > shard_bytes) & F.lit(len(anchor_sizes) > 1)
    anchors = deduped.groupBy("id_hash").agg(F.sum("size").alias("size"))
    total_bytes, num_skewed = anchors.agg(F.sum("size"), F.count_if(is_skewed)).first()
    skewed_anchors = anchors.filter(is_skewed).select("id_hash")

    def search_shard(shard: pa.Table) -> Columns:
        values = as_bytes(shard["text"].combine_chunks())
        row_indices, starts, ends = find_repeats_in_shard(
            values, shard["copies"].to_numpy(), window
        )
        return [*(shard[name].take(row_indices) for name in ROW_KEY), starts, ends]

    def join_skewed_anchors(how: str) -> DataFrame:
        return skew_safe_join(
            deduped, skewed_anchors, ["id_hash"], ["content_hash"], how, 64 * num_skewed
        )

    shard_id = F.pmod(
        F.xxhash64("id_hash"), F.lit(ceil((total_bytes or 1) / shard_bytes))
    )
    shards = (join_skewed_anchors("anti") if num_skewed else deduped).withColumn(
        "shard", shard_id
    )
    schema = "id_hash long, content_hash long, start int, end int"
    spans = map_groups(shards.groupBy("shard"), search_shard, schema)
    if num_skewed:
        skewed_texts = _materialize_with_shuffle_cleanup(
            join_skewed_anchors("semi").drop("size")
        )
        skewed_spans = _find_repeated_spans(
            skewed_texts, window, anchor_sizes[1:], shard_bytes
        )
        spans = spans.union(skewed_spans.select(*ROW_KEY, F.inline("spans")))

    relative_spans = spans.toDF("anchor", "digest", "first", "last")
    segment_offsets = segments.select(*ROW_KEY, "start", "anchor", "digest")
    start = F.col("start")
    span = F.struct(
        (start + F.col("first")).alias("start"), (start + F.col("last")).alias("end")
    )
    return (
        skew_safe_join(
            segment_offsets, relative_spans, ["anchor", "digest"], ROW_KEY, "inner"
        )
        .groupBy(*ROW_KEY)
        .agg(F.sort_array(F.collect_list(span)).alias("spans"))
        .withColumn("spans", _merge_spans(F.col("spans")))
    )


def _remove_spans(text: bytes, spans: list[dict]) -> bytes:
    bounds = [0, *(bound for span in spans for bound in span.values()), len(text)]
    return b"".join(text[start:end] for start, end in batched(bounds, 2))


def remove_repeats(
    docs: DataFrame,
    window: int = WINDOW,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove every substring of ``window`` UTF-8 bytes that occurs more than once in the corpus.

    Returns each document's id, ``n_bytes``, the maximal removed ``spans`` (start, exclusive end)
    and the ``kept`` bytes, which may end mid-character. Matches may overlap or occur within one
    document, but never cross documents. All occurrences are removed, including the first.

    Null text is treated as empty, and text shorter than the window is unchanged. Each input row
    produces one output row; repeated rows count as duplicates regardless of their ids. Other
    columns are ignored.
    """
    if window < 1:
        raise ValueError("The window must hold at least one byte.")
    keyed_docs = docs.select(
        *row_key(id_col, [text_col]),
        as_column(id_col).alias("id"),
        F.coalesce(as_column(text_col).cast("binary"), F.lit(b"")).alias("text"),
    )
    texts = keyed_docs.drop("id").withColumn("copies", F.lit(1).cast("long"))
    anchor_sizes = sorted({max(1, window // 6), window - window // 8, window})
    spans = _materialize_with_shuffle_cleanup(
        _find_repeated_spans(texts, window, anchor_sizes, shard_bytes)
    )

    def strip_repeats(batches: Iterator[pa.RecordBatch]):
        for chunk, values in text_chunks(batches):
            raw_texts = as_bytes(values)
            runs = [s or [] for s in chunk["spans"].to_pylist()]
            yield chunk["id"], list(map(len, raw_texts)), runs, list(
                map(_remove_spans, raw_texts, runs)
            )

    output_ddl = (
        "n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    )
    id_field = StructField(id_col, keyed_docs.schema["id"].dataType)
    docs_with_spans = join_by_row_key(keyed_docs, spans).drop(*ROW_KEY)
    return map_batches(
        docs_with_spans,
        strip_repeats,
        StructType([id_field, *StructType.fromDDL(output_ddl)]),
    )
