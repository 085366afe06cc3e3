"""Near-duplicate document detection using SimHash fingerprints (Charikar, 2002)."""

from __future__ import annotations

from itertools import batched, islice, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from meterloom.functions.columns import as_column
from meterloom.llm.components import connected_components
from meterloom.llm.joins import ROW_KEY, fetch_rows, skew_safe_join, row_key
from meterloom.llm.tasks import with_text_features, as_bytes
from meterloom.llm.vantage import SHARD_SIZE, find_spanning_edges
from meterloom.storage import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
_SEED = 42
_SHINGLES_PER_BATCH = 2**16 - 1


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash of ``text`` as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingle hashes. Text is lowercased (A-Z only)
    and split on ASCII whitespace. A text with fewer than ``shingle_words`` words forms a single
    shingle, and a text with no words has fingerprint zero.
    """
    words = text.lower().split()
    shingles = zip(
        *(islice(words, i, None) for i in range(min(shingle_words, len(words))))
    )
    hashes = map(xxh64_digest, map(b" ".join, shingles), repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for batch in batched(hashes, _SHINGLES_PER_BATCH):
        bits = np.unpackbits(np.frombuffer(b"".join(batch), np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        num_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )


def _assign_duplicate_groups(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    shingle_words: int,
    max_distance: int,
    shard_size: int,
) -> DataFrame:
    """Return each row's key, ``id``, ``fingerprint`` and ``group``.

    ``group`` is the minimum fingerprint in the row's connected component.
    """
    if shingle_words < 1 or not 0 <= max_distance <= 64:
        raise ValueError(
            "A shingle has at least one word, and distances run from 0 to 64."
        )
    texts = docs.select(
        *row_key(id_col, docs.columns),
        as_column(id_col).alias("id"),
        as_column(text_col).alias("text"),
    )

    def hash_texts(chunk):
        return [[fingerprint(text, shingle_words) for text in as_bytes(chunk)]]

    hashed = materialize(
        with_text_features(
            texts, "text", hash_texts, "fingerprint long", [*ROW_KEY, "id"]
        )
    )
    # Exact duplicates share a fingerprint, so deduplicate to search each fingerprint only once.
    fingerprints = materialize(hashed.select("fingerprint").distinct())
    components = connected_components(
        find_spanning_edges(fingerprints, max_distance, shard_size)
    )
    joined = skew_safe_join(
        hashed, components.toDF("fingerprint", "group"), ["fingerprint"], ROW_KEY
    )
    return joined.withColumn("group", F.coalesce("group", "fingerprint"))


def near_duplicate_classes(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Cluster near duplicates and return each document's id, ``fingerprint`` and ``component_id``.

    Documents are connected if their fingerprints are within Hamming distance ``max_distance``; the
    search is exact. ``component_id`` is the minimum id in the connected component, or null if all
    its ids are null. Null and empty texts have fingerprint zero and are matched like any other.
    Returns one row per input row, including duplicates; other columns are ignored.
    """
    grouped = _assign_duplicate_groups(
        docs, id_col, text_col, shingle_words, max_distance, shard_size
    )
    grouped = materialize(grouped)
    stats = grouped.groupBy("group").agg(
        F.min("id").alias("first"), F.count("*").alias("size")
    )
    duplicate_groups = stats.filter(F.col("size") > 1).drop("size")
    return skew_safe_join(grouped, duplicate_groups, ["group"], ROW_KEY).select(
        F.col("id").alias(id_col),
        "fingerprint",
        F.coalesce("first", "id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per cluster from ``near_duplicate_classes``.

    The row with the minimum id is kept. Null ids sort last, and ties are broken by row hash.
    """
    grouped = _assign_duplicate_groups(
        docs, id_col, text_col, shingle_words, max_distance, shard_size
    )
    min_row = F.min(F.struct(F.col("id").isNull(), "id", *ROW_KEY)).alias("first")
    row_keys = (
        grouped.groupBy("group")
        .agg(min_row)
        .select(*(f"first.{name}" for name in ROW_KEY))
    )
    return fetch_rows(row_keys, docs, id_col).select("row.*")
