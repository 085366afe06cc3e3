"""Pack examples into training sequences under multiple capacity constraints.

This is vector bin packing with the dot-product heuristic (Panigrahy et al., 2011). Each task
tokenizes and packs its own partition in bounded pools, so no text or tokens are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from itertools import batched, count
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from meterloom.functions.columns import as_column
from meterloom.llm.encoding import ID_BYTES, Encoder, WordEncoder
from meterloom.llm.tasks import map_batches, text_chunks

_PIECE_SCHEMA = (
    "example long, start long, length long, loss_tokens long, doc_tokens long, ids binary, "
    "sequence_id long, offset long"
)


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for a single packed sequence."""

    tokens: int = 4096
    segments: int = 256
    loss_tokens: int = 4096

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise ValueError("Every limit must be at least 1.")


def pack_bins(demands: np.ndarray, capacity: np.ndarray) -> Iterator[list[int]]:
    """Yield the item indices of each bin. ``demands`` has one row per item.

    Each bin greedily takes the feasible item whose demand has the largest dot product with the
    remaining capacity, both normalized by ``capacity``. Ties are broken by lower index.
    """
    items = np.arange(len(demands))
    item_demands = demands.T
    while len(items):
        remaining = capacity
        feasible = np.arange(len(items))
        selected = []
        while len(feasible):
            feasible_demands = item_demands[:, feasible]
            best = feasible[((remaining / capacity**2) @ feasible_demands).argmax()]
            selected.append(best)
            remaining = remaining - item_demands[:, best]
            feasible = feasible[
                (feasible_demands <= remaining[:, None]).all(axis=0)
                & (feasible != best)
            ]
        yield items[selected].tolist()
        items = np.delete(items, selected)
        item_demands = np.delete(item_demands, selected, axis=1)


def _split_example(
    total_len: int, prompt_len: int, max_tokens: int, max_loss_tokens: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (start, length, loss token count) for the fewest segments that each fit a sequence."""
    start = 0
    while start < total_len:
        loss_start = max(start, prompt_len)
        end = min(total_len, start + max_tokens, loss_start + max_loss_tokens)
        yield start, end - start, max(0, end - loss_start)
        start = end


def pack_examples(
    examples: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    limits: SequenceLimits = SequenceLimits(),
    id_col: str = "doc_id",
    text_col: str = "text",
    prompt_col: str | None = None,
    by_word: bool = False,
    pool_size: int = 4096,
) -> DataFrame:
    """Tokenize examples and pack them into sequences, returning one row per segment.

    An example consists of its prompt (if ``prompt_col`` is set), its text and ``eos_id``. Only
    prompt tokens are excluded from the loss. An example is split only if it would not fit in an
    empty sequence. Each segment has the example's id and unique number (``example``), its ``start``
    within the example, ``length``, ``loss_tokens``, the example's ``doc_tokens``, its token ``ids``
    as little-endian 32-bit integers, and its ``sequence_id`` and contiguous ``offset``.

    Set ``by_word`` if the tokenizer drops whitespace and splits off punctuation; each distinct
    word is then encoded only once. Segments are packed in pools of ``pool_size``. The result
    depends on input partitioning and row order, so a stored table packs identically on retries.

    A null text or prompt is treated as empty, so an example with neither is just ``eos_id``.
    Duplicate rows and rows with a null id are treated as separate examples. Other columns are
    ignored, and empty input returns an empty result.
    """
    sc = examples.sparkSession.sparkContext
    tokenizer_broadcast = sc.broadcast(Path(tokenizer_file).read_text("utf-8"))
    capacity = np.array(astuple(limits))
    max_tokens = limits.tokens
    max_loss_tokens = limits.loss_tokens
    eos_bytes = eos_id.to_bytes(ID_BYTES, "little")

    def iter_segments(
        batches: Iterator[pa.RecordBatch], example_ids: Iterator[int]
    ) -> Iterator[tuple]:
        encode = None
        for chunk, texts in text_chunks(batches):
            encode = (
                encode
                or (WordEncoder if by_word else Encoder)(
                    tokenizer_broadcast.value
                ).encode
            )
            prompts = encode(chunk["prompt"].fill_null(""))
            for doc_id, prompt, text in zip(
                chunk["id"].to_pylist(), prompts, encode(texts)
            ):
                token_ids = prompt + text + eos_bytes
                example_id = next(example_ids)
                total_len = len(token_ids) // ID_BYTES
                prompt_len = len(prompt) // ID_BYTES
                for start, length, loss_len in _split_example(
                    total_len, prompt_len, max_tokens, max_loss_tokens
                ):
                    segment = token_ids[start * ID_BYTES : (start + length) * ID_BYTES]
                    yield doc_id, example_id, start, length, loss_len, total_len, segment

    def pack_partition(batches: Iterator[pa.RecordBatch]):
        base_id = TaskContext.get().partitionId() << 33
        sequence_ids = count(base_id)
        for pool in batched(iter_segments(batches, count(base_id)), pool_size):
            demands = np.array(
                [(length, 1, loss_len) for _, _, _, length, loss_len, _, _ in pool]
            )
            packed = []
            for indices in pack_bins(demands, capacity):
                lengths, sequence_id = demands[indices, 0], next(sequence_ids)
                offsets = np.cumsum(lengths) - lengths
                packed += [
                    (*pool[i], sequence_id, offset)
                    for i, offset in zip(indices, offsets.tolist())
                ]
            yield zip(*packed)

    input_df = examples.select(
        as_column(id_col).alias("id"),
        (as_column(prompt_col) if prompt_col else F.lit(""))
        .cast("string")
        .alias("prompt"),
        as_column(text_col).cast("string").alias("text"),
    )
    id_field = StructField(id_col, input_df.schema["id"].dataType)
    return map_batches(
        input_df,
        pack_partition,
        StructType([id_field, *StructType.fromDDL(_PIECE_SCHEMA)]),
    )
