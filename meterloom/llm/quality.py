"""A document quality classifier built on random-indexing word vectors (Kanerva et al., 2000).

Each word is hashed to a sparse random index vector, and its context vector is the sum of its
neighbours' index vectors over the corpus. Word vectors are pooled per document, and a two-layer
network maps the pooled features to a calibrated probability.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from meterloom.functions.columns import as_column
from meterloom.llm.learning import calibrate, optimize_adam, sigmoid
from meterloom.llm.tasks import (
    with_text_features,
    as_bytes,
    broadcast_model,
    map_batches,
    split_words,
    text_chunks,
)

MAX_TRAINING_ROWS = 20_000

# Words are hashed into a fixed number of slots, so model size is independent of vocabulary size.
_SLOTS, _DIMENSIONS = 1 << 15, 64
_SHAPE_DIMENSIONS, _NONZEROS = 32, 4
_SUMMARIES = 5
# Mean context vectors of short texts are noisy, so shrink each mean with this many zero vectors.
_SHRINKAGE = 16
_HIDDEN, _STEPS, _BATCH = 32, 800, 128
_SLICES = 256

# A word's shape is its length bucket and the character classes of its first, middle and last byte.
_BYTE_KINDS = (ascii_lowercase, ascii_uppercase, digits, ".,", "!?", "\"'():;-")
_KINDS = len(_BYTE_KINDS) + 1
_LENGTH_STEPS = (2, 5, 10, 20)
_SHAPES = (_KINDS, _KINDS, _KINDS, len(_LENGTH_STEPS) + 1)


def _index_entries(num_rows: int, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and signs of the nonzero entries of each sparse index vector."""
    rng = np.random.default_rng(dimensions)
    shape = (_NONZEROS, num_rows)
    return rng.integers(dimensions, size=shape), rng.choice(
        np.int64([-1, 1]), size=shape
    )


def _hash_to_slots(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh32_intdigest, words), np.int64, len(words)) % _SLOTS


def _encode_word_shapes(words: list[bytes]) -> np.ndarray:
    # Treat non-ASCII bytes as lowercase letters and any other unlisted bytes as symbols.
    byte_classes = np.where(np.arange(256) < 128, _KINDS - 1, 0)
    for class_id, chars in enumerate(_BYTE_KINDS):
        byte_classes[list(chars.encode())] = class_id
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    buffer = np.frombuffer(b"".join(words), np.uint8)
    starts = np.cumsum(lengths) - lengths
    class_ids = [
        byte_classes[buffer[starts + offset]]
        for offset in (0, lengths // 2, lengths - 1)
    ]
    return np.ravel_multi_index(
        [*class_ids, np.digitize(lengths, _LENGTH_STEPS)], _SHAPES
    )


@dataclass(frozen=True)
class WordVectors:
    """Word embeddings that concatenate a hash slot's context vector and a shape's index vector."""

    contexts: np.ndarray
    shapes: np.ndarray

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Return each text's mean word vector, plus word count and lexical diversity features."""
        vocab, token_ids, lengths = split_words(texts)
        words = as_bytes(vocab)
        slots = _hash_to_slots(words)
        shapes = _encode_word_shapes(words)
        pooled = np.zeros(
            (len(texts), _DIMENSIONS + _SHAPE_DIMENSIONS + _SUMMARIES), np.float32
        )
        for row, tokens in zip(pooled, np.split(token_ids, np.cumsum(lengths)[:-1])):
            if len(tokens):
                unique_ids, counts = np.unique(tokens, return_counts=True)
                freqs = (counts / len(tokens)).astype(np.float32)
                context = freqs @ self.contexts.take(slots[unique_ids], axis=0)
                context *= len(tokens) / (len(tokens) + _SHRINKAGE)
                bigrams = np.sort(tokens[:-1] * np.int64(len(words)) + tokens[1:])
                row[:_DIMENSIONS] = context
                row[_DIMENSIONS:-_SUMMARIES] = freqs @ self.shapes.take(
                    shapes[unique_ids], axis=0
                )
                row[-_SUMMARIES:] = (
                    np.log1p(len(tokens)),
                    context @ context,
                    len(unique_ids) / len(tokens),
                    freqs.max(),
                    np.count_nonzero(bigrams[1:] == bigrams[:-1]) / len(tokens),
                )
        return pooled


def learn_word_vectors(docs: DataFrame, text_col: str = "text") -> WordVectors:
    """Learn word vectors by summing the index vectors of adjacent words over all texts.

    Each task builds a fixed-size table of partial sums, which Spark then aggregates by slice.
    """
    positions, signs = _index_entries(_SLOTS, _DIMENSIONS)

    def sum_neighbours(batches: Iterator[pa.RecordBatch]):
        table = np.zeros(_SLOTS * _DIMENSIONS, np.int64)
        for _, texts in text_chunks(batches):
            vocab, token_ids, lengths = split_words(texts)
            slots = _hash_to_slots(as_bytes(vocab))[token_ids]
            same_text = np.diff(np.repeat(np.arange(len(texts)), lengths)) == 0
            left = slots[:-1][same_text]
            right = slots[1:][same_text]
            symmetric_pairs = np.concatenate(
                [left * _SLOTS + right, right * _SLOTS + left]
            )
            pairs, counts = np.unique(
                symmetric_pairs.astype(np.uint32), return_counts=True
            )
            word, neighbour = np.divmod(pairs.astype(np.int64), _SLOTS)
            for position, sign in zip(positions, signs):
                np.add.at(
                    table,
                    word * _DIMENSIONS + position[neighbour],
                    sign[neighbour] * counts,
                )
        for slice_id, sums in enumerate(np.split(table, _SLICES)):
            if sums.any():
                yield [slice_id], [sums.tobytes()]

    def sum_slices(batches: Iterator[pa.RecordBatch]):
        totals = {}
        for batch in batches:
            for slice_id, sums in zip(batch["slice"].to_pylist(), batch["sums"]):
                totals[slice_id] = totals.get(slice_id, 0) + np.frombuffer(
                    sums.as_py(), np.int64
                )
        yield list(totals), [total.tobytes() for total in totals.values()]

    texts = docs.select(as_column(text_col).cast("string").alias("text"))
    schema = "slice int, sums binary"
    partial_sums = map_batches(texts, sum_neighbours, schema).repartition("slice")
    table = np.zeros((_SLICES, _SLOTS * _DIMENSIONS // _SLICES), np.float32)
    for slice_id, sums in map_batches(partial_sums, sum_slices, schema).collect():
        table[slice_id] = np.frombuffer(sums, np.int64)

    # Remove the common component, which only reflects co-occurrence with the most frequent words.
    contexts = table.reshape(_SLOTS, _DIMENSIONS)
    common_component = contexts.sum(axis=0)
    common_component /= max(np.linalg.norm(common_component), 1)
    contexts -= np.outer(contexts @ common_component, common_component)
    contexts /= np.linalg.norm(contexts, axis=1, keepdims=True).clip(1)

    shapes = np.zeros((np.prod(_SHAPES), _SHAPE_DIMENSIONS), np.float32)
    for position, sign in zip(*_index_entries(len(shapes), _SHAPE_DIMENSIONS)):
        shapes[np.arange(len(shapes)), position] += sign
    return WordVectors(contexts, shapes)


@dataclass(frozen=True)
class Network:
    """A feed-forward network with standardised inputs, one ReLU hidden layer and one output."""

    centre: np.ndarray
    spread: np.ndarray
    weights: list[np.ndarray]

    def layers(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hidden_weights, hidden_bias, output_weights, output_bias = self.weights
        inputs = (features - self.centre) / self.spread
        hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
        return inputs, hidden, hidden @ output_weights + output_bias

    def logits(self, features: np.ndarray) -> np.ndarray:
        return self.layers(features)[-1]


def _train(features: np.ndarray, labels: np.ndarray) -> Network:
    """Fit the network, falling back to the smoothed class prior if either class is missing."""
    rng = np.random.default_rng(0)
    num_features = features.shape[1]
    prior = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    hidden_weights = rng.normal(0, 0.3 / np.sqrt(num_features), (num_features, _HIDDEN))
    weights = [hidden_weights, np.zeros(_HIDDEN), np.zeros(_HIDDEN), np.array([prior])]
    if len(set(labels)) < 2:
        return Network(np.zeros(num_features), np.ones(num_features), weights)
    network = Network(features.mean(axis=0), features.std(axis=0) + 0.05, weights)

    def compute_gradients() -> list[np.ndarray]:
        batch = rng.integers(len(labels), size=_BATCH)
        inputs, hidden, logits = network.layers(features[batch])
        errors = (sigmoid(logits) - labels[batch]) / _BATCH
        hidden_grad = np.outer(errors, weights[2]) * (hidden > 0)
        return [
            inputs.T @ hidden_grad,
            hidden_grad.sum(axis=0),
            hidden.T @ errors,
            errors.sum(),
        ]

    optimize_adam(weights, compute_gradients, _STEPS, decay=0.001 + 2 / len(labels))
    return network


@dataclass(frozen=True)
class QualityModel:
    vectors: Broadcast[WordVectors]
    network: Network
    temperature: float


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> QualityModel:
    """Learn word vectors from all of ``docs`` and train the network on the labelled subset.

    At most ``max_training_rows`` labelled documents are used, sampled by id hash. A fifth of their
    distinct texts is held out for temperature scaling. Labels other than 0 and 1, and those with a
    null or unknown id, are ignored. Duplicate labels are resolved by majority vote, with ties
    going to 1. If either class is missing, every text is scored with the smoothed class 1 prior.
    """
    vectors = broadcast_model(docs.sparkSession, learn_word_vectors(docs, text_col))
    texts = docs.select(
        as_column(id_col).alias("id"), as_column(text_col).alias("text")
    )
    sampled_labels = (
        labels.select(
            as_column(id_col).alias("id"), as_column(label_col).alias("label")
        )
        .filter(F.col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.round(F.avg("label")).cast("int").alias("label"))
        .join(texts.select("id").distinct(), "id", "semi")
        .orderBy(F.xxhash64("id"))
        .limit(max_training_rows)
    )
    sample = texts.join(F.broadcast(sampled_labels), "id").withColumn(
        "key", F.xxhash64("text")
    )

    def pool(chunk: pa.Array):
        return [list(vectors.value.pool(chunk))]

    pooled = with_text_features(
        sample, "text", pool, "features array<float>", ["key", "label"]
    )
    pooled = pooled.dropDuplicates(["key", "label"]).orderBy("key", "label")
    table = pooled.limit(max_training_rows).toArrow()
    features = pc.list_flatten(table["features"]).to_numpy().astype(float)
    features = features.reshape(-1, _DIMENSIONS + _SHAPE_DIMENSIONS + _SUMMARIES)
    targets = table["label"].to_numpy()
    held_out = np.arange(len(table)) % 5 == 4

    network = _train(features[~held_out], targets[~held_out])
    logits = network.logits(features[held_out])
    temperature, _ = calibrate(logits, targets[held_out], np.ones(len(logits)))
    return QualityModel(vectors, network, temperature)


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    text_col: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return the ``keep`` columns (all by default) plus ``score``, the probability of label 1.

    The score depends only on the full text, so duplicate texts score the same. Null and empty
    texts are scored as the zero vector. Returns one row per input row, replacing any existing
    ``score`` column.
    """

    def score_batch(texts: pa.Array):
        logits = model.network.logits(model.vectors.value.pool(texts))
        return [sigmoid(logits / model.temperature).round(9)]

    return with_text_features(docs, text_col, score_batch, "score double", keep)
