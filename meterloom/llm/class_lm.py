"""A class-based bigram language model (Brown et al., 1992), trained with exchange clustering.

P(word | previous) = P(class(word) | class(previous)) * P(word | class(word)).

Classes are assigned to clustering units. Each frequent word is its own unit. Rarer words have too
few bigrams to cluster individually and are hashed into units by suffix. Counts remain per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import log10
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from meterloom.functions.columns import as_column
from meterloom.llm.tasks import (
    as_bytes,
    broadcast_model,
    list_array,
    map_batches,
    split_words,
    text_chunks,
)
from meterloom.storage import materialize

SMOOTHING = 0.1
# The empty token marks the end of a text. It is unit 0 and the only member of class 0.
_END_TOKEN = b""
_SUFFIX_BYTES = 3
_MAX_COMMON_WORD_LENGTH = 64
_CHUNK_BYTES = 4 << 20
_EXCHANGE_TASKS = 8


@dataclass(frozen=True)
class Vocabulary:
    """Frequency ranks and counts of the common words. Bounded in size, so safe to broadcast."""

    ranks: dict[bytes, int]
    counts: np.ndarray
    word_units: int
    ending_units: int

    @property
    def units(self) -> int:
        return self.word_units + self.ending_units

    def ending_unit(self, word: bytes) -> int:
        return self.word_units + crc32(word[-_SUFFIX_BYTES:]) % self.ending_units

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's frequency rank (-1 if it is not a common word) and unit id."""
        word_bytes = as_bytes(words)
        get_rank = self.ranks.get
        ranks = np.array([get_rank(word, -1) for word in word_bytes])
        suffixes = pc.binary_slice(words, -_SUFFIX_BYTES, 2**31 - 1).dictionary_encode()
        suffix_units = np.array(
            [self.ending_unit(suffix) for suffix in as_bytes(suffixes.dictionary)]
        )
        has_own_unit = (ranks >= 0) & (ranks < self.word_units)
        return ranks, np.where(
            has_own_unit, ranks, suffix_units[suffixes.indices.to_numpy()]
        )


@dataclass(frozen=True)
class ClassModel:
    """A fitted class-based bigram model. ``word_counts`` remains a distributed DataFrame."""

    word_counts: DataFrame
    tokens: int
    distinct_tokens: int
    vocabulary: Broadcast[Vocabulary]
    classes: np.ndarray
    class_bigrams: np.ndarray
    class_words: np.ndarray

    def log_steps(self) -> np.ndarray:
        """Return log10(transition probability / next class's emission total), both smoothed.

        Add log10(count + SMOOTHING) of the next word to get its log probability. Each class
        reserves one vocabulary entry for unknown words.
        """
        smoothed = self.class_bigrams + SMOOTHING
        emission_totals = self.class_bigrams.sum(axis=0) + SMOOTHING * (
            self.class_words + 1
        )
        return np.log10(
            smoothed / smoothed.sum(axis=1, keepdims=True) / emission_totals
        )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Lowercase ASCII letters, apply ``split_words`` and append an end token to each text."""
    words, codes, lengths = split_words(pc.ascii_lower(texts))
    with_end_token = pa.concat_arrays([words.cast(pa.binary()), pa.array([_END_TOKEN])])
    return with_end_token, np.insert(codes, np.cumsum(lengths), len(words)), lengths + 1


def _count_words(texts: DataFrame) -> DataFrame:
    def count_words(batches: Iterator[pa.RecordBatch]):
        for _, chunk in text_chunks(batches, limit=_CHUNK_BYTES):
            words, codes, _ = _tokenize(chunk)
            yield words, np.bincount(codes)

    partial_counts = map_batches(texts, count_words, "word binary, n long")
    return materialize(partial_counts.groupBy("word").agg(F.sum("n").alias("n")))


def _count_bigrams(texts: DataFrame, vocabulary: Broadcast[Vocabulary]) -> DataFrame:
    """Count unit bigrams, treating the first word of each text as following an end token."""

    def count_bigrams(batches: Iterator[pa.RecordBatch]):
        for _, chunk in text_chunks(batches, limit=_CHUNK_BYTES):
            words, codes, _ = _tokenize(chunk)
            units = vocabulary.value.look_up(words)[1][codes]
            yield np.unique(
                np.roll(units, 1) * vocabulary.value.units + units, return_counts=True
            )

    partial_counts = map_batches(texts, count_bigrams, "pair long, n long")
    return materialize(partial_counts.groupBy("pair").agg(F.sum("n").alias("n")))


def _count_neighbour_classes(
    bigrams: DataFrame, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    """Count each unit's successors and predecessors by class; self-loops go in the last column."""
    shape = (2, len(classes), n_classes + 1)

    def count_neighbours(batches: Iterator[pa.RecordBatch]):
        outgoing, incoming = counts = np.zeros((2, shape[1] * shape[2]), np.int64)
        for batch in batches:
            left, right = np.divmod(batch["pair"].to_numpy(), len(classes))
            for acc, unit, neighbour in (
                (outgoing, left, right),
                (incoming, right, left),
            ):
                column = np.where(unit == neighbour, n_classes, classes[neighbour])
                np.add.at(acc, unit * shape[2] + column, batch["n"].to_numpy())
        yield [[counts.tobytes()]]

    partials = map_batches(
        bigrams.coalesce(_EXCHANGE_TASKS), count_neighbours, "counts binary"
    )
    arrays = (
        np.frombuffer(row.counts, np.int64).reshape(shape) for row in partials.collect()
    )
    return sum(arrays, np.zeros(shape))


def _count_class_bigrams(
    neighbour_counts: np.ndarray, classes: np.ndarray
) -> np.ndarray:
    outgoing = neighbour_counts[0]
    membership = np.eye(outgoing.shape[1] - 1)[classes].T
    return membership @ outgoing[:, :-1] + np.diag(membership @ outgoing[:, -1])


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def log_likelihood(class_bigrams: np.ndarray) -> float:
    """Return the training log likelihood, omitting terms that do not depend on the clustering."""
    return _x_log_x(class_bigrams).sum() - 2 * _x_log_x(class_bigrams.sum(axis=0)).sum()


def find_best_classes(
    class_bigrams: np.ndarray, source_class: int, neighbour_counts: np.ndarray
) -> np.ndarray:
    """Return the maximum-likelihood class for each unit in ``source_class``, others held fixed."""
    (outgoing, incoming), self_loops = (
        neighbour_counts[:, :, :-1],
        neighbour_counts[0, :, -1:],
    )
    counts = np.tile(class_bigrams, (len(outgoing), 1, 1))
    counts[:, source_class] -= outgoing
    counts[:, :, source_class] -= incoming
    counts[:, source_class, source_class] -= self_loops[:, 0]

    baseline = _x_log_x(counts)
    diag = np.arange(len(class_bigrams))
    deltas = _x_log_x(counts + outgoing[:, None]) - baseline
    deltas += (_x_log_x(counts + incoming[:, :, None]) - baseline).transpose(0, 2, 1)
    within_class = counts[:, diag, diag] + outgoing + incoming + self_loops
    deltas[:, diag, diag] = _x_log_x(within_class) - baseline[:, diag, diag]
    class_totals = counts.sum(axis=1) + outgoing
    unit_totals = outgoing.sum(axis=1, keepdims=True) + self_loops
    gains = deltas.sum(axis=2) - 2 * (
        _x_log_x(class_totals + unit_totals) - _x_log_x(class_totals)
    )
    return 1 + gains[:, 1:].argmax(axis=1)


def _run_exchange_clustering(
    bigrams: DataFrame, n_units: int, n_classes: int, passes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster the units and return their class assignments and the class bigram counts.

    Each pass aggregates every unit's neighbours by class in Spark, then reassigns a random fraction
    of the units at once (Uszkoreit and Brants, 2008). If conflicting moves lower the likelihood,
    they are discarded and retried with half the fraction, so the likelihood never decreases.
    """
    rng, move_fraction = np.random.default_rng(0), 0.7
    classes = np.append(0, 1 + np.arange(n_units - 1) % (n_classes - 1))
    neighbours = _count_neighbour_classes(bigrams, classes, n_classes)
    class_bigrams = _count_class_bigrams(neighbours, classes)
    for _ in range(passes):
        best_classes = classes.copy()
        for source_class in range(1, n_classes):
            members = (classes == source_class) & neighbours[0].any(axis=1)
            best_classes[members] = find_best_classes(
                class_bigrams, source_class, neighbours[:, members]
            )
        if np.array_equal(best_classes, classes):
            break
        new_classes = np.where(
            rng.random(n_units) < move_fraction, best_classes, classes
        )
        new_neighbours = _count_neighbour_classes(bigrams, new_classes, n_classes)
        new_class_bigrams = _count_class_bigrams(new_neighbours, new_classes)
        if log_likelihood(new_class_bigrams) >= log_likelihood(class_bigrams):
            classes = new_classes
            neighbours = new_neighbours
            class_bigrams = new_class_bigrams
        else:
            move_fraction /= 2
    return classes, class_bigrams


def fit_class_model(
    docs: DataFrame,
    text_col: str = "text",
    n_classes: int = 32,
    passes: int = 8,
    word_units: int = 4096,
    ending_units: int = 1024,
    common_words: int = 200_000,
) -> ClassModel:
    """Count all words and bigrams in the corpus and cluster the words into ``n_classes`` classes.

    Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end token. Null
    texts are treated as empty, duplicate rows are all counted, and empty input produces a model
    with no known words. ``common_words`` only sets how many counts are broadcast instead of joined.
    """
    if n_classes < 2 or not 1 <= word_units <= common_words:
        raise ValueError(
            "A model needs two classes, and from 1 to common_words word units."
        )
    texts = docs.select(as_column(text_col).cast("string").alias("text"))
    counts = _count_words(texts)

    common = counts.filter(F.length("word") <= _MAX_COMMON_WORD_LENGTH)
    common = (
        common.orderBy(F.length("word") > 0, F.desc("n"), "word")
        .limit(common_words)
        .toArrow()
    )
    words = common["word"].to_pylist() or [_END_TOKEN]
    frequencies = np.array(common["n"].to_pylist() or [0])
    ranks = {word: rank for rank, word in enumerate(words)}
    vocab = Vocabulary(ranks, frequencies, word_units, ending_units)
    vocab_bc = broadcast_model(docs.sparkSession, vocab)
    classes, class_bigrams = _run_exchange_clustering(
        _count_bigrams(texts, vocab_bc), vocab.units, n_classes, passes
    )

    unit_sizes = np.zeros(vocab.units, np.int64)
    suffix_bucket = (
        F.crc32(F.substring("word", -_SUFFIX_BYTES, _SUFFIX_BYTES)) % ending_units
    )
    for bucket, n_words in counts.groupBy(suffix_bucket).count().collect():
        unit_sizes[word_units + bucket] = n_words
    for rank, word in enumerate(words[: min(word_units, len(common))]):
        unit_sizes[vocab.ending_unit(word)] -= 1
        unit_sizes[rank] = 1
    class_sizes = np.bincount(classes, unit_sizes, n_classes)
    return ClassModel(
        counts,
        int(class_bigrams.sum()),
        int(unit_sizes.sum()),
        vocab_bc,
        classes,
        class_bigrams,
        class_sizes,
    )


def _score_common_words(
    df: DataFrame, model: ClassModel
) -> tuple[DataFrame, DataFrame]:
    """Score texts with rare words treated as unknown; return scores and rare-word occurrences."""
    vocabulary = model.vocabulary
    classes = model.classes
    log_steps = model.log_steps()

    def score_batches(batches: Iterator[pa.RecordBatch]):
        for chunk, texts in text_chunks(batches, limit=_CHUNK_BYTES):
            words, codes, lengths = _tokenize(texts)
            ranks, units = vocabulary.value.look_up(words)
            counts = np.where(ranks < 0, 0, vocabulary.value.counts[ranks])
            token_classes = classes[units][codes]
            per_token = (
                np.sign(counts)[codes],
                np.log10(counts + SMOOTHING)[codes],
                log_steps[np.roll(token_classes, 1), token_classes],
            )
            sums = [
                np.add.reduceat(values, np.cumsum(lengths) - lengths)
                for values in per_token
            ]
            yield [
                chunk["id"],
                chunk["number"],
                lengths,
                *sums,
                *[pa.nulls(len(chunk))] * 2,
            ]

            positions = np.flatnonzero(ranks[codes] < 0)
            positions = positions[np.argsort(codes[positions], kind="stable")]
            rare_codes, rare_counts = np.unique(codes[positions], return_counts=True)
            postings = list_array(
                np.repeat(chunk["number"].to_numpy(), lengths)[positions], rare_counts
            )
            yield [*[pa.nulls(len(rare_codes))] * 6, words.take(rare_codes), postings]

    columns = StructType.fromDDL(
        "number long, n_tokens long, known long, log_counts double, log_steps double, "
        "word binary, users array<long>"
    )
    schema = StructType([StructField("id", df.schema["id"].dataType), *columns])
    output = materialize(map_batches(df, score_batches, schema))
    is_score = F.col("number").isNotNull()
    return output.filter(is_score).drop("word", "users"), output.filter(
        ~is_score
    ).select("word", "users")


def score_texts(
    docs: DataFrame, model: ClassModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return id, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` per text.

    ``score`` is the model's log10 probability of the whole text, and ``base_score`` is a unigram
    baseline with the same smoothing. ``n_known`` counts the tokens seen in training. A null or
    empty text is scored as one end token. Each input row produces one output row, even if its id
    is null or duplicated; other columns are ignored.
    """
    df = docs.select(
        as_column(id_col).alias("id"),
        F.monotonically_increasing_id().alias("number"),
        as_column(text_col).cast("string").alias("text"),
    )
    partial_scores, rare_words = _score_common_words(df, model)
    # Each word appears at most once per chunk, so the join key is not skewed.
    corrections = (
        rare_words.join(model.word_counts, "word")
        .select(F.explode("users").alias("number"), "n")
        .groupBy("number")
        .agg(
            F.count("*").alias("found"),
            F.sum(F.log10(F.col("n") / SMOOTHING + 1)).alias("gain"),
        )
    )
    n_tokens = F.col("n_tokens")
    log_counts = F.col("log_counts") + F.coalesce("gain", F.lit(0.0))
    log_total = log10(model.tokens + SMOOTHING * (model.distinct_tokens + 1))
    score = log_counts + F.col("log_steps")
    return partial_scores.join(corrections, "number", "left").select(
        F.col("id").alias(id_col),
        n_tokens,
        (F.col("known") + F.coalesce("found", F.lit(0))).alias("n_known"),
        (log_counts - n_tokens * log_total).alias("base_score"),
        score.alias("score"),
        F.pow(F.lit(10.0), -score / n_tokens).alias("perplexity"),
    )
