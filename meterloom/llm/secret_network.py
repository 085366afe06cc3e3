"""A character-level CNN that classifies a candidate secret using its surrounding context."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np

from meterloom.llm.learning import optimize_adam, sigmoid

# Left context, candidate and right context, encoded as one byte per character.
Snippet = tuple[bytes, bytes, bytes]

# Characters in a group share one code. Context is encoded per letter to learn the keywords that
# indicate a secret; the candidate is encoded by character class to learn the format of secrets.
_CONTEXT_SYMBOLS = (
    *map(str.__add__, ascii_lowercase, ascii_uppercase),
    digits,
    " ",
    "\"'",
    ":=",
)
_CANDIDATE_SYMBOLS = (
    ascii_lowercase,
    "aeiou",
    ascii_uppercase,
    "AEIOU",
    digits,
    "+/=",
    "_-",
    ".",
)
_SYMBOLS = 1 + len(_CONTEXT_SYMBOLS) + len(_CANDIDATE_SYMBOLS)
_WIDTH, _FILTERS = 5, 24
_STEPS, _BATCH = 300, 64
_CHARACTERS_PER_BATCH = 1 << 13


def _build_translation_table(symbols: Sequence[str], first_code: int) -> bytes:
    codes = {
        ord(c): code for code, chars in enumerate(symbols, first_code) for c in chars
    }
    return bytes(codes.get(byte, 0) for byte in range(256))


_CONTEXT_CODES = _build_translation_table(_CONTEXT_SYMBOLS, 1)
_CANDIDATE_CODES = _build_translation_table(
    _CANDIDATE_SYMBOLS, 1 + len(_CONTEXT_SYMBOLS)
)


def _windows(snippets: Sequence[Snippet]) -> tuple[np.ndarray, np.ndarray]:
    """Return sliding windows over the encoded snippets, and each snippet's start offset."""
    padding = bytes(_WIDTH - 1)
    encoded = [
        padding
        + before.translate(_CONTEXT_CODES)
        + candidate.translate(_CANDIDATE_CODES)
        + after.translate(_CONTEXT_CODES)
        for before, candidate, after in snippets
    ]
    lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
    codes = np.frombuffer(b"".join([*encoded, padding]), np.uint8)
    return (
        np.lib.stride_tricks.sliding_window_view(codes, _WIDTH),
        np.cumsum(lengths) - lengths,
    )


@dataclass(frozen=True)
class SecretNetwork:
    """A 1D convolution with ReLU, followed by global max pooling and a single linear output."""

    filters: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def _convolve(self, windows: np.ndarray) -> np.ndarray:
        responses = self.filters[0].take(windows[:, 0], axis=0)
        for offset in range(1, _WIDTH):
            responses += self.filters[offset].take(windows[:, offset], axis=0)
        return responses

    def logits(self, snippets: Sequence[Snippet]) -> np.ndarray:
        """Compute logits for snippets of any length, in bounded batches of characters."""
        if not snippets:
            return np.zeros(0)
        windows, starts = _windows(snippets)
        pooled = np.zeros((len(snippets), _FILTERS), np.float32)
        for start in range(0, len(windows), _CHARACTERS_PER_BATCH):
            responses = self._convolve(windows[start : start + _CHARACTERS_PER_BATCH])
            first, last = np.searchsorted(starts, [start + 1, start + len(responses)])
            batch_rows = slice(first - 1, last)
            batch_max = np.maximum.reduceat(
                responses, (starts[batch_rows] - start).clip(0)
            )
            pooled[batch_rows] = np.maximum(pooled[batch_rows], batch_max)
        return (pooled * self.output).sum(axis=1) + self.bias

    def gradients(
        self, snippets: Sequence[Snippet], labels: np.ndarray
    ) -> list[np.ndarray]:
        """Return gradients of the mean log loss for the filters, output weights and bias."""
        windows, starts = _windows(snippets)
        responses = self._convolve(windows)
        argmax = starts[:, None] + [
            part.argmax(axis=0) for part in np.split(responses, starts[1:])
        ]
        pooled = np.take_along_axis(responses, argmax, axis=0).clip(0)
        errors = (sigmoid(pooled @ self.output + self.bias) - labels) / len(labels)

        pool_grad = np.outer(errors, self.output) * (pooled > 0)
        conv_grad = np.zeros(self.filters.shape)
        for offset in range(_WIDTH):
            np.add.at(
                conv_grad[offset],
                (windows[argmax, offset], np.arange(_FILTERS)),
                pool_grad,
            )
        return [conv_grad, pooled.T @ errors, errors.sum(keepdims=True)]


def train_network(
    positives: Sequence[Snippet], negatives: Sequence[Snippet]
) -> SecretNetwork:
    """Train on class-balanced mini-batches; calibration later restores the class priors."""
    rng = np.random.default_rng(0)
    network = SecretNetwork(
        rng.normal(0, 0.1, (_WIDTH, _SYMBOLS, _FILTERS)).astype(np.float32),
        rng.normal(0, 0.1, _FILTERS),
        np.zeros(1),
    )
    labels = np.repeat([1, 0], _BATCH // 2)

    def gradient_fn() -> list[np.ndarray]:
        samples = (
            (group, rng.integers(len(group), size=_BATCH // 2))
            for group in (positives, negatives)
        )
        return network.gradients(
            [group[i] for group, indices in samples for i in indices], labels
        )

    optimize_adam(
        [network.filters, network.output, network.bias], gradient_fn, _STEPS, rate=0.02
    )
    return network
