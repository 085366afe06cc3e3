"""Training and calibration utilities for small neural networks."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * logits))


def optimize_adam(
    weights: Sequence[np.ndarray],
    grad_fn: Callable[[], Sequence[np.ndarray]],
    steps: int,
    rate: float = 0.01,
    decay: float = 0.001,
) -> None:
    """Update ``weights`` in place using Adam, with an L2 penalty and linear learning rate decay."""
    first_moments = [np.zeros_like(weight) for weight in weights]
    second_moments = [np.zeros_like(weight) for weight in weights]
    for step in range(1, steps + 1):
        step_size = (
            rate * (1 - (step - 1) / steps) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        for weight, gradient, m, v in zip(
            weights, grad_fn(), first_moments, second_moments
        ):
            gradient = gradient + decay * weight
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            weight -= step_size * m / (np.sqrt(v) + 1e-8)


def calibrate(
    logits: np.ndarray,
    labels: np.ndarray,
    counts: np.ndarray,
    shifts: Sequence[float] = (0.0,),
) -> tuple[float, float]:
    """Return the temperature and shift minimizing log loss of sigmoid(logit / temperature + shift).

    Both are found by grid search. ``counts`` holds the frequency of each held-out example. Labels
    are smoothed with one pseudo-count per class (Platt, 1999) to avoid overconfidence on perfectly
    separable data. If either class is missing, the identity calibration is returned.
    """
    positives = counts[labels == 1].sum()
    negatives = counts[labels == 0].sum()
    if not positives or not negatives:
        return 1.0, 0.0
    targets = np.where(
        labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )

    def log_loss(params: tuple[float, float]) -> float:
        scaled = logits / params[0] + params[1]
        return counts @ (np.logaddexp(0, scaled) - targets * scaled)

    temperatures = np.geomspace(0.1, 10, 81).tolist()
    return min(
        ((t, float(shift)) for t in temperatures for shift in shifts), key=log_loss
    )
