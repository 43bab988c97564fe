"""Shared training utilities for the small NumPy neural networks."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def init_layer_weights(
    rng: np.random.Generator, fan_in: int, fan_out: int
) -> np.ndarray:
    return (rng.standard_normal((fan_in, fan_out)) / np.sqrt(fan_in)).astype(np.float32)


def optimize_adam(
    weights: Weights, gradient_fn: Callable[[], Weights], steps: int, rate: float
) -> None:
    """Update the weights in place with Adam (Kingma and Ba, 2015).

    The learning rate starts at ``rate`` and decays linearly over the last third of the steps.
    """
    first_moments = {name: np.zeros_like(values) for name, values in weights.items()}
    second_moments = {name: np.zeros_like(values) for name, values in weights.items()}
    for step in range(1, steps + 1):
        learning_rate = rate * min(1.0, 3 * (1 - (step - 1) / steps))
        for name, gradient in gradient_fn().items():
            first_moments[name] += 0.1 * (gradient - first_moments[name])
            second_moments[name] += 0.01 * (gradient**2 - second_moments[name])
            denominator = np.sqrt(second_moments[name] / (1 - 0.99**step)) + 1e-8
            weights[name] -= (
                learning_rate * first_moments[name] / (1 - 0.9**step) / denominator
            )
