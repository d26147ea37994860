"""Shared classifier utilities: the sigmoid function and an Adagrad optimiser."""

from __future__ import annotations

from types import EllipsisType

import numpy as np


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


class Adagrad:
    """In-place gradient descent on one array. Each weight's step size decays with its accumulated squared gradients."""

    def __init__(
        self, weights: np.ndarray, learning_rate: float, damping: float
    ) -> None:
        self._weights = weights
        self._rate = learning_rate
        self._squares = np.full_like(weights, damping)

    def step(
        self, gradient: np.ndarray, indices: np.ndarray | EllipsisType = ...
    ) -> None:
        """Apply a gradient update to all weights, or only to the rows at `indices`, which must be distinct."""
        self._squares[indices] += gradient**2
        self._weights[indices] -= (
            self._rate * gradient / np.sqrt(self._squares[indices])
        )
