"""Shared utilities for the NumPy neural networks."""

from __future__ import annotations

import math
from collections.abc import Mapping
from types import SimpleNamespace

import numpy as np

Shapes = Mapping[str, tuple[int, ...]]


class Weights(SimpleNamespace):
    """Named views into a single `flat` parameter vector, used for updates and serialization."""

    @classmethod
    def of(cls, shapes: Shapes, flat: np.ndarray | None = None) -> Weights:
        """Split `flat` (default: zeros) into named views with the given `shapes`."""
        sizes = [math.prod(shape) for shape in shapes.values()]
        flat = np.zeros(sum(sizes), np.float32) if flat is None else flat
        parts = np.split(flat, np.cumsum(sizes)[:-1])
        views = {name: part.reshape(shapes[name]) for name, part in zip(shapes, parts)}
        return cls(flat=flat, **views)


class Adam:
    """Adam optimizer (Kingma and Ba, 2015) that updates a parameter vector in place."""

    def __init__(self, values: np.ndarray) -> None:
        self.values, self.steps = values, 0
        self.mean = np.zeros_like(values)
        self.square = np.zeros_like(values)

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        """Perform a single optimization step."""
        self.steps += 1
        self.mean += 0.1 * (gradient - self.mean)
        self.square += 0.01 * (gradient * gradient - self.square)
        bias_correction = math.sqrt(1 - 0.99**self.steps) / (1 - 0.9**self.steps)
        self.values -= (
            learning_rate * bias_correction * self.mean / (np.sqrt(self.square) + 1e-6)
        )


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 * np.tanh(0.5 * values) + 0.5
