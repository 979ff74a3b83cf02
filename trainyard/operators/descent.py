"""Gradient descent on the t-SNE objective for one bounded block of points."""

from __future__ import annotations

import numpy as np

from trainyard.operators.distances import squared_distances

# The schedule of van der Maaten and Hinton (2008), with the adaptive gains of Jacobs (1988).
_EARLY_EXAGGERATION = 12.0
_EARLY_MOMENTUM, _LATE_MOMENTUM = 0.5, 0.8
_GAIN_RISE = 0.2
_GAIN_DECAY = 0.8
_MIN_GAIN = 0.01
# At the full learning rate, early exaggeration would make points overshoot their neighbors.
_EARLY_LEARNING_RATE = 2 / _EARLY_EXAGGERATION


class TsneOptimizer:
    """Momentum optimizer for a t-SNE layout.

    All points repel each other, and edge ``e`` attracts point ``sources[e]`` with weight ``p[e]``.
    """

    def __init__(
        self,
        start: np.ndarray,
        gains: np.ndarray,
        sources: np.ndarray,
        p: np.ndarray,
        learning_rate: float,
    ):
        self.positions, self.gains = start, gains
        self._sources = sources
        self._p = p
        self._learning_rate = learning_rate
        self._velocity = np.zeros_like(start)
        self._q = np.ones_like(p)

    def step(self, target_positions: np.ndarray, early: bool = False) -> None:
        """Take one step given each edge's target position. ``early`` enables early exaggeration."""
        offsets = self.positions[self._sources] - target_positions
        edge_kernel = 1 / (1 + np.einsum("ij,ij->i", offsets, offsets))
        forces = self._p * edge_kernel * offsets.T
        attraction = np.column_stack(
            [np.bincount(self._sources, f, len(self.positions)) for f in forces]
        )
        repulsion, kernel_sum = self._repulsion()
        self._q = edge_kernel / kernel_sum

        gradient = (
            _EARLY_EXAGGERATION if early else 1
        ) * attraction - repulsion / kernel_sum
        is_reversing = gradient * self._velocity > 0
        gains = np.where(
            is_reversing, self.gains * _GAIN_DECAY, self.gains + _GAIN_RISE
        )
        self.gains = np.maximum(gains, _MIN_GAIN)
        momentum = _EARLY_MOMENTUM if early else _LATE_MOMENTUM
        learning_rate = self._learning_rate * (_EARLY_LEARNING_RATE if early else 1)
        self._velocity = (
            momentum * self._velocity - learning_rate * self.gains * gradient
        )
        self.positions = self.positions + self._velocity

    def edge_costs(self) -> np.ndarray:
        """Return each edge's contribution to the KL divergence at the last step."""
        return self._p * np.log(np.maximum(self._p, np.finfo(float).tiny) / self._q)

    def _repulsion(self) -> tuple[np.ndarray, float]:
        points = self.positions.astype(np.float32)
        kernel = 1 / (1 + squared_distances(points, points))
        np.fill_diagonal(kernel, 0)
        kernel_sum = float(kernel.sum()) or 1.0
        kernel *= kernel
        return kernel.sum(axis=1)[:, None] * points - kernel @ points, kernel_sum
