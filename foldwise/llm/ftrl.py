"""FTRL-proximal logistic regression on one shard of sparse examples.

Based on McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013).
"""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class FtrlOptimiser:
    """FTRL-proximal optimiser with the per-coordinate learning rate `alpha / (beta + sqrt(n))`.

    `n` is the sum of squared gradients. A weight stays exactly 0 until the magnitude of its adjusted gradient
    sum `z` exceeds `l1`.
    """

    alpha: float = 8.0
    beta: float = 0.5
    l1: float = 0.2
    l2: float = 0.01

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return (z.clip(-self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )

    def learn(
        self,
        z: np.ndarray,
        n: np.ndarray,
        indices: np.ndarray,
        values: np.ndarray,
        label: int,
    ) -> None:
        """Update `z` and `n` in place from one example. Its feature `indices` must be unique."""
        old_z, old_n = z[indices], n[indices]
        weights = self.weights(old_z, old_n)
        gradient = (logistic(weights @ values) - label) * values
        new_n = old_n + gradient**2
        z[indices] = (
            old_z + gradient - (np.sqrt(new_n) - np.sqrt(old_n)) / self.alpha * weights
        )
        n[indices] = new_n


def logistic(margin: np.ndarray | float) -> np.ndarray:
    return (1 + np.tanh(margin / 2)) / 2
