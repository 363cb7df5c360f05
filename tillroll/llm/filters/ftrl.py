"""Logistic regression trained with follow-the-regularised-leader (FTRL) updates.

Implements FTRL-Proximal with per-feature learning rates (McMahan et al., "Ad click prediction: a
view from the trenches", KDD 2013). L1 regularisation keeps most feature weights at exactly 0.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from tillroll.llm.common.sparse import sigmoid

Example = tuple[np.ndarray, np.ndarray, int]


@dataclass(frozen=True)
class FtrlLearner:
    """FTRL optimiser with learning rate ``alpha``, smoothing ``beta``, and L1 and L2 penalties."""

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.1
    l2: float = 0.01

    def fit(
        self, examples: Iterable[Example], n_features: int, intercept: float = 0.0
    ) -> np.ndarray:
        """Apply one update per example and return the weights.

        Each example is a tuple of distinct feature indices, their values and a label.
        ``intercept`` is fixed, not learned.
        """
        z, grad_sq_sums = np.zeros((2, n_features))
        for features, values, label in examples:
            prev_z = z[features]
            prev_sq_sums = grad_sq_sums[features]
            weights = self._leader(prev_z, prev_sq_sums)
            gradient = (sigmoid(intercept + weights @ values) - label) * values
            new_sq_sums = prev_sq_sums + gradient * gradient
            sigma = (np.sqrt(new_sq_sums) - np.sqrt(prev_sq_sums)) / self.alpha
            z[features], grad_sq_sums[features] = (
                prev_z + gradient - sigma * weights,
                new_sq_sums,
            )
        return self._leader(z, grad_sq_sums)

    def _leader(self, z: np.ndarray, grad_sq_sums: np.ndarray) -> np.ndarray:
        """Compute the weights that minimise the regularised loss over the examples seen so far."""
        soft_thresholded = z - z.clip(-self.l1, self.l1)
        return -soft_thresholded / (
            (self.beta + np.sqrt(grad_sq_sums)) / self.alpha + self.l2
        )
