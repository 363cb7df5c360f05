"""Sparse vectors of hashed features, one per text in a slice."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix of each row's sorted, distinct ``features`` and their ``values``."""

    bounds: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __iter__(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for start, end in pairwise(self.bounds.tolist()):
            yield self.features[start:end], self.values[start:end]

    def normalised(self, values: np.ndarray) -> "SparseRows":
        """Return a copy with the given positive ``values``, L2-normalised per row."""
        row_lengths = np.diff(self.bounds)
        norms = np.sqrt(
            np.add.reduceat(values * values, self.bounds[:-1][row_lengths > 0])
        )
        return replace(
            self, values=values / np.repeat(norms, row_lengths[row_lengths > 0])
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Multiply each row by a dense vector, or by a matrix with one row per feature."""
        return np.array(
            [values @ weights.take(features, axis=0) for features, values in self]
        )


def count_features(
    feature_groups: Iterable[tuple[np.ndarray, np.ndarray]], bits: int
) -> SparseRows:
    """Count features per row, using the top ``bits`` bits of each unsigned hash as its index.

    Each feature group is a pair of hashes and their row offsets.
    """
    keys = []
    for hashes, offsets in feature_groups:
        key_type = np.uint32 if len(offsets) << bits <= 1 << 32 else np.uint64
        row_prefixes = np.arange(len(offsets), dtype=key_type) << bits
        features = (hashes >> (8 * hashes.itemsize - bits)).astype(key_type, copy=False)
        keys.append(np.repeat(row_prefixes[:-1], np.diff(offsets)) | features)
    unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    features = (unique_keys & ((1 << bits) - 1)).astype(np.int32)
    return SparseRows(
        np.searchsorted(unique_keys, row_prefixes), features, counts.astype(np.float32)
    )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)
