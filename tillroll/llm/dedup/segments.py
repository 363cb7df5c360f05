"""Group shingle sets into size bands and hash-partition them into segments per band.

If two sets match at threshold t and the smaller has n shingles, they differ in at most n(1 - t)/t.
That bound plus one is the *quota*: the number of differences that rules out a match. Pairs are
searched in the smaller set's band, so a set is indexed in its own band and possibly the one below.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import call_function, get, least, lit

from tillroll.llm.common.arrays import (
    lengths_to_offsets,
    mix64,
    offsets_to_row_indices,
    places,
    concat_ranges,
)

BAND_BITS = 6

_FIRST_BAND_MAX_SIZE = 8
_MAX_SET_SIZE = 1 << 31
_MIN_BAND_GROWTH = Fraction(3, 2)
# Extra segments beyond the quota let a set skip those that are empty or contain only boilerplate.
_SLACK_FACTOR = 1.15


class SizeBands:
    """Size bands for a similarity threshold, each with a maximum set size and a segment count."""

    def __init__(self, threshold: Fraction):
        self._common = threshold.numerator
        self._total = threshold.denominator
        max_sizes = [_FIRST_BAND_MAX_SIZE]
        while max_sizes[-1] < _MAX_SET_SIZE:
            max_sizes.append(
                math.ceil(max_sizes[-1] * max(_MIN_BAND_GROWTH, 1 / threshold))
            )
        self._tops = np.array(max_sizes)
        quotas = [max_size // threshold - max_size + 1 for max_size in max_sizes]
        self.n_segments = np.array(
            [math.ceil(_SLACK_FACTOR * quota) + 1 for quota in quotas]
        )

    def lowest(self, sizes: np.ndarray) -> np.ndarray:
        """Return the band of the smallest possible match for each set size."""
        return self.own(-(-sizes * self._common // self._total))

    def own(self, sizes: np.ndarray) -> np.ndarray:
        """Return the band that contains each set size."""
        return np.searchsorted(self._tops, sizes)

    def quota(self, size: Column, band: Column) -> Column:
        """Return the minimum number of differences that rules out any match in the given band."""
        smaller_size = least(size, get(lit(self._tops.tolist()), band))
        numerator = smaller_size * (self._total - self._common)
        return call_function("div", numerator, lit(self._common)) + 1

    def segment_count(self, band: Column) -> Column:
        """Look up ``n_segments`` for the given band."""
        return get(lit(self.n_segments.tolist()), band)


@dataclass(frozen=True)
class Segments:
    """All segments for a batch of sets, including empty ones, and the shingles assigned to them.

    A segment's signature is the sum of its shingle hashes plus a hash of its band and number, so
    the signature of a one-deletion variant can be computed with a single subtraction.
    """

    sets: np.ndarray
    numbers: np.ndarray
    signatures: np.ndarray
    shingles: np.ndarray
    homes: np.ndarray


def segment_sets(
    hashes: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    band_ids: np.ndarray,
    bands: SizeBands,
) -> Segments:
    """Partition each set, given as a range of ``hashes``, into the segments of its assigned band."""
    segment_counts = bands.n_segments[band_ids]
    offsets = lengths_to_offsets(segment_counts)
    set_indices = offsets_to_row_indices(offsets)
    segment_numbers = places(offsets)
    signatures = mix64(
        (band_ids[set_indices] + 1 << 40 | segment_numbers).view(np.uint64)
    )

    shingles = hashes[concat_ranges(starts, sizes)]
    segment_indices = shingles.view(np.int64) % np.repeat(
        segment_counts, sizes
    ) + np.repeat(offsets[:-1], sizes)
    np.add.at(signatures, segment_indices, shingles)
    return Segments(set_indices, segment_numbers, signatures, shingles, segment_indices)
