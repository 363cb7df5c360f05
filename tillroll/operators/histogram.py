"""Compute exact statistics from chained rank queries in a few passes, without a global sort.

Queries are first estimated by interpolating within the bins of a coarse histogram. Each further
pass refines only the interpolated bins and reruns the queries, until no interpolation is needed.
A pass shuffles and collects only bin counts, whose number does not grow with the row count.
"""

import math
from bisect import bisect_left
from collections.abc import Callable, Iterable, Sequence
from itertools import accumulate, groupby
from operator import attrgetter
from typing import NamedTuple, TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, signum, struct

from tillroll.common.frames import create_small_df
from tillroll.functions.numbers import magnitude

Answer = TypeVar("Answer")

_SPLITS_PER_BIN = 128


class Bin(NamedTuple):
    """A histogram bin for one measure: the minimum, maximum and count of its values."""

    measure: str
    low: float
    high: float
    size: int


class Histogram:
    """One measure's bins in ascending order. ``guessed`` tracks bins that needed interpolation."""

    def __init__(self, bins: Iterable[Bin]) -> None:
        self._cells = list(bins)
        self._below = list(accumulate((bin_.size for bin_ in self._cells), initial=0))
        self.count = self._below[-1]
        self.guessed: set[Bin] = set()

    def value_at(self, rank: int) -> float:
        """Return the ``rank``-th smallest value (1-based)."""
        index = bisect_left(self._below, rank) - 1
        bin_ = self._cells[index]
        if bin_.low == bin_.high:
            return bin_.low
        self.guessed.add(bin_)
        return bin_.low + (rank - self._below[index] - 1) / (bin_.size - 1) * (
            bin_.high - bin_.low
        )

    def count_below(self, limit: float) -> int:
        """Return the number of values less than ``limit``."""
        index = bisect_left(self._cells, limit, key=attrgetter("high"))
        if index == len(self._cells) or limit <= self._cells[index].low:
            return self._below[index]
        bin_ = self._cells[index]
        self.guessed.add(bin_)
        return self._below[index] + int(
            (limit - bin_.low) / (bin_.high - bin_.low) * bin_.size
        )

    def count_up_to(self, limit: float) -> int:
        """Return the number of values less than or equal to ``limit``."""
        return self.count_below(math.nextafter(limit, math.inf))


def compute_exact_statistic(
    values_df: DataFrame, statistic: Callable[[Histogram], Answer]
) -> dict[str, Answer]:
    """Evaluate ``statistic`` on each measure's histogram, refining bins until the result is exact.

    ``values_df`` must have a ``measure`` column and a finite ``value`` column. It is scanned once
    per pass, so it should be materialised. Each pass makes progress because it refines at least the
    first interpolated bin, which does not depend on any earlier estimate.
    """
    bins = _count_bins(values_df, signum("value"), magnitude("value"))
    while True:
        results, interpolated_bins = {}, set()
        for measure, measure_bins in groupby(sorted(bins), key=attrgetter("measure")):
            histogram = Histogram(measure_bins)
            results[measure] = statistic(histogram)
            interpolated_bins |= histogram.guessed
        if not interpolated_bins:
            return results
        bins = (bins - interpolated_bins) | _refine_bins(
            values_df, sorted(interpolated_bins)
        )


def _refine_bins(values_df: DataFrame, bins: Sequence[Bin]) -> set[Bin]:
    schema = "measure string, low double, high double, size bigint"
    bins_df = create_small_df(values_df.sparkSession, bins, schema).withColumn(
        "magnitude", magnitude("low")
    )
    candidates_df = values_df.withColumn("magnitude", magnitude("value")).join(
        bins_df, ["measure", "magnitude"]
    )
    bin_index = expr(f"floor((value - low) / (high - low) * {_SPLITS_PER_BIN})")
    return _count_bins(
        candidates_df.filter("value BETWEEN low AND high"), col("low"), bin_index
    )


def _count_bins(values_df: DataFrame, *bin_keys: Column) -> set[Bin]:
    bins_df = values_df.groupBy("measure", *bin_keys).agg(
        struct("measure", F.min("value"), F.max("value"), count("*")).alias("cell")
    )
    return {Bin(*row) for row in bins_df.select("cell.*").collect()}
