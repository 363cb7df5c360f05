"""Compute interquartile range (IQR) outlier fences and clip measures to them."""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, lit, when

from tillroll.common.frames import null_safe_join, create_small_df
from tillroll.common.scratch import materialise
from tillroll.functions.numbers import clip, is_finite, is_out_of_bounds
from tillroll.operators.quartiles import (
    Quartiles,
    approximate_quartiles,
    exact_quartiles,
    exact_quartiles_by,
)
from tillroll.schema import CLIPPED_MEASURES

IQR_FACTOR = 1.5
FENCE_SCHEMA = (
    "measure string, value_count bigint, q1 double, q3 double, "
    "lower_fence double, upper_fence double"
)


class Fence(NamedTuple):
    """Quartiles and fences for one measure. Fences are None unless both quartiles are finite."""

    value_count: int
    q1: float | None
    q3: float | None
    lower_fence: float | None = None
    upper_fence: float | None = None

    @classmethod
    def around(cls, quartiles: Quartiles, factor: float = IQR_FACTOR) -> "Fence":
        """Create fences at ``q1 - factor * IQR`` and ``q3 + factor * IQR``."""
        count, q1, q3 = quartiles
        if count == 0 or math.isinf(q1) or math.isinf(q3):
            return cls(*quartiles)
        offset = factor * (q3 - q1)
        return cls(*quartiles, q1 - offset, q3 + offset)


Fences = Mapping[str, Fence]
# Lower and upper fence expressions per measure, either literals or per-row columns.
Bounds = Mapping[str, tuple[Column, Column]]


def compute_fences(
    clean_df: DataFrame, exact: bool = True, factor: float = IQR_FACTOR
) -> Fences:
    """Compute fences for sales, profit and quantity. Exact mode scans the input repeatedly."""
    quartiles = (exact_quartiles if exact else approximate_quartiles)(
        clean_df, CLIPPED_MEASURES
    )
    return {
        measure: Fence.around(stats, factor) for measure, stats in quartiles.items()
    }


def fences_to_df(spark: SparkSession, fences: Fences) -> DataFrame:
    """Convert fences to a DataFrame with one row per measure."""
    rows = [(measure, *fence) for measure, fence in fences.items()]
    return create_small_df(spark, rows, FENCE_SCHEMA)


def literal_bounds(fences: Fences) -> Bounds:
    """Convert fences to literals, which are embedded in the query plan and avoid a join."""
    return {
        measure: (
            lit(fence.lower_fence).cast("double"),
            lit(fence.upper_fence).cast("double"),
        )
        for measure, fence in fences.items()
    }


def fence_columns(
    q1: Column, q3: Column, factor: float = IQR_FACTOR
) -> tuple[Column, Column]:
    """Build lower and upper fence expressions from quartile columns, as in ``Fence.around``."""
    offset = when(is_finite(q1) & is_finite(q3), factor * (q3 - q1))
    return q1 - offset, q3 + offset


def has_outlier(bounds: Bounds) -> Column:
    """Return a predicate for rows with any measure strictly outside its fences."""
    return greatest(
        *(is_out_of_bounds(col(measure), *pair) for measure, pair in bounds.items())
    )


def clip_measures(clean_df: DataFrame, bounds: Bounds) -> DataFrame:
    """Clip the measures, then truncate quantity to an int (null on overflow)."""
    clipped = {measure: clip(col(measure), *pair) for measure, pair in bounds.items()}
    return clean_df.withColumns(
        clipped | {"quantity": clipped["quantity"].try_cast("int")}
    )


def clip_within_groups(
    clean_df: DataFrame, keys: Sequence[str], factor: float = IQR_FACTOR
) -> DataFrame:
    """Clip each row to its group's exact fences and add a ``was_clipped`` flag.

    The quartiles are materialised before the join so that Spark knows their size. It broadcasts
    them only if they are small; otherwise it shuffles both sides and splits skewed partitions.
    """
    quartiles_df = materialise(
        exact_quartiles_by(clean_df, keys, CLIPPED_MEASURES), "quartiles"
    )
    bounds = {
        measure: fence_columns(col(f"{measure}_q1"), col(f"{measure}_q3"), factor)
        for measure in CLIPPED_MEASURES
    }
    flagged_df = null_safe_join(clean_df, quartiles_df, keys, "left").withColumn(
        "was_clipped", has_outlier(bounds)
    )
    return clip_measures(flagged_df, bounds).select(*clean_df.columns, "was_clipped")
