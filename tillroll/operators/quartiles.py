"""Compute exact or approximate first and third quartiles for columns of any size.

The exact quartiles of n values are the ceil(n/4)-th and ceil(3n/4)-th smallest. Spark's built-in
exact percentile collects every distinct value in one task, so this module refines bins instead:

1. Count the values per *bin*, a range about one percent wide. The counts identify the bin that
   contains a quartile and the quartile's rank within it. That bin is the quartile's *bracket*.
2. Split each bracket into 65,536 equal-width bins and repeat until it has one distinct value.

Each pass shuffles only bin counts, whose number is independent of the row count. Monetary amounts
need two passes, and no set of doubles needs more than four. Values must not be NaN.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, percentile_approx, signum, struct, when

from tillroll.common.frames import null_safe_join
from tillroll.common.scratch import materialise
from tillroll.functions.numbers import magnitude

# Gives a rank error of 0.25%, well within the documented 1% tolerance.
SKETCH_ACCURACY = 400

_BINS_PER_BRACKET = 65_536
# A bracket row has these columns, the target's ``rank`` within the bracket, ``low`` and ``high``.
_TARGET_COLUMNS = ("measure", "quarter", "value_count")
_IN_BRACKET = "value BETWEEN low AND high"


class Quartiles(NamedTuple):
    """A column's non-null count and quartiles. The quartiles are None if the count is zero."""

    value_count: int = 0
    q1: float | None = None
    q3: float | None = None


def approximate_quartiles(
    rows: DataFrame, measures: Sequence[str]
) -> dict[str, Quartiles]:
    """Estimate quartiles in one pass, returning column values within 1% of the exact rank."""
    agg_exprs = [
        struct(F.count(name), percentile_approx(name, [0.25, 0.75], SKETCH_ACCURACY))
        for name in measures
    ]
    results = zip(measures, rows.agg(*agg_exprs).first(), strict=True)
    return {
        name: Quartiles(count, *(values or ())) for name, (count, values) in results
    }


def exact_quartiles(rows: DataFrame, measures: Sequence[str]) -> dict[str, Quartiles]:
    """Compute exact quartiles per column. Materialise ``rows`` first, as every pass scans it."""
    brackets = _initialise_brackets(unpivot_measures(rows, measures), []).collect()
    while unresolved := [bracket for bracket in brackets if bracket.low < bracket.high]:
        resolved = [bracket for bracket in brackets if bracket.low == bracket.high]
        brackets = (
            resolved
            + _narrow_brackets(_join_values_to_brackets(rows, unresolved), []).collect()
        )

    quartiles = dict.fromkeys(measures, Quartiles())
    for bracket in brackets:
        quartiles[bracket.measure] = quartiles[bracket.measure]._replace(
            value_count=bracket.value_count, **{f"q{bracket.quarter}": bracket.low}
        )
    return quartiles


def exact_quartiles_by(
    rows: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Compute exact quartiles per group, returning ``keys``, ``<measure>_q1`` and ``<measure>_q3``.

    The number of groups is unbounded, so brackets stay in a DataFrame and are joined to the rows.
    """
    values_df = unpivot_measures(rows, measures, keys)
    is_unresolved = col("low") < col("high")
    brackets_df = materialise(_initialise_brackets(values_df, keys), "brackets")
    while not brackets_df.filter(is_unresolved).isEmpty():
        joined_df = null_safe_join(
            values_df, brackets_df.filter(is_unresolved), [*keys, "measure"]
        )
        narrowed_df = _narrow_brackets(joined_df.filter(_IN_BRACKET), keys)
        brackets_df = materialise(
            brackets_df.filter(~is_unresolved).unionByName(narrowed_df), "brackets"
        )

    def build_quartile_column(measure: str, quartile: int) -> Column:
        is_target = (col("measure") == measure) & (col("quarter") == quartile)
        return F.max(when(is_target, col("low"))).alias(f"{measure}_q{quartile}")

    return brackets_df.groupBy(*keys).agg(
        *(build_quartile_column(m, q) for m in measures for q in (1, 3))
    )


def unpivot_measures(
    rows: DataFrame, measures: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``measures`` into ``keys``, ``measure`` and ``value``, dropping null values."""
    return rows.unpivot(list(keys), list(measures), "measure", "value").filter(
        "value IS NOT NULL"
    )


def _initialise_brackets(values_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    bins_df = _count_bins(
        values_df, [*keys, "measure"], signum("value"), magnitude("value")
    )
    targets_df = bins_df.selectExpr(
        "*", "total AS value_count", "explode(array(1, 3)) AS quarter"
    )
    return _find_bin_at_rank(targets_df, keys, "(quarter * value_count + 3) div 4")


def _narrow_brackets(in_bracket_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    bin_index = expr(f"floor((value - low) / (high - low) * {_BINS_PER_BRACKET})")
    return _find_bin_at_rank(
        _count_bins(in_bracket_df, [*keys, *_TARGET_COLUMNS, "rank"], bin_index),
        keys,
        "rank",
    )


def _count_bins(
    values_df: DataFrame, group_keys: Sequence[str], *bin_keys: Column
) -> DataFrame:
    """Return each bin's ``size``, ``low``, ``high``, count ``below`` it and group ``total``."""
    bins_df = values_df.groupBy(*group_keys, *bin_keys).agg(
        *map(expr, ("count(*) AS size", "min(value) AS low", "max(value) AS high"))
    )
    partition_clause = f"PARTITION BY {', '.join(group_keys)}"
    return bins_df.selectExpr(
        "*",
        f"sum(size) OVER ({partition_clause} ORDER BY low) - size AS below",
        f"sum(size) OVER ({partition_clause}) AS total",
    )


def _find_bin_at_rank(
    bins_df: DataFrame, keys: Sequence[str], rank_expr: str
) -> DataFrame:
    matched_df = bins_df.filter(f"{rank_expr} - below BETWEEN 1 AND size")
    return matched_df.selectExpr(
        *keys, *_TARGET_COLUMNS, f"{rank_expr} - below AS rank", "low", "high"
    )


def _join_values_to_brackets(rows: DataFrame, brackets: Sequence[Row]) -> DataFrame:
    """Match values to the brackets that contain them. Each measure has at most two brackets."""
    stack_args = ", ".join(
        f"{measure}, '{measure}', {quartile}, {count}L, {rank}L, {low!r}D, {high!r}D"
        for measure, quartile, count, rank, low, high in brackets
    )
    column_names = ", ".join(["value", *_TARGET_COLUMNS, "rank", "low", "high"])
    stacked_df = rows.selectExpr(
        f"stack({len(brackets)}, {stack_args}) AS ({column_names})"
    )
    return stacked_df.filter(_IN_BRACKET)
