"""Running aggregates over groups of any size.

A standard window sorts each group in a single task. This module instead range-partitions the rows
into slices of similar size. Each slice evaluates its own window and combines it with the carry-over
from the group's preceding slices, which is computed from one row per slice.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    least,
    lit,
    spark_partition_id,
    zeroifnull,
)

from tillroll.common.frames import null_safe_join
from tillroll.common.scratch import materialise
from tillroll.common.session import get_shuffle_partitions


class RunningAggregate(NamedTuple):
    """An input column, its aggregate function, and a function to merge in a nullable carry-over."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    """Define the cumulative sum of a non-null column."""
    return RunningAggregate(
        value, F.sum, lambda carry, slice_sum: zeroifnull(carry) + slice_sum
    )


def running_count() -> RunningAggregate:
    """Define the 1-based row number within each group."""
    return running_sum(lit(1))


def running_min(value: Column) -> RunningAggregate:
    """Define the cumulative minimum of a column, ignoring nulls."""
    return RunningAggregate(value, F.min, least)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates through the current row, per group or globally if ``keys`` is empty.

    ``df`` should be materialised: it is sampled for range boundaries before the shuffle, and a
    retried task must send each row to the same slice.
    """
    num_slices = get_shuffle_partitions(df.sparkSession)
    partitioned_df = df.repartitionByRange(num_slices, *keys, *order)
    sliced_df = materialise(
        partitioned_df.withColumn("_slice", spark_partition_id()), "sliced"
    )
    slice_keys = [*keys, "_slice"]
    carry_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_window = Window.partitionBy(slice_keys).orderBy(*order)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    total_exprs = []
    carry_exprs = {}
    result_exprs = {}
    for name, (value, aggregate, combine) in aggregates.items():
        carry_name = f"_carry_{name}"
        total_exprs.append(aggregate(value).alias(carry_name))
        carry_exprs[carry_name] = aggregate(col(carry_name)).over(carry_window)
        result_exprs[name] = combine(
            col(carry_name), aggregate(value).over(running_window)
        )

    carry_df = sliced_df.groupBy(slice_keys).agg(*total_exprs).withColumns(carry_exprs)
    # Only a group that spans a slice's lower boundary has a carry-over. That leaves at most one
    # row per slice regardless of input size, so the result is safe to broadcast.
    boundary_carry_df = carry_df.dropna(how="all", subset=list(carry_exprs))
    joined_df = null_safe_join(
        sliced_df, broadcast(boundary_carry_df), slice_keys, "left"
    )
    # Hash partitioning would put several slices in one partition and leave others empty.
    return (
        joined_df.repartitionById(num_slices, "_slice")
        .withColumns(result_exprs)
        .drop("_slice", *carry_exprs)
    )
