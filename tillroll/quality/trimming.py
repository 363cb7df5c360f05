"""Trim outliers iteratively until each measure's range converges.

The values left after any iteration form a contiguous range of ranks, so all iterations can be
computed in one histogram query instead of scanning the lines once per iteration.
"""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillroll.common.frames import create_small_df
from tillroll.common.scratch import materialise
from tillroll.datasets import load_clean
from tillroll.functions.numbers import is_finite
from tillroll.operators.fences import IQR_FACTOR, Fence
from tillroll.operators.histogram import Histogram, compute_exact_statistic
from tillroll.operators.quartiles import Quartiles, unpivot_measures
from tillroll.schema import CLIPPED_MEASURES

HISTORY_SCHEMA = (
    "measure string, round_no int, value_count bigint, "
    "lower_fence double, upper_fence double, removed_count bigint"
)


class _TrimRound(NamedTuple):
    value_count: int
    lower_fence: float
    upper_fence: float
    removed_count: int


def compute_trimming_history(
    clean_df: DataFrame, factor: float = IQR_FACTOR
) -> DataFrame:
    """Return each measure's fences and removed count per iteration, until nothing is removed."""
    measures_df = materialise(clean_df.select(*CLIPPED_MEASURES), "measures")
    finite_df = unpivot_measures(measures_df, CLIPPED_MEASURES).filter(
        is_finite(col("value"))
    )
    history = [
        (measure, round_no, *trim_round)
        for measure, rounds in compute_exact_statistic(
            finite_df, partial(_trim_outliers, factor=factor)
        ).items()
        for round_no, trim_round in enumerate(rounds, start=1)
    ]
    return create_small_df(clean_df.sparkSession, history, HISTORY_SCHEMA)


def _trim_outliers(values: Histogram, factor: float) -> list[_TrimRound]:
    """Run all trimming rounds for one measure. Ranks in ``(low_rank, high_rank]`` remain."""
    rounds = []
    low_rank, high_rank = 0, values.count
    while (count := high_rank - low_rank) > 0:
        q1, q3 = (
            values.value_at(low_rank + (quartile * count + 3) // 4)
            for quartile in (1, 3)
        )
        fence = Fence.around(Quartiles(count, q1, q3), factor)
        low_rank = max(low_rank, values.count_below(fence.lower_fence))
        high_rank = min(high_rank, values.count_up_to(fence.upper_fence))
        removed_count = count - (high_rank - low_rank)
        rounds.append(
            _TrimRound(count, fence.lower_fence, fence.upper_fence, removed_count)
        )
        if removed_count == 0:
            break
    return rounds


def trim_outliers_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim outliers until none remain, reporting each measure's range and removed counts."""
    return compute_trimming_history(load_clean(spark, data_dir))
