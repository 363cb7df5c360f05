"""Test exact quartiles, IQR fences and iterative trimming against a sort-based Python reference."""

import math
import random

import pytest

from tillroll.common.frames import create_small_df
from tillroll.operators.fences import Fence
from tillroll.operators.quartiles import Quartiles, exact_quartiles, exact_quartiles_by
from tillroll.quality.trimming import compute_trimming_history

_RNG = random.Random(3)
SAMPLES = {
    "textbook": [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0, 100.0],
    "single": [-4.0],
    "pair": [2.0, 1.0],
    "money": [
        round(_RNG.lognormvariate(4, 2) * _RNG.choice([1, 1, -1]), 4)
        for _ in range(3001)
    ],
    "hot_value": [7.0] * 1500 + [7 + _RNG.gauss(0, 1e-3) for _ in range(1500)],
    "infinite": [-math.inf, 1.0, math.inf, math.inf],
    "extreme": [-1.7e308, -1.69e308, -1.691e308, -5e-324, 0.0, 5e-324, 1e-323, 1.7e308],
    # Nested clusters, down to adjacent doubles, force the maximum number of passes.
    "nested": [
        1.0 + step * 2.0**-bits
        for bits in (11, 30, 47, 52, 52, 52)
        for step in range(8)
    ],
}


def reference_quartiles(values):
    sorted_values, count = sorted(values), len(values)
    return Quartiles(
        count, *(sorted_values[math.ceil(count * q) - 1] for q in (0.25, 0.75))
    )


def reference_trim_history(values):
    history, remaining = [], [value for value in values if math.isfinite(value)]
    while not history or history[-1][-1]:
        count, q1, q3 = reference_quartiles(remaining)
        lower, upper = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        remaining = [value for value in remaining if lower <= value <= upper]
        history.append((len(history) + 1, count, lower, upper, count - len(remaining)))
    return history


@pytest.mark.parametrize("name", SAMPLES)
def test_exact_quartiles(spark, cluster_like, name):
    rows = [(value, -value, None) for value in SAMPLES[name]] + [(None, None, None)]
    df = create_small_df(spark, rows, "a double, b double, nothing double")
    assert exact_quartiles(df, df.columns) == {
        "a": reference_quartiles(SAMPLES[name]),
        "b": reference_quartiles([-value for value in SAMPLES[name]]),
        "nothing": Quartiles(0, None, None),
    }


def test_exact_quartiles_per_group(spark, cluster_like):
    groups = SAMPLES | {None: [3.0, 3.001, 3.002, 3.003]}
    rows = [(name, value) for name, values in groups.items() for value in values]
    result_df = exact_quartiles_by(
        create_small_df(spark, rows, "name string, a double"), ["name"], ["a"]
    )
    assert {name: (q1, q3) for name, q1, q3 in result_df.collect()} == {
        name: reference_quartiles(values)[1:] for name, values in groups.items()
    }


@pytest.mark.parametrize(
    ("quartiles", "factor", "limits"),
    [
        (Quartiles(9, 3.0, 7.0), 1.5, (-3.0, 13.0)),
        (Quartiles(9, 3.0, 7.0), 3.0, (-9.0, 19.0)),
        (Quartiles(5, 5.0, 5.0), 1.5, (5.0, 5.0)),
        (Quartiles(4, 1.0, math.inf), 1.5, (None, None)),
        (Quartiles(), 1.5, (None, None)),
    ],
)
def test_fences(quartiles, factor, limits):
    assert Fence.around(quartiles, factor)[-2:] == limits


@pytest.mark.parametrize("name", SAMPLES)
def test_iterative_trimming(spark, cluster_like, name):
    columns = {"profit": [-value for value in SAMPLES[name]], "sales": SAMPLES[name]}
    rows = [(*pair, None) for pair in zip(*columns.values(), strict=True)]
    df = create_small_df(spark, rows, "profit double, sales double, quantity double")
    assert sorted(compute_trimming_history(df).collect()) == [
        (measure, *row)
        for measure, values in columns.items()
        for row in reference_trim_history(values)
    ]


def test_trimmed_values_remain_excluded_when_fences_widen(spark, cluster_like):
    rows = [
        (float(value), math.inf, None) for value in (3, 5, 10, 12, 13, 14, 16, 17, 27)
    ]
    df = create_small_df(spark, rows, "sales double, profit double, quantity double")
    assert compute_trimming_history(df).collect() == [
        ("sales", 1, 9, 1.0, 25.0, 1),
        ("sales", 2, 8, -8.5, 27.5, 0),
    ]
