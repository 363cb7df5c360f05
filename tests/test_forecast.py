"""Test the sales forecast on synthetic histories with predictable results."""

import pytest

from tillroll.common.frames import create_small_df
from tillroll.models.forecast import forecast_year, project_totals

SCHEMA = "sub_category string, order_year int, order_month int, sales double"


def make_constant_sales(sub_category, years, sales=100.0):
    return [
        (sub_category, year, month, sales) for year in years for month in range(1, 13)
    ]


def run_forecast(spark, rows):
    forecasts = forecast_year(create_small_df(spark, rows, SCHEMA), 2024).collect()
    return {
        (row.sub_category, row.month_start.month): row.forecast_sales
        for row in forecasts
    }


def test_forecast_uses_history_that_ended_years_ago(spark):
    forecasts = run_forecast(spark, make_constant_sales("a", range(2016, 2019)))
    assert list(forecasts.values()) == pytest.approx([100] * 12)


def test_every_month_of_eight_year_history_affects_forecast():
    totals = dict.fromkeys(range(-96, 0), 100.0)
    for month in totals:
        assert project_totals(totals | {month: -50.0}) != pytest.approx(
            project_totals(totals)
        )


def test_negative_sales_are_fitted_and_only_forecast_is_clipped_at_zero(spark):
    history = make_constant_sales("a", range(2016, 2024)) + make_constant_sales(
        "b", range(2016, 2024)
    )
    forecasts = run_forecast(
        spark, [*history, ("b", 2016, 3, -900.0), ("returns", 2023, 5, -1.0)]
    )
    assert 0 < forecasts["b", 3] < forecasts["a", 3] < forecasts["a", 4]
    assert forecasts["returns", 5] == 0


def test_very_old_outlier_date_does_not_affect_forecast():
    totals = {month: 100 * 2 ** (month // 12) for month in range(-36, 0)}
    assert project_totals(totals | {-2023 * 12: 5.0}) == pytest.approx(
        project_totals(totals)
    )
