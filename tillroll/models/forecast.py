"""Forecast a year of monthly sales per sub-category from prior years.

A single sub-category's monthly data is too sparse and noisy to estimate seasonality, so the
forecast is top-down: growth and seasonality are estimated from total sales, and the projected
total is allocated to sub-categories by their recent share.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    make_date,
    posexplode,
    try_divide,
    when,
    zeroifnull,
)

from tillroll.common.scratch import materialise
from tillroll.datasets import load_curated
from tillroll.functions.numbers import is_finite

# Exponential decay: a month's weight relative to the same month a year later, for sub-category
# shares and for total growth and seasonality respectively. There is no lookback limit.
SHARE_WEIGHT_PER_YEAR = 0.5
TOTAL_WEIGHT_PER_YEAR = 0.8
# Annual growth is clamped between halving and doubling, and damped for each additional year.
GROWTH_LIMITS = (0.5, 2.0)
GROWTH_DAMPING_PER_YEAR = 0.9


def forecast_year(curated: DataFrame, year: int) -> DataFrame:
    """Return monthly forecast and actual sales for each sub-category with sales before ``year``."""
    # Months are indexed from January of the forecast year, so training months are negative.
    month, sales = col("month"), col("sales")
    month_index = (col("order_year") - year) * 12 + col("order_month") - 1
    categorised = curated.filter("sub_category IS NOT NULL")
    monthly = categorised.groupBy("sub_category", month_index.alias("month")).agg(
        F.sum(sales).alias("sales")
    )
    monthly = materialise(monthly, "monthly-sales")

    # Negative sums (net returns) are included. Only non-finite sums are skipped, as they carry no signal.
    is_usable = (month < 0) & is_finite(sales)
    totals = dict(monthly.filter(is_usable).groupBy(month).agg(F.sum(sales)).collect())
    latest_month = max(totals, default=0)
    decay = SHARE_WEIGHT_PER_YEAR ** (1 / 12)
    weighted_total = sum(
        total * decay ** (latest_month - m) for m, total in totals.items()
    )
    weighted_sales = F.sum(when(is_usable, sales * F.pow(decay, latest_month - month)))
    share = try_divide(weighted_sales, lit(weighted_total)).alias("share")
    shares = monthly.filter(month < 0).groupBy("sub_category").agg(share)

    forecast = col("share") * col("total")
    grid = shares.select(
        "*", posexplode(lit(project_totals(totals))).alias("month", "total")
    )
    return grid.join(monthly, ["sub_category", "month"], "left").select(
        "sub_category",
        make_date(lit(year), month + 1, lit(1)).alias("month_start"),
        zeroifnull(sales).alias("actual_sales"),
        greatest(when(is_finite(forecast), forecast), lit(0.0)).alias("forecast_sales"),
    )


def project_totals(totals: Mapping[int, float]) -> list[float]:
    """Project totals for months 0 to 11 from the totals of all earlier months with data.

    Each is a growth-adjusted weighted mean of the same month in prior years. Growth is estimated
    only from months present in consecutive years, so a mid-year start does not inflate it.
    """
    if not totals:
        return [0.0] * 12

    def weighted_sum(values: Mapping[int, float]) -> float:
        latest_month = max(values, default=0)
        decay = TOTAL_WEIGHT_PER_YEAR ** (1 / 12)
        return sum(value * decay ** (latest_month - m) for m, value in values.items())

    yoy_months = [month for month in totals if month - 12 in totals]
    current, prior = (
        weighted_sum({m: totals[m - lag] for m in yoy_months}) for lag in (0, 12)
    )
    growth = (
        min(max(current / prior, GROWTH_LIMITS[0]), GROWTH_LIMITS[1])
        if prior > 0
        else 1.0
    )

    def trend_level(month: int) -> float:
        damped_years = (1 - GROWTH_DAMPING_PER_YEAR ** -(month // 12)) / (
            1 - GROWTH_DAMPING_PER_YEAR
        )
        return growth**-damped_years

    seasonal_months = (
        [m for m in totals if m % 12 == month] or totals for month in range(12)
    )
    return [
        weighted_sum({m: totals[m] for m in months})
        / weighted_sum({m: trend_level(m) for m in months})
        for months in seasonal_months
    ]


def monthly_sales_forecast(
    spark: SparkSession, data_dir: str, year: int = 2024
) -> DataFrame:
    """Report a year's out-of-sample monthly sales forecast per sub-category, alongside actuals."""
    return forecast_year(load_curated(spark, data_dir, "sub_category"), year)
