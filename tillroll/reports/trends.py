"""Sales trends. Windows run over daily or monthly rows, so the date range bounds their size."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    explode,
    lag,
    lead,
    least,
    lit,
    unix_date,
    when,
    year,
    zeroifnull,
)

from tillroll.common.scratch import materialise
from tillroll.datasets import load_curated
from tillroll.functions.dates import WEEKDAYS, month_start
from tillroll.reports.aggregates import line_count, sums

ACTIVE_DAYS = 28


def monthly_trend(curated: DataFrame) -> DataFrame:
    """Compute gap-filled monthly totals per category with prior-month, prior-year and YTD sales."""
    metric_cols = ("line_count", "sales", "profit")
    monthly = curated.groupBy(
        "category", month_start("order_date").alias("month_start")
    )
    monthly = materialise(monthly.agg(line_count(), *sums("sales", "profit")), "months")
    month_spine = monthly.selectExpr(
        "sequence(min(month_start), max(month_start), INTERVAL 1 MONTH)"
    )
    zero_rows = (
        monthly.select("category").distinct().withColumn("months", month_spine.scalar())
    )
    zero_rows = zero_rows.select(
        "category",
        explode("months").alias("month_start"),
        *(lit(0).alias(name) for name in metric_cols),
    )
    gap_filled = (
        monthly.unionByName(zero_rows)
        .groupBy("category", "month_start")
        .agg(*sums(*metric_cols))
    )
    category_window = Window.partitionBy("category").orderBy("month_start")
    ytd_window = Window.partitionBy("category", year("month_start")).orderBy(
        "month_start"
    )
    return gap_filled.select(
        "*",
        lag("sales", 1).over(category_window).alias("sales_prev_month"),
        lag("sales", 12).over(category_window).alias("sales_prev_year"),
        F.sum("sales").over(ytd_window).alias("sales_ytd"),
    )


def rolling_sales(curated: DataFrame) -> DataFrame:
    """Compute daily sales per region, rolling 7- and 28-day totals and 28-day active customers."""
    daily_sales = curated.groupBy("region", "order_date").agg(*sums("sales"))
    daily_totals = (
        daily_sales.unionByName(
            _active_customer_deltas(curated), allowMissingColumns=True
        )
        .groupBy("region", "order_date")
        .agg(*sums("sales", "change"))
    )
    region_window = Window.partitionBy("region").orderBy(unix_date("order_date"))

    def trailing_sales(days: int) -> Column:
        return (
            F.sum("sales")
            .over(region_window.rangeBetween(1 - days, 0))
            .alias(f"sales_{days}d")
        )

    active_customers = zeroifnull(F.sum("change").over(region_window)).alias(
        f"customers_{ACTIVE_DAYS}d"
    )
    return daily_totals.select(
        "region",
        "order_date",
        "sales",
        trailing_sales(7),
        trailing_sales(ACTIVE_DAYS),
        active_customers,
    ).filter("sales IS NOT NULL")


def _active_customer_deltas(curated: DataFrame) -> DataFrame:
    """Emit a ``change`` of +1 on each date a customer orders and -1 when that activity expires.

    Activity expires after ``ACTIVE_DAYS`` or on the next order date, whichever is earlier. The
    running sum gives the exact active customer count without exploding each row across 28 days.
    """
    customer_lines = curated.filter("customer_id IS NOT NULL")
    customer_dates = customer_lines.select(
        "region", "customer_id", "order_date"
    ).distinct()
    customer_window = Window.partitionBy("region", "customer_id").orderBy("order_date")
    expiry_date = least(
        lead("order_date").over(customer_window), date_add("order_date", ACTIVE_DAYS)
    )
    return customer_dates.withColumn("lapses", expiry_date).selectExpr(
        "region", "stack(2, order_date, 1, lapses, -1) AS (order_date, change)"
    )


def weekday_matrix(curated: DataFrame) -> DataFrame:
    """Pivot sales by day of the week for each quarter and revenue band."""
    weekday = col("order_dayofweek")
    sales = col("sales")
    weekday_cols = (
        F.sum(when(weekday == day, sales).otherwise(0.0)).alias(day.lower())
        for day in WEEKDAYS
    )
    return curated.groupBy("order_year", "order_quarter", "revenue_band").agg(
        *weekday_cols, F.sum(sales).alias("total_sales")
    )


def monthly_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly category sales against prior periods, to separate growth from seasonality."""
    return monthly_trend(load_curated(spark, data_dir, "category"))


def rolling_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily sales, rolling 7- and 28-day totals and active customers per region."""
    return rolling_sales(load_curated(spark, data_dir, "region", "customer_id"))


def weekday_revenue_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales per quarter and revenue band, pivoted by day of the week for a heat map."""
    return weekday_matrix(load_curated(spark, data_dir))
