"""Order-level totals and shipping time reports."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, datediff, when

from tillroll.datasets import load_curated, load_with_date_features
from tillroll.reports.aggregates import line_count, loss_lines, sums


def order_totals(curated: DataFrame) -> DataFrame:
    """Return one row per order, with its value, size and days until its last line shipped."""
    order_date = F.min("order_date")
    last_ship_date = F.max("ship_date")
    return (
        curated.filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(
            F.min("customer_id").alias("customer_id"),
            order_date.alias("order_date"),
            last_ship_date.alias("last_ship_date"),
            datediff(last_ship_date, order_date).alias("processing_days"),
            line_count(),
            count_distinct("product_id").alias("product_count"),
            loss_lines(),
            *sums("sales", "profit", "quantity"),
        )
    )


def delivery_times(curated: DataFrame) -> DataFrame:
    """Compute days-to-ship statistics per year, ship mode and region.

    ``delivery_days`` is an integer, so exact percentiles can be computed from a small histogram.
    """
    group_keys = ["order_year", "ship_mode", "region"]
    days = col("delivery_days")
    frequency = col("line_count")
    group_window = Window.partitionBy(group_keys)
    histogram = curated.groupBy(*group_keys, days).agg(line_count())
    cumulative_counts = histogram.select(
        "*",
        F.sum(frequency).over(group_window.orderBy(days)).alias("so_far"),
        F.sum(frequency).over(group_window).alias("total"),
    )

    def percentile(percent: int) -> Column:
        return F.min(when(100 * col("so_far") >= percent * col("total"), days))

    return cumulative_counts.groupBy(group_keys).agg(
        *sums("line_count"),
        (F.sum(days * frequency) / F.sum(frequency)).alias("avg_days"),
        percentile(50).alias("median_days"),
        percentile(90).alias("p90_days"),
        F.max(days).alias("max_days"),
        (F.sum(when(days == 0, frequency).otherwise(0)) / F.sum(frequency)).alias(
            "same_day_share"
        ),
    )


def order_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate curated lines to order level, with value, size and processing time."""
    return order_totals(
        load_curated(spark, data_dir, "order_id", "customer_id", "product_id")
    )


def delivery_by_ship_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mean, median, p90 and maximum days to ship, for comparing ship modes."""
    return delivery_times(
        load_with_date_features(spark, data_dir, "ship_mode", "region")
    )
