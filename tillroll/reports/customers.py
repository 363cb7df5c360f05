"""Customer value and retention reports.

Order lines can be heavily skewed towards one account, such as the walk-in customer. They are
pre-aggregated by day or month before any window is partitioned by customer.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    isnotnull,
    lag,
    max_by,
    months_between,
    when,
)

from tillroll.datasets import load_curated
from tillroll.functions.dates import month_start
from tillroll.reports.aggregates import line_count, sums


def recency_days(curated: DataFrame, last_order_col: str) -> Column:
    """Return the days between a customer's last order and the latest order in the dataset."""
    max_order_date = curated.agg(F.max("order_date")).scalar()
    return datediff(max_order_date, last_order_col).alias("recency_days")


def customer_value(curated: DataFrame) -> DataFrame:
    """Return each customer's latest name, recency, frequency, value and longest order gap."""
    customer_lines = curated.filter("customer_id IS NOT NULL")
    metric_cols = ("line_count", "sales", "profit")
    daily_totals = customer_lines.groupBy("customer_id", "order_date").agg(
        F.min("customer_name").alias("name"), line_count(), *sums("sales", "profit")
    )
    prev_order_date = lag("order_date").over(
        Window.partitionBy("customer_id").orderBy("order_date")
    )
    name_seen_date = when(isnotnull("name"), col("order_date"))
    customers = (
        daily_totals.withColumn("gap", datediff("order_date", prev_order_date))
        .groupBy("customer_id")
        .agg(
            max_by("name", name_seen_date).alias("customer_name"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            *sums(*metric_cols),
            F.max("gap").alias("longest_gap_days"),
        )
    )
    order_counts = customer_lines.groupBy("customer_id").agg(
        count_distinct("order_id").alias("order_count")
    )
    return customers.join(order_counts, "customer_id").select(
        "customer_id",
        "customer_name",
        "first_order_date",
        "last_order_date",
        recency_days(curated, "last_order_date"),
        "order_count",
        *metric_cols,
        "longest_gap_days",
    )


def cohort_retention(curated: DataFrame) -> DataFrame:
    """Compute monthly retention and sales for cohorts defined by first order month."""
    customer_lines = curated.filter("customer_id IS NOT NULL")
    customer_months = customer_lines.groupBy(
        "customer_id", month_start("order_date").alias("month")
    )
    first_month = F.min("month").over(Window.partitionBy("customer_id"))
    months_since = months_between("month", "cohort_month").cast("int")
    cohort_activity = (
        customer_months.agg(*sums("sales"))
        .withColumn("cohort_month", first_month)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(count("*").alias("active_customers"), *sums("sales"))
    )
    # The whole cohort is active in its first month, so the maximum equals the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohort_activity.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        (col("active_customers") / cohort_size).alias("retention"),
        "sales",
    )


def customer_value_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report recency, frequency, monetary value (RFM) and longest order gap per customer."""
    return customer_value(
        load_curated(spark, data_dir, "customer_id", "customer_name", "order_id")
    )


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retention and sales over time for each monthly cohort of new customers."""
    return cohort_retention(load_curated(spark, data_dir, "customer_id"))
