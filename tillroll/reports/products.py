"""Product ranking reports."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    lit,
    max_by,
    row_number,
    struct,
    try_divide,
    when,
)

from tillroll.common.scratch import materialise
from tillroll.datasets import load_curated
from tillroll.functions.numbers import round_for_ranking
from tillroll.operators.running import (
    running_count,
    running_sum,
    with_running_aggregates,
)
from tillroll.reports.aggregates import line_count, sums


def profit_extremes(curated: DataFrame, count: int = 10) -> DataFrame:
    """Return the most and least profitable products per category, with their most frequent name.

    Spark applies the rank limit within each task before the shuffle, so no single task has to
    process all of a category's products.
    """
    group_keys = ["category", "product_id"]
    metric_cols = ("line_count", "sales", "profit")
    product_lines = curated.filter("product_id IS NOT NULL")
    totals_by_name = product_lines.groupBy(*group_keys, "product_name").agg(
        line_count(), *sums("sales", "profit")
    )
    name_sort_key = when(
        isnotnull("product_name"), struct(-col("line_count"), "product_name")
    )
    products = totals_by_name.groupBy(group_keys).agg(
        F.min(name_sort_key)["product_name"].alias("product_name"), *sums(*metric_cols)
    )

    def select_top_n(side: str, sort_order: Column) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy("category").orderBy(sort_order, "product_id")
        )
        rank_cols = (lit(side).alias("side"), rank.alias("rank_no"))
        ranked = products.select(
            "category", *rank_cols, "product_id", "product_name", *metric_cols
        )
        return ranked.filter(col("rank_no") <= count)

    profit = round_for_ranking("profit")
    return select_top_n("top", profit.desc()).union(
        select_top_n("bottom", profit.asc())
    )


def sales_pareto(curated: DataFrame) -> DataFrame:
    """Rank all products by sales, with cumulative sales and cumulative share of the total."""
    product_lines = curated.filter("product_id IS NOT NULL")
    products = materialise(
        product_lines.groupBy("product_id").agg(*sums("sales")), "products"
    )
    ranked = with_running_aggregates(
        products,
        keys=[],
        order=[round_for_ranking("sales").desc(), "product_id"],
        rank_no=running_count(),
        cumulative_sales=running_sum(col("sales")),
    )
    # Use the last running sum as the total; a different summation order could round differently.
    ranked = materialise(ranked, "ranked-products")
    total_sales = ranked.agg(max_by("cumulative_sales", "rank_no")).scalar()
    return ranked.withColumn(
        "cumulative_share", try_divide("cumulative_sales", total_sales)
    )


def top_and_bottom_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top ten and bottom ten products by profit in each category."""
    return profit_extremes(
        load_curated(spark, data_dir, "category", "product_id", "product_name")
    )


def product_sales_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all products ranked by sales, with cumulative share for Pareto analysis."""
    return sales_pareto(load_curated(spark, data_dir, "product_id"))
