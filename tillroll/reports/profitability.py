"""Sales and profit breakdowns by category, state and discount band."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    grouping,
    percentile_approx,
    try_divide,
    when,
)

from tillroll.datasets import load_curated
from tillroll.functions.numbers import round_for_ranking
from tillroll.operators.quartiles import SKETCH_ACCURACY
from tillroll.reports.aggregates import line_count, loss_lines, margin_pct, sums

BOX_PLOT_PERCENTS = (5, 25, 50, 75, 95)


def category_rollup(curated: DataFrame) -> DataFrame:
    """Compute sub-category, category and grand totals, with each row's share of parent sales."""
    base_totals = curated.groupBy("category", "sub_category").agg(
        line_count(), *sums("sales", "profit")
    )
    level = (
        when(grouping("category") == 1, "total")
        .when(grouping("sub_category") == 1, "category")
        .otherwise("sub_category")
    )
    rollup_totals = base_totals.rollup("category", "sub_category").agg(
        level.alias("row_level"), *sums("line_count", "sales", "profit")
    )
    parent_key = when(col("row_level") == "sub_category", col("category"))
    parent_sales = F.sum("sales").over(Window.partitionBy("row_level", parent_key))
    share = when(col("row_level") != "total", try_divide("sales", parent_sales))
    return rollup_totals.select(
        "row_level", *base_totals.columns, margin_pct(), share.alias("share_of_parent")
    )


def state_shares(curated: DataFrame) -> DataFrame:
    """Compute orders, sales and profit per state, with sales share and rank within its region."""
    state_totals = curated.groupBy("country", "region", "state").agg(
        count_distinct("order_id").alias("order_count"), *sums("sales", "profit")
    )
    region_window = Window.partitionBy("country", "region")
    rank = F.rank().over(region_window.orderBy(round_for_ranking("sales").desc()))
    return state_totals.select(
        "*",
        try_divide("sales", F.sum("sales").over(region_window)).alias("region_share"),
        rank.cast("bigint").alias("sales_rank"),
    )


def discount_profitability(curated: DataFrame) -> DataFrame:
    """Compute loss rate, loss amount and average margin per sub-category and discount band."""
    loss_amount = when(col("is_loss"), col("profit")).otherwise(0.0)
    return curated.groupBy("sub_category", "discount_band").agg(
        line_count(),
        loss_lines(),
        (count_if("is_loss") / count("*")).alias("loss_rate"),
        *sums("sales", "profit"),
        F.sum(loss_amount).alias("loss_amount"),
        avg("profit_margin_pct").alias("avg_margin_pct"),
    )


def margin_percentiles(curated: DataFrame) -> DataFrame:
    """Estimate margin percentiles per sub-category and discount band, within 1% rank error."""
    probabilities = [percent / 100 for percent in BOX_PLOT_PERCENTS]
    grouped = curated.filter("profit_margin_pct IS NOT NULL").groupBy(
        "sub_category", "discount_band"
    )
    percentiles = grouped.agg(
        count("*").alias("value_count"),
        percentile_approx("profit_margin_pct", probabilities, SKETCH_ACCURACY).alias(
            "margins"
        ),
    )
    percentile_cols = {
        f"p{percent:02d}": col("margins")[i]
        for i, percent in enumerate(BOX_PLOT_PERCENTS)
    }
    return percentiles.withColumns(percentile_cols).drop("margins")


def category_profit_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales and profit from the grand total down to sub-categories, for drill-down."""
    return category_rollup(load_curated(spark, data_dir, "category", "sub_category"))


def state_sales_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales and profit per state for a map, with regional sales share and rank."""
    return state_shares(
        load_curated(spark, data_dir, "country", "region", "state", "order_id")
    )


def discount_band_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report losses per sub-category and discount band, to identify unprofitable discounts."""
    return discount_profitability(load_curated(spark, data_dir, "sub_category"))


def approx_margin_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate margin percentiles per sub-category and discount band, for box plots."""
    return margin_percentiles(load_curated(spark, data_dir, "sub_category"))
