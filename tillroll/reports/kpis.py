"""KPIs for the dashboard's tiles and filters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_get,
    col,
    count_if,
    explode,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    when,
    zeroifnull,
)

from tillroll.common.frames import null_safe_join
from tillroll.common.session import get_shuffle_partitions
from tillroll.datasets import load_curated, load_with_date_features
from tillroll.reports.aggregates import line_count, loss_lines, margin_pct, sums

FILTERS = ("order_year", "region", "segment", "category")
# 2**14 registers give a 0.8% standard error, so a 5% error is six standard deviations away.
HLL_LOG_REGISTERS = 14


def kpi_cube(curated: DataFrame) -> DataFrame:
    """Compute KPIs for every combination of the four filters, with exact distinct counts.

    ``rolled_up`` is the grouping ID: bits 8, 4, 2 and 1 mark the rolled-up ``FILTERS``, in order.
    """
    metric_cols = ("sales", "profit", "quantity", "delivery_days")
    base_totals = curated.groupBy(*FILTERS).agg(
        line_count(), loss_lines(), *sums(*metric_cols)
    )
    cube_totals = base_totals.cube(*FILTERS).agg(
        grouping_id().cast("int").alias("rolled_up"),
        *sums("line_count", "loss_lines", *metric_cols),
    )
    join_keys = ["rolled_up", *FILTERS]
    return null_safe_join(
        cube_totals, _distinct_counts(curated), join_keys, "left"
    ).select(
        *join_keys,
        "line_count",
        "loss_lines",
        zeroifnull("order_count").alias("order_count"),
        zeroifnull("customer_count").alias("customer_count"),
        "sales",
        "profit",
        "quantity",
        margin_pct(),
        (col("delivery_days") / col("line_count")).alias("avg_delivery_days"),
    )


def _distinct_counts(curated: DataFrame) -> DataFrame:
    """Count distinct orders and customers for each row of the cube.

    A cube with two distinct counts would shuffle every line 48 times. Instead, IDs are deduplicated
    per filter combination, which also removes the walk-in account's skew, and repartitioned by ID.
    Expanding to the 16 grouping sets and deduplicating again then needs no further shuffle.
    """
    ids = curated.unpivot(list(FILTERS), ["order_id", "customer_id"], "kind", "id")
    # An explicit count stops AQE from coalescing partitions that are about to grow 16x.
    num_partitions = get_shuffle_partitions(curated.sparkSession)
    distinct_ids = (
        ids.filter("id IS NOT NULL").distinct().repartition(num_partitions, "id")
    )
    expanded = distinct_ids.withColumn("rolled_up", explode(sequence(lit(0), lit(15))))
    masked_cols = {
        name: when(bit_get("rolled_up", lit(bit)) == 0, col(name))
        for bit, name in enumerate(reversed(FILTERS))
    }
    return (
        expanded.withColumns(masked_cols)
        .distinct()
        .groupBy("rolled_up", *FILTERS)
        .agg(
            count_if(col("kind") == "order_id").alias("order_count"),
            count_if(col("kind") == "customer_id").alias("customer_count"),
        )
    )


def activity_estimates(curated: DataFrame) -> DataFrame:
    """Estimate distinct customers and orders per region, by month and by year (null month).

    HyperLogLog sketches are built once per month and merged to produce the yearly estimates.
    """
    id_cols_by_alias = {"approx_customers": "customer_id", "approx_orders": "order_id"}
    year_keys = ["region", "order_year"]
    month_keys = ["region", "order_year", "order_month"]
    sketches = curated.groupBy(month_keys).agg(
        line_count(),
        *(
            hll_sketch_agg(id_col, HLL_LOG_REGISTERS).alias(name)
            for name, id_col in id_cols_by_alias.items()
        ),
    )
    return sketches.groupingSets([month_keys, year_keys], *month_keys).agg(
        *sums("line_count"),
        *(
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in id_cols_by_alias
        ),
    )


def dashboard_kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report KPIs for every combination of the year, region, segment and category filters."""
    columns = ("region", "segment", "category", "order_id", "customer_id")
    return kpi_cube(load_curated(spark, data_dir, *columns))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate customers and orders per region, month and year, for low-cost dashboard tiles."""
    return activity_estimates(
        load_with_date_features(spark, data_dir, "region", "customer_id", "order_id")
    )
