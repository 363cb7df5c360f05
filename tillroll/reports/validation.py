"""Data quality report for reviewing curated lines before they are published."""

import logging

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    isnull,
    row_number,
    struct,
)

from tillroll.datasets import load_curated
from tillroll.reports.aggregates import line_count

# Columns used for summary statistics, value counts and null checks, respectively.
SUMMARY_COLUMNS = (
    "sales",
    "profit",
    "quantity",
    "discount",
    "delivery_days",
    "profit_margin_pct",
)
DIMENSIONS = ("revenue_band", "discount_band", "is_loss", "order_year", "category")
NULL_CHECK_COLUMNS = (
    "delivery_days",
    "profit_margin_pct",
    "revenue_band",
    "discount_band",
    "revenue_per_unit",
    "profit_per_unit",
)
LOGGED_VALUES_PER_DIMENSION = 20

log = logging.getLogger(__name__)


def summary_statistics(curated: DataFrame) -> DataFrame:
    """Compute count, mean, sample stddev, min and max in one pass, one row per summary column."""
    return curated.agg(_summary_aggregates().alias("rows")).select(inline("rows"))


def distributions(curated: DataFrame) -> DataFrame:
    """Count lines per value of each dimension in one pass, skipping ``category`` if absent."""
    dimension_cols = [name for name in DIMENSIONS if name in curated.columns]
    string_values = curated.select(
        *(col(name).cast("string") for name in dimension_cols)
    )
    unpivoted = string_values.unpivot(
        [], dimension_cols, "dimension", "dimension_value"
    )
    counts = unpivoted.groupBy("dimension", "dimension_value").agg(line_count())
    dimension_window = Window.partitionBy("dimension").orderBy("dimension_value")
    sort_no = row_number().over(dimension_window).cast("bigint").alias("sort_no")
    return counts.select("dimension", "dimension_value", sort_no, "line_count")


def null_counts(curated: DataFrame) -> DataFrame:
    """Return one row with the total row count and the null count of each checked feature."""
    return curated.agg(*_null_counts())


def report_aggregates() -> list[Column]:
    """Return the report's ``totals`` and ``summaries`` aggregates, for use in an existing pass."""
    return [struct(_null_counts()), _summary_aggregates()]


def log_validation_report(
    curated: DataFrame, totals: Row, summaries: list[Row]
) -> None:
    """Log totals, schema, statistics, the first values of each distribution and null counts."""
    counts = totals.asDict()
    log.info(
        "curated %d rows of %d columns", counts.pop("total_rows"), len(curated.columns)
    )
    log.info("schema: %s", curated.schema.simpleString())
    for summary in summaries:
        log.info(
            "summary of %s: count %d, mean %s, stddev %s, min %s, max %s", *summary
        )
    if "category" not in curated.columns:
        log.warning(
            "the input has no Category column, so there is no category distribution"
        )
    values_to_log = distributions(curated).filter(
        col("sort_no") <= LOGGED_VALUES_PER_DIMENSION
    )
    for row in sorted(
        values_to_log.collect(), key=lambda row: (row.dimension, row.sort_no)
    ):
        log.info(
            "lines with %s %r: %d", row.dimension, row.dimension_value, row.line_count
        )
    log.info("nulls in features: %s", counts)


def _summary_aggregates() -> Column:
    struct_exprs = (
        f"struct('{name}' AS measure, count({name}) AS value_count,"
        f" avg({name}) AS mean_value, stddev_samp({name}) AS stddev_value,"
        f" double(min({name})) AS min_value, double(max({name})) AS max_value)"
        for name in SUMMARY_COLUMNS
    )
    return array(*map(expr, struct_exprs))


def _null_counts() -> list[Column]:
    null_count_cols = (
        count_if(isnull(name)).alias(f"{name}_nulls") for name in NULL_CHECK_COLUMNS
    )
    return [count("*").alias("total_rows"), *null_count_cols]


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report summary statistics for six curated columns, to sanity-check a run."""
    return summary_statistics(load_curated(spark, data_dir))


def value_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count curated lines per band, loss flag, year and category, to spot skewed distributions."""
    return distributions(load_curated(spark, data_dir, "category"))


def feature_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the curated row count and how often each checked feature could not be computed."""
    return null_counts(load_curated(spark, data_dir))
