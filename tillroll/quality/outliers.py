"""Outlier audits: clipping impact, fence drift and alternatives to clipping."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    struct,
    when,
    year,
)

from tillroll.datasets import load_clean, load_curation, load_clean_with_lineage
from tillroll.functions.dates import month_start
from tillroll.functions.numbers import clip, is_finite, is_out_of_bounds
from tillroll.operators.cleaning import get_clean_arrivals
from tillroll.operators.fences import (
    Fences,
    clip_within_groups,
    fence_columns,
    fences_to_df,
    compute_fences,
    literal_bounds,
    has_outlier,
)
from tillroll.schema import CLIPPED_MEASURES, FIELDS
from tillroll.sources.tables import read_raw_lines

# A KLL sketch of this size has a rank error below 0.15% with 99% confidence.
DRIFT_SKETCH_SIZE = 2000


def find_clipped_values(clean_df: DataFrame, fences: Fences) -> DataFrame:
    """List each out-of-bounds value with its source line, side (low or high) and clipped value."""

    def build_change(measure: str, lower: Column, upper: Column) -> Column:
        value = col(measure)
        details = struct(
            lit(measure).alias("measure"),
            "order_id",
            when(value < lower, "low").otherwise("high").alias("side"),
            value.alias("original_value"),
            clip(value, lower, upper).alias("clipped_value"),
        )
        return when(is_out_of_bounds(value, lower, upper), details)

    changes = array(
        *(
            build_change(measure, *bounds)
            for measure, bounds in literal_bounds(fences).items()
        )
    )
    return clean_df.select("upload_id", "record_no", inline(changes)).filter(
        "measure IS NOT NULL"
    )


def drop_outliers(clean_df: DataFrame, fences: Fences) -> DataFrame:
    """Drop lines with any measure outside its fences, for analyses that need unclipped values."""
    return clean_df.filter(~has_outlier(literal_bounds(fences)))


def reconcile_clipped_totals(clean_df: DataFrame, fences: Fences) -> DataFrame:
    """Sum amounts before and after clipping, by year and category.

    Lines with infinite amounts are excluded from the totals and counted separately.
    """
    bounds = literal_bounds(fences)
    has_finite_amounts = is_finite(col("sales")) & is_finite(col("profit"))
    totals = []
    for measure in ("sales", "profit"):
        versions = {
            "before": col(measure),
            "after": clip(col(measure), *bounds[measure]),
        }
        for suffix, value in versions.items():
            totals.append(
                F.sum(when(has_finite_amounts, value).otherwise(0.0)).alias(
                    f"{measure}_{suffix}"
                )
            )
    return clean_df.groupBy(year("order_date").alias("order_year"), "category").agg(
        count("*").alias("line_count"),
        count_if(has_outlier(bounds)).alias("clipped_lines"),
        count_if(~has_finite_amounts).alias("infinite_lines"),
        *totals,
    )


def compute_fence_history(clean_df: DataFrame) -> DataFrame:
    """Compute the fences as of the end of each arrival month.

    Each line is added only to its own month's sketch. The sketches are then merged cumulatively.
    """
    sketches = [
        kll_sketch_agg_double(m, DRIFT_SKETCH_SIZE).alias(m) for m in CLIPPED_MEASURES
    ]
    monthly_df = clean_df.groupBy(month_start("landed_at").alias("month_start")).agg(
        *sketches
    )
    cumulative_window = Window.partitionBy("measure").orderBy("month_start")
    merged_df = monthly_df.unpivot(
        "month_start", list(CLIPPED_MEASURES), "measure", "sketch"
    ).withColumn(
        "sketch",
        kll_merge_agg_double("sketch", DRIFT_SKETCH_SIZE).over(cumulative_window),
    )
    quartiles_df = merged_df.select(
        "month_start",
        "measure",
        kll_sketch_get_n_double("sketch").alias("value_count"),
        kll_sketch_get_quantile_double("sketch", lit(0.25)).alias("q1"),
        kll_sketch_get_quantile_double("sketch", lit(0.75)).alias("q3"),
    )
    lower, upper = fence_columns(col("q1"), col("q3"))
    return quartiles_df.withColumns({"lower_fence": lower, "upper_fence": upper})


def iqr_fences_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and fences in one pass, within 1% rank error, as the batch job does."""
    return fences_to_df(spark, compute_fences(load_clean(spark, data_dir), exact=False))


def clipped_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every clipped value with its original, which the curated table does not retain."""
    clean_df = load_clean_with_lineage(spark, data_dir, "order_id")
    return find_clipped_values(clean_df, compute_fences(clean_df))


def remove_outlier_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean lines without outliers, for analyses that cannot use clipped values."""
    clean_df = load_clean_with_lineage(spark, data_dir, *FIELDS)
    return drop_outliers(clean_df, compute_fences(clean_df))


def winsorise_by_sub_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip measures to per-sub-category fences, so normally expensive goods are not clipped."""
    clipped_df = clip_within_groups(
        load_clean_with_lineage(spark, data_dir, "sub_category"), ["sub_category"]
    )
    return clipped_df.select(
        "upload_id", "record_no", "sub_category", *CLIPPED_MEASURES, "was_clipped"
    )


def clipping_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare original and clipped totals, to reconcile the dashboard with accounting records."""
    result = load_curation(spark, data_dir, "category")
    return reconcile_clipped_totals(result.clean(), result.fences)


def fence_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track fence drift as uploads accumulate, to show when stored fences need refreshing."""
    return compute_fence_history(get_clean_arrivals(read_raw_lines(spark, data_dir)))
