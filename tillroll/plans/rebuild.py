"""Rebuild a curated table from the full input and report the changes to downstream consumers.

New uploads shift the outlier fences, so a rebuild may restate previously published lines.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, zeroifnull

from tillroll.common.filesystem import is_write_complete
from tillroll.common.scratch import new_scratch_path, materialise
from tillroll.datasets import BASELINE_END, filter_landed_before
from tillroll.operators.curation import CurationConfig, curate_distinct
from tillroll.operators.duplicates import LINE_KEY, deduplicate_with_line_key
from tillroll.schema import CLIPPED_MEASURES, FIELDS, require_columns
from tillroll.sources.sinks import replace_table
from tillroll.sources.tables import read_raw_lines


def rebuild_table(
    raw_df: DataFrame, output: str, rules: CurationConfig = CurationConfig()
) -> DataFrame:
    """Overwrite the curated table at ``output`` and return a change summary per order year.

    The table includes ``line_key`` so that the next rebuild can use it as a join key.
    """
    spark = raw_df.sparkSession
    require_columns(raw_df.columns, FIELDS)
    curated_df = curate_distinct(deduplicate_with_line_key(raw_df), rules).curated()
    if is_write_complete(spark, output):
        previous_df = spark.read.parquet(output)
        require_columns(previous_df.columns, [LINE_KEY])
    else:
        previous_df = curated_df.filter(lit(False))
    changes_df = materialise(_compare_tables(previous_df, curated_df), "changes")
    replace_table(curated_df, output)
    return changes_df


def _compare_tables(previous_df: DataFrame, curated_df: DataFrame) -> DataFrame:
    """Compare row counts and sales per year, and count the matching lines that were restated."""
    is_at_boundary = _is_at_range_boundary(previous_df, curated_df)
    matched_df = _select_for_comparison(
        previous_df.filter(is_at_boundary), "before"
    ).join(
        _select_for_comparison(curated_df.filter(is_at_boundary), "after"),
        [LINE_KEY, "order_year"],
    )
    flagged_df = matched_df.selectExpr("order_year", "before != after AS is_restated")
    return (
        _select_for_comparison(previous_df, "before")
        .unionByName(
            _select_for_comparison(curated_df, "after"), allowMissingColumns=True
        )
        .unionByName(flagged_df, allowMissingColumns=True)
        .groupBy("order_year")
        .agg(
            count("before").alias("rows_before"),
            count("after").alias("rows_after"),
            count_if("is_restated").alias("rows_restated"),
            zeroifnull(F.sum("before.sales")).alias("sales_before"),
            zeroifnull(F.sum("after.sales")).alias("sales_after"),
        )
    )


def _is_at_range_boundary(*dfs: DataFrame) -> Column:
    """Return a predicate for rows with any measure not strictly inside every table's min/max range.

    Only clipping can change a line's values between tables. A clipped value is its table's minimum
    or maximum, and its unclipped counterpart lies beyond it, so no other rows need comparing.
    """
    is_inside = lit(True)
    for df in dfs:
        ranges_df = df.agg(
            *(struct(F.min(name), F.max(name)) for name in CLIPPED_MEASURES)
        )
        for name, (min_value, max_value) in zip(
            CLIPPED_MEASURES, ranges_df.first(), strict=True
        ):
            is_inside &= (col(name) > min_value) & (col(name) < max_value)
    return ~is_inside.eqNullSafe(True)


def _select_for_comparison(curated_df: DataFrame, alias: str) -> DataFrame:
    return curated_df.select(
        LINE_KEY, "order_year", struct(*CLIPPED_MEASURES).alias(alias)
    )


def rebuild_after_new_uploads(
    spark: SparkSession, data_dir: str, cutoff: str = BASELINE_END
) -> DataFrame:
    """Rebuild to include uploads since ``cutoff`` and report additions and restatements by year."""
    raw_df = read_raw_lines(spark, data_dir)
    output = new_scratch_path(spark, "curated")
    rebuild_table(filter_landed_before(raw_df, cutoff), output)
    return rebuild_table(raw_df, output)
