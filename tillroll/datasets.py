"""Loaders for a data folder's clean and curated lines, pruned to the columns a report needs.

Measures and dates are always included. Requesting only the required extra columns keeps the
rest, such as long product names, out of the deduplication shuffle.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillroll.common.scratch import COMPACT_WRITE_OPTIONS, materialise
from tillroll.functions.features import date_feature_columns
from tillroll.operators.cleaning import (
    get_accepted_lines,
    clean_lines,
    judge,
    with_required_fields,
)
from tillroll.operators.curation import CurationResult, run_curation
from tillroll.operators.duplicates import deduplicate_lines
from tillroll.schema import MEASURES
from tillroll.sources.tables import read_raw_lines

# Default cutoff between the baseline run's data and the data that arrived afterwards.
BASELINE_END = "2024-01-01"


def filter_landed_before(raw_df: DataFrame, cutoff_date: str) -> DataFrame:
    """Return the raw lines that landed before the start of ``cutoff_date``."""
    return raw_df.filter(col("landed_at") < lit(cutoff_date).cast("timestamp_ntz"))


def load_curation(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> CurationResult:
    """Run curation on the raw lines using exact outlier fences."""
    return run_curation(read_raw_lines(spark, data_dir), keep=extra_columns)


def load_curated(spark: SparkSession, data_dir: str, *extra_columns: str) -> DataFrame:
    """Load the curated lines with all derived features."""
    return load_curation(spark, data_dir, *extra_columns).curated()


def load_clean_with_lineage(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Load unclipped clean lines with first-occurrence lineage, materialised for reuse."""
    return materialise(
        clean_lines(read_raw_lines(spark, data_dir), extra_columns),
        "clean-lines",
        **COMPACT_WRITE_OPTIONS
    )


def load_clean(spark: SparkSession, data_dir: str, *extra_columns: str) -> DataFrame:
    """Load unclipped clean lines for a single pass, without materialising them."""
    raw_df = read_raw_lines(spark, data_dir)
    return get_accepted_lines(
        judge(deduplicate_lines(raw_df, keep=with_required_fields(extra_columns)))
    )


def load_with_date_features(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Load curated lines without measures or their features, to skip computing outlier fences."""
    return (
        load_clean(spark, data_dir, *extra_columns)
        .drop(*MEASURES)
        .withColumns(date_feature_columns())
    )
