"""Line-level audits of each cleaning stage, and profiling of the raw fields."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnull,
    length,
    lit,
    when,
)

from tillroll.functions.text import is_null_token
from tillroll.operators.cleaning import (
    DATE_PARSERS,
    MEASURE_PARSERS,
    Parsers,
    clean_lines,
    date_reject_reason,
    measure_reject_reason,
    parsed_columns,
)
from tillroll.operators.duplicates import COPY_COUNT, deduplicate_lines
from tillroll.schema import FIELDS
from tillroll.sources.tables import read_raw_lines

_RECORD_KEY = ("upload_id", "record_no")


def audit_measure_parsing(raw_df: DataFrame) -> DataFrame:
    """Parse each row's measures, with a status that separates missing from unparseable values."""
    return _readings(raw_df, MEASURE_PARSERS, measure_reject_reason())


def audit_date_parsing(raw_df: DataFrame) -> DataFrame:
    """Parse each row's dates, with a status that separates unparseable from ship-before-order."""
    return _readings(raw_df, DATE_PARSERS, date_reject_reason())


def _readings(raw_df: DataFrame, parsers: Parsers, reject_reason: Column) -> DataFrame:
    parse_exprs = parsed_columns(parsers)
    parsed_df = raw_df.withColumns(parse_exprs).select(
        *_RECORD_KEY, *parse_exprs, coalesce(reject_reason, lit("ok"))
    )
    return parsed_df.toDF(*_RECORD_KEY, *parsers, "status")


def profile_fields(raw_df: DataFrame) -> DataFrame:
    """Profile each field's nulls, null tokens, padding, exact distinct count and maximum length.

    Values are grouped and counted first, so the other checks run once per distinct value.
    """
    unpivoted_df = raw_df.unpivot([], list(FIELDS), "field_name", "text")
    # Zero-count placeholder rows keep every field in the profile when the input is empty.
    placeholders_df = raw_df.sparkSession.sql("SELECT 0L AS count").select(
        explode(lit(list(FIELDS))).alias("field_name"), "count"
    )
    value_counts_df = unpivoted_df.groupBy("field_name", "text").count()
    value = when(~is_null_token("text"), col("text"))

    def count_occurrences(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        value_counts_df.unionByName(placeholders_df, allowMissingColumns=True)
        .groupBy("field_name")
        .agg(
            count_occurrences(isnull("text")).alias("null_count"),
            count_occurrences(is_null_token("text")).alias("sentinel_count"),
            count_occurrences(value.isNotNull()).alias("value_count"),
            count(value).alias("distinct_values"),
            count_occurrences(value.startswith(" ") | value.endswith(" ")).alias(
                "padded_count"
            ),
            F.max(length(value)).alias("max_length"),
        )
    )


def clean_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated, validated and typed lines, before any clipping."""
    return clean_lines(read_raw_lines(spark, data_dir))


def drop_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw lines and count their copies, so re-uploading a file is harmless."""
    return deduplicate_lines(read_raw_lines(spark, data_dir)).withColumnRenamed(
        COPY_COUNT, "copy_count"
    )


def parse_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw row's four measures, distinguishing missing from invalid values."""
    return audit_measure_parsing(read_raw_lines(spark, data_dir))


def parse_mixed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse both dates of each raw row month-first and flag ship dates before the order date."""
    return audit_date_parsing(read_raw_lines(spark, data_dir))


def raw_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, padding, cardinality and length of each raw field for initial exploration."""
    return profile_fields(read_raw_lines(spark, data_dir))
