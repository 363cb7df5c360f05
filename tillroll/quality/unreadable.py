"""Profile the date and number formats that cause the most rejected lines."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tillroll.functions.dates import parse_date
from tillroll.functions.numbers import parse_number
from tillroll.functions.text import normalise_nulls, shape
from tillroll.operators.cleaning import BAD_DATE, BAD_MEASURE, REJECT_REASON, judge
from tillroll.operators.duplicates import deduplicate_lines
from tillroll.schema import DATES, MEASURES
from tillroll.sources.tables import read_raw_lines


def profile_parse_failures(
    raw_df: DataFrame,
    reason: str,
    fields: Sequence[str],
    parser: Callable[[Column], Column],
) -> DataFrame:
    """Count ``parser`` failures by field and shape in the distinct lines rejected for ``reason``.

    A shape is a pattern mask with 9 for each digit and a for each letter, or '' if missing.
    """
    rejected_df = deduplicate_lines(
        judge(raw_df).filter(col(REJECT_REASON) == reason), keep=fields
    )
    unpivoted_df = rejected_df.unpivot([], list(fields), "field_name", "text")
    text = normalise_nulls("text")
    return (
        unpivoted_df.filter(parser(col("text")).isNull())
        .groupBy("field_name", coalesce(shape(text), lit("")).alias("shape"))
        .agg(count("*").alias("failure_count"), F.min(text).alias("example"))
    )


def date_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unparseable dates by column and pattern, to show which formats fail most often."""
    return profile_parse_failures(
        read_raw_lines(spark, data_dir), BAD_DATE, DATES, parse_date
    )


def measure_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unparseable numbers by column and pattern, to tell formatted amounts from bad data."""
    return profile_parse_failures(
        read_raw_lines(spark, data_dir), BAD_MEASURE, MEASURES, parse_number
    )
