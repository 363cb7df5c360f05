"""Quarantine rejected lines for correction and reprocess them with more lenient parsers."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.common.filesystem import require_disjoint_paths
from tillroll.common.scratch import new_scratch_path
from tillroll.operators.cleaning import (
    FORMATTED_NUMBER_PARSERS,
    ISO_DATE_PARSERS,
    Parsers,
    get_accepted_lines,
    clean_lines,
    judge,
    rejected,
    get_rejected_lines,
)
from tillroll.sources.sinks import replace_table
from tillroll.sources.tables import read_raw_lines


def split_lines(raw_df: DataFrame, output: str) -> DataFrame:
    """Write distinct lines to ``output/accepted`` or ``output/quarantine``; return the latter."""
    replace_table(clean_lines(raw_df), f"{output}/accepted")
    return replace_table(get_rejected_lines(raw_df), f"{output}/quarantine")


def recover_lines(
    spark: SparkSession, quarantine_path: str, output: str, parsers: Parsers
) -> DataFrame:
    """Revalidate a quarantine table with more lenient parsers and return the recovered lines.

    Recovered lines are written to ``output/recovered``. Lines that still fail are written to
    ``output/quarantine`` with an updated reject reason. The input table is not modified, so an
    interrupted run loses no data.
    """
    recovered_path = f"{output}/recovered"
    remaining_path = f"{output}/quarantine"
    require_disjoint_paths(spark, quarantine_path, recovered_path)
    require_disjoint_paths(spark, quarantine_path, remaining_path)
    validated_df = judge(
        spark.read.parquet(quarantine_path).drop("reject_reason"), parsers
    )
    replace_table(rejected(validated_df), remaining_path)
    return replace_table(get_accepted_lines(validated_df), recovered_path)


def _quarantine_and_recover(raw_df: DataFrame, parsers: Parsers) -> DataFrame:
    spark = raw_df.sparkSession
    quarantine_path = new_scratch_path(spark, "quarantine")
    replace_table(get_rejected_lines(raw_df), quarantine_path)
    return recover_lines(
        spark, quarantine_path, new_scratch_path(spark, "recovery"), parsers
    )


def quarantine_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected lines with their raw values and reject reason, for uploaders to correct."""
    return split_lines(
        read_raw_lines(spark, data_dir), new_scratch_path(spark, "split")
    )


def replay_iso_dated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined lines recovered by also accepting yyyy-MM-dd dates."""
    return _quarantine_and_recover(read_raw_lines(spark, data_dir), ISO_DATE_PARSERS)


def replay_formatted_number_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined lines recovered by parsing numbers such as $1,234, (14.20) and 20%."""
    return _quarantine_and_recover(
        read_raw_lines(spark, data_dir), FORMATTED_NUMBER_PARSERS
    )
