"""Build the curated table from raw order lines and export it for downstream consumers."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.common.scratch import new_scratch_path
from tillroll.operators.curation import CurationResult, CurationConfig, run_curation
from tillroll.sources.sinks import read_export, replace_table, write_export
from tillroll.sources.tables import read_raw_lines


def curate_table(
    raw: DataFrame, output: str, rules: CurationConfig = CurationConfig()
) -> CurationResult:
    """Clean, clip and enrich raw lines, then overwrite the Parquet table at ``output``."""
    result = run_curation(raw, rules)
    replace_table(result.curated(), output)
    return result


def curate_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the base table for all reports: clean, enriched lines clipped to exact fences."""
    output = new_scratch_path(spark, "curated")
    curate_table(read_raw_lines(spark, data_dir), output)
    return spark.read.parquet(output)


def export_dashboard_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the curated lines as CSV for the dashboard and read the export back."""
    export_dir = new_scratch_path(spark, "export")
    write_export(run_curation(read_raw_lines(spark, data_dir)).curated(), export_dir)
    return read_export(spark, export_dir)
