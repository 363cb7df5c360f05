"""Persist IQR fences as a table, so later batch and streaming runs can clip to the same bounds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if

from tillroll.common.frames import create_small_df
from tillroll.common.scratch import new_scratch_path
from tillroll.operators.curation import CurationConfig, run_curation
from tillroll.operators.fences import FENCE_SCHEMA, Fence, Fences, literal_bounds
from tillroll.schema import CLIPPED_MEASURES
from tillroll.sources.sinks import replace_table
from tillroll.sources.tables import read_raw_lines


def store_fences(
    raw_df: DataFrame, path: str, config: CurationConfig = CurationConfig()
) -> DataFrame:
    """Overwrite the table at ``path`` with each measure's fences and clipped value counts."""
    result = run_curation(raw_df, config, keep=())
    clip_count_exprs = [
        array(count_if(col(name) < lower), count_if(col(name) > upper)).alias(name)
        for name, (lower, upper) in literal_bounds(result.fences).items()
    ]
    clip_counts = result.clean().agg(*clip_count_exprs).first()
    rows = [
        (measure, *fence, *clip_counts[measure])
        for measure, fence in result.fences.items()
    ]
    schema = f"{FENCE_SCHEMA}, clipped_low bigint, clipped_high bigint"
    return replace_table(
        create_small_df(raw_df.sparkSession, rows, schema).coalesce(1), path
    )


def read_fences(spark: SparkSession, path: str) -> Fences:
    """Read the fences from a table written by ``store_fences``."""
    rows = spark.read.schema(FENCE_SCHEMA).parquet(path).take(len(CLIPPED_MEASURES) + 1)
    if sorted(str(row.measure) for row in rows) != sorted(CLIPPED_MEASURES):
        raise ValueError(
            f"{path} must hold exactly one row for each of {CLIPPED_MEASURES}"
        )
    return {measure: Fence(*values) for measure, *values in rows}


def iqr_fences_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and persist exact, reproducible quartiles and fences with clipped value counts."""
    return store_fences(
        read_raw_lines(spark, data_dir), new_scratch_path(spark, "fences")
    )
