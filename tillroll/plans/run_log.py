"""Run log table that records the status and step metrics for each run ID."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillroll.common.frames import create_small_df
from tillroll.common.scratch import new_scratch_path
from tillroll.operators.curation import CurationResult, StepMetrics
from tillroll.plans.curate_lines import curate_table
from tillroll.sources.tables import read_raw_lines

RUN_LOG_SCHEMA = (
    "step_no int, step string, rows_in bigint, rows_removed bigint, rows_out bigint, "
    "values_clipped bigint, status string, error string, run_id string"
)
_NULL_STEP = (None,) * len(StepMetrics._fields)


def record_run(
    spark: SparkSession, path: str, run_id: str, job: Callable[[], CurationResult]
) -> CurationResult:
    """Run a job and record its status in the run log, overwriting only this run's partition.

    The run has a single RUNNING row while in progress, or a single FAILED row with the error if it
    raises. On success it has one SUCCEEDED row per step.
    """

    def write_status(
        status: str, steps: Sequence[tuple] = (_NULL_STEP,), error: str | None = None
    ) -> None:
        rows = [(*step, status, error, run_id) for step in steps]
        writer = (
            create_small_df(spark, rows, RUN_LOG_SCHEMA)
            .coalesce(1)
            .write.partitionBy("run_id")
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            path, mode="overwrite"
        )

    write_status("RUNNING")
    try:
        result = job()
        steps = result.tally.steps()
    except Exception as error:
        write_status("FAILED", error=f"{type(error).__name__}: {error}")
        raise
    write_status("SUCCEEDED", steps)
    return result


def read_run_log(spark: SparkSession, path: str) -> DataFrame:
    """Read all runs from the run log at ``path``."""
    return spark.read.schema(RUN_LOG_SCHEMA).parquet(path)


def run_step_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run curation and return each step's input, removed and output row counts from the run log."""
    path = new_scratch_path(spark, "run-log")
    output = new_scratch_path(spark, "curated")
    raw_df = read_raw_lines(spark, data_dir)
    record_run(spark, path, uuid.uuid4().hex, lambda: curate_table(raw_df, output))
    return read_run_log(spark, path).select(*StepMetrics._fields)
