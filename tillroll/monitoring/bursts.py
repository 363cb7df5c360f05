"""Analyse concurrent runs that write to one output when uploads arrive faster than runs finish."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from tillroll.common.scratch import materialise
from tillroll.functions.dates import seconds_between
from tillroll.monitoring.polls import SUCCEEDED, derive_run_statuses
from tillroll.monitoring.runs import flag_stale_overwrites
from tillroll.operators.running import running_sum, with_running_aggregates
from tillroll.sources.tables import read_polls, read_uploads


def find_run_bursts(polls: DataFrame, uploads: DataFrame) -> DataFrame:
    """Merge overlapping runs into bursts, with each burst's peak concurrency and total run time.

    Only runs with a known start and end are included, and runs that share an endpoint overlap.
    ``ends_stale`` is true if the last successful run to finish is not the last to start, which
    reverts the dashboard to older data. No task has to hold an entire burst, however long it is.
    """
    started = col("started_at")
    finished = col("finished_at")
    delta = col("step")
    starts = uploads.groupBy("run_id").agg(F.min("run_started_at").alias("started_at"))
    runs = starts.join(derive_run_statuses(polls.distinct()), "run_id").filter(
        started <= finished
    )
    events = runs.selectExpr(
        *("run_id", "state", "started_at", "finished_at"),
        "stack(2, started_at, 1, finished_at, -1) AS (moment, step)",
    )
    event_order = ["moment", delta.desc(), "run_id"]
    with_concurrency = with_running_aggregates(
        materialise(events, "events"), [], event_order, running=running_sum(delta)
    )
    is_burst_start = ((delta == 1) & (col("running") == 1)).cast("int")
    with_burst_no = with_running_aggregates(
        materialise(with_concurrency, "events"),
        [],
        event_order,
        burst_no=running_sum(is_burst_start),
    )

    success_times = when(col("state") == SUCCEEDED, struct(finished, started))
    is_stale = F.max(success_times)["started_at"] < F.max(success_times["started_at"])
    bursts = with_burst_no.filter(delta == 1).groupBy("burst_no")
    return bursts.agg(
        F.min(started).alias("started_at"),
        F.max(finished).alias("finished_at"),
        count("*").alias("run_count"),
        F.max("running").alias("peak_runs"),
        F.sum(seconds_between(started, finished)).alias("run_seconds"),
        coalesce(is_stale, lit(False)).alias("ends_stale"),
    )


def rush_run_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report run bursts in the high-traffic tables, to size a queue and estimate its savings."""
    return find_run_bursts(*_read_rush_tables(spark, data_dir))


def rush_stale_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report successful runs in the high-traffic tables, flagging any that overwrote newer data."""
    return flag_stale_overwrites(*_read_rush_tables(spark, data_dir))


def _read_rush_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_polls(spark, data_dir, "rush_polls"), read_uploads(
        spark, data_dir, "rush_uploads"
    )
