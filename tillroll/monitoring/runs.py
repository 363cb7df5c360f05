"""Reports on run outcomes, daily run health and upload-to-dashboard latency."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    avg,
    col,
    count,
    count_if,
    desc,
    isnull,
    min_by,
    struct,
    when,
    zeroifnull,
)

from tillroll.common.scratch import materialise
from tillroll.functions.dates import seconds_between
from tillroll.monitoring.polls import FAILED_STATES, SUCCEEDED, derive_run_statuses
from tillroll.operators.running import running_min, with_running_aggregates
from tillroll.sources.tables import read_polls, read_uploads


def summarise_runs(polls: DataFrame, uploads: DataFrame) -> DataFrame:
    """Return each polled run's state, poll counts, triggering upload and duration."""
    triggering_uploads = (
        uploads.filter("run_id IS NOT NULL")
        .groupBy("run_id")
        .agg(
            F.min("upload_id").alias("upload_id"),
            min_by("run_started_at", "upload_id").alias("run_started_at"),
        )
    )
    runs = derive_run_statuses(polls.distinct()).join(
        triggering_uploads, "run_id", "left"
    )
    run_seconds = seconds_between(col("run_started_at"), col("finished_at")).alias(
        "run_seconds"
    )
    return runs.select(
        "run_id",
        "state",
        "finished_at",
        "poll_count",
        "failed_polls",
        "upload_id",
        run_seconds,
    )


def compute_daily_health(polls: DataFrame, uploads: DataFrame) -> DataFrame:
    """Aggregate run outcomes, bytes uploaded and successful run durations by run start date."""
    state = col("state")
    success_seconds = when(
        state == SUCCEEDED, seconds_between(col("run_started_at"), col("finished_at"))
    )
    return (
        _get_started_runs(polls, uploads)
        .groupBy(col("run_started_at").cast("date").alias("run_date"))
        .agg(
            count("*").alias("run_count"),
            count_if(state == SUCCEEDED).alias("succeeded_runs"),
            count_if(state.isin(*FAILED_STATES)).alias("failed_runs"),
            count_if(isnull("finished_at")).alias("unknown_runs"),
            count_if(isnull("landed_at")).alias("runs_without_file"),
            zeroifnull(F.sum("size_bytes")).alias("bytes_uploaded"),
            avg(success_seconds).alias("avg_success_seconds"),
            F.max(success_seconds).alias("max_success_seconds"),
        )
    )


def compute_publish_lag(polls: DataFrame, uploads: DataFrame) -> DataFrame:
    """Find the first successful run to include each landed file, and the lag until it finished.

    To avoid a range join, arrivals and runs are unioned into one timeline. In reverse chronological
    order, the running minimum over runs gives the run that publishes each arrival.
    """
    run = struct("run_started_at", "upload_id", "run_id", "finished_at").alias("run")
    successful_runs = _get_started_runs(polls, uploads).filter(
        col("state") == SUCCEEDED
    )
    starts = successful_runs.select(col("run_started_at").alias("at"), run)
    arrivals = uploads.filter("landed_at IS NOT NULL").selectExpr(
        "landed_at AS at", "upload_id", "landed_at > run_started_at AS missed_own_run"
    )
    timeline = materialise(
        starts.unionByName(arrivals, allowMissingColumns=True), "timeline"
    )
    # On ties, runs (null upload_id here) sort first, since a run includes files landing as it starts.
    latest_first = [desc("at"), asc_nulls_first("upload_id"), col("run.upload_id")]
    with_publisher = with_running_aggregates(
        timeline, [], latest_first, publisher=running_min(col("run"))
    )
    published_at = col("publisher.finished_at")
    return with_publisher.filter("run IS NULL").select(
        "upload_id",
        "missed_own_run",
        col("publisher.run_id").alias("publishing_run_id"),
        published_at.alias("published_at"),
        seconds_between(col("at"), published_at).alias("lag_seconds"),
    )


def flag_stale_overwrites(polls: DataFrame, uploads: DataFrame) -> DataFrame:
    """Return successful runs, flagging those that overwrote the output of a run with newer input.

    All runs write to the same location, so a slow run overwrites one that started later and
    finished earlier. ``overtaken_by`` is the ID of the first such run to finish.
    """
    successful_runs = _get_started_runs(polls, uploads).filter(
        col("state") == SUCCEEDED
    )
    columns = ["upload_id", "run_id", "run_started_at", "finished_at"]
    # Runs with equal start times read the same files. Sort the slowest first so none marks another stale.
    latest_first = [desc("run_started_at"), desc("finished_at"), "upload_id"]
    with_earliest_finish = with_running_aggregates(
        materialise(successful_runs.select(columns), "successes"),
        keys=[],
        order=latest_first,
        first_to_end=running_min(struct("finished_at", "run_id")),
    )
    is_stale = col("first_to_end.finished_at") < col("finished_at")
    overtaken_by = when(is_stale, col("first_to_end.run_id"))
    return with_earliest_finish.select(
        *columns, is_stale.alias("is_stale"), overtaken_by.alias("overtaken_by")
    )


def _get_started_runs(polls: DataFrame, uploads: DataFrame) -> DataFrame:
    """Return the uploads that triggered a run, with that run's ``state`` and ``finished_at``."""
    statuses = derive_run_statuses(polls.distinct()).select(
        "run_id", "state", "finished_at"
    )
    triggering_uploads = uploads.dropna(subset=["run_id", "run_started_at"])
    return triggering_uploads.join(
        materialise(statuses, "run-states"), "run_id", "left"
    )


def run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's outcome and duration, derived from the status poll log."""
    return summarise_runs(read_polls(spark, data_dir), read_uploads(spark, data_dir))


def daily_run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily successes, failures, durations and bytes uploaded, for job operators."""
    return compute_daily_health(
        read_polls(spark, data_dir), read_uploads(spark, data_dir)
    )


def upload_publish_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's latency to the dashboard, and whether it landed after its run started."""
    return compute_publish_lag(
        read_polls(spark, data_dir), read_uploads(spark, data_dir)
    )


def stale_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report successful runs, flagging any that overwrote the output of a run that started later."""
    return flag_stale_overwrites(
        read_polls(spark, data_dir), read_uploads(spark, data_dir)
    )
