"""Aggregate status polls into one status per run.

Each poll maps to a single-poll status, and merging statuses is commutative and associative.
Batch and streaming jobs can therefore share the same map and reduce steps.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

SUCCEEDED = "SUCCEEDED"
# Terminal states other than success.
FAILED_STATES = ("FAILED", "ERROR", "TIMEOUT", "STOPPED")

_POLL_STRUCT = "struct<polled_at: timestamp_ntz, poll_id: bigint, state: string>"
STATUS_SCHEMA = (
    "run_id string, state string, finished_at timestamp_ntz, first_polled_at timestamp_ntz, "
    "last_polled_at timestamp_ntz, poll_count bigint, failed_polls bigint, "
    f"first_final {_POLL_STRUCT}, last_answered {_POLL_STRUCT}"
)


def derive_run_statuses(polls: DataFrame) -> DataFrame:
    """Return one status per run. ``polls`` must be unique by ``poll_id``."""
    state = col("state")
    poll = struct("polled_at", "poll_id", "state")
    poll_statuses = polls.filter("run_id IS NOT NULL").select(
        "run_id",
        col("polled_at").alias("first_polled_at"),
        col("polled_at").alias("last_polled_at"),
        lit(1).alias("poll_count"),
        state.isNull().cast("int").alias("failed_polls"),
        when(state.isin(SUCCEEDED, *FAILED_STATES), poll).alias("first_final"),
        when(state.isNotNull(), poll).alias("last_answered"),
    )
    return combine_statuses(poll_statuses)


def combine_statuses(statuses: DataFrame) -> DataFrame:
    """Merge statuses per run, taking the first terminal state, or else the latest non-null state."""
    first_final = F.min("first_final")
    last_answered = F.max("last_answered")
    return statuses.groupBy("run_id").agg(
        coalesce(first_final, last_answered)["state"].alias("state"),
        first_final["polled_at"].alias("finished_at"),
        F.min("first_polled_at").alias("first_polled_at"),
        F.max("last_polled_at").alias("last_polled_at"),
        F.sum("poll_count").alias("poll_count"),
        F.sum("failed_polls").alias("failed_polls"),
        first_final.alias("first_final"),
        last_answered.alias("last_answered"),
    )
