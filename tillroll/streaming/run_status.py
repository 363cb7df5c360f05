"""Track the current state of every run from the stream of status polls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tillroll.common.scratch import new_scratch_path, scratch_scope, materialise
from tillroll.monitoring.polls import (
    STATUS_SCHEMA,
    combine_statuses,
    derive_run_statuses,
)
from tillroll.schema import POLL_SCHEMA
from tillroll.sources.replay import replay_polls
from tillroll.sources.stores import DistinctTable, KeyedTable
from tillroll.streaming.runner import start


def status_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the run status table, including the poll history needed to merge later polls."""
    return KeyedTable(spark, f"{output}/status", STATUS_SCHEMA, ["run_id"])


def read_statuses(spark: SparkSession, output: str) -> DataFrame:
    """Read each run's current state, finish time, poll times and poll counts."""
    return (
        status_table(spark, output)
        .read()
        .drop("failed_polls", "first_final", "last_answered")
    )


def start_run_status(
    polls: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that merges new polls into ``status_table``, handling late and duplicate polls."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        schema = f"{POLL_SCHEMA}, polled_on date"
        seen_polls_table = DistinctTable(
            spark, f"{output}/polls", schema, "poll_id", "polled_on"
        )
        dated_polls_df = batch_df.distinct().withColumn(
            "polled_on", col("polled_at").cast("date")
        )
        with scratch_scope(spark):
            new_polls_df = seen_polls_table.insert_unseen(
                batch_id, materialise(dated_polls_df, "batch")
            )
        status_table(spark, output).merge(
            batch_id, derive_run_statuses(new_polls_df), combine_statuses
        )

    return start(polls.writeStream.foreachBatch(upsert_batch), output, interval)


def stream_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of every run from a stream that may contain late or duplicate polls."""
    output = new_scratch_path(spark, "run-status")
    start_run_status(replay_polls(spark, data_dir), output).awaitTermination()
    return read_statuses(spark, output)
