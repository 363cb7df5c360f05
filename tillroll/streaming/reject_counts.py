"""Data quality monitoring for incoming lines, by arrival date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, year
from pyspark.sql.streaming import StreamingQuery

from tillroll.common.scratch import new_scratch_path, scratch_scope, materialise
from tillroll.operators.cleaning import judge, outcome_counts
from tillroll.sources.replay import replay_raw_lines
from tillroll.sources.stores import KeyedTable
from tillroll.streaming.runner import start

_SCHEMA = (
    "landed_date date, line_count bigint, null_measure_lines bigint, bad_measure_lines bigint, "
    "bad_date_lines bigint, ship_before_order_lines bigint, accepted_lines bigint, "
    "reject_rate double"
)


def daily_reject_counts(raw: DataFrame) -> DataFrame:
    """Count batch or streaming rows per arrival date and validation outcome, duplicates included."""
    by_date = judge(raw).groupBy(col("landed_at").cast("date").alias("landed_date"))
    counts = by_date.agg(count("*").alias("line_count"), *outcome_counts())
    return counts.withColumn(
        "reject_rate", expr("(line_count - accepted_lines) / line_count")
    )


def reject_counts_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table that stores a stream's ``daily_reject_counts``."""
    partition_expr = year("landed_date")
    return KeyedTable(
        spark, f"{output}/reject_counts", _SCHEMA, ["landed_date"], partition_expr
    )


def start_reject_counts(
    raw: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that upserts each batch's updated daily counts into ``reject_counts_table``.

    State is one row per day, so no watermark is needed and late rows count on their arrival date.
    """

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        # Even an already committed batch must be evaluated once for Spark to update its state.
        with scratch_scope(batch.sparkSession):
            updated_counts = materialise(batch, "changed-days")
            reject_counts_table(batch.sparkSession, output).append(
                batch_id, updated_counts
            )

    writer = daily_reject_counts(raw).writeStream.outputMode("update")
    return start(writer.foreachBatch(upsert_batch), output, interval)


def stream_daily_reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed lines per arrival date and rejection reason, to monitor input quality."""
    output = new_scratch_path(spark, "reject-counts")
    start_reject_counts(replay_raw_lines(spark, data_dir), output).awaitTermination()
    return reject_counts_table(spark, output).read()
