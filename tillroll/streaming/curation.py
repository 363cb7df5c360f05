"""Streaming curation of order lines and incremental updates to the dashboard's monthly totals.

Quartiles are not available on a stream, so lines are clipped to precomputed outlier fences.
Published rows therefore never change, but they drift from a full rebuild until the fences are
refreshed. Deduplication uses a stored table rather than streaming state, so no watermark or state
eviction is needed and late data is never dropped.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, year
from pyspark.sql.streaming import StreamingQuery

from tillroll.common.scratch import new_scratch_path, scratch_scope, materialise
from tillroll.datasets import BASELINE_END, filter_landed_before
from tillroll.functions.dates import month_start
from tillroll.operators.cleaning import get_accepted_lines, judge, with_required_fields
from tillroll.operators.curation import curate_with_fences
from tillroll.operators.duplicates import LINE_KEY, deduplicate_with_line_key
from tillroll.operators.fences import Fences
from tillroll.plans.stored_fences import read_fences, store_fences
from tillroll.reports.aggregates import sums
from tillroll.schema import CURATED_SCHEMA, FIELDS
from tillroll.sources.replay import replay_raw_lines
from tillroll.sources.stores import DistinctTable, KeyedTable
from tillroll.sources.tables import read_raw_lines
from tillroll.streaming.runner import start

_TOTALS_KEYS = ("month_start", "region", "category")
_TOTALS_SCHEMA = (
    "month_start date, region string, category string, "
    "line_count bigint, loss_lines bigint, sales double, profit double"
)
_COUNTED_LINES_SCHEMA = (
    f"{LINE_KEY} binary, order_date date, region string, category string, "
    "is_loss boolean, sales double, profit double"
)


def curated_table(spark: SparkSession, output: str) -> DistinctTable:
    """Return the stream's table of curated lines, deduplicated on its ``line_key`` column."""
    schema = f"{CURATED_SCHEMA}, {LINE_KEY} binary"
    return DistinctTable(spark, f"{output}/curated", schema, LINE_KEY, "order_date")


def totals_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of line, loss, sales and profit totals per month, region and category."""
    partition_expr = year("month_start")
    return KeyedTable(
        spark, f"{output}/totals", _TOTALS_SCHEMA, _TOTALS_KEYS, partition_expr
    )


def start_curation(
    raw: DataFrame, fences: Fences, output: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that appends accepted lines to the curated table, skipping duplicates."""

    def curate_batch(batch: DataFrame, batch_id: int) -> None:
        _insert_new_lines(
            curated_table(batch.sparkSession, output), batch, batch_id, fences
        )

    return start(raw.writeStream.foreachBatch(curate_batch), output, interval)


def start_dashboard_totals(
    raw: DataFrame, fences: Fences, output: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that adds each new accepted line to the totals for its order month.

    A separate narrow table tracks the lines already counted, to prevent double counting.
    """

    def update_totals(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        dedup_table = DistinctTable(
            spark, f"{output}/counted", _COUNTED_LINES_SCHEMA, LINE_KEY, "order_date"
        )
        new_lines = _insert_new_lines(
            dedup_table, batch, batch_id, fences, ["region", "category"]
        )
        increments = new_lines.select(
            month_start("order_date").alias("month_start"),
            "region",
            "category",
            lit(1).alias("line_count"),
            col("is_loss").cast("int").alias("loss_lines"),
            "sales",
            "profit",
        )
        totals_table(spark, output).merge(batch_id, increments, _sum_increments)

    return start(raw.writeStream.foreachBatch(update_totals), output, interval)


def _insert_new_lines(
    table: DistinctTable,
    batch: DataFrame,
    batch_id: int,
    fences: Fences,
    columns: Sequence[str] = FIELDS,
) -> DataFrame:
    """Deduplicate and curate a batch, then insert and return the lines not yet in the table."""
    accepted = get_accepted_lines(
        judge(deduplicate_with_line_key(batch, with_required_fields(columns)))
    )
    with scratch_scope(batch.sparkSession):
        accepted = materialise(accepted, "batch") if table.live_folders() else accepted
        return table.insert_unseen(batch_id, curate_with_fences(accepted, fences))


def _sum_increments(increments: DataFrame) -> DataFrame:
    agg_exprs = sums("line_count", "loss_lines", "sales", "profit")
    return increments.groupBy(*_TOTALS_KEYS).agg(*agg_exprs)


def _get_frozen_fences(raw: DataFrame, cutoff_date: str, output: str) -> Fences:
    store_fences(filter_landed_before(raw, cutoff_date), f"{output}/fences")
    return read_fences(raw.sparkSession, f"{output}/fences")


def stream_curate_frozen_fences(
    spark: SparkSession, data_dir: str, cutoff_date: str = BASELINE_END
) -> DataFrame:
    """Curate streamed lines with fences fixed at a cutoff date, so published rows never change."""
    output = new_scratch_path(spark, "stream")
    fences = _get_frozen_fences(read_raw_lines(spark, data_dir), cutoff_date, output)
    start_curation(replay_raw_lines(spark, data_dir), fences, output).awaitTermination()
    return curated_table(spark, output).read().drop(LINE_KEY)


def stream_dashboard_totals(
    spark: SparkSession, data_dir: str, cutoff_date: str = BASELINE_END
) -> DataFrame:
    """Compute monthly totals from a stream, counting late-arriving orders in their order month."""
    output = new_scratch_path(spark, "stream")
    fences = _get_frozen_fences(read_raw_lines(spark, data_dir), cutoff_date, output)
    start_dashboard_totals(
        replay_raw_lines(spark, data_dir), fences, output
    ).awaitTermination()
    return totals_table(spark, output).read()
