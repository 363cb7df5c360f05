"""Incrementally merge new uploads into a store of clean lines without reprocessing earlier ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, zeroifnull

from tillroll.common.scratch import (
    COMPACT_WRITE_OPTIONS,
    new_scratch_path,
    scratch_scope,
    materialise,
)
from tillroll.operators.cleaning import REJECT_REASON, get_accepted_lines, judge
from tillroll.operators.duplicates import (
    LINE_KEY,
    arrival_order,
    line_key,
    cap_duplicates,
)
from tillroll.schema import CLEAN_SCHEMA, ORIGIN_SCHEMA
from tillroll.sources.replay import yearly_batches
from tillroll.sources.stores import BatchId, DistinctTable, PartitionedTable
from tillroll.sources.tables import read_raw_lines

LEDGER_SCHEMA = (
    "batch_id string, lines_read bigint, lines_rejected bigint, lines_known bigint, "
    "lines_added bigint, lines_stored bigint"
)


class LineStore:
    """Clean ``lines`` deduplicated across batches, with a ``ledger`` of per-batch row counts."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = f"{ORIGIN_SCHEMA}, {CLEAN_SCHEMA}, {LINE_KEY} binary, withdrawn_upload_id bigint"
        self._spark = spark
        self.lines = DistinctTable(
            spark, f"{path}/lines", schema, LINE_KEY, "order_date"
        )
        self.ledger = PartitionedTable(spark, f"{path}/ledger", LEDGER_SCHEMA, lit(0))

    def merge(self, batch_id: BatchId, raw_df: DataFrame) -> None:
        """Insert a batch's new clean lines idempotently. A retry completes an interrupted merge.

        ``raw_df`` is scanned several times, so it should be materialised.
        """
        if self.ledger.has(batch_id):
            return
        with scratch_scope(self._spark):
            clean_df = get_accepted_lines(
                judge(cap_duplicates(raw_df).select("*", line_key()))
            )
            clean_df = clean_df.withColumn(
                "withdrawn_upload_id", lit(None).cast("bigint")
            )
            clean_df = (
                materialise(clean_df, "batch", **COMPACT_WRITE_OPTIONS)
                if self.lines.live_folders()
                else clean_df
            )
            inserted_df = self.lines.insert_firsts(batch_id, clean_df, arrival_order())
            self.ledger.append(
                batch_id, self._ledger_entry(batch_id, judge(raw_df), inserted_df)
            )

    def _ledger_entry(
        self, batch_id: BatchId, validated_df: DataFrame, inserted_df: DataFrame
    ) -> DataFrame:
        """Compute the batch's row counts. The store total comes from the ledger to avoid a scan."""
        read_counts_df = validated_df.selectExpr(
            "1L AS lines_read", f"nvl2({REJECT_REASON}, 1L, 0L) AS lines_rejected"
        )
        insert_counts_df = inserted_df.selectExpr(
            "1L AS lines_added", "1L AS lines_stored"
        )
        previous_counts_df = self.ledger.read().selectExpr(
            "0L AS lines_added", "lines_added AS lines_stored"
        )
        counts_df = read_counts_df.unionByName(
            insert_counts_df.unionByName(previous_counts_df), allowMissingColumns=True
        )
        totals_df = counts_df.agg(
            *(zeroifnull(F.sum(name)).alias(name) for name in counts_df.columns)
        )
        duplicate_count = expr("lines_read - lines_rejected - lines_added")
        return totals_df.withColumns(
            {"batch_id": lit(str(batch_id)), "lines_known": duplicate_count}
        )


def merge_new_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge uploads in yearly batches and return the row counts for each batch."""
    store = LineStore(spark, new_scratch_path(spark, "line-store"))
    for year, batch_df in yearly_batches(read_raw_lines(spark, data_dir)):
        store.merge(year, batch_df)
    ledger_df = store.ledger.read().withColumn("batch_id", col("batch_id").cast("int"))
    return ledger_df.withColumnRenamed("batch_id", "batch_year")
