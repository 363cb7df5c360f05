"""Withdraw bad uploads from a store of clean lines without reprocessing the other uploads."""

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, zeroifnull

from tillroll.common.frames import create_small_df
from tillroll.common.scratch import new_scratch_path, scratch_scope, materialise
from tillroll.common.sieves import prefilter_by_shared_keys
from tillroll.operators.cleaning import REJECT_REASON, get_accepted_lines, judge
from tillroll.operators.duplicates import LINE_KEY, arrival_order, line_key
from tillroll.plans.merge import LEDGER_SCHEMA, LineStore
from tillroll.schema import ORIGIN, ORIGIN_SCHEMA
from tillroll.sources.stores import BatchId, PartitionedTable, by_month
from tillroll.sources.tables import read_raw_lines


class RevocableStore(LineStore):
    """A line store that also tracks all ``copies`` of its lines and the ``withdrawn`` uploads.

    Each copy stores only a key and lineage, which is enough to reassign a line to the next upload.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        schema = f"{LINE_KEY} binary, order_date date, {ORIGIN_SCHEMA}"
        self.copies = PartitionedTable(
            spark, f"{path}/copies", schema, by_month("order_date")
        )
        self.withdrawn = PartitionedTable(
            spark, f"{path}/withdrawn", "upload_id bigint", lit(0)
        )

    def merge(self, batch_id: BatchId, raw_df: DataFrame) -> None:
        """Insert a batch's new clean lines, excluding withdrawn uploads."""
        raw_df = raw_df.join(self.withdrawn.read(), "upload_id", "anti")
        self.copies.append(
            batch_id, get_accepted_lines(judge(raw_df.select("*", line_key())))
        )
        super().merge(batch_id, raw_df)

    def withdraw(self, uploads_df: DataFrame) -> None:
        """Delete lines found only in these ``upload_id``s and reassign those found elsewhere too.

        A reassigned line keeps its original upload in ``withdrawn_upload_id``. Only affected month
        partitions are rewritten. Each step reconciles the store with the withdrawn uploads table,
        so the call is idempotent and an interrupted call is completed by the next one.
        """
        batch_id = f"withdrawal-{uuid.uuid4().hex}"
        with scratch_scope(self._spark):
            upload_ids_df = (
                uploads_df.select(col("upload_id").cast("bigint")).dropna().distinct()
            )
            upload_ids_df = materialise(
                upload_ids_df.join(self.withdrawn.read(), "upload_id", "anti"),
                "withdrawn",
            )
            if not upload_ids_df.isEmpty():
                self.withdrawn.append(batch_id, upload_ids_df)
            withdrawn_df = self.withdrawn.read()
            withdrawn_lines_df = self.lines.read().join(
                withdrawn_df, "upload_id", "semi"
            )
            affected_df = materialise(
                withdrawn_lines_df.select(LINE_KEY, "order_date"), "affected-lines"
            )
            if not affected_df.isEmpty():
                replacements_df = materialise(self._heirs(affected_df), "heirs")
                self.lines.rewrite(
                    batch_id,
                    affected_df,
                    partial(_reassign_withdrawn_lines, withdrawn_df, replacements_df),
                )
        self._balance_ledger(batch_id)

    def _heirs(self, affected_df: DataFrame) -> DataFrame:
        """Return the lineage of each affected line's first remaining copy, if any, as ``heir``."""
        copies_df, _ = prefilter_by_shared_keys(
            self.copies.near(affected_df), affected_df, [LINE_KEY]
        )
        remaining_df = copies_df.join(self.withdrawn.read(), "upload_id", "anti")
        return remaining_df.groupBy(LINE_KEY).agg(F.min(arrival_order()).alias("heir"))

    def _balance_ledger(self, batch_id: BatchId) -> None:
        """Record deleted lines in the ledger as a batch with a negative ``lines_added``."""
        stored_count = self.lines.read().count()
        (ledger_count,) = (
            self.ledger.read().agg(zeroifnull(F.sum("lines_added"))).first()
        )
        if stored_count < ledger_count:
            entry = (batch_id, 0, 0, 0, stored_count - ledger_count, stored_count)
            self.ledger.append(
                batch_id, create_small_df(self._spark, [entry], LEDGER_SCHEMA)
            )


def find_faulty_uploads(raw_df: DataFrame, rows_per_reject: int = 5) -> DataFrame:
    """Find uploads whose reject rate, including duplicates, exceeds ``1 / rows_per_reject``."""
    is_faulty = rows_per_reject * count(REJECT_REASON) > count("*")
    uploads_df = judge(raw_df).groupBy("upload_id").agg(is_faulty.alias("is_faulty"))
    return uploads_df.filter("is_faulty").select("upload_id")


def _reassign_withdrawn_lines(
    withdrawn: DataFrame, heirs: DataFrame, lines: DataFrame
) -> DataFrame:
    """Reassign or drop withdrawn uploads' lines. Only those are shuffled for the ``heirs`` join."""
    unaffected_df, affected_df = (
        lines.join(withdrawn, "upload_id", how) for how in ("anti", "semi")
    )
    original_upload_id = coalesce("withdrawn_upload_id", "upload_id")
    new_lineage = {name: col(f"heir.{name}") for name in ORIGIN}
    reassigned_df = affected_df.join(heirs, LINE_KEY).withColumns(
        {"withdrawn_upload_id": original_upload_id, **new_lineage}
    )
    repartitioned_df = reassigned_df.drop("heir").repartitionByRange(
        "order_date", LINE_KEY
    )
    return unaffected_df.unionByName(repartitioned_df).select(lines.columns)


def withdraw_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored clean lines after withdrawing uploads with a reject rate above 20%."""
    raw_df = read_raw_lines(spark, data_dir)
    store = RevocableStore(spark, new_scratch_path(spark, "line-store"))
    store.merge("all", raw_df)
    store.withdraw(find_faulty_uploads(raw_df))
    return store.lines.read().drop(LINE_KEY)
