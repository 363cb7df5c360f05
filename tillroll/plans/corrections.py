"""Maintain a table of the latest version of each order line by upserting corrections."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, struct

from tillroll.common.scratch import new_scratch_path
from tillroll.common.sieves import split_by_key_frequency
from tillroll.operators.cleaning import clean_lines
from tillroll.operators.duplicates import arrival_order
from tillroll.schema import CLEAN_SCHEMA, FIELDS, LINE_ID, ORIGIN, ORIGIN_SCHEMA
from tillroll.sources.replay import yearly_batches
from tillroll.sources.stores import BatchId, WideKeyedTable
from tillroll.sources.tables import read_raw_lines


def current_lines_table(spark: SparkSession, path: str) -> WideKeyedTable:
    """Return the table holding the latest version and version count per (order_id, row_id)."""
    schema = f"{ORIGIN_SCHEMA}, {CLEAN_SCHEMA}, version_count bigint"
    return WideKeyedTable(spark, path, schema, LINE_ID)


def apply_corrections(clean_df: DataFrame, path: str, batch_id: BatchId) -> None:
    """Upsert a batch exactly once, inserting new keys and replacing superseded versions.

    Clean lines must be deduplicated across batches, as a ``LineStore`` does, so that a redelivered
    old version cannot overwrite a newer one. Batches can be applied in any order.
    """
    table = current_lines_table(clean_df.sparkSession, path)
    table.merge(batch_id, _to_versions(clean_df), _get_latest_versions)


def rebuild_current_lines(clean_df: DataFrame, path: str) -> None:
    """Rebuild the table from all clean lines after some have been withdrawn."""
    table = current_lines_table(clean_df.sparkSession, path)
    table.replace(
        f"restated-{uuid.uuid4().hex}", _get_latest_versions(_to_versions(clean_df))
    )


def _to_versions(clean_df: DataFrame) -> DataFrame:
    return clean_df.dropna(subset=LINE_ID).selectExpr(
        *ORIGIN, *FIELDS, "1L AS version_count"
    )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each key. Keys with a single version skip the shuffle."""
    unique_df, repeated_df = split_by_key_frequency(versions, LINE_ID)
    payload = struct([name for name in (*ORIGIN, *FIELDS) if name not in LINE_ID])
    latest_df = repeated_df.groupBy(*LINE_ID).agg(
        max_by(payload, arrival_order()).alias("latest"),
        F.sum("version_count").alias("version_count"),
    )
    return unique_df.unionByName(
        latest_df.select(*LINE_ID, "latest.*", "version_count")
    )


def upsert_corrected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert corrections in yearly batches and return the latest version of each order line."""
    path = new_scratch_path(spark, "current-lines")
    for year, batch_df in yearly_batches(clean_lines(read_raw_lines(spark, data_dir))):
        apply_corrections(batch_df, path, year)
    return current_lines_table(spark, path).read()
