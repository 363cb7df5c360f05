"""Batch and streaming readers for input tables, stored as ``<data_dir>/<name>.parquet``."""

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id
from pyspark.sql.streaming import DataStreamReader

from tillroll.common import session
from tillroll.common.filesystem import get_size_bytes
from tillroll.schema import POLL_SCHEMA, RAW_SCHEMA

# Grouping or sorting this many full-width rows uses about 300 MB per task.
SLICE_LINES = 1024 * 1024

# Every slice decodes its whole row group, so beyond this many it is cheaper to let tasks spill.
_MAX_SLICES = 16
# By default, a file stream silently skips files more than a week older than the newest one.
_UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "3650000d"}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table of order lines into small partitions, regardless of file layout.

    For large tables, this also adjusts the session's settings via ``tune_partitioning``.
    """
    lines = spark.read.parquet(path)
    size_bytes = get_size_bytes(spark, path)
    session.tune_partitioning(spark, size_bytes)
    return _split_large_row_groups(lines) if size_bytes > session.SPLIT_BYTES else lines


def read_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read uploaded records as 21 uncleaned string columns plus their lineage columns."""
    return read_lines(spark, f"{data_dir}/raw_order_lines.parquet")


def read_archived_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read uploaded files: ``upload_id``, ``object_key``, ``landed_at`` and binary ``content``."""
    return spark.read.parquet(f"{data_dir}/csv_files.parquet")


def read_uploads(
    spark: SparkSession, data_dir: str, table: str = "uploads"
) -> DataFrame:
    """Read upload requests, each with the run it triggered and its file's arrival time."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def read_polls(
    spark: SparkSession, data_dir: str, table: str = "run_polls"
) -> DataFrame:
    """Read logged status poll responses: ``poll_id``, ``run_id``, ``polled_at`` and ``state``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def file_stream(spark: SparkSession, **options: str) -> DataStreamReader:
    """Return a stream reader that processes each file once, regardless of modification time."""
    return spark.readStream.options(**_UNLIMITED_FILE_AGE_OPTIONS, **options)


def stream_raw_lines(spark: SparkSession, inbox: str, **options: str) -> DataFrame:
    """Stream raw lines from Parquet files arriving in the ``inbox`` directory."""
    return file_stream(spark, **options).schema(RAW_SCHEMA).parquet(inbox)


def stream_polls(spark: SparkSession, inbox: str, **options: str) -> DataFrame:
    """Stream status polls from Parquet files arriving in the ``inbox`` directory."""
    return file_stream(spark, **options).schema(POLL_SCHEMA).parquet(inbox)


def _split_large_row_groups(df: DataFrame) -> DataFrame:
    """Split row groups with more than ``SLICE_LINES`` rows across several tasks.

    Spark never splits a row group, and a default 128 MB Parquet row group holds four million lines.
    Files at least as large as one with an oversized row group are scanned once per slice; smaller
    files are scanned once. Detecting the oversized row groups reads no data columns.
    """
    file_size = col("_metadata.file_size")
    partition_counts = df.groupBy(
        spark_partition_id(), file_size.alias("file_size")
    ).count()
    oversized = partition_counts.filter(col("count") > SLICE_LINES)
    max_rows, min_file_size = oversized.agg(F.max("count"), F.min("file_size")).first()
    if max_rows is None:
        return df

    num_slices = min(math.ceil(max_rows / SLICE_LINES), _MAX_SLICES)
    slice_id = expr(
        f"_metadata.row_index div {math.ceil(max_rows / num_slices)} % {num_slices}"
    )
    slices = (
        df.filter((file_size >= min_file_size) & (slice_id == i))
        for i in range(num_slices)
    )
    return reduce(DataFrame.union, slices, df.filter(file_size < min_file_size))
