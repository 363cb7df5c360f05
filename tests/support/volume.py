"""Helpers for inspecting a job's shuffles, compression codecs and partition sizes."""

import io
import re
from contextlib import contextmanager, redirect_stdout

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tillroll.common.session import configured
from tillroll.operators import duplicates


def get_physical_plan(df):
    """Return the formatted physical plan without truncating column lists."""
    with configured(df.sparkSession, {"spark.sql.debug.maxToStringFields": "1000"}):
        with redirect_stdout(io.StringIO()) as buffer:
            df.explain("formatted")
    return buffer.getvalue()


def find_shuffles_with_column(column, *plans):
    """Return the descriptions of the Exchange nodes in ``plans`` that include ``column``."""
    shuffles = re.findall(r"\(\d+\) Exchange\n.*\n.*", "\n".join(plans))
    return [shuffle for shuffle in shuffles if re.search(rf"\b{column}#", shuffle)]


@contextmanager
def written_plans():
    """Capture the physical plan of every Parquet write inside the block."""
    plans = []
    original_write = DataFrameWriter.parquet

    def write_spy(writer, *args, **options):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **options)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", write_spy)
        yield plans


def get_compression_codecs(df):
    """Return the compression codecs of a DataFrame's non-empty Parquet input files."""
    footers = (pq.read_metadata(uri.removeprefix("file://")) for uri in df.inputFiles())
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


@contextmanager
def tiny_splits(spark):
    """Lower the target split size so small tables count as large; yield a split size getter."""
    conf = {
        "spark.sql.files.maxPartitionBytes": "128m",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "1",
    }
    with pytest.MonkeyPatch.context() as patch, configured(spark, conf):
        patch.setattr("tillroll.common.session.SPLIT_BYTES", 4096, raising=False)
        yield lambda: spark.conf.get("spark.sql.files.maxPartitionBytes")


def max_partition_rows(df):
    """Return the row count of the largest partition."""
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


@contextmanager
def grouping_task_sizes():
    """Capture ``max_partition_rows`` for each ``duplicates._per_line`` input inside the block."""
    sizes = []
    original_per_line = duplicates._per_line

    def per_line_spy(raw_df, *args):
        sizes.append(max_partition_rows(raw_df))
        return original_per_line(raw_df, *args)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(duplicates, "_per_line", per_line_spy)
        yield sizes
