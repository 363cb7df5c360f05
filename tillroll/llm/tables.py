"""Readers for the corpus tables, stored as ``<name>.parquet`` in a single data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from tillroll.common.frames import repartition_small_scan

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus documents, whose columns are listed in ``DOCUMENT_COLUMNS``."""
    return repartition_small_scan(spark.read.parquet(f"{data_dir}/documents.parquet"))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the 0/1 ``quality`` and ``toxic`` labels for a subset of documents, by ``doc_id``."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items that must be excluded from training: ``item_id`` and ``text``."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw web pages: ``page_id``, ``url`` and ``html``."""
    return repartition_small_scan(spark.read.parquet(f"{data_dir}/pages.parquet"))


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings and their cluster labels: ``vec_id``, ``embedding`` and ``label``."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def in_fold(fold: int, n_folds: int) -> Column:
    """Test whether a document is in ``fold``, by the CRC-32 of its id string modulo ``n_folds``."""
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds == fold
