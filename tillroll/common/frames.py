"""General-purpose DataFrame helpers."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_small_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow so no Python worker is needed."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def with_expensive_columns(rows: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns that are evaluated once per row, however often they are referenced downstream.

    Predicate pushdown inlines a projected expression into every filter that references it.
    Generator output is not inlined, so the columns are produced by a single-row generator.
    """
    struct_col = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", inline(array(struct_col)))


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores for heavy per-row work. Leave large scans as is."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() <= parallelism else df
    )


def force_evaluation(rows: DataFrame) -> None:
    """Evaluate a DataFrame for its side effects by writing it to the noop sink."""
    rows.write.save(format="noop", mode="append")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within the context. Lineage is kept, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def null_safe_join(
    rows: DataFrame, other: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join using null-safe equality, keeping only the left side's join key columns."""
    key_aliases = {key: f"_other_{key}" for key in join_keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return rows.join(other.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )
