"""Helpers for running vectorised Python on small Arrow slices to bound task memory."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from tillroll.common.session import configured

SLICE_BYTES = 2 << 20


def sanitise_text(column: Column | str = "text") -> Column:
    """Convert a column to valid UTF-8 text, replacing nulls with empty strings."""
    column = col(column) if isinstance(column, str) else column
    return coalesce(make_valid_utf8(column.cast("string")), lit(""))


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches to a few slices, since several copies of each are held off-heap."""
    return configured(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(3 * SLICE_BYTES)}
    )


def sliced(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most ``SLICE_BYTES`` or a single row, preserving order."""

    def split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        if len(batch) > 1 and batch.nbytes > SLICE_BYTES:
            yield from split_batch(batch[: len(batch) // 2])
            yield from split_batch(batch[len(batch) // 2 :])
        elif len(batch):
            yield batch

    for batch in batches:
        yield from split_batch(batch)
        # Workers are reused across tasks, and allocators would otherwise retain their peak memory.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()


def apply_sliced_udf(
    function: Callable[..., pa.Array], result_type: str, *columns: Column
) -> Column:
    """Apply ``function`` as an Arrow UDF to slices of the given columns.

    Each task gets its own copy of the function and everything it references.
    """

    def apply(inputs: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for arrays in inputs:
            arrays = arrays if isinstance(arrays, tuple) else (arrays,)
            batch = pa.record_batch(
                {str(index): array for index, array in enumerate(arrays)}
            )
            for batch_slice in sliced([batch]):
                yield function(*batch_slice.columns)

    # Spark would re-evaluate a deterministic UDF for each filter that references its result.
    return arrow_udf(apply, result_type).asNondeterministic()(*columns)


def temp_column_name() -> str:
    """Generate a temporary column name that won't collide with the caller's columns."""
    return f"_{uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Expand a struct's fields into columns, overwriting existing columns with the same names."""
    temp_name = temp_column_name()
    df = df.withColumn(temp_name, struct_column)
    fields = df.schema[temp_name].dataType.names
    return df.withColumns({field: col(temp_name)[field] for field in fields}).drop(
        temp_name
    )
