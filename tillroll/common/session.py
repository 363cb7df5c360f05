"""SparkSession setup for the CLI and configuration overrides for jobs."""

import re
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

# An order line takes about ten times as many bytes in task memory as it does in Parquet.
SPLIT_BYTES = 16 * 1024 * 1024

_PARTITIONS_PER_SPLIT = 2
_MAX_PARTITIONS = 32_768
_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Resource sizing is left to the cluster configuration.

    For join inputs that grow with the data, the library relies on adaptive query execution (AQE)
    to broadcast them when runtime statistics show they are small, and to handle skew otherwise.
    """
    builder = SparkSession.builder.appName("tillroll").config(
        map={
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.adaptive.enabled": "true",
            "spark.sql.adaptive.skewJoin.enabled": "true",
            # Streams and reports rerun the same plans; cached codegen classes stay JIT-compiled.
            "spark.sql.codegen.cache.maxEntries": "1000",
            # Wide files can generate methods above this size, which the JVM never JIT-compiles.
            "spark.sql.codegen.hugeMethodLimit": "8000",
            "spark.sql.session.timeZone": "UTC",
            "spark.ui.enabled": "false",
            **(settings or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def tune_partitioning(spark: SparkSession, size_bytes: int) -> None:
    """Configure the session to process a large table with more tasks rather than larger ones.

    The split size is only ever decreased and the initial shuffle partition count only increased;
    AQE coalesces small shuffle partitions. Spark reads both settings at execution time, so they
    are left set on the session. This is a no-op for a table that fits in one split.
    """
    if size_bytes <= SPLIT_BYTES:
        return
    if _parse_byte_size(spark.conf.get(_MAX_PARTITION_BYTES_KEY)) > SPLIT_BYTES:
        spark.conf.set(_MAX_PARTITION_BYTES_KEY, str(SPLIT_BYTES))
    num_partitions = min(
        _PARTITIONS_PER_SPLIT * size_bytes // SPLIT_BYTES, _MAX_PARTITIONS
    )
    if num_partitions > int(
        spark.conf.get(_INITIAL_PARTITIONS_KEY, None) or get_shuffle_partitions(spark)
    ):
        spark.conf.set(
            _INITIAL_PARTITIONS_KEY,
            str(max(num_partitions, get_shuffle_partitions(spark))),
        )


def _parse_byte_size(size: str) -> int:
    """Parse a size string such as '128m' or '134217728b' into a number of bytes."""
    number, unit = re.match(r"(\d+)([kmgtp]?)", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit)


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def batched_file_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit file listing for each micro-batch to one task per core instead of one per file."""
    parallelism = min(
        int(spark.conf.get(_LISTING_PARALLELISM_KEY)),
        spark.sparkContext.defaultParallelism,
    )
    return configured(spark, {_LISTING_PARALLELISM_KEY: str(parallelism)})
