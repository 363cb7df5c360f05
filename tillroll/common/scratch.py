"""Intermediate tables in the cluster's shared checkpoint directory.

A result that is read in multiple passes is written once as Parquet. This truncates its lineage,
lets it survive executor loss, gives the planner size statistics and enables column pruning.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillroll.common import filesystem
from tillroll.common.session import configured

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Parquet options for full order lines, whose repetitive labels and names compress well.
COMPACT_WRITE_OPTIONS = {"parquet.enable.dictionary": "true", "compression": "zstd"}

# Dictionary encoding is about half the cost of a write and rarely pays off for short-lived tables.
_FAST_WRITE_OPTIONS = {"parquet.enable.dictionary": "false"}
# Upstream shuffle files are unused once a table is written, so delete them to free disk space.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scope_dir: ContextVar[str | None] = ContextVar("scope_folder", default=None)
_application_dirs: dict[str, str] = {}


def materialise(
    df: DataFrame, label: str, *partition_by: str, **options: str
) -> DataFrame:
    """Write a DataFrame to a new scratch table with the given Parquet options and read it back."""
    path = new_scratch_path(df.sparkSession, label)
    write_scratch(df, path, *partition_by, **options)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_scratch(df: DataFrame, path: str, *partition_by: str, **options: str) -> None:
    """Write a DataFrame as Parquet to a path returned by ``new_scratch_path``."""
    with configured(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        df.write.options(**_FAST_WRITE_OPTIONS | options).partitionBy(
            *partition_by
        ).parquet(path)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path, deleted when the enclosing ``scratch_scope`` or application ends."""
    parent_dir = _scope_dir.get() or _get_application_dir(spark)
    return f"{parent_dir}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created in the context on exit. Required for long-lived sessions."""
    directory = new_scratch_path(spark, "scope")
    token = _scope_dir.set(directory)
    try:
        yield
    finally:
        _scope_dir.reset(token)
        fs, path = filesystem.resolve_path(spark, directory)
        fs.delete(path, True)


def _get_application_dir(spark: SparkSession) -> str:
    checkpoint_dir = _get_checkpoint_dir(spark)
    if checkpoint_dir not in _application_dirs:
        application_dir = f"{checkpoint_dir.rstrip('/')}/tillroll-{uuid.uuid4().hex}"
        fs, path = filesystem.resolve_path(spark, application_dir)
        fs.mkdirs(path)
        fs.deleteOnExit(path)
        _application_dirs[checkpoint_dir] = application_dir
    return _application_dirs[checkpoint_dir]


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-"))
    return sc.getCheckpointDir()
