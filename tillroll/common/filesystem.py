"""Path helpers built on the Hadoop FileSystem API, so they work with any URI scheme."""

import uuid
from typing import Any

from pyspark.sql import DataFrame, SparkSession


class OverlapError(ValueError):
    """Raised when a job's input and output paths are equal or one contains the other."""


def resolve_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, using the default file system's scheme if it has none."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def ensure_directory(spark: SparkSession, directory: str) -> str:
    """Create a directory if it does not exist and return its fully qualified path."""
    fs, hadoop_path = resolve_path(spark, directory)
    fs.mkdirs(hadoop_path)
    return qualify_path(spark, directory)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory within the same file system."""
    fs, hadoop_path = resolve_path(spark, source)
    if not fs.rename(hadoop_path, resolve_path(spark, target)[1]):
        raise OSError(f"cannot move {source} to {target}")


def glob_names(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the names of the directory entries that match a glob pattern."""
    fs, glob_path = resolve_path(spark, f"{directory}/{pattern}")
    return [status.getPath().getName() for status in fs.globStatus(glob_path)]


def max_glob_name(spark: SparkSession, directory: str, pattern: str) -> str | None:
    """Return the last matching name in sort order, or None, without fetching the other names."""
    fs, glob_path = resolve_path(spark, f"{directory}/{pattern}")
    sorted_statuses = fs.globStatus(glob_path)
    return sorted_statuses[-1].getPath().getName() if len(sorted_statuses) else None


def get_size_bytes(spark: SparkSession, pattern: str) -> int:
    """Return the total size in bytes of the files and directories matching a path or glob."""
    fs, glob_path = resolve_path(spark, pattern)
    statuses = fs.globStatus(glob_path) or ()
    return sum(
        fs.getContentSummary(status.getPath()).getLength() for status in statuses
    )


def list_input_files(df: DataFrame) -> DataFrame:
    """Return a DataFrame with the ``uri`` of each input file, keeping the list in the JVM."""
    spark = df.sparkSession
    uris = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(uris, encoder).toDF(), spark
    ).toDF("uri")


def write_text_atomic(
    spark: SparkSession, directory: str, name: str, text: str
) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    temp_path = f"{directory}/.{uuid.uuid4().hex}"
    fs, hadoop_path = resolve_path(spark, temp_path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    move(spark, temp_path, f"{directory}/{name}")


def read_text_file(spark: SparkSession, directory: str, name: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    fs, hadoop_path = resolve_path(spark, f"{directory}/{name}")
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def is_write_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether a directory has the ``_SUCCESS`` marker of a completed Spark write."""
    fs, marker = resolve_path(spark, f"{directory}/_SUCCESS")
    return fs.exists(marker)


def list_completed_directories(spark: SparkSession, parent_dir: str) -> list[str]:
    """Return the sorted names of the subdirectories that have a ``_SUCCESS`` marker."""
    fs, marker_glob = resolve_path(spark, f"{parent_dir}/*/_SUCCESS")
    return sorted(
        marker.getPath().getParent().getName() for marker in fs.globStatus(marker_glob)
    )


def require_disjoint_paths(spark: SparkSession, source: str, output: str) -> None:
    """Raise if the output would overwrite the input or be read as input by the next run."""
    source_prefix, output_prefix = (
        qualify_path(spark, path).rstrip("/") + "/" for path in (source, output)
    )
    if source_prefix.startswith(output_prefix) or output_prefix.startswith(
        source_prefix
    ):
        raise OverlapError(
            f"the output {output} and the input {source} must not hold each other"
        )
