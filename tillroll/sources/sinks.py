"""Idempotent overwrite sinks. Rerunning an interrupted job leaves one complete output."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillroll.schema import CURATED_SCHEMA, FEATURE_TITLES, TITLES

_EXPORT_OPTIONS = {"header": True, "escape": '"', "encoding": "UTF-8", "lineSep": "\n"}


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back."""
    df.write.parquet(path, mode="overwrite", compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_export(
    curated: DataFrame,
    path: str,
    titles: Sequence[str] = TITLES,
    single_file: bool = False,
) -> None:
    """Overwrite ``path`` with UTF-8 CSV files for the dashboard, each with a header row.

    Leading and trailing whitespace is trimmed from strings. ``single_file`` writes everything in
    one task, so use it only for exports small enough for a desktop tool.
    """
    title_by_column = {title.lower(): title for title in (*titles, *FEATURE_TITLES)}
    columns = [name for name in title_by_column if name in curated.columns]
    renamed = curated.select(columns).toDF(*(title_by_column[name] for name in columns))
    export = renamed.repartition(1) if single_file else renamed
    export.write.options(**_EXPORT_OPTIONS).csv(path, mode="overwrite")


def read_export(
    spark: SparkSession, path: str, schema: str = CURATED_SCHEMA
) -> DataFrame:
    """Read a CSV export with ``schema``, failing on a header mismatch or malformed record."""
    reader = spark.read.options(**_EXPORT_OPTIONS, multiLine=True, enforceSchema=False)
    return reader.csv(path, schema, mode="FAILFAST")
