"""Publish curated lines as a catalog table and views for SQL users."""

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillroll.common.filesystem import qualify_path
from tillroll.common.scratch import new_scratch_path, materialise
from tillroll.datasets import BASELINE_END, filter_landed_before
from tillroll.operators.curation import run_curation
from tillroll.reports.validation import DIMENSIONS
from tillroll.sources.tables import read_raw_lines

DEFAULT_TABLE = "curated_order_lines"
# The named query publishes from scratch space, so it must not overwrite the production table.
PREVIEW_TABLE = f"{DEFAULT_TABLE}_preview"

_LATEST_YEAR_SQL = "SELECT max(order_year) FROM IDENTIFIER(:table)"
_REVENUE_BANDS_SQL = """
    SELECT order_year, order_quarter, category, revenue_band,
           count(*) AS line_count, count_if(is_loss) AS loss_lines,
           sum(sales) AS sales, sum(profit) AS profit
    FROM IDENTIFIER(:table)
    WHERE order_year = :year
    GROUP BY ALL
"""
_DISTRIBUTION_VIEW_SQL = """
    CREATE VIEW IF NOT EXISTS {table}_by_{dimension} AS
    SELECT dimension_value, bigint(row_number() OVER (ORDER BY dimension_value)) AS sort_no,
           count(*) AS line_count
    FROM (SELECT string({dimension}) AS dimension_value FROM {table})
    GROUP BY dimension_value
"""


def publish_table(curated_df: DataFrame, path: str, table: str = DEFAULT_TABLE) -> None:
    """Overwrite a session catalog table with Parquet at ``path``, partitioned by order year."""
    location = qualify_path(curated_df.sparkSession, path)
    writer = curated_df.write.options(path=location, partitionOverwriteMode="static")
    writer.saveAsTable(table, "parquet", "overwrite", partitionBy="order_year")


def define_report_views(
    spark: SparkSession, table: str = DEFAULT_TABLE
) -> dict[str, str]:
    """Create the ``<table>_by_<dimension>`` distribution views and return their names by dimension.

    The views reference the table by name, so they stay current when it is republished.
    """
    if not re.fullmatch(r"\w+(\.\w+)*", table):
        raise ValueError(f"{table!r} is not a plain table name")
    dimensions = [name for name in DIMENSIONS if name in spark.table(table).columns]
    for dimension in dimensions:
        spark.sql(_DISTRIBUTION_VIEW_SQL.format(table=table, dimension=dimension))
    return {dimension: f"{table}_by_{dimension}" for dimension in dimensions}


def query_latest_year_bands(
    spark: SparkSession, table: str = DEFAULT_TABLE
) -> DataFrame:
    """Return line counts, loss counts, sales and profit by quarter, category and revenue band.

    The aggregation reads only the latest year's partition.
    """
    (year,) = spark.sql(_LATEST_YEAR_SQL, {"table": table}).first()
    return spark.sql(_REVENUE_BANDS_SQL, {"table": table, "year": year})


def publish_sql_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the preview table and query it for the latest year's revenue bands."""
    curated_df = run_curation(read_raw_lines(spark, data_dir)).curated()
    publish_table(curated_df, new_scratch_path(spark, "published"), PREVIEW_TABLE)
    return query_latest_year_bands(spark, PREVIEW_TABLE)


def publish_report_views(
    spark: SparkSession, data_dir: str, cutoff: str = BASELINE_END
) -> DataFrame:
    """Return snapshots of the five distribution views before and after republishing the table."""
    raw_df = read_raw_lines(spark, data_dir)
    table = f"{PREVIEW_TABLE}_with_views"
    path = new_scratch_path(spark, "published")
    publish_table(
        run_curation(filter_landed_before(raw_df, cutoff)).curated(), path, table
    )
    views = define_report_views(spark, table)

    def snapshot_views(publication_no: int) -> DataFrame:
        publication_col = lit(publication_no).alias("publication_no")
        view_dfs = (
            spark.table(view).select(
                publication_col, lit(dimension).alias("dimension"), "*"
            )
            for dimension, view in views.items()
        )
        return materialise(reduce(DataFrame.union, view_dfs), "distributions")

    baseline_df = snapshot_views(1)
    publish_table(run_curation(raw_df).curated(), path, table)
    return baseline_df.union(snapshot_views(2))
