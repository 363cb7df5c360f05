"""Dashboard star schema: a fact table with customer, product, place and calendar dimensions."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_format,
    date_from_unix_date,
    monotonically_increasing_id,
    month,
    quarter,
    struct,
    unix_date,
    when,
    year,
)

from tillroll.common.frames import null_safe_join
from tillroll.common.scratch import new_scratch_path
from tillroll.datasets import load_clean_with_lineage
from tillroll.operators.curation import curate_with_fences
from tillroll.operators.fences import compute_fences
from tillroll.schema import FIELDS, MEASURES
from tillroll.sources.sinks import replace_table


class Dimension(NamedTuple):
    """A dimension table with a surrogate ``key``, a natural key (``identity``) and attributes."""

    table: str
    key: str
    identity: tuple[str, ...]
    attributes: tuple[str, ...] = ()


DIMENSIONS = (
    Dimension(
        "customers", "customer_key", ("customer_id",), ("customer_name", "segment")
    ),
    Dimension(
        "products",
        "product_key",
        ("product_id",),
        ("product_name", "category", "sub_category"),
    ),
    Dimension(
        "places", "place_key", ("country", "region", "state", "city", "postal_code")
    ),
)


def write_star_schema(curated_df: DataFrame, output: str) -> None:
    """Overwrite the ``facts``, ``calendar`` and ``DIMENSIONS`` tables under ``output``.

    Surrogate keys are regenerated on each run. Facts look them up in the persisted dimensions, so
    task retries cannot cause key mismatches. ``curated_df`` is scanned several times.
    """
    facts_df = curated_df
    # Join customers last: they may be too large to broadcast, and fact rows are narrowest by then.
    for table, surrogate_key, natural_key, attributes in reversed(DIMENSIONS):
        members_df = _build_dimension_members(curated_df, natural_key, attributes)
        dimension_df = members_df.select(
            monotonically_increasing_id().alias(surrogate_key), "*"
        )
        keys_df = replace_table(dimension_df, f"{output}/{table}").select(
            surrogate_key, *natural_key
        )
        facts_df = null_safe_join(facts_df, keys_df, natural_key).drop(
            *natural_key, *attributes
        )
    replace_table(_build_date_dimension(curated_df), f"{output}/calendar")
    replace_table(facts_df, f"{output}/facts")


def read_denormalised_facts(spark: SparkSession, output: str) -> DataFrame:
    """Read the fact table and join in its dimension attributes."""
    facts_df = spark.read.parquet(f"{output}/facts")
    for dimension in DIMENSIONS:
        facts_df = facts_df.join(
            spark.read.parquet(f"{output}/{dimension.table}"), dimension.key
        )
    return facts_df


def _build_dimension_members(
    curated_df: DataFrame, natural_key: Sequence[str], attributes: Sequence[str]
) -> DataFrame:
    """Return one row per natural key with the most frequent non-null value of each attribute.

    Ties resolve to the smallest value. Rows with a null ID form one member with null attributes.
    """
    if not attributes:
        return curated_df.select(*natural_key).distinct()
    unpivoted_df = curated_df.unpivot(
        list(natural_key), list(attributes), "attribute", "value"
    )
    value_counts_df = unpivoted_df.groupBy(*natural_key, "attribute", "value").count()
    is_candidate = col("value").isNotNull() & col(natural_key[0]).isNotNull()
    sort_key = when(is_candidate, struct(-col("count"), "value"))
    mode_exprs = (
        F.min(when(col("attribute") == name, sort_key))["value"].alias(name)
        for name in attributes
    )
    return value_counts_df.groupBy(*natural_key).agg(*mode_exprs)


def _build_date_dimension(curated_df: DataFrame) -> DataFrame:
    """Return one row per day from the earliest order date through the latest ship date."""
    first_day, last_day = curated_df.agg(
        *map(unix_date, (F.min("order_date"), F.max("ship_date")))
    ).first()
    epoch_days_df = curated_df.sparkSession.range(
        *((0, 0) if first_day is None else (first_day, last_day + 1))
    )
    day = date_from_unix_date(col("id").cast("int"))
    return epoch_days_df.select(
        day.alias("day"),
        year(day).alias("year"),
        quarter(day).alias("quarter"),
        month(day).alias("month"),
        date_format(day, "EEEE").alias("weekday"),
    )


def publish_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the curated lines as a star schema and return the facts joined to their dimensions."""
    clean_df = load_clean_with_lineage(spark, data_dir, *FIELDS)
    output = new_scratch_path(spark, "star")
    write_star_schema(
        curate_with_fences(
            clean_df.drop("landed_at"), compute_fences(clean_df, exact=True)
        ),
        output,
    )
    return read_denormalised_facts(spark, output).select(
        *("upload_id", "record_no"),
        *(dimension.key for dimension in DIMENSIONS),
        *("order_date", "ship_date", "order_year", "order_quarter"),
        *(
            name
            for dimension in DIMENSIONS
            for name in dimension.identity + dimension.attributes
        ),
        *MEASURES,
    )
