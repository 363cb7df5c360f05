"""Standardise the spelling of categorical labels.

Reports group by exact string, so 'Workshop', 'WORKSHOP' and 'Workshop ' are three bars on the
dashboard. Mojibake from UTF-8 files splits city names in the same way. Labels that match after
encoding repair, trimming and lowercasing are mapped to their most frequent cleaned spelling.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lower, min_by, struct, trim

from tillroll.common.scratch import materialise
from tillroll.datasets import load_clean
from tillroll.functions.text import fix_mojibake

LABEL_FIELDS = (
    "ship_mode",
    "segment",
    "country",
    "region",
    "state",
    "city",
    "category",
    "sub_category",
)


def standard_labels(
    lines_df: DataFrame, fields: Sequence[str] = LABEL_FIELDS
) -> DataFrame:
    """Return each field's distinct ``label`` values with their ``standard_label`` and count."""
    labels_df = lines_df.unpivot([], list(fields), "field_name", "label").dropna()
    cleaned_label = trim(fix_mojibake(col("label")))
    counts_df = labels_df.groupBy("field_name", "label").agg(
        count("*").alias("line_count")
    )
    counts_df = materialise(
        counts_df.withColumns({"tidy": cleaned_label, "folded": lower(cleaned_label)}),
        "labels",
    )

    group_keys = ["field_name", "folded"]
    spellings_df = counts_df.groupBy(*group_keys, "tidy").agg(
        F.sum("line_count").alias("uses")
    )
    most_frequent_df = spellings_df.groupBy(group_keys).agg(
        min_by("tidy", struct(-col("uses"), "tidy")).alias("standard_label")
    )
    return counts_df.join(most_frequent_df, group_keys).select(
        "field_name", "label", "standard_label", "line_count"
    )


def with_standard_labels(
    lines_df: DataFrame, fields: Sequence[str] = LABEL_FIELDS
) -> DataFrame:
    """Standardise each label. ``lines_df`` is scanned twice, so it should be materialised.

    Only labels that change are joined. They are materialised first, so Spark knows their size.
    """
    mapping_df = standard_labels(lines_df, fields).filter("label != standard_label")
    mapping_df = materialise(mapping_df, "label-changes")
    relabelled_df = lines_df
    for name in fields:
        field_mapping_df = mapping_df.filter(col("field_name") == name)
        relabelled_df = (
            relabelled_df.join(
                field_mapping_df.select(col("label").alias(name), "standard_label"),
                name,
                "left",
            )
            .withColumn(name, coalesce("standard_label", name))
            .drop("standard_label")
        )
    return relabelled_df.select(lines_df.columns)


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List labels with their standard spelling to expose case, whitespace and encoding variants."""
    return standard_labels(load_clean(spark, data_dir, *LABEL_FIELDS))
