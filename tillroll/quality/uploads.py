"""Upload-level audits: line provenance, quality scorecards, version conflicts and overlaps."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    expr,
    try_divide,
)

from tillroll.common.scratch import materialise
from tillroll.functions.object_keys import request_columns
from tillroll.operators.cleaning import (
    get_accepted_lines,
    clean_lines,
    judge,
    outcome_counts,
    with_required_fields,
)
from tillroll.operators.components import connected_components
from tillroll.operators.duplicates import (
    LINE_KEY,
    arrival_order,
    deduplicate_keep_first,
    line_key,
)
from tillroll.schema import FIELDS, LINE_ID, REQUIRED_FIELDS
from tillroll.sources.tables import read_raw_lines, read_uploads


def trace_provenance(raw_df: DataFrame, uploads_df: DataFrame) -> DataFrame:
    """Return each clean line's first source request and file, with its copy and upload counts."""
    fields = with_required_fields(LINE_ID)
    per_upload_df = raw_df.groupBy(line_key(), *fields, "upload_id").agg(
        F.min(arrival_order()).alias("first"), count("*").alias("copies")
    )
    lines_df = per_upload_df.groupBy(LINE_KEY, *fields).agg(
        F.min("first").alias("first"),
        F.sum("copies").alias("copy_count"),
        count("*").alias("upload_count"),
    )
    clean_df = get_accepted_lines(judge(lines_df)).select(
        "first.upload_id", "first.record_no", *LINE_ID, "copy_count", "upload_count"
    )
    requests_df = uploads_df.select("upload_id", *request_columns(col("object_key")))
    return clean_df.join(requests_df, "upload_id", "left")


def build_scorecard(raw_df: DataFrame, uploads_df: DataFrame) -> DataFrame:
    """Count each upload's duplicate lines, rejected lines by reason, and new accepted lines."""
    line_counts_df = raw_df.groupBy("upload_id").agg(count("*").alias("line_count"))
    outcomes_df = (
        judge(deduplicate_keep_first(raw_df, REQUIRED_FIELDS))
        .groupBy("upload_id")
        .agg(count("*").alias("new_lines"), *outcome_counts())
    )
    metrics_df = line_counts_df.join(outcomes_df, "upload_id", "left")
    scorecard_df = uploads_df.select("upload_id", "object_key").join(
        metrics_df, "upload_id", "full"
    )
    return scorecard_df.fillna(0).select(
        "upload_id",
        "object_key",
        "line_count",
        (col("line_count") - col("new_lines")).alias("duplicate_lines"),
        *outcomes_df.drop("upload_id", "new_lines").columns,
        try_divide("accepted_lines", "line_count").alias("accepted_share"),
    )


def find_version_conflicts(raw_df: DataFrame) -> DataFrame:
    """Find order lines with multiple versions after cleaning and list the fields that differ.

    Conflicts are detected on a narrow projection, and only conflicting lines are compared in full.
    That comparison needs no deduplication, because duplicates cannot make a field differ.
    """
    keys = list(LINE_ID)
    versions_df = (
        clean_lines(raw_df, keys)
        .dropna(subset=keys)
        .groupBy(keys)
        .agg(
            count("*").alias("version_count"),
            count_distinct("upload_id").alias("upload_count"),
        )
    )
    conflicts_df = materialise(versions_df.filter("version_count > 1"), "conflicts")

    def name_if_differing(name: str) -> Column:
        differs = f"min({name}) != max({name}) OR count({name}) NOT IN (0, count(*))"
        return expr(f"if({differs}, '{name}', NULL)")

    # Materialise before the groupBy, which would otherwise block Spark's skew join optimisation.
    conflict_lines_df = materialise(
        get_accepted_lines(judge(raw_df.join(conflicts_df, keys))), "conflicting-lines"
    )
    return conflict_lines_df.groupBy(conflicts_df.columns).agg(
        concat_ws(",", *map(name_if_differing, FIELDS)).alias("differing_fields")
    )


def find_overlap_groups(raw_df: DataFrame) -> DataFrame:
    """Group uploads that share valid order lines, directly or transitively.

    Uploads that share a line are linked only to the lowest upload ID among them, not pairwise.
    """
    keys = list(LINE_ID)
    valid_df = get_accepted_lines(
        judge(raw_df.select("upload_id", *with_required_fields(keys)))
    ).dropna(subset=keys)
    line_uploads_df = materialise(
        valid_df.select(*keys, col("upload_id").alias("a")).distinct(), "holders"
    )
    min_upload_df = line_uploads_df.groupBy(keys).agg(
        F.min("a").alias("b"), count("*").alias("holders")
    )
    shared_df = materialise(min_upload_df.filter("holders > 1"), "shared-lines")
    nodes_df = raw_df.select(col("upload_id").alias("node")).distinct()
    components_df = connected_components(
        nodes_df, line_uploads_df.join(shared_df, keys)
    )
    return components_df.selectExpr(
        "node AS upload_id", "component AS group_id", "size AS group_size"
    )


def line_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each clean line to its first source file and count how often it was uploaded."""
    return trace_provenance(
        read_raw_lines(spark, data_dir), read_uploads(spark, data_dir)
    )


def upload_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the uploader-facing scorecard of accepted, duplicate and rejected line counts."""
    return build_scorecard(
        read_raw_lines(spark, data_dir), read_uploads(spark, data_dir)
    )


def conflicting_line_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List order lines that the dashboard counts more than once because their versions differ."""
    return find_version_conflicts(read_raw_lines(spark, data_dir))


def overlapping_upload_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group uploads by shared lines, so related files can be reviewed together."""
    return find_overlap_groups(read_raw_lines(spark, data_dir))
