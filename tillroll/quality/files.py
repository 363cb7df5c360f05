"""File-level audits of uploads: headers, column layouts, encodings, records and duplicates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_remove,
    arrays_zip,
    col,
    count,
    count_if,
    get,
    greatest,
    lit,
    lower,
    posexplode,
    posexplode_outer,
    sha2,
    size,
    split,
    struct,
    unhex,
    when,
)

from tillroll.common.frames import with_expensive_columns
from tillroll.common.scratch import materialise
from tillroll.functions.csv_text import (
    ENCODINGS,
    encoding_number,
    field_count,
    split_records,
)
from tillroll.functions.dates import seconds_between
from tillroll.functions.headers import lower_case
from tillroll.operators.csv_files import records_by_name, verdict_columns, with_header
from tillroll.operators.running import (
    running_count,
    running_min,
    with_running_aggregates,
)
from tillroll.schema import FIELDS
from tillroll.sources.archive import (
    archived_pieces,
    restored_folder,
    restored_upload_id,
)
from tillroll.sources.tables import read_archived_files
from tillroll.sources.upload_folder import read_by_position


def list_header_columns(files_df: DataFrame) -> DataFrame:
    """List each file's raw and normalised column names, flagging name collisions."""
    columns_df = with_header(files_df).select(
        "upload_id",
        lower_case(col("names")).alias("lowered"),
        posexplode(arrays_zip("titles", "names")).alias("place", "column"),
    )
    name = col("column.names")
    name_count = size("lowered") - size(array_remove("lowered", lower(name)))
    return columns_df.select(
        "upload_id",
        (col("place") + 1).alias("column_no"),
        col("column.titles").alias("raw_name"),
        name.alias("clean_name"),
        (name_count > 1).alias("collides"),
    )


def validate_headers(files_df: DataFrame) -> DataFrame:
    """Report each file's validation status, missing columns and whether it has a Category."""
    has_category = array_contains("names", "Category").alias("has_category")
    return with_header(files_df).select("upload_id", *verdict_columns(), has_category)


def summarise_layouts(chunks_df: DataFrame) -> DataFrame:
    """Summarise each layout's volume, time range and columns misaligned by a positional read."""
    record_count = greatest(size(split_records(col("text"))) - 1, lit(0))
    layouts_df = (
        with_header(chunks_df)
        .groupBy(array_join("names", ",").alias("layout"))
        .agg(
            count_if("is_first").alias("file_count"),
            F.sum(record_count).alias("record_count"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
    )
    names = split(lower("layout"), ",")
    misaligned_fields = F.filter(
        lit(list(FIELDS)), lambda field, index: ~get(names, index).eqNullSafe(field)
    )
    return layouts_df.withColumn("misplaced_columns", size(misaligned_fields))


def audit_files(chunks_df: DataFrame) -> DataFrame:
    """Detect each file's encoding and count its short, long and multiline records."""
    metadata_columns = {
        "encoding_no": encoding_number(col("content")),
        "header_fields": size("titles"),
    }
    records_df = with_expensive_columns(
        with_header(chunks_df), metadata_columns
    ).select(
        "upload_id",
        *metadata_columns,
        posexplode_outer(split_records(col("text"))).alias("record_no", "record"),
    )
    data_record = when(col("record_no") > 0, col("record"))
    field_counts_df = records_df.withColumn(
        "surplus", field_count(data_record) - col("header_fields")
    )
    return field_counts_df.groupBy("upload_id").agg(
        lit(list(ENCODINGS))[F.max("encoding_no")].alias("encoding"),
        F.max("header_fields").alias("header_fields"),
        count(data_record).alias("record_count"),
        count_if(col("surplus") < 0).alias("short_records"),
        count_if(col("surplus") > 0).alias("long_records"),
        count_if(data_record.contains("\n")).alias("multiline_records"),
    )


def find_duplicate_files(files_df: DataFrame) -> DataFrame:
    """Find byte-for-byte duplicates of earlier files. Shuffles digests, not file contents."""
    digest = unhex(sha2("content", 256)).alias("digest")
    order_columns = ["landed_at", "upload_id"]
    numbered_df = with_running_aggregates(
        materialise(files_df.select(digest, *order_columns, "object_key"), "digests"),
        keys=["digest"],
        order=order_columns,
        copy_no=running_count(),
        first=running_min(struct(order_columns)),
    )
    return numbered_df.filter("copy_no > 1").select(
        "upload_id",
        "object_key",
        "copy_no",
        col("first.upload_id").alias("first_upload_id"),
        seconds_between(col("first.landed_at"), col("landed_at")).alias("gap_seconds"),
    )


def scan_csv_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all records as strings, mapping columns by position as the batch job does."""
    records_df = read_by_position(spark, restored_folder(spark, data_dir))
    return records_df.select(restored_upload_id("_file"), *FIELDS)


def union_uploads_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the records of all valid files by column name, regardless of column order."""
    chunks_df = archived_pieces(read_archived_files(spark, data_dir))
    return records_by_name(with_header(chunks_df), "upload_id").drop("record_no")


def normalise_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each file's header to safe column names and flag collisions."""
    return list_header_columns(read_archived_files(spark, data_dir))


def validate_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which files can be curated and which columns are missing, before any cleaning."""
    return validate_headers(read_archived_files(spark, data_dir))


def header_layout_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift over time and how many records a positional read misaligns."""
    return summarise_layouts(archived_pieces(read_archived_files(spark, data_dir)))


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit files for encodings and field counts that silently corrupt a permissive read."""
    return audit_files(archived_pieces(read_archived_files(spark, data_dir)))


def duplicate_file_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """List files that were re-uploaded unchanged and cause redundant reads on every run."""
    return find_duplicate_files(read_archived_files(spark, data_dir))
