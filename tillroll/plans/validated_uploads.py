"""The batch curation job with up-front validation of every input file.

Validates each header, rejects unusable or corrupt files without failing the job, and resolves the
remaining files' columns by name. Extra columns in the uploads are added to the curated table.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    from_json,
    inline,
    lit,
    size,
    struct,
    xxhash64,
    zeroifnull,
)

from tillroll.common.filesystem import list_input_files, require_disjoint_paths
from tillroll.common.frames import with_expensive_columns
from tillroll.common.scratch import new_scratch_path, materialise
from tillroll.functions.csv_text import split_records
from tillroll.functions.headers import lower_case
from tillroll.functions.text import normalise_nulls
from tillroll.operators.csv_files import (
    ADDED_VALUES,
    records_by_name,
    refused_files,
    with_header,
)
from tillroll.operators.curation import (
    CurationResult,
    CurationConfig,
    curate_distinct,
    run_curation,
)
from tillroll.operators.duplicates import COPY_COUNT
from tillroll.plans.curate_uploads import log_cleaning
from tillroll.reports.aggregates import line_count, sums
from tillroll.schema import (
    CURATED_SCHEMA,
    FEATURES,
    FIELDS,
    SOURCE_FILE,
    UPLOAD_ENCODING,
)
from tillroll.sources.archive import restored_folder
from tillroll.sources.compressed import is_compressed
from tillroll.sources.sinks import replace_table
from tillroll.sources.upload_folder import empty_files, in_pieces, list_uploads

log = logging.getLogger(__name__)


def curate_valid_files(
    spark: SparkSession,
    uploads: str,
    output: str,
    rules: CurationConfig = CurationConfig(),
    *,
    encoding: str = UPLOAD_ENCODING,
    fixed_schema: bool = False,
    contributions: bool = False,
) -> CurationResult:
    """Curate the valid files in ``uploads`` and overwrite these Parquet tables under ``output``.

    - ``curated`` has a string column for each extra header name, lowercased. With
      ``fixed_schema``, the extra values go into a single ``extras`` column instead.
    - ``refused_files`` lists rejected files with the reason and their present and missing columns.
    - ``contributions``, if requested, holds per-file totals. Each line is attributed to the first
      file by path that contains it; upload keys sort chronologically.
    """
    require_disjoint_paths(spark, uploads, output)
    uploads_df = list_uploads(spark, uploads)
    chunks_df = in_pieces(uploads_df)
    files_df = materialise(_validate_file_headers(chunks_df, encoding), "headers")
    files_df = files_df.union(
        _validate_file_headers(
            empty_files(list_input_files(uploads_df), files_df), encoding
        )
    )
    rejected_df = replace_table(refused_files(files_df), f"{output}/refused_files")
    log.info("refused %d files", rejected_df.count())

    with_header_df = with_header(chunks_df, encoding)
    records_df = records_by_name(with_header_df, SOURCE_FILE, as_json=not fixed_schema)
    fields = [*FIELDS, "extras" if fixed_schema else ADDED_VALUES]
    if contributions:
        result = curate_distinct(
            _deduplicate_with_source_file(records_df, fields), rules
        )
        replace_table(
            _summarise_by_file(files_df, with_header_df, result.curated()),
            f"{output}/contributions",
        )
    else:
        result = run_curation(records_df, rules, fields)
    log_cleaning(result.tally, result.fences)
    curated_df = result.curated().drop(SOURCE_FILE)
    replace_table(
        curated_df if fixed_schema else _with_extra_columns(curated_df, files_df),
        f"{output}/curated",
    )
    return result


def summarise_extra_columns(curated_df: DataFrame) -> DataFrame:
    """Aggregate line count and sales by extra column and value, including nulls."""
    extra_columns = [
        name for name in curated_df.columns if name not in (*FIELDS, *FEATURES)
    ]
    pairs = array(
        [struct(lit(name), col(name).alias("value")) for name in extra_columns]
    )
    pairs = pairs.cast("array<struct<column_name: string, column_value: string>>")
    unpivoted_df = curated_df.select(inline(pairs), "sales")
    return unpivoted_df.groupBy("column_name", "column_value").agg(
        line_count(), *sums("sales")
    )


def _validate_file_headers(chunks_df: DataFrame, encoding: str) -> DataFrame:
    return with_header(chunks_df.filter("is_first"), encoding).select(
        SOURCE_FILE, "names", "status"
    )


def _with_extra_columns(curated_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Add a column for each extra header name, skipping names that collide with a feature."""
    names_df = files_df.filter("status = 'ok'").select(
        explode(lower_case(col("names"))).alias("name")
    )
    names_df = names_df.filter(~col("name").isin(*FIELDS, *FEATURES)).distinct()
    extra_columns = sorted(row.name for row in names_df.collect())
    parsed_df = with_expensive_columns(
        curated_df, {"_map": from_json(ADDED_VALUES, "map<string,string>")}
    )
    wide_df = parsed_df.select(
        *FIELDS, *FEATURES, *(col("_map")[name].alias(name) for name in extra_columns)
    )
    return wide_df.withColumns({name: normalise_nulls(name) for name in extra_columns})


def _deduplicate_with_source_file(
    records_df: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Deduplicate records, keeping the first source file. The leading hash keeps the sort cheap."""
    grouped = records_df.groupBy(xxhash64(*fields).alias("_hash"), *fields)
    first_file = F.min(SOURCE_FILE).alias(SOURCE_FILE)
    return grouped.agg(first_file, count("*").alias(COPY_COUNT)).drop("_hash")


def _summarise_by_file(
    files_df: DataFrame, with_header_df: DataFrame, curated_df: DataFrame
) -> DataFrame:
    record_count = (size(split_records(col("text"))) - 1).alias("record_count")
    input_df = with_header_df.filter("status = 'ok'").select(SOURCE_FILE, record_count)
    output_df = curated_df.select(
        SOURCE_FILE, lit(1).alias("curated_lines"), "sales", "profit"
    )
    combined_df = (
        files_df.drop("names").unionByName(input_df, True).unionByName(output_df, True)
    )
    metrics = ("record_count", "curated_lines", "sales", "profit")
    return combined_df.groupBy(SOURCE_FILE).agg(
        is_compressed(col(SOURCE_FILE)).alias("is_compressed"),
        F.max("status").alias("status"),
        *(zeroifnull(F.sum(name)).alias(name) for name in metrics),
    )


def curate_validated_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job with file validation, so unexpected layouts do not misalign columns."""
    output = new_scratch_path(spark, "validated")
    curate_valid_files(
        spark, restored_folder(spark, data_dir), output, fixed_schema=True
    )
    return spark.read.schema(CURATED_SCHEMA).parquet(f"{output}/curated")


def curate_extra_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the uploads with their extra columns and summarise the values in those columns."""
    output = new_scratch_path(spark, "widened")
    curate_valid_files(spark, restored_folder(spark, data_dir), output)
    return summarise_extra_columns(spark.read.parquet(f"{output}/curated"))
