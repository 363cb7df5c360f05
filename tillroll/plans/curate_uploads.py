"""Batch job that curates uploads into the dashboard CSV, assuming files share a column layout."""

import logging
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillroll.common.filesystem import require_disjoint_paths
from tillroll.common.scratch import new_scratch_path
from tillroll.operators.csv_files import (
    most_common_header,
    records_by_position,
    with_header,
)
from tillroll.operators.curation import (
    CurationResult,
    CurationConfig,
    RunMetrics,
    run_curation,
)
from tillroll.operators.fences import Fences
from tillroll.reports.validation import log_validation_report, report_aggregates
from tillroll.schema import (
    CURATED_SCHEMA,
    REQUIRED_TITLES,
    UPLOAD_ENCODING,
    SchemaError,
    require_columns,
)
from tillroll.sources.archive import restored_folder
from tillroll.sources.sinks import write_export
from tillroll.sources.upload_folder import in_pieces, list_uploads

log = logging.getLogger(__name__)


def curate_folder(
    spark: SparkSession,
    uploads: str,
    output: str,
    rules: CurationConfig = CurationConfig(exact_quartiles=False),
    *,
    single_file: bool = False,
    encoding: str = UPLOAD_ENCODING,
    multiline: bool = True,
) -> CurationResult:
    """Curate all records in the ``uploads`` folder and overwrite ``output`` with a CSV export.

    Columns are read by position and named from the most common header. Raises ``SchemaError``
    before writing if that header is invalid or a compressed file is corrupt.
    """
    require_disjoint_paths(spark, uploads, output)
    splits_df = in_pieces(list_uploads(spark, uploads), multiline=multiline)
    header, corrupt_count = most_common_header(
        with_header(splits_df.filter("is_first"), encoding)
    )
    if corrupt_count:
        raise SchemaError(
            f"{corrupt_count} compressed files are damaged; validation can list them"
        )
    log.info("columns: %s", header)
    require_columns(header, REQUIRED_TITLES)
    _require_distinct_names(header)

    fields = [name.lower() for name in header]
    result = run_curation(
        records_by_position(splits_df, fields, encoding), rules, fields
    )
    curated_df = result.curated()
    metrics, report_stats = result.tally_with(*report_aggregates())
    log_cleaning(metrics, result.fences)
    log_validation_report(curated_df, *report_stats)
    write_export(curated_df, output, header, single_file)
    return result


def log_cleaning(metrics: RunMetrics, fences: Fences) -> None:
    """Log per-step row counts, unparseable date counts, fences and clipped value counts."""
    for step in metrics.steps():
        log.info(
            "step %d, %s: %d rows in, %d removed, %d out, %d values clipped", *step
        )
    for name, count in metrics.unreadable_dates.items():
        log.log(
            logging.WARNING if count else logging.INFO, "unreadable %s: %d", name, count
        )
    for measure, fence in fences.items():
        bounds = fence[-2:]
        clipped_count = metrics.values_clipped[measure]
        log.info(
            "fences of %s: %s to %s, %d values clipped", measure, *bounds, clipped_count
        )


def _require_distinct_names(header: Sequence[str]) -> None:
    name_counts = Counter(name.lower() for name in header)
    if invalid := [
        name for name in header if not name or name_counts[name.lower()] > 1
    ]:
        raise SchemaError(
            f"the columns {invalid} are empty or collide once cleaned, in {header}"
        )


def curate_csv_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job on the uploads, reading columns by position, and return the exported rows.

    The returned rows hold the values from before the CSV writer trims whitespace.
    """
    result = curate_folder(
        spark, restored_folder(spark, data_dir), new_scratch_path(spark, "dashboard")
    )
    return result.curated().to(StructType.fromDDL(CURATED_SCHEMA))
