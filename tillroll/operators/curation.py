"""Curation pipeline for raw lines: deduplicate, clean, clip outliers and derive features.

Step order affects the result. Deduplication runs on the raw strings, outlier fences are computed
from accepted lines only, and features are derived from the clipped values.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, struct

from tillroll.common.scratch import COMPACT_WRITE_OPTIONS, materialise
from tillroll.functions.features import feature_columns
from tillroll.functions.numbers import is_out_of_bounds
from tillroll.operators.cleaning import (
    BAD_DATE,
    ISO_DATE_PARSERS,
    REJECT_REASON,
    REJECT_REASONS,
    judge,
    apply_parsed_values,
    with_required_fields,
)
from tillroll.operators.duplicates import COPY_COUNT, deduplicate_lines
from tillroll.operators.fences import (
    IQR_FACTOR,
    Fences,
    clip_measures,
    compute_fences,
    literal_bounds,
)
from tillroll.schema import DATES, FIELDS, require_columns


@dataclass(frozen=True)
class CurationConfig:
    """Configuration options for a curation run."""

    exact_quartiles: bool = True
    iqr_factor: float = IQR_FACTOR
    iso_dates: bool = False


class StepMetrics(NamedTuple):
    """Row counts for one step of a curation run."""

    step_no: int
    step: str
    rows_in: int
    rows_removed: int
    rows_out: int
    values_clipped: int


@dataclass(frozen=True)
class RunMetrics:
    """Counts of the rows removed and values changed by a curation run."""

    rows_read: int
    rows_removed: dict[str, int]
    unreadable_dates: dict[str, int]
    values_clipped: dict[str, int]

    def steps(self) -> list[StepMetrics]:
        """Return metrics for the five filtering steps, then for clipping, which removes no rows."""
        steps, row_count = [], self.rows_read
        for step_no, (name, removed) in enumerate(self.rows_removed.items(), start=1):
            steps.append(
                StepMetrics(step_no, name, row_count, removed, row_count - removed, 0)
            )
            row_count -= removed
        clipped_count = sum(self.values_clipped.values())
        return [
            *steps,
            StepMetrics(len(steps) + 1, "clip", row_count, 0, row_count, clipped_count),
        ]


@dataclass(frozen=True)
class CurationResult:
    """A run's deduplicated lines, materialised with validation results, and their outlier fences."""

    judged: DataFrame
    fences: Fences

    def clean(self) -> DataFrame:
        """Return the accepted lines, unclipped."""
        return _drop_rejected(self.judged)

    def curated(self) -> DataFrame:
        """Return the accepted lines with outliers clipped and features added."""
        return curate_with_fences(self.clean(), self.fences)

    @cached_property
    def tally(self) -> RunMetrics:
        """Metrics for all rows removed and values changed by the run."""
        return self.tally_with()[0]

    def tally_with(self, *aggregates: Column) -> tuple[RunMetrics, list]:
        """Compute the run metrics and extra ``aggregates`` over the curated lines in a single pass."""
        # Avoid collecting these with an Observation during the write: once a session has used one,
        # Spark 4.1 can no longer serialise that session's MLlib models for tasks.
        bounds = literal_bounds(self.fences)
        outlier_flags = struct(
            [is_out_of_bounds(col(name), *bounds[name]).alias(name) for name in bounds]
        )
        clip_count_exprs = [
            count_if(col("_outside")[name]).alias(name) for name in bounds
        ]
        metric_exprs = (
            count("*").alias("lines"),
            F.sum(COPY_COUNT).alias("copies"),
            struct([count_if(isnull(name)).alias(name) for name in DATES]).alias(
                "undated"
            ),
            struct(struct(clip_count_exprs), *aggregates).alias("measured"),
        )
        flagged = curate_with_fences(
            self.judged.withColumn("_outside", outlier_flags), self.fences
        )
        default_metrics = flagged.limit(0).agg(
            lit("").alias(REJECT_REASON), *metric_exprs
        )
        rows = (
            flagged.groupBy(REJECT_REASON)
            .agg(*metric_exprs)
            .union(default_metrics)
            .collect()
        )
        rows_by_reason = {row[REJECT_REASON]: row for row in rows}
        metrics = {
            reason: rows_by_reason.get(reason, rows_by_reason[""])
            for reason in (None, *REJECT_REASONS)
        }

        rows_read, distinct_count = (
            sum(row[name] or 0 for row in rows) for name in ("copies", "lines")
        )
        rows_removed = {"duplicate": rows_read - distinct_count}
        rows_removed |= {reason: metrics[reason].lines for reason in REJECT_REASONS}
        clip_counts, *aggregate_values = metrics[None].measured
        return (
            RunMetrics(
                rows_read,
                rows_removed,
                metrics[BAD_DATE].undated.asDict(),
                clip_counts.asDict(),
            ),
            aggregate_values,
        )


def run_curation(
    raw: DataFrame,
    config: CurationConfig = CurationConfig(),
    fields: Sequence[str] | None = None,
    keep: Sequence[str] | None = None,
) -> CurationResult:
    """Deduplicate and validate raw lines, then compute their outlier fences.

    The raw lines are scanned and shuffled once; later steps read the materialised validation results.
    ``fields`` is the deduplication key, defaulting to whichever of the 21 standard columns are in
    ``raw``. ``keep`` limits the columns retained in addition to the measures and dates.
    """
    require_columns(raw.columns)
    fields = fields or [name for name in FIELDS if name in raw.columns]
    output_fields = with_required_fields(fields if keep is None else keep)
    return curate_distinct(deduplicate_lines(raw, fields, output_fields), config)


def curate_distinct(
    deduplicated: DataFrame, config: CurationConfig = CurationConfig()
) -> CurationResult:
    """Like ``run_curation``, for raw lines that are already deduplicated and have ``COPY_COUNT``."""
    parsers = ISO_DATE_PARSERS if config.iso_dates else None
    validated = materialise(
        apply_parsed_values(judge(deduplicated, parsers)),
        "judged-lines",
        **COMPACT_WRITE_OPTIONS
    )
    fences = compute_fences(
        _drop_rejected(validated), config.exact_quartiles, config.iqr_factor
    )
    return CurationResult(validated, fences)


def curate_with_fences(clean: DataFrame, fences: Fences) -> DataFrame:
    """Clip clean lines to the given fences and derive features. Supports streaming DataFrames."""
    return clip_measures(clean, literal_bounds(fences)).withColumns(feature_columns())


def _drop_rejected(validated: DataFrame) -> DataFrame:
    return validated.filter(isnull(REJECT_REASON)).drop(REJECT_REASON, COPY_COUNT)
