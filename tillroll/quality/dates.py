"""Detect and reparse uploads whose dash-separated dates are in day-first format.

Parsing such an upload month-first rejects lines dated after the 12th of a month. Worse, most of
the remaining lines silently reach the curated table with the wrong date.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, struct, when

from tillroll.common.frames import with_expensive_columns
from tillroll.common.scratch import materialise
from tillroll.functions.dates import is_dashed, parse_date, parse_day_first
from tillroll.operators.cleaning import get_accepted_lines, judge
from tillroll.operators.duplicates import deduplicate_keep_first
from tillroll.schema import DATES
from tillroll.sources.tables import read_raw_lines

# With no month-first-only dates, two day-first-only dates meet this threshold but one does not.
MIN_ODDS = 3.0


def compute_day_first_evidence(raw_df: DataFrame) -> DataFrame:
    """Per upload, count dashed dates by valid format and ship-before-order lines under each."""
    candidate_columns = {f"{name}_readings": _readings(col(name)) for name in DATES}
    order_date, ship_date = map(col, candidate_columns)

    def count_dates(kind: str) -> Column:
        return (
            count_if(_kind(order_date) == kind) + count_if(_kind(ship_date) == kind)
        ).alias(kind)

    def prefer_day_first(candidates: Column) -> Column:
        return coalesce(candidates["day_first"], candidates["month_first"])

    return (
        with_expensive_columns(raw_df, candidate_columns)
        .groupBy("upload_id")
        .agg(
            count_dates("month_first_only"),
            count_dates("day_first_only"),
            count_dates("ambiguous_values"),
            count_if(ship_date["month_first"] < order_date["month_first"]).alias(
                "inverted_lines"
            ),
            count_if(prefer_day_first(ship_date) < prefer_day_first(order_date)).alias(
                "inverted_if_day_first"
            ),
        )
        .withColumn("looks_day_first", col("day_first_only") > col("month_first_only"))
    )


def read_day_first(raw_df: DataFrame, min_odds: float = MIN_ODDS) -> DataFrame:
    """Return the clean lines of day-first uploads, with dashed dates parsed day-first.

    An upload qualifies if its ratio of day-first-only to month-first-only dates is at least
    ``min_odds``, with add-one smoothing on both counts to tolerate a typo.
    ``usual_outcome`` is each line's result under default parsing: 'rejected', 'misdated' or 'same'.
    """
    is_day_first = col("day_first_only") + 1 >= min_odds * (col("month_first_only") + 1)
    uploads_df = materialise(
        compute_day_first_evidence(raw_df).filter(is_day_first).select("upload_id"),
        "day-first",
    )
    lines_df = deduplicate_keep_first(raw_df.join(uploads_df, "upload_id", "left_semi"))

    default_dates = {f"usual_{name}": parse_date(col(name)) for name in DATES}
    parsers = dict.fromkeys(DATES, _parse_preferring_day_first)
    clean_df = get_accepted_lines(judge(lines_df.withColumns(default_dates), parsers))

    default_order_date, default_ship_date = map(col, default_dates)
    outcome = (
        when(
            (default_order_date == col("order_date"))
            & (default_ship_date == col("ship_date")),
            "same",
        )
        .when(default_order_date <= default_ship_date, "misdated")
        .otherwise("rejected")
    )
    return clean_df.withColumn("usual_outcome", outcome).drop(*default_dates)


def _readings(text: Column) -> Column:
    return struct(
        is_dashed(text).alias("is_dashed"),
        parse_date(text).alias("month_first"),
        parse_day_first(text).alias("day_first"),
    )


def _kind(candidates: Column) -> Column:
    """Classify a ``_readings`` struct by day/month order; return null if it gives no evidence."""
    month_first = candidates["month_first"]
    day_first = candidates["day_first"]
    return (
        when(month_first != day_first, "ambiguous_values")
        .when(month_first.isNull() & day_first.isNotNull(), "day_first_only")
        .when(
            candidates["is_dashed"] & month_first.isNotNull() & day_first.isNull(),
            "month_first_only",
        )
    )


def _parse_preferring_day_first(text: Column) -> Column:
    return coalesce(parse_day_first(text), parse_date(text))


def day_first_date_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each upload's evidence of day-first dates and the effect of parsing them that way."""
    return compute_day_first_evidence(read_raw_lines(spark, data_dir))


def reread_day_first_uploads(
    spark: SparkSession, data_dir: str, min_odds: float = MIN_ODDS
) -> DataFrame:
    """Reparse day-first uploads and flag the lines that default parsing gets wrong."""
    return read_day_first(read_raw_lines(spark, data_dir), min_odds)
