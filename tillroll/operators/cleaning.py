"""Validation rules and type conversion for raw order lines.

``judge`` parses each line once and records the first rule that it fails. Accepted lines, rejected
lines and all counts are derived by filtering and aggregating that result. The rules are
row-level, so they work on both batch and streaming DataFrames.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count_if, greatest, isnull, when

from tillroll.common.frames import with_expensive_columns
from tillroll.functions.dates import parse_date
from tillroll.functions.numbers import (
    parse_formatted_amount,
    parse_fraction,
    parse_number,
)
from tillroll.functions.text import normalise_nulls
from tillroll.operators.duplicates import (
    COPY_COUNT,
    get_first_arrivals,
    deduplicate_keep_first,
)
from tillroll.schema import DATES, FIELDS, MEASURES, REQUIRED_FIELDS

# Reject reasons, in rule evaluation order.
NULL_MEASURE = "null_measure"
BAD_MEASURE = "bad_measure"
BAD_DATE = "bad_date"
SHIP_BEFORE_ORDER = "ship_before_order"
REJECT_REASONS = (NULL_MEASURE, BAD_MEASURE, BAD_DATE, SHIP_BEFORE_ORDER)

# Internal columns start with an underscore, so they cannot collide with normalised column names.
REJECT_REASON = "_reject_reason"
PARSED_NAMES = {name: f"_parsed_{name}" for name in MEASURES + DATES}

# String parsers for each measure and date field. A parser returns null for invalid input.
Parsers = Mapping[str, Callable[[Column], Column]]
MEASURE_PARSERS = dict.fromkeys(MEASURES, parse_number)
DATE_PARSERS = dict.fromkeys(DATES, parse_date)
ISO_DATE_PARSERS = dict.fromkeys(DATES, partial(parse_date, iso_dates=True))
FORMATTED_NUMBER_PARSERS = {
    "sales": parse_formatted_amount,
    "quantity": parse_formatted_amount,
    "discount": parse_fraction,
    "profit": parse_formatted_amount,
}


def judge(lines: DataFrame, parsers: Parsers | None = None) -> DataFrame:
    """Validate lines, adding the ``PARSED_NAMES`` columns and ``REJECT_REASON`` (null if valid).

    ``parsers`` overrides the default parsers for the given fields.
    """
    parsers = {**MEASURE_PARSERS, **DATE_PARSERS, **(parsers or {})}
    parsed = with_expensive_columns(lines, parsed_columns(parsers))
    return parsed.withColumn(
        REJECT_REASON, coalesce(measure_reject_reason(), date_reject_reason())
    )


def parsed_columns(parsers: Parsers) -> dict[str, Column]:
    """Build each field's parse expression, keyed by its column name in ``PARSED_NAMES``."""
    return {PARSED_NAMES[name]: parse(col(name)) for name, parse in parsers.items()}


def measure_reject_reason() -> Column:
    """Return the reject reason for a line's raw and parsed measures, or null if they are valid."""
    is_missing = _any_null(normalise_nulls(name) for name in MEASURES)
    parse_failed = _any_null(PARSED_NAMES[name] for name in MEASURES)
    return when(parse_failed, when(is_missing, NULL_MEASURE).otherwise(BAD_MEASURE))


def date_reject_reason() -> Column:
    """Return the reject reason for a line's parsed dates, or null if they are valid."""
    order_date, ship_date = (col(PARSED_NAMES[name]) for name in DATES)
    parse_failed = _any_null([order_date, ship_date])
    return when(parse_failed, BAD_DATE).when(ship_date < order_date, SHIP_BEFORE_ORDER)


def apply_parsed_values(validated: DataFrame) -> DataFrame:
    """Replace raw values with their parsed values, and null placeholder strings with null."""
    string_columns = [
        name
        for name, data_type in validated.dtypes
        if data_type == "string" and name != REJECT_REASON
    ]
    normalised = {
        name: normalise_nulls(name)
        for name in string_columns
        if name not in PARSED_NAMES
    }
    parsed = {
        name: validated[parsed_name] for name, parsed_name in PARSED_NAMES.items()
    }
    return validated.withColumns(normalised | parsed).drop(*PARSED_NAMES.values())


def get_accepted_lines(validated: DataFrame) -> DataFrame:
    """Return the lines that pass validation, with typed values."""
    return apply_parsed_values(
        validated.filter(col(REJECT_REASON).isNull()).drop(REJECT_REASON, COPY_COUNT)
    )


def rejected(validated: DataFrame) -> DataFrame:
    """Return the lines that fail validation, exactly as uploaded, with their ``reject_reason``."""
    invalid = validated.filter(col(REJECT_REASON).isNotNull())
    return invalid.drop(COPY_COUNT, *PARSED_NAMES.values()).withColumnRenamed(
        REJECT_REASON, "reject_reason"
    )


def outcome_counts() -> list[Column]:
    """Build counts over validated lines: ``<reason>_lines`` per reason, and ``accepted_lines``."""
    reason = col(REJECT_REASON)
    return [
        *(count_if(reason == name).alias(f"{name}_lines") for name in REJECT_REASONS),
        count_if(reason.isNull()).alias("accepted_lines"),
    ]


def clean_lines(raw: DataFrame, keep: Sequence[str] = FIELDS) -> DataFrame:
    """Return deduplicated, valid, typed lines, each with the lineage of its first occurrence.

    Measures and dates are always returned; ``keep`` lists the other fields to include.
    """
    return get_accepted_lines(
        judge(deduplicate_keep_first(raw, with_required_fields(keep)))
    )


def get_clean_arrivals(raw: DataFrame) -> DataFrame:
    """Return the measures and dates of ``clean_lines``, with each line's earliest ``landed_at``."""
    return get_accepted_lines(judge(get_first_arrivals(raw, REQUIRED_FIELDS)))


def get_rejected_lines(raw: DataFrame) -> DataFrame:
    """Return deduplicated rejected lines with their reason and first occurrence's lineage.

    Validation runs before deduplication here, so only rejected lines are shuffled.
    """
    return deduplicate_keep_first(
        rejected(judge(raw)), [*FIELDS, "reject_reason"]
    ).drop(COPY_COUNT)


def with_required_fields(keep: Sequence[str]) -> list[str]:
    """Return ``keep`` followed by any other fields that validation requires."""
    return [*keep, *(name for name in REQUIRED_FIELDS if name not in keep)]


def _any_null(columns: Iterable[Column | str]) -> Column:
    """Check whether any column is null. On booleans, ``greatest`` acts as a logical OR."""
    return greatest(*map(isnull, columns))
