"""Column expressions for numeric measures."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    nanvl,
    regexp_replace,
    replace,
    when,
)

# Spreadsheet number formats: $1,234.50, -1 200, (14.20) for a negative amount, and 20%.
_UNSIGNED = r"[$£€]?(?:[1-9]\d{0,2}(?:[, ]\d{3})++|\d+)(?:\.\d+)?"
_AMOUNT = rf"^(?:-?{_UNSIGNED}|\({_UNSIGNED}\))\z"
_PERCENTAGE = r"^-?\d+(?:\.\d+)?%\z"


def parse_number(text: Column) -> Column:
    """Parse a double. Invalid text and NaN become null, -0.0 becomes 0.0; infinities are kept."""
    return nanvl(text.try_cast("double"), lit(None)) + 0.0


def parse_formatted_amount(text: Column) -> Column:
    """Like ``parse_number``, but also accept currency symbols, digit grouping and parentheses.

    A comma that is not a thousands separator, as in ``12,5``, is ambiguous and yields null.
    """
    unformatted = regexp_replace(replace(text, lit("("), lit("-")), r"[^-.\d]", "")
    return parse_number(when(text.rlike(_AMOUNT), unformatted).otherwise(text))


def parse_fraction(text: Column) -> Column:
    """Like ``parse_number``, but also accept percentages: ``20%`` becomes 0.2."""
    scientific_notation = replace(text, lit("%"), lit("e-2"))
    return parse_number(
        when(text.rlike(_PERCENTAGE), scientific_notation).otherwise(text)
    )


def is_finite(value: Column) -> Column:
    """Check whether a value is neither infinite nor NaN."""
    return F.abs(value) < math.inf


def is_out_of_bounds(value: Column, lower: Column, upper: Column) -> Column:
    """Check whether a value is strictly outside the bounds; false if the bounds are null."""
    return coalesce((value < lower) | (value > upper), lit(False))


def clip(value: Column, lower: Column, upper: Column) -> Column:
    """Clip a value to ``[lower, upper]``. Null bounds are ignored and null values stay null."""
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def magnitude(column_name: str) -> Column:
    """Bucket absolute values on a log scale, in steps of about one percent; null for 0."""
    return expr(f"rint(ln(abs({column_name})) * 100)")


def round_for_ranking(total: Column | str) -> Column:
    """Round a sum of doubles so that summation order cannot break ties in a ranking."""
    return F.round(total, 6)
