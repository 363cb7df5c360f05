"""Date and time expressions, independent of the session time zone and parser policy."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat_ws,
    left,
    length,
    lit,
    regexp_replace,
    replace,
    substring,
    trunc,
    when,
)

# Accepted date formats. Year 0000 is rejected because it is not a valid calendar year.
_YEAR = r"(?!0000)\d{4}"
_MONTH_FIRST = rf"^(?:\d\d-\d\d-|\d\d?/\d\d?/){_YEAR}\z"  # MM-dd-yyyy or M/d/yyyy
_DASHED = rf"^(\d\d)-(\d\d)-({_YEAR})\z"  # MM-dd-yyyy or dd-MM-yyyy
_ISO = rf"^{_YEAR}-\d\d-\d\d\z"  # yyyy-MM-dd

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def parse_date(text: Column, iso_dates: bool = False) -> Column:
    """Parse ``01-09-2023`` or ``1/9/2023`` as 9 January; null for other formats or invalid dates.

    If ``iso_dates`` is true, ``2023-01-09`` is also accepted.
    """
    month_and_day = replace(left(text, length(text) - 5), lit("/"), lit("-"))
    year_first = when(
        text.rlike(_MONTH_FIRST), concat_ws("-", substring(text, -4, 4), month_and_day)
    )
    if iso_dates:
        year_first = year_first.when(text.rlike(_ISO), text)
    return year_first.try_cast("date")


def is_dashed(text: Column) -> Column:
    """Check whether text matches the ambiguous ``MM-dd-yyyy`` / ``dd-MM-yyyy`` format."""
    return text.rlike(_DASHED)


def parse_day_first(text: Column) -> Column:
    """Parse ``01-09-2023`` as 1 September; null for other formats or invalid dates."""
    return when(is_dashed(text), regexp_replace(text, _DASHED, "$3-$2-$1")).try_cast(
        "date"
    )


def month_start(column_name: str) -> Column:
    """Truncate a date or ``timestamp_ntz`` column to the first day of the month."""
    return trunc(col(column_name).cast("date"), "month")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed seconds, including fractions, between two ``timestamp_ntz`` values."""
    return (end - start).cast("decimal(20, 6)").cast("double")
