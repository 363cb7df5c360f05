"""Exact deduplication of raw lines.

Lines are compared as uploaded, using null-safe string equality on every field. All operators are
aggregations, so duplicates are combined map-side and even a line uploaded a billion times is
shuffled only once per task.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    concat_ws,
    count,
    is_valid_utf8,
    isnull,
    split,
    struct,
    when,
)

from tillroll.common.frames import with_expensive_columns
from tillroll.common.sieves import split_by_key_frequency
from tillroll.functions.text import fingerprint
from tillroll.schema import FIELDS, ORIGIN

COPY_COUNT = "_copies"
LINE_KEY = "line_key"
# Number of duplicates of one line that a task can process without noticeable skew.
HOT_KEY_THRESHOLD = 10_000

_FINGERPRINT = "_fingerprint"
_SEPARATOR = "\x1f"


def line_key() -> Column:
    """Return the fingerprint that identifies a raw line, aliased as ``line_key``."""
    return fingerprint(FIELDS).alias(LINE_KEY)


def arrival_order() -> Column:
    """Return the arrival sort key: landing time, then upload ID, then record number."""
    return struct("landed_at", "upload_id", "record_no")


def deduplicate_lines(
    raw: DataFrame, fields: Sequence[str] = FIELDS, keep: Sequence[str] | None = None
) -> DataFrame:
    """Deduplicate on ``fields``, returning the ``keep`` fields (default all) and ``COPY_COUNT``."""
    keep = fields if keep is None else keep
    return _per_line(raw, fields, keep, {COPY_COUNT: count("*")})


def deduplicate_with_line_key(
    raw: DataFrame, keep: Sequence[str] = FIELDS
) -> DataFrame:
    """Like ``deduplicate_lines``, but add ``line_key`` so later runs can identify the same lines."""
    if set(FIELDS) <= set(keep):
        return deduplicate_lines(raw, keep=keep).select("*", line_key())
    return raw.groupBy(line_key(), *keep).agg(count("*").alias(COPY_COUNT))


def deduplicate_keep_first(raw: DataFrame, keep: Sequence[str] = FIELDS) -> DataFrame:
    """Return each line's earliest arrival, with its lineage, ``keep`` fields and ``COPY_COUNT``."""
    first_arrivals = _per_line(
        raw, FIELDS, keep, {"first": F.min(arrival_order()), COPY_COUNT: count("*")}
    )
    return first_arrivals.selectExpr(
        *(f"first.{name}" for name in ORIGIN), *keep, COPY_COUNT
    )


def get_first_arrivals(raw: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Like ``deduplicate_keep_first``, but with only ``landed_at`` as lineage, which avoids a sort."""
    first_arrivals = raw.groupBy(*_dedup_key_columns(FIELDS, keep)).agg(
        F.min("landed_at").alias("landed_at")
    )
    return first_arrivals.select("landed_at", *keep)


def cap_duplicates(raw: DataFrame) -> DataFrame:
    """Limit each line to at most ``HOT_KEY_THRESHOLD`` rows, always keeping its first occurrence."""
    other_rows, hot_key_rows = split_by_key_frequency(
        raw.select(*ORIGIN, *FIELDS), FIELDS, HOT_KEY_THRESHOLD
    )
    return other_rows.unionByName(deduplicate_keep_first(hot_key_rows).drop(COPY_COUNT))


def _per_line(
    raw: DataFrame,
    fields: Sequence[str],
    keep: Sequence[str],
    figures: Mapping[str, Column],
) -> DataFrame:
    """Group by ``fields``, returning the ``keep`` columns and the aggregates in ``figures``.

    A full line is grouped as one concatenated string, which uses half the memory of separate fields.
    A line that would not round-trip through concatenation and splitting is grouped as an array.
    """
    aggregates = [expr.alias(name) for name, expr in figures.items()]
    string_columns = {name for name, data_type in raw.dtypes if data_type == "string"}
    if not set(fields) <= set(keep) <= string_columns:
        return (
            raw.groupBy(*_dedup_key_columns(fields, keep))
            .agg(*aggregates)
            .drop(_FINGERPRINT)
        )

    string_key = concat_ws(_SEPARATOR, *keep)
    can_round_trip = ~concat(*keep).contains(_SEPARATOR) & is_valid_utf8(string_key)
    packed = raw.withColumn("_joined", when(can_round_trip, string_key))
    array_key = when(isnull("_joined"), array(*keep)).alias("_listed")
    lines = packed.groupBy("_joined", array_key).agg(*aggregates)
    values = coalesce("_listed", split("_joined", _SEPARATOR))
    unpack_exprs = (
        f"get(_values, {index}) AS `{name}`" for index, name in enumerate(keep)
    )
    return with_expensive_columns(lines, {"_values": values}).selectExpr(
        *unpack_exprs, *figures
    )


def _dedup_key_columns(
    fields: Sequence[str], keep: Sequence[str]
) -> list[Column | str]:
    """Return the grouping columns. Fields unused downstream are shuffled only as a fingerprint."""
    if set(fields) <= set(keep):
        return list(keep)
    return [fingerprint(fields).alias(_FINGERPRINT), *keep]
