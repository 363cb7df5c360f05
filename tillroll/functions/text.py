"""Column expressions for raw text fields."""

import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    encode,
    expr,
    sha2,
    translate,
    try_validate_utf8,
    unhex,
    when,
)

# Strings that exports use for missing values. Matching is case- and whitespace-sensitive.
NULL_TOKENS = ("", "NULL", "null", "N/A", "n/a", "NA", "na", "NaN", "nan")


def is_null_token(column_name: str) -> Column:
    """Check whether the column's value is in ``NULL_TOKENS``; null for null input."""
    return expr(_null_token_sql(column_name))


def normalise_nulls(column_name: str) -> Column:
    """Replace null tokens in the column with null."""
    return expr(f"if({_null_token_sql(column_name)}, NULL, `{column_name}`)")


def fingerprint(column_names: Sequence[str]) -> Column:
    """Compute a null-safe, 32-byte SHA-256 digest of the given string columns.

    The separator and null sentinel are bytes that never occur in UTF-8, so distinct rows
    always produce distinct hash inputs.
    """
    columns_sql = ", ".join(
        f"coalesce(`{name}`, string(X'FE'))" for name in column_names
    )
    return unhex(sha2(expr(f"concat_ws(string(X'FF'), {columns_sql})"), 256))


def shape(text: Column) -> Column:
    """Mask ASCII digits as ``9`` and ASCII letters as ``a``, to group values by format."""
    replacements = "9" * len(string.digits) + "a" * len(string.ascii_letters)
    return translate(text, string.digits + string.ascii_letters, replacements)


def fix_mojibake(text: Column) -> Column:
    """Repair UTF-8 misdecoded as Latin-1, where é appears as Ã©. Other text is unchanged."""
    original_bytes = when(~text.rlike(r"[^\x00-\xff]"), encode(text, "ISO-8859-1"))
    return coalesce(try_validate_utf8(original_bytes.cast("string")), text)


def _null_token_sql(column_name: str) -> str:
    # Using IN or array_contains on every column generates more code than the JVM can compile.
    return f"find_in_set(`{column_name}`, '{','.join(NULL_TOKENS)}') > 0"
