"""Remove lines repeated across many documents, such as licences, menus and footers.

The first pass hashes every long line into two Bloom filters, tracking hashes seen at least once
and at least twice. Only candidate lines that pass the second filter are shuffled, as SHA-256
digests, to compute exact document frequencies and choose which document keeps each line. Only the
affected documents are then joined with the positions of the lines to drop.
"""

import string
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    array_size,
    array_sort,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    flatten,
    length,
    lit,
    lower,
    octet_length,
    posexplode_outer,
    sha2,
    size,
    split,
    struct,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from tillroll.common.frames import with_expensive_columns
from tillroll.common.scratch import materialise
from tillroll.llm.common.bloom import MAX_BYTES, build_bloom_filter, bloom_join
from tillroll.llm.common.slices import sanitise_text, temp_column_name


@dataclass(frozen=True)
class LineDedupConfig:
    """Line deduplication settings, including the size limit for each of the two Bloom filters.

    A line's *key* is the line with ASCII whitespace trimmed and A-Z lowercased. If a key has at
    least ``min_length`` code points and occurs in at least ``min_documents`` documents, its lines
    are dropped from all but the ``first`` or ``last`` of those documents by ``doc_id``.
    """

    min_length: int = 40
    min_documents: int = 5
    keep: Literal["first", "last"] = "last"
    filter_bytes: int = MAX_BYTES


def drop_repeated_lines(
    docs: DataFrame, config: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Remove repeated lines from each row's ``text``, and add ``n_lines`` and ``n_dropped``.

    Lines are split on line feeds, and ``n_lines`` is the count before removal. Null or empty text
    counts as one empty line. Text is unchanged if no lines are dropped, and empty if all are.
    Rows with the same ``doc_id`` count as one document. Rows with a null id do not count towards
    document frequency, and always have lines repeated across other documents removed.
    """
    key_col = temp_column_name()
    positions_col = temp_column_name()
    lines_to_drop = materialise(
        _find_lines_to_drop(docs, config).toDF(key_col, positions_col), "lost-lines"
    )
    joined = bloom_join(
        docs.withColumn(key_col, _row_key()), lines_to_drop, key_col, "left"
    )
    return joined.withColumns(
        {
            "n_lines": _line_count(),
            "n_dropped": coalesce(array_size(positions_col), lit(0)).cast("long"),
            "text": when(col(positions_col).isNull(), col("text")).otherwise(
                _remove_lines_at(col(positions_col))
            ),
        }
    ).drop(key_col, positions_col)


def _find_lines_to_drop(docs: DataFrame, config: LineDedupConfig) -> DataFrame:
    """Return each affected row's key with the sorted, distinct positions of the lines to drop."""
    lines = docs.select(_row_key().alias("row"), _lines().alias("lines"))
    lines = lines.select("row", posexplode_outer("lines").alias("position", "line"))
    stripped = btrim("line", lit(string.whitespace))
    keyed_lines = with_expensive_columns(
        lines.filter(length(stripped) >= config.min_length),
        {"key": _lower_ascii(stripped)},
    )
    n_lines = docs.agg(F.sum(_line_count())).first()[0] or 0
    filter_mode = "twice" if config.min_documents > 1 else "once"
    bloom_filter = build_bloom_filter(
        keyed_lines, xxhash64("key"), n_lines, filter_mode, config.filter_bytes
    )

    digest = unhex(sha2("key", 256)).alias("digest")
    candidates = keyed_lines.filter(bloom_filter.may_hold(xxhash64("key"))).select(
        "row", "position", digest
    )
    candidates = materialise(candidates, "suspected-lines")
    keep_agg = {"first": F.min, "last": F.max}[config.keep]
    docs_by_digest = (
        candidates.select("digest", "row.doc_id").distinct().groupBy("digest")
    )
    repeated = docs_by_digest.agg(
        count("doc_id").alias("holders"), keep_agg("doc_id").alias("keeper")
    )
    repeated = materialise(
        repeated.filter(col("holders") >= config.min_documents), "repeated-lines"
    )

    lines_to_drop = candidates.join(repeated, "digest").filter(
        "row.doc_id IS DISTINCT FROM keeper"
    )
    return lines_to_drop.groupBy("row").agg(array_sort(collect_set("position")))


def _row_key() -> Column:
    """Build a join key from the id and text hash, to distinguish rows with duplicate or null ids."""
    return struct("doc_id", xxhash64("text").alias("version"))


def _lines() -> Column:
    return split(sanitise_text(), "\n")


def _line_count() -> Column:
    return size(_lines()).cast("long")


def _lower_ascii(text: Column) -> Column:
    """Lowercase only A-Z, using the much faster ``lower`` when the text is pure ASCII."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def _remove_lines_at(positions: Column) -> Column:
    """Remove the lines at the given ascending positions by joining the slices between them."""

    def slice_remaining(lines: Column) -> Column:
        lower_bounds = array_prepend(positions, -1)
        upper_bounds = array_append(positions, size(lines))
        return zip_with(
            lower_bounds,
            upper_bounds,
            lambda lo, hi: F.slice(lines, lo + 2, hi - lo - 1),
        )

    # Wrap the lines in a single-element array so the text is split once, not once per slice.
    return array_join(flatten(transform(array(_lines()), slice_remaining)[0]), "\n")
