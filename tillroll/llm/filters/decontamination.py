"""Detect and remove benchmark contamination in training documents.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased.
If the benchmark items fit in one suffix automaton, each task scans its documents with it and no
shuffle is needed. A larger benchmark is sharded across multiple automata, and only candidate
passages are shuffled to them (see ``item_shards``). Both strategies give the same results.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, sha2, unhex

from tillroll.common.scratch import materialise
from tillroll.llm.common.bloom import bloom_join
from tillroll.llm.common.slices import (
    apply_sliced_udf,
    sanitise_text,
    temp_column_name,
    with_struct_fields,
)
from tillroll.llm.filters.item_scanner import SCAN_RESULT_SCHEMA, ItemScanner
from tillroll.llm.filters.item_shards import item_pieces, shard_count, find_sharded_hits


@dataclass(frozen=True)
class DecontaminationConfig:
    """Overlap thresholds and sharding limits for decontamination.

    A document word is a *hit* if it is part of a match with ``window`` consecutive words of an item,
    or with an entire shorter item. A document is *contaminated* if its hit ratio is at least
    ``coverage``. Each automaton holds about ``words_per_automaton`` item words. When the benchmark
    is sharded, each task matches about ``bytes_per_task`` of passages against one automaton.
    """

    window: int = 13
    coverage: Fraction = Fraction(1, 20)
    words_per_automaton: int = 200_000
    bytes_per_task: int = 16 << 20


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Annotate each document with its overlap with ``items`` (columns ``item_id`` and ``text``).

    Adds ``n_words``, ``n_hit``, ``hit_spans`` (zero-based word positions, end-exclusive),
    ``item_ids`` (distinct, sorted strings) and ``contaminated``. Documents with null text or no
    words are never contaminated, and such items match nothing. An item with a null ID produces hits
    but is omitted from ``item_ids``. Duplicate items count once, and duplicate documents get the
    same result.
    """
    scanned_df, result_col = _scan_documents(docs, items, config)
    scan_result = col(result_col).withField(
        "contaminated", _is_contaminated(col(result_col), config)
    )
    return with_struct_fields(scanned_df, scan_result.dropFields("cut_text")).drop(
        result_col
    )


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Drop contaminated rows and remove any hit spans from the ``text`` of the remaining rows.

    Rows without hits are returned unchanged, including those with null text.
    """
    scanned_df, result_col = _scan_documents(docs, items, config)
    uncontaminated_df = scanned_df.filter(~_is_contaminated(col(result_col), config))
    return uncontaminated_df.withColumn(
        "text", coalesce(col(result_col)["cut_text"], "text")
    ).drop(result_col)


def _is_contaminated(scan_result: Column, config: DecontaminationConfig) -> Column:
    threshold = config.coverage
    n_hit = scan_result["n_hit"]
    return (n_hit > 0) & (
        n_hit * threshold.denominator >= scan_result["n_words"] * threshold.numerator
    )


def _scan_documents(
    docs: DataFrame, items: DataFrame, config: DecontaminationConfig
) -> tuple[DataFrame, str]:
    """Return the documents with an added struct column of scan results, and that column's name."""
    result_col, digest_col, hits_col = (temp_column_name() for _ in range(3))
    chunks = item_pieces(items, config.window, config.words_per_automaton)
    n_shards = shard_count(chunks, config.words_per_automaton)
    if n_shards <= 1:
        scanner = ItemScanner(chunks.select("item_id", "text").collect(), config.window)
        return (
            docs.withColumn(
                result_col,
                apply_sliced_udf(scanner.scan, SCAN_RESULT_SCHEMA, sanitise_text()),
            ),
            result_col,
        )

    keyed_df = docs.withColumn(digest_col, unhex(sha2(sanitise_text(), 256)))
    texts = keyed_df.select(
        col(digest_col).alias("digest"), sanitise_text().alias("text")
    )
    hits = find_sharded_hits(
        texts, chunks, n_shards, config.window, config.bytes_per_task
    )
    joined_df = bloom_join(
        keyed_df,
        materialise(hits.toDF(digest_col, hits_col), "benchmark-hits"),
        digest_col,
        "left",
    )
    scan_result = apply_sliced_udf(
        ItemScanner([], config.window).scan,
        SCAN_RESULT_SCHEMA,
        sanitise_text(),
        col(hits_col),
    )
    return (
        joined_df.withColumn(result_col, scan_result).drop(digest_col, hits_col),
        result_col,
    )
