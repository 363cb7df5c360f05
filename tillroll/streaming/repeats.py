"""Streaming deduplication of repeated lines and recent re-uploads, with watermark-bounded state."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    pmod,
    timestamp_seconds,
    unix_millis,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from tillroll.common.frames import null_safe_join
from tillroll.common.scratch import (
    COMPACT_WRITE_OPTIONS,
    new_scratch_path,
    scratch_scope,
    materialise,
)
from tillroll.operators.duplicates import (
    COPY_COUNT,
    LINE_KEY,
    deduplicate_lines,
    line_key,
)
from tillroll.schema import FIELDS, ORIGIN, RAW_SCHEMA
from tillroll.sources.replay import replay_in_order
from tillroll.sources.stores import BatchTable
from tillroll.sources.tables import read_raw_lines
from tillroll.streaming.checkpoint import watermark_millis
from tillroll.streaming.runner import start

DEDUP_WINDOW = "24 hours"
NUM_SALT_BUCKETS = 256


def deduplicate_within_watermark(
    raw: DataFrame, watermark_delay: str = DEDUP_WINDOW
) -> DataFrame:
    """Deduplicate lines that land within ``watermark_delay`` of each other.

    The stream must be ordered by ``landed_at`` to within ``watermark_delay``: Spark drops older rows.
    Rows may carry a precomputed ``line_key`` instead of their fields.

    Streaming deduplication has no map-side combine, so the first stage salts each line's key into
    ``NUM_SALT_BUCKETS`` buckets; the second then sees at most that many copies of a line per batch.
    """
    salt = pmod(xxhash64("upload_id", "record_no"), lit(NUM_SALT_BUCKETS)).alias("salt")
    keyed_df = raw if LINE_KEY in raw.columns else raw.select("*", line_key())
    return (
        keyed_df.select("*", _watermark_timestamp().alias("clock"), salt)
        .withWatermark("clock", watermark_delay)
        .dropDuplicatesWithinWatermark([LINE_KEY, "salt"])
        .dropDuplicatesWithinWatermark([LINE_KEY])
        .select(raw.columns)
    )


def start_deduplication(
    raw: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that writes deduplicated rows and late rows to separate tables.

    A row is late if it landed more than a day before the latest row of an earlier batch. Its state
    may have been evicted by then, so it cannot be deduplicated and is written to ``late_lines``.

    Only a row's dedup key (its origin and line key) is shuffled to the state store.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        is_late = unix_millis(_watermark_timestamp()) <= watermark_millis(
            spark, output, batch_id
        )
        with scratch_scope(spark):
            materialised_df = materialise(batch_df, "batch", **COMPACT_WRITE_OPTIONS)
            dedup_keys_df = materialised_df.filter(isnotnull(LINE_KEY)).select(
                *ORIGIN, LINE_KEY
            )
            rows_df = materialised_df.filter(isnull(LINE_KEY)).drop(LINE_KEY)
            deduplicated_df = _select_rows_by_dedup_keys(rows_df, dedup_keys_df)
            late_df = rows_df.filter(is_late)
            _table(spark, output, "lines").append(batch_id, deduplicated_df)
            if not late_df.isEmpty():
                dropped_late_df = late_df.exceptAll(deduplicated_df.filter(is_late))
                _table(spark, output, "late_lines").append(batch_id, dropped_late_df)

    retained_keys_df = deduplicate_within_watermark(raw.select(*ORIGIN, line_key()))
    keys_and_rows_df = retained_keys_df.unionByName(
        raw.select(*ORIGIN, *FIELDS), allowMissingColumns=True
    )
    return start(
        keys_and_rows_df.writeStream.foreachBatch(write_batch), output, interval
    )


def _select_rows_by_dedup_keys(
    rows_df: DataFrame, dedup_keys_df: DataFrame
) -> DataFrame:
    """Return one row of the batch for each dedup key.

    Most origins have a dedup key for every row, so their rows need no shuffle. Line keys are compared
    only when several rows share an origin and some, but not all, of them passed deduplication.
    """
    flagged_df = rows_df.selectExpr(*ORIGIN, "false AS passed").union(
        dedup_keys_df.selectExpr(*ORIGIN, "true")
    )
    counts_df = flagged_df.groupBy(*ORIGIN).agg(
        expr("count_if(passed) AS tickets"), expr("count_if(NOT passed) AS claims")
    )
    origins_with_drops_df = materialise(
        counts_df.filter("tickets < claims").drop("claims"),
        "suppressed",
        **COMPACT_WRITE_OPTIONS,
    )
    ambiguous_df = null_safe_join(
        rows_df, origins_with_drops_df.filter("tickets > 0"), ORIGIN, "semi"
    )
    matched_df = null_safe_join(
        ambiguous_df.select("*", line_key()),
        dedup_keys_df,
        dedup_keys_df.columns,
        "semi",
    )
    unambiguous_df = null_safe_join(rows_df, origins_with_drops_df, ORIGIN, "anti")
    return (
        unambiguous_df
        if ambiguous_df.isEmpty()
        else unambiguous_df.union(matched_df.drop(LINE_KEY).distinct())
    )


def read_deduplicated_lines(spark: SparkSession, output: str) -> DataFrame:
    """Read the deduplicated rows written by ``start_deduplication``."""
    return _table(spark, output, "lines").read()


def read_late_lines(spark: SparkSession, output: str) -> DataFrame:
    """Read the late rows that ``start_deduplication`` excluded from the deduplicated output."""
    return _table(spark, output, "late_lines").read()


def _table(spark: SparkSession, output: str, name: str) -> BatchTable:
    return BatchTable(spark, f"{output}/{name}", RAW_SCHEMA)


def _watermark_timestamp() -> Column:
    """Convert ``landed_at`` to an event-time column for watermarking.

    Watermarks need a timezone-aware timestamp after 1970. Treating the time elapsed since year 0 as
    epoch seconds gives one in any time zone.
    """
    elapsed = col("landed_at") - lit("0000-01-01").cast("timestamp_ntz")
    return timestamp_seconds(elapsed.cast("decimal(20, 6)"))


def stream_dedup_within_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct line and its copy count after deduplication with a 24-hour watermark."""
    output = new_scratch_path(spark, "deduplicated")
    for stream_df in replay_in_order(read_raw_lines(spark, data_dir)):
        start_deduplication(stream_df, output).awaitTermination()
    distinct_lines_df = deduplicate_lines(read_deduplicated_lines(spark, output))
    return distinct_lines_df.withColumnRenamed(COPY_COUNT, "passed_count")
