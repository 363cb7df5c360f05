"""Handlers for the CLI subcommands."""

import logging
from argparse import Namespace
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillroll.catalog import discover_queries
from tillroll.common.frames import create_small_df
from tillroll.common.session import batched_file_listing
from tillroll.operators.cleaning import FORMATTED_NUMBER_PARSERS, ISO_DATE_PARSERS
from tillroll.operators.curation import CurationResult, CurationConfig
from tillroll.plans import stored_fences
from tillroll.plans.corrections import apply_corrections, rebuild_current_lines
from tillroll.plans.curate_lines import curate_table
from tillroll.plans.curate_uploads import curate_folder
from tillroll.plans.dashboard import refresh_dashboard
from tillroll.plans.publish import define_report_views, publish_table
from tillroll.plans.quarantine import recover_lines, split_lines
from tillroll.plans.rebuild import rebuild_table
from tillroll.plans.run_log import read_run_log, record_run
from tillroll.plans.star_schema import write_star_schema
from tillroll.plans.validated_uploads import curate_valid_files
from tillroll.plans.withdrawals import RevocableStore
from tillroll.quality.labels import with_standard_labels
from tillroll.sources.sinks import replace_table, write_export
from tillroll.sources.tables import read_lines, stream_polls, stream_raw_lines
from tillroll.sources.upload_folder import stream_files
from tillroll.streaming.curation import start_curation, start_dashboard_totals
from tillroll.streaming.ingest import start_ingest
from tillroll.streaming.reject_counts import start_reject_counts
from tillroll.streaming.repeats import start_deduplication
from tillroll.streaming.run_status import start_run_status

log = logging.getLogger(__name__)


class StreamJob(NamedTuple):
    """The source reader and start function of a streaming job."""

    read: Callable[..., DataFrame]
    start: Callable[..., StreamingQuery]
    needs_fences: bool = False


STREAM_JOBS = {
    "ingest": StreamJob(stream_files, start_ingest),
    "curate": StreamJob(stream_raw_lines, start_curation, needs_fences=True),
    "totals": StreamJob(stream_raw_lines, start_dashboard_totals, needs_fences=True),
    "deduplicate": StreamJob(stream_raw_lines, start_deduplication),
    "reject-counts": StreamJob(stream_raw_lines, start_reject_counts),
    "run-status": StreamJob(stream_polls, start_run_status),
}


def curate_uploads(spark: SparkSession, args: Namespace) -> None:
    """Curate a directory of CSV uploads with the same schema and overwrite the dashboard CSV."""
    job = partial(
        curate_folder,
        spark,
        args.source,
        single_file=args.single_file,
        encoding=args.encoding,
        multiline=args.multiline,
    )
    _run_curation_job(spark, args, job)


def curate_valid_uploads(spark: SparkSession, args: Namespace) -> None:
    """Reject invalid files in a directory and curate the rest, matching columns by name."""
    job = partial(
        curate_valid_files,
        spark,
        args.source,
        encoding=args.encoding,
        fixed_schema=args.fixed_schema,
        contributions=args.contributions,
    )
    _run_curation_job(spark, args, job)


def curate_lines(spark: SparkSession, args: Namespace) -> None:
    """Curate a table of raw order lines."""
    _run_curation_job(
        spark, args, partial(curate_table, read_lines(spark, args.source))
    )


def rebuild(spark: SparkSession, args: Namespace) -> None:
    """Rebuild a curated table from raw order lines and show changes since the previous rebuild."""
    changes_df = rebuild_table(
        read_lines(spark, args.source), args.output, _build_rules(args)
    )
    changes_df.orderBy("order_year", ascending=False).show()


def store_fences(spark: SparkSession, args: Namespace) -> None:
    """Compute and store IQR fences from raw order lines so streaming jobs can clip outliers."""
    stored_fences.store_fences(
        read_lines(spark, args.source), args.output, _build_rules(args)
    ).show()


def export(spark: SparkSession, args: Namespace) -> None:
    """Export a curated table as the dashboard CSV."""
    write_export(
        read_lines(spark, args.source), args.output, single_file=args.single_file
    )


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish a curated table and its distribution views to the catalog for SQL users."""
    publish_table(read_lines(spark, args.source), args.output, args.table)
    log.info("views: %s", ", ".join(define_report_views(spark, args.table).values()))


def star_schema(spark: SparkSession, args: Namespace) -> None:
    """Split a curated table into a fact table and customer, product, location and date dimensions."""
    write_star_schema(read_lines(spark, args.source), args.output)


def dashboard(spark: SparkSession, args: Namespace) -> None:
    """Build the dashboard tables from a curated table."""
    curated_df = spark.read.parquet(args.source)
    if args.standard_labels:
        curated_df = with_standard_labels(curated_df)
    refresh_dashboard(curated_df, args.output, args.only)


def quarantine(spark: SparkSession, args: Namespace) -> None:
    """Split a table of raw order lines into accepted and quarantined lines."""
    split_lines(read_lines(spark, args.source), args.output)


def recover(spark: SparkSession, args: Namespace) -> None:
    """Recover quarantined lines that were rejected only for their date or number format."""
    date_parsers = ISO_DATE_PARSERS if args.iso_dates else {}
    number_parsers = FORMATTED_NUMBER_PARSERS if args.formatted_numbers else {}
    recovered_df = recover_lines(
        spark, args.source, args.output, date_parsers | number_parsers
    )
    log.info("recovered %d lines", recovered_df.count())


def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge a batch of raw order lines into a store of clean lines and apply its corrections."""
    store = RevocableStore(spark, args.output)
    store.merge(args.batch_id, read_lines(spark, args.source))
    apply_corrections(
        store.lines.added_by(args.batch_id), f"{args.output}/current", args.batch_id
    )
    store.ledger.added_by(args.batch_id).show()


def withdraw(spark: SparkSession, args: Namespace) -> None:
    """Remove uploads from a store, keeping lines that also appear in other uploads."""
    store = RevocableStore(spark, args.store)
    store.withdraw(
        create_small_df(
            spark, [(upload_id,) for upload_id in args.upload_id], "upload_id bigint"
        )
    )
    rebuild_current_lines(store.lines.read(), f"{args.store}/current")


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that updates a table from new files in a directory."""
    job = STREAM_JOBS[args.job]
    job_kwargs = (
        {"fences": stored_fences.read_fences(spark, args.fences)}
        if job.needs_fences
        else {}
    )
    read_options = {"maxBytesPerTrigger": args.batch_bytes} if args.batch_bytes else {}
    with batched_file_listing(spark):
        stream_df = job.read(spark, args.source, **read_options)
        job.start(
            stream_df, output=args.output, interval=args.interval, **job_kwargs
        ).awaitTermination()


def status(spark: SparkSession, args: Namespace) -> None:
    """Show a run's status and per-step results."""
    runs_df = read_run_log(spark, args.run_log)
    runs_df.filter(runs_df.run_id == args.run_id).orderBy("step_no").show(
        truncate=False
    )


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a data directory and show its first rows or write the full result."""
    result_df = discover_queries()[args.name](spark, args.source)
    if args.output:
        replace_table(result_df, args.output)
    else:
        result_df.show(truncate=40)


def _build_rules(args: Namespace) -> CurationConfig:
    return CurationConfig(args.quartiles == "exact", args.iqr_factor, args.iso_dates)


def _run_curation_job(
    spark: SparkSession,
    args: Namespace,
    job: Callable[[str, CurationConfig], CurationResult],
) -> None:
    """Run a job with its output path and config, recording it in the run log if one is given."""
    run_job = partial(job, args.output, _build_rules(args))
    if args.run_log:
        log.info("run id: %s", args.run_id)
        record_run(spark, args.run_log, args.run_id, run_job)
    else:
        run_job()
