"""Parsing a command line and running its command."""

import logging
import uuid
from argparse import ArgumentParser, BooleanOptionalAction, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from tillroll.catalog import discover_queries, get_doc_summary
from tillroll.cli import commands
from tillroll.common.filesystem import OverlapError, require_disjoint_paths
from tillroll.common.scratch import scratch_scope
from tillroll.common.session import build_session
from tillroll.operators.fences import IQR_FACTOR
from tillroll.plans.dashboard import REPORTS
from tillroll.plans.publish import DEFAULT_TABLE
from tillroll.schema import UPLOAD_ENCODING, SchemaError


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillroll").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        if getattr(args, "output", None):
            require_disjoint_paths(spark, args.source, args.output)
        with scratch_scope(spark):
            args.run(spark, args)
    except (SchemaError, OverlapError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def build_parser() -> ArgumentParser:
    """The parser of all commands. A command is named after its function in ``commands``."""
    parser = ArgumentParser(
        prog="tillroll", description="Curate and analyse retail order lines."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, *option_groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        name = run.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=get_doc_summary(run), description=get_doc_summary(run)
        )
        subparser.set_defaults(run=run)
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    by_position = command(
        commands.curate_uploads, _paths, _rules, _run_log, _encoding, _csv
    )
    by_position.set_defaults(quartiles="approximate")
    by_position.add_argument(
        "--multiline",
        action=BooleanOptionalAction,
        default=True,
        help="whether records may span lines; large files are read faster if not",
    )
    by_name = command(
        commands.curate_valid_uploads, _paths, _rules, _run_log, _encoding
    )
    by_name.add_argument(
        "--fixed-schema",
        action="store_true",
        help="put all added columns into one, extras",
    )
    by_name.add_argument(
        "--contributions",
        action="store_true",
        help="also write what each file contributed",
    )
    command(commands.curate_lines, _paths, _rules, _run_log)
    command(commands.rebuild, _paths, _rules)
    command(commands.store_fences, _paths, _rules)
    command(commands.export, _paths, _csv)
    command(commands.publish, _paths).add_argument("--table", default=DEFAULT_TABLE)
    command(commands.star_schema, _paths)
    command(commands.dashboard, _paths, _reports)
    command(commands.quarantine, _paths)
    command(commands.recover, _paths, _iso_dates).add_argument(
        "--formatted-numbers",
        action="store_true",
        help="accept $1,234, (14.20) and 20%% as well",
    )
    command(commands.merge, _paths).add_argument("--batch-id", required=True)
    withdraw = command(commands.withdraw)
    withdraw.add_argument("store", help="the output of merge")
    withdraw.add_argument("upload_id", type=int, nargs="+")
    command(commands.stream, _stream_jobs)
    status = command(commands.status)
    status.add_argument("run_log")
    status.add_argument("run_id")
    command(commands.query, _named_query)
    return parser


def _paths(parser: ArgumentParser) -> None:
    parser.add_argument("source", help="the folder or table to read")
    parser.add_argument("output", help="the folder or table to write")


def _rules(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--quartiles", choices=("exact", "approximate"), default="exact"
    )
    parser.add_argument("--iqr-factor", type=float, default=IQR_FACTOR)
    _iso_dates(parser)


def _iso_dates(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--iso-dates", action="store_true", help="accept yyyy-MM-dd as well"
    )


def _run_log(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--run-log", help="a table in which to record the run's state and steps"
    )
    parser.add_argument(
        "--run-id", default=uuid.uuid4().hex, help="the run's name in that table"
    )


def _encoding(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--encoding", choices=(UPLOAD_ENCODING, "UTF-8"), default=UPLOAD_ENCODING
    )


def _csv(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--single-file", action="store_true", help="write one file, with one task"
    )


def _reports(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--only",
        nargs="+",
        choices=REPORTS,
        default=REPORTS,
        metavar="report",
        help="%(choices)s",
    )
    parser.add_argument(
        "--standard-labels",
        action="store_true",
        help="merge labels that differ only in case, blanks or encoding",
    )


def _stream_jobs(parser: ArgumentParser) -> None:
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in commands.STREAM_JOBS.items():
        subparser = subparsers.add_parser(name, help=get_doc_summary(job.start))
        _paths(subparser)
        subparser.add_argument(
            "--interval", help="keep running, such as every '30 seconds'"
        )
        subparser.add_argument(
            "--batch-bytes", help="how many bytes a batch takes at most"
        )
        if job.needs_fences:
            subparser.add_argument(
                "--fences", required=True, help="a table from store-fences"
            )


def _named_query(parser: ArgumentParser) -> None:
    queries = dict(sorted(discover_queries().items()))
    parser.formatter_class = RawDescriptionHelpFormatter
    parser.epilog = "\n".join(
        f"{name}\n    {get_doc_summary(query)}" for name, query in queries.items()
    )
    parser.add_argument(
        "name", choices=queries, metavar="name", help="one of the queries below"
    )
    parser.add_argument("source", help="the folder that holds the input tables")
    parser.add_argument("--output", help="replace this Parquet table with the result")
