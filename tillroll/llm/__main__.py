"""Run one corpus query on a data folder: ``python -m tillroll.llm QUERY DATA_FOLDER OUTPUT``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillroll.catalog import get_doc_summary, get_module_queries
from tillroll.common.scratch import scratch_scope
from tillroll.common.session import build_session
from tillroll.llm import queries


def main(argv: Sequence[str] | None = None) -> None:
    """Write a query's whole result to a new Parquet table."""
    queries_by_name = get_module_queries(queries)
    parser = argparse.ArgumentParser(
        prog="tillroll.llm",
        description=get_doc_summary(main),
        epilog="\n".join(
            f"{name}\n    {get_doc_summary(query)}"
            for name, query in queries_by_name.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=queries_by_name, metavar="name", help="one of the queries below"
    )
    parser.add_argument("data_dir", help="the folder that holds the corpus tables")
    parser.add_argument("output", help="the table to write; it must not exist yet")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    with scratch_scope(spark):
        queries_by_name[args.name](spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
