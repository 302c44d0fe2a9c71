"""Command-line interface with one subcommand per job, for scheduled or manual runs. A failed job exits non-zero."""

import logging
from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Iterable, Sequence

from pyspark.sql import SparkSession

from hailway.cli import analyses, batches, streams
from hailway.cli.arguments import argument_definitions
from hailway.jobs.reports import REPORTS
from hailway.queries.index import all_queries
from hailway.session import build_session

COMMANDS = batches.COMMANDS | streams.COMMANDS | analyses.COMMANDS


def build_parser() -> ArgumentParser:
    """Build the CLI parser. Each subcommand is named after its function and uses the docstring as help text."""
    definitions = argument_definitions()
    parser = ArgumentParser(
        prog="hailway", description="Taxi trip and weather jobs on Apache Spark."
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job, arg_names in COMMANDS.items():
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for name in arg_names:
            subparser.add_argument(name, **definitions[name])
    _add_query_descriptions(subparsers.choices["query"], all_queries())
    _add_query_descriptions(subparsers.choices["report"], REPORTS)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command, using ``spark`` if provided, and return its exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("hailway").setLevel(logging.INFO)
    if spark is None:
        # Use the Hive metastore so that lake tables persist after this process exits.
        settings = {"spark.sql.catalogImplementation": "hive"} if "lake" in args else {}
        spark = build_session(
            settings | dict(setting.split("=", 1) for setting in args.conf)
        )
    return args.job(spark, args) or 0


def _add_query_descriptions(
    subparser: ArgumentParser, query_names: Iterable[str]
) -> None:
    queries = all_queries()
    subparser.formatter_class = RawDescriptionHelpFormatter
    subparser.epilog = "\n".join(
        f"{name:30}{queries[name].__doc__}" for name in query_names
    )
