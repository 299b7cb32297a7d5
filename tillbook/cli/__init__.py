"""Run a Tillbook job. Paths may be on any file system that Spark can access."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillbook.cli import credit, sales
from tillbook.cli.commands import SOURCE_ARG, CommandGroup, argument, show
from tillbook.plans.registry import named_queries
from tillbook.session import get_session
from tillbook.sources.versions import VersionedFolder

commands = CommandGroup()


@commands.add(
    SOURCE_ARG,
    argument(
        "name",
        choices=sorted(named_queries()),
        metavar="name",
        help="one of: %(choices)s",
    ),
    argument("--output", help="folder to publish the whole result in, as Parquet"),
)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a folder of input tables."""
    result_df = named_queries()[args.name](spark, args.source)
    show(
        VersionedFolder(spark, args.output).replace(result_df)
        if args.output
        else result_df
    )


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="tillbook", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for group in (sales.commands, credit.commands, commands):
        group.install(subparsers.add_parser)
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillbook").setLevel(logging.INFO)
    args.run(get_session(settings=dict(args.conf)), args)
