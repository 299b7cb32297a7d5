"""Publish the result of a named corpus query: ``python -m tillbook.llm QUERY SOURCE OUTPUT``."""

from argparse import ArgumentParser

from tillbook.cli.commands import CONF_ARG, OUTPUT_ARG, SOURCE_ARG
from tillbook.llm.queries import NAMED_QUERIES
from tillbook.session import get_session
from tillbook.sources.versions import VersionedFolder


def main(argv: list[str] | None = None) -> None:
    parser = ArgumentParser(
        prog="python -m tillbook.llm",
        description="Publish the result of a corpus query.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in NAMED_QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.set_defaults(query=query)
        for add_argument in (SOURCE_ARG, OUTPUT_ARG, CONF_ARG):
            add_argument(subparser)
    args = parser.parse_args(argv)

    spark = get_session(settings=dict(args.conf))
    output = VersionedFolder(spark, args.output)
    output.replace(args.query(spark, args.source))
    print(output.current().path())


if __name__ == "__main__":
    main()
