"""Command registration helpers and shared CLI arguments."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession

MAX_DISPLAY_ROWS = 60

Argument = Callable[[ArgumentParser], object]
Command = Callable[[SparkSession, Namespace], None]


def argument(name: str, **options: Any) -> Argument:
    """Return a deferred ``add_argument`` call that can be reused across commands."""
    return lambda parser: parser.add_argument(name, **options)


def setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


SOURCE_ARG = argument(
    "source", help="folder of input tables, each named <table>.parquet"
)
OUTPUT_ARG = argument("output", help="folder to publish in")
EVERY_ARG = argument(
    "--every",
    help="keep running at this interval, such as '1 minute' (default: stop when caught up)",
)
CONF_ARG = argument(
    "--conf",
    type=setting,
    action="append",
    default=[],
    metavar="KEY=VALUE",
    help="a Spark setting",
)


class CommandGroup:
    """A registry of subcommands. Each takes its name from its function and its help text from the docstring."""

    def __init__(self):
        self._arguments: dict[Command, tuple[Argument, ...]] = {}

    def add(self, *arguments: Argument) -> Callable[[Command], Command]:
        def register(command: Command) -> Command:
            self._arguments[command] = (*arguments, CONF_ARG)
            return command

        return register

    def install(self, add_parser: Callable[..., ArgumentParser]) -> None:
        for command, arguments in self._arguments.items():
            parser = add_parser(
                command.__name__.replace("_", "-"),
                help=command.__doc__,
                description=command.__doc__,
            )
            parser.set_defaults(run=command)
            for add_argument in arguments:
                add_argument(parser)


def show(rows: DataFrame) -> None:
    """Print the first ``MAX_DISPLAY_ROWS`` rows of a DataFrame."""
    rows.show(MAX_DISPLAY_ROWS, truncate=40)
