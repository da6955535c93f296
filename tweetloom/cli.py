"""Command-line interface. Exits with 0 on success and 1 on failure."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from typing import Literal, get_args, get_origin

from pyspark.errors import PySparkException

from tweetloom.catalog import Query, get_all_queries
from tweetloom.commands import COMMANDS
from tweetloom.session import get_session
from tweetloom.sources.scratch import clear_scratch, scratch_folder

log = logging.getLogger("tweetloom")


def _add_arguments(parser: argparse.ArgumentParser, command: Callable) -> None:
    for parameter in list(inspect.signature(command).parameters.values())[1:]:
        kwargs = {}
        if parameter.annotation is bool:
            kwargs["action"] = "store_true"
        elif parameter.annotation in (int, float):
            kwargs["type"] = parameter.annotation
        elif get_origin(parameter.annotation) is Literal:
            kwargs["choices"] = get_args(parameter.annotation)

        option = "--" + parameter.name.replace("_", "-")
        if parameter.kind is not parameter.KEYWORD_ONLY:
            parser.add_argument(parameter.name, **kwargs)
        elif parameter.default is parameter.empty:
            parser.add_argument(option, required=True, **kwargs)
        else:
            help_text = "default: %(default)s" if parameter.default else None
            parser.add_argument(
                option, default=parameter.default, help=help_text, **kwargs
            )


def _build_parser(
    program: str, commands: Sequence[Callable]
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=program)
    parser.add_argument(
        "--keep-scratch",
        action="store_true",
        help="leave this run's scratch folder in place",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="Show all queries.").set_defaults(command=None)
    for command in commands:
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        _add_arguments(subparser, command)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    return run_command("tweetloom", COMMANDS, get_all_queries(), argv)


def run_command(
    program: str,
    commands: Sequence[Callable],
    queries: Mapping[str, Query],
    argv: Sequence[str] | None,
) -> int:
    """Run one of a program's `commands`, or list its `queries`, and return the exit code."""
    arguments = vars(_build_parser(program, commands).parse_args(argv))
    command = arguments.pop("command")
    keep_scratch = arguments.pop("keep_scratch")
    if command is None:
        for name, query in queries.items():
            print(f"{name:26} {query.__doc__.splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = get_session()
    try:
        succeeded = command(spark, **arguments) is not False
    except (PySparkException, FileExistsError, FileNotFoundError, ValueError) as error:
        log.error("%s", error)
        succeeded = False
    finally:
        if keep_scratch:
            log.info(
                "intermediate tables, models and reports are in %s",
                scratch_folder(spark),
            )
        else:
            clear_scratch(spark)
    log.info("%s %s", command.__name__, "succeeded" if succeeded else "failed")
    return 0 if succeeded else 1
