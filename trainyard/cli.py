"""Command-line interface with one subcommand per job and options derived from its parameters."""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from trainyard.catalog import JOBS, QUERIES
from trainyard.session import build_session


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all jobs, with queries nested under the ``query`` subcommand."""
    parser = argparse.ArgumentParser(
        prog="trainyard", description="Run a job or a query on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in JOBS:
        _add_command(subparsers, job.__name__.replace("_", "-"), job)
    query_parser = subparsers.add_parser(
        "query", help="Run a query on a folder of Parquet tables."
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="NAME")
    for name, function in sorted(QUERIES.items()):
        _add_command(query_subparsers, name, function)
    return parser


def _add_command(subparsers, name: str, function: Callable[..., DataFrame]) -> None:
    description = inspect.getdoc(function).replace("``", "")
    summary = description.splitlines()[0].replace("%", "%%")
    parser = subparsers.add_parser(name, help=summary, description=description)
    parser.set_defaults(function=function)
    type_hints = typing.get_type_hints(function)
    for parameter in list(inspect.signature(function).parameters.values())[1:]:
        # Keyword-only parameters take Python objects, such as a model, so they get no CLI option.
        if parameter.kind is parameter.KEYWORD_ONLY:
            continue
        flag = "--" + parameter.name.replace("_", "-")
        type_hint = type_hints[parameter.name]
        arg_type = next(iter(typing.get_args(type_hint)), type_hint)
        if arg_type is bool:
            parser.add_argument(flag, action="store_true")
        elif parameter.default is parameter.empty:
            parser.add_argument(flag, type=arg_type, required=True)
        else:
            help_text = "default: %(default)s"
            parser.add_argument(
                flag, type=arg_type, default=parameter.default, help=help_text
            )
    parser.add_argument(
        "--save", help="write the result to this new folder, as Parquet"
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job or query, then save its result or show the first rows."""
    arguments = vars(build_parser().parse_args(argv))
    function = arguments.pop("function")
    output_path = arguments.pop("save")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("trainyard").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(function.__name__)
    result_df = function(spark, **arguments)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show()
