"""Command-line interface: one subcommand per job, generated from its signature, plus ``query`` for analyses."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from feedlens.catalog import all_jobs, all_queries
from feedlens.session import create_session
from feedlens.sources.sinks import write_table

_EXIT_INTERRUPTED = 130


def query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a named query (see ``list``) on a directory of tables and optionally write the full result."""
    result = all_queries()[name].run(spark, data_dir)
    return write_table(result, output) if output else result


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).partition("\n")[0].replace("``", "")


def _add_command(
    subparsers: argparse._SubParsersAction, name: str, function: Callable
) -> None:
    """Add a subcommand. Required parameters become positional arguments, booleans flags, and the rest options."""
    description = inspect.getdoc(function).replace("``", "")
    command = subparsers.add_parser(
        name.replace("_", "-"),
        help=_docstring_summary(function),
        description=description,
    )
    command.set_defaults(function=function)
    for parameter in list(inspect.signature(function).parameters.values())[1:]:
        arg_type = next(
            iter(typing.get_args(parameter.annotation)), parameter.annotation
        )
        option = "--" + parameter.name.replace("_", "-")
        if parameter.default is inspect.Parameter.empty:
            command.add_argument(parameter.name, type=arg_type)
        elif arg_type is bool:
            command.add_argument(option, action="store_true")
        else:
            command.add_argument(
                option,
                type=arg_type,
                default=parameter.default,
                help="default: %(default)s",
            )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="feedlens", description="Collect and study posts on Apache Spark."
    )
    parser.add_argument(
        "--master",
        help="Spark master URL; by default that of spark-submit, else this machine",
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="N",
        help="result rows to print (default: 20)",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser(
        "list", help="List the analyses that query can run."
    ).set_defaults(function=None)
    for name, function in {"query": query, **all_jobs()}.items():
        _add_command(subparsers, name, function)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = build_parser()
    args = vars(parser.parse_args(argv))
    function, master, settings, num_rows = (
        args.pop(key) for key in ("function", "master", "conf", "show")
    )
    if function is None:
        print(
            "\n".join(
                f"{name:28}{_docstring_summary(entry.run)}"
                for name, entry in all_queries().items()
            )
        )
        return
    if function is query and args["name"] not in all_queries():
        parser.error(f"there is no query {args['name']!r}; see 'feedlens list'")
    if not all("=" in setting for setting in settings):
        parser.error("--conf takes KEY=VALUE")

    logging.basicConfig(format="%(message)s")
    logging.getLogger("feedlens").setLevel(logging.INFO)
    try:
        result = function(
            create_session(master, dict(setting.split("=", 1) for setting in settings)),
            **args,
        )
    except KeyboardInterrupt:
        parser.exit(_EXIT_INTERRUPTED, "stopped\n")
    if isinstance(result, DataFrame) and num_rows:
        result.show(num_rows, truncate=80)
