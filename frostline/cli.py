"""Run a job or query by name. Its parameters are exposed as command-line options."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import datetime
from types import UnionType
from typing import get_args

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from frostline.plans.catalog import discover_entry_points
from frostline.session import build_session, overridden
from frostline.sinks.console import PRINT_SETTING
from frostline.streaming.job import RunningQuery

_CONVERTERS = {str: str, int: int, float: float, datetime: datetime.fromisoformat}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job, then await termination (streaming) or show or save its result."""
    options = vars(_build_parser().parse_args(argv))
    name = options.pop("name")
    output_path = options.pop("save", None)
    spark = build_session(f"frostline {name}")
    print_specs = options.pop("print", None)
    with overridden(
        spark, {PRINT_SETTING: ",".join(print_specs)} if print_specs else {}
    ):
        result = discover_entry_points()[name](spark, **options)
        if isinstance(result, RunningQuery):
            result.awaitTermination()
        elif output_path:
            result.write.parquet(output_path)
        elif result is not None:
            result.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="frostline", description=__doc__)
    subparsers = parser.add_subparsers(dest="name", metavar="NAME", required=True)
    for name, function in discover_entry_points().items():
        description = inspect.getdoc(function)
        summary = description.splitlines()[0].replace("%", "%%")
        _add_options(
            subparsers.add_parser(name, help=summary, description=description), function
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    signature = inspect.signature(function)
    for name, parameter in signature.parameters.items():
        hint = parameter.annotation
        if converter := _CONVERTERS.get(
            get_args(hint)[0] if isinstance(hint, UnionType) else hint
        ):
            required = parameter.default is parameter.empty
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                type=converter,
                required=required,
                default=argparse.SUPPRESS,
                help=None if required else f"default: {parameter.default}",
            )
    if signature.return_annotation is DataFrame:
        parser.add_argument(
            "--save", help="a new folder for the whole result, in Parquet"
        )
    if signature.return_annotation in (StreamingQuery, RunningQuery):
        parser.add_argument(
            "--print",
            action="append",
            metavar="DATASET[=LABEL]",
            help="print an output's rows too",
        )
