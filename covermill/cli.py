"""CLI for running jobs and queries. Options are generated from each function's signature."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from dataclasses import is_dataclass
from datetime import date
from types import UnionType
from typing import Any, get_args, get_origin, get_type_hints

from covermill.catalog import get_job_registry, get_query_registry
from covermill.errors import CovermillError, MissingInputError
from covermill.session import build_session
from covermill.sources.stored import StoredTable

logger = logging.getLogger("covermill")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 on a `CovermillError`."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    spark_conf = dict(setting.split("=", 1) for setting in options.pop("conf"))
    spark = build_session(options.pop("master"), spark_conf)
    try:
        match options.pop("command"):
            case "run":
                get_job_registry()[options.pop("name")](spark, **options)
            case "query":
                name, path, num_rows = (
                    options.pop(key) for key in ("name", "save", "show")
                )
                result_df = get_query_registry()[name](spark, **options)
                if path:
                    result_df.write.parquet(path)
                else:
                    result_df.show(num_rows, truncate=False)
            case "locate":
                table = StoredTable(spark, options["path"])
                if not table.exists():
                    raise MissingInputError(
                        f"Nothing has been published at {options['path']}"
                    )
                for path in (
                    table.versions.superseded()
                    if options["superseded"]
                    else table.paths()
                ):
                    print(path)
    except CovermillError as error:
        logger.error("%s", error)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with the `run`, `query` and `locate` subcommands."""
    parser = argparse.ArgumentParser(
        "covermill", description="Motor-insurance analytics on Spark."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets one")
    parser.add_argument("--conf", action="append", default=[], metavar="SETTING=VALUE")
    commands = parser.add_subparsers(dest="command", required=True)

    _add_function_subparsers(
        commands.add_parser("run", help="run a job"), get_job_registry()
    )
    for query_parser in _add_function_subparsers(
        commands.add_parser("query", help="run a query"), get_query_registry()
    ):
        query_parser.add_argument(
            "--show", type=int, default=50, metavar="ROWS", help="rows to print"
        )
        query_parser.add_argument(
            "--save", metavar="PATH", help="write all rows to a new Parquet folder"
        )

    locate_parser = commands.add_parser(
        "locate", help="print the folders that hold a job's output"
    )
    locate_parser.add_argument("path")
    locate_parser.add_argument(
        "--superseded", action="store_true", help="print outdated folders instead"
    )
    return parser


def _add_function_subparsers(
    parent_parser: argparse.ArgumentParser,
    functions: Mapping[str, Callable[..., object]],
) -> list[argparse.ArgumentParser]:
    subparsers = parent_parser.add_subparsers(
        dest="name", required=True, metavar="NAME"
    )
    for name, function in functions.items():
        docstring = inspect.getdoc(function)
        type_hints = get_type_hints(function)
        parser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        _, *parameters = inspect.signature(function).parameters.values()
        for parameter in parameters:
            has_scalar_default = isinstance(parameter.default, str | int | float | date)
            parser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                required=parameter.default is parameter.empty,
                default=argparse.SUPPRESS,
                help=f"default: {parameter.default}" if has_scalar_default else None,
                **_get_argparse_kwargs(type_hints[parameter.name]),
            )
    return list(subparsers.choices.values())


def _get_argparse_kwargs(kind: Any) -> dict[str, Any]:
    """Return the `add_argument` keyword arguments for parsing a parameter of type `kind`."""
    origin = get_origin(kind)
    if origin is UnionType:
        return _get_argparse_kwargs(get_args(kind)[0])
    if origin is Sequence:
        return {**_get_argparse_kwargs(get_args(kind)[0]), "nargs": "+"}
    if origin is Callable:
        return {"type": pkgutil.resolve_name, "metavar": "MODULE:FUNCTION"}
    if origin is Mapping:
        return {"type": json.loads, "metavar": "JSON"}
    if is_dataclass(kind):
        return {"type": lambda text: kind(**json.loads(text)), "metavar": "JSON"}
    if kind is date:
        return {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    if kind is bool:
        return {"action": argparse.BooleanOptionalAction}
    return {"type": kind}
