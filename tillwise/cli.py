"""The command line: list the questions and jobs, run one on a dataset, or query it in SQL."""

from __future__ import annotations

import argparse
import dataclasses
import datetime
import inspect
import typing
from collections.abc import Mapping, Sequence
from decimal import Decimal
from itertools import chain
from types import ModuleType

from tillwise import catalog
from tillwise.session import build_session
from tillwise.sources.dataset import Dataset

_CELL_WIDTH = 60
_OPTION_PARSERS = {
    option_type: option_type for option_type in (str, int, float, Decimal)
}
_OPTION_PARSERS[datetime.date] = datetime.date.fromisoformat

Sections = Mapping[str, Sequence[ModuleType]]


def main(
    argv: Sequence[str] | None = None, sections: Sections = catalog.SECTIONS
) -> None:
    """Parse and run a CLI command, using the entry points of the modules in `sections`."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        print(_format_entry_points(sections))
    elif args.command == "sql":
        spark = build_session(args.master, dict(args.conf))
        Dataset(spark, args.data).create_views()
        spark.sql(args.statement).show(args.rows, _CELL_WIDTH)
    else:
        _run(parser, args, sections)


def _run(
    parser: argparse.ArgumentParser, args: argparse.Namespace, sections: Sections
) -> None:
    entry_point = catalog.discover_entry_points(*chain(*sections.values())).get(
        args.name
    )
    if entry_point is None:
        parser.error(f"nothing is named {args.name!r}; see the command 'list'")
    try:
        options = parse_options(entry_point, args.set)
    except (ValueError, ArithmeticError) as exc:
        parser.error(str(exc))

    spark = build_session(args.master, dict(args.conf))
    if catalog.writes_tables(entry_point):
        output = Dataset.for_output(spark, args.output)
        result = entry_point(spark, args.data, output.folder, **options)
        print(f"Tables are in {output.folder}")
    else:
        result = entry_point(spark, args.data, **options)
        if args.output:
            result = Dataset(spark, args.output).table(args.name).replace(result)
    result.show(args.rows, _CELL_WIDTH)


def parse_options(
    entry_point: catalog.EntryPoint, overrides: Sequence[tuple[str, str]]
) -> dict:
    """Keyword arguments from pairs such as ('as_of', '2021-06-30') or ('prices.extra_fee', '2')."""
    parameters = inspect.signature(entry_point).parameters.values()
    options = {
        param.name: param.default
        for param in parameters
        if param.kind is param.KEYWORD_ONLY
    }
    for path, text in overrides:
        name, _, field = path.partition(".")
        if path not in _get_option_paths(options):
            valid_options = ", ".join(_get_option_paths(options)) or "none"
            raise ValueError(
                f"{entry_point.__name__} has no option {path!r}; it has: {valid_options}"
            )
        if field:
            value = _parse_option_value(getattr(options[name], field), text)
            options[name] = dataclasses.replace(options[name], **{field: value})
        elif options[name] is None:
            option_type, _ = typing.get_args(typing.get_type_hints(entry_point)[name])
            options[name] = _OPTION_PARSERS[option_type](text)
        else:
            options[name] = _parse_option_value(options[name], text)
    return options


def _get_option_paths(options: dict) -> list[str]:
    paths = []
    for name, value in options.items():
        if dataclasses.is_dataclass(value):
            paths += [f"{name}.{field.name}" for field in dataclasses.fields(value)]
        else:
            paths.append(name)
    return paths


def _parse_option_value(current_value: object, text: str) -> object:
    if isinstance(current_value, tuple):
        parts = zip(current_value, text.split(":", len(current_value) - 1), strict=True)
        return tuple(_parse_option_value(*part) for part in parts)
    return _OPTION_PARSERS[type(current_value)](text)


def _format_entry_points(sections: Sections) -> str:
    lines = []
    for section, modules in sections.items():
        lines.append(f"{section}:")
        for name, entry_point in catalog.discover_entry_points(*modules).items():
            lines.append(f"  {name:<30}{inspect.getdoc(entry_point).splitlines()[0]}")
    return "\n".join(lines)


def _pair(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form KEY=VALUE")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    key_value_kwargs = {
        "type": _pair,
        "action": "append",
        "default": [],
        "metavar": "KEY=VALUE",
    }
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--data", required=True, help="the folder of the dataset to read"
    )
    common_parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not give one"
    )
    common_parser.add_argument("--conf", help="a Spark setting", **key_value_kwargs)
    common_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows of the result to print"
    )

    parser = argparse.ArgumentParser(prog="tillwise", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="show everything that can be run")
    run_parser = subparsers.add_parser(
        "run", parents=[common_parser], help="run one question or job"
    )
    run_parser.add_argument("name")
    run_parser.add_argument("--output", help="the folder of the dataset to write to")
    run_parser.add_argument(
        "--set",
        help="an option of the job, such as prices.extra_fee=2",
        **key_value_kwargs,
    )
    sql_parser = subparsers.add_parser(
        "sql", parents=[common_parser], help="run Spark SQL on the tables"
    )
    sql_parser.add_argument("statement")
    return parser
