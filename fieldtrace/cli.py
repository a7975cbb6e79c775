"""CLI that exposes each public function in `fieldtrace.plans` as a subcommand of the same name."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import typing
from collections import defaultdict
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from fieldtrace.plans import (
    blocks,
    catalog,
    classes,
    imagery,
    models,
    register,
    scores,
    season,
    series,
    steps,
    stored_cube,
    streams,
)
from fieldtrace.session import build_session
from fieldtrace.settings import DEFAULTS

TOPICS = (
    season,
    steps,
    catalog,
    imagery,
    stored_cube,
    register,
    series,
    classes,
    blocks,
    models,
    scores,
    streams,
)
SHARED_OPTIONS = {
    "data_dir": ("--data", "folder of the input tables"),
    "out_dir": ("--out", "workspace for stored tables and reports"),
    "settings": (
        "--set",
        "change a setting, such as season.end=2024-07-31 or zone_ids=1,2",
    ),
}


def discover_commands() -> dict[str, Callable[..., DataFrame]]:
    return {
        name: function
        for module in TOPICS
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def apply_overrides(settings, overrides: Sequence[str]):
    """Copy `settings`, applying overrides such as 'season.start=2022-11-01' or 'zone_ids=1,2'."""
    field_types = typing.get_type_hints(type(settings))
    changes, nested_overrides = {}, defaultdict(list)
    for override in overrides:
        path, _, raw_value = override.partition("=")
        name, _, subpath = path.partition(".")
        if name not in field_types or dataclasses.is_dataclass(
            field_types[name]
        ) != bool(subpath):
            raise ValueError(f"there is no setting {path}")
        if subpath:
            nested_overrides[name].append(f"{subpath}={raw_value}")
        else:
            changes[name] = _get_type_parser(field_types[name])(raw_value)
    for name, field_overrides in nested_overrides.items():
        changes[name] = apply_overrides(getattr(settings, name), field_overrides)
    return dataclasses.replace(settings, **changes)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "fieldtrace", description="Crop recognition jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in discover_commands().items():
        description = inspect.getdoc(function)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "--show", type=int, default=20, help="result rows to print"
        )
        subparser.add_argument(
            "--save", metavar="PATH", help="new Parquet folder for the whole result"
        )
        type_hints = typing.get_type_hints(function)
        _, *params = inspect.signature(function).parameters.values()
        for param in params:
            _add_option(subparser, param, type_hints[param.name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its result."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    name, n_rows, save_path = map(options.pop, ("command", "show", "save"))
    if overrides := options.pop("settings", None):
        try:
            options["settings"] = apply_overrides(DEFAULTS, overrides)
        except ValueError as exc:
            parser.error(str(exc))

    spark = build_session()
    result = discover_commands()[name](spark, **options)
    if save_path:
        result.write.parquet(save_path)
        result = spark.read.parquet(save_path)
    result.show(n_rows)


def _add_option(
    parser: argparse.ArgumentParser, param: inspect.Parameter, type_hint: type
) -> None:
    name, default = param.name, param.default
    flag, help_text = SHARED_OPTIONS.get(
        name, ("--" + name.replace("_", "-"), "default: %(default)s")
    )
    if name == "settings":
        kwargs = {"action": "append", "default": [], "metavar": "NAME=VALUE"}
    elif type_hint is bool:
        kwargs = {"action": "store_true"}
    else:
        parse = str if name in SHARED_OPTIONS else _get_type_parser(type_hint)
        kwargs = {"type": parse, "default": default, "required": default is param.empty}
    parser.add_argument(flag, dest=name, help=help_text, **kwargs)


def _get_type_parser(type_hint: type) -> Callable[[str], object]:
    if typing.get_origin(type_hint) is tuple:
        parse_item = _get_type_parser(typing.get_args(type_hint)[0])
        return lambda text: tuple(parse_item(item) for item in text.split(",") if item)
    return date.fromisoformat if type_hint is date else type_hint
