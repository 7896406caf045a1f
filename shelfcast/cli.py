"""Command-line interface: one subcommand per job, with options derived from the job's signature."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import fields, is_dataclass
from typing import get_args, get_origin, get_type_hints

from pyspark.sql import SparkSession

from shelfcast.catalog import Job, get_all_jobs
from shelfcast.config import PRESETS, Preset
from shelfcast.errors import ShelfcastError
from shelfcast.session import build_session
from shelfcast.sources.inputs import table_path
from shelfcast.sources.schemas import TABLES
from shelfcast.sources.tables import write_table
from shelfcast.workspace import resolve_output_folder

_PRESETS = {preset.name: preset for preset in PRESETS}


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    jobs: Mapping[str, Job] | None = None,
    tables: Iterable[str] = tuple(TABLES),
) -> int:
    options = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("shelfcast").setLevel(logging.INFO)
    try:
        job_kwargs = _build_job_arguments(options)
        paths = {
            table: table_path(options.data, table) for table in tables if options.data
        }
        paths |= dict(options.table)
        spark = spark or build_session(f"shelfcast {options.job.__name__}")
        output_path = options.save and resolve_output_folder(
            spark, paths, options.save, "result"
        )
        result = options.job(spark, paths, **job_kwargs)
        if output_path:
            result = write_table(result, output_path)
        result.show(options.show, truncate=40)
    except ShelfcastError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfcast", description="Run one job on Apache Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in (jobs or get_all_jobs()).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--data", metavar="FOLDER", help="holds one <table>.parquet per table"
        )
        subparser.add_argument(
            "--table",
            nargs=2,
            action="append",
            default=[],
            metavar=("NAME", "PATH"),
            help="read one table from elsewhere; may be repeated",
        )
        subparser.add_argument(
            "--save", metavar="PATH", help="write the job's result as Parquet"
        )
        subparser.add_argument(
            "--show", metavar="ROWS", type=int, default=20, help="rows to print"
        )
        for param, hint in _get_job_parameters(job):
            if hint is Preset:
                subparser.add_argument(
                    "--preset", choices=_PRESETS, default=param.default.name
                )
            elif is_dataclass(hint):
                for field, field_type in get_type_hints(hint).items():
                    _add_option(
                        subparser,
                        _option_name(param, field),
                        field_type,
                        getattr(param.default, field),
                    )
            else:
                _add_option(subparser, param.name, hint, param.default)
    return parser


def _get_job_parameters(job: Job) -> list[tuple[inspect.Parameter, type]]:
    """Return the job's parameters after ``spark`` and ``data``, with their type hints."""
    hints = get_type_hints(job)
    return [
        (p, hints[p.name]) for p in list(inspect.signature(job).parameters.values())[2:]
    ]


def _option_name(param: inspect.Parameter, field: str) -> str:
    """Return the option name for a settings field, such as ``forest_trees`` or the unprefixed ``year``."""
    return field if param.name in ("season", "pace") else f"{param.name}_{field}"


def _add_option(
    parser: argparse.ArgumentParser, name: str, hint: type, default: object
) -> None:
    flag = "--" + name.replace("_", "-")
    required = default is inspect.Parameter.empty
    kwargs = {
        "default": default,
        "required": required,
        "help": None if required else f"default: {default}",
    }
    if hint is bool:
        parser.add_argument(flag, action=argparse.BooleanOptionalAction, **kwargs)
        return
    # For both ``int | None`` and ``Sequence[int]``, the first type argument is the value type.
    value_type = (get_args(hint) or (hint,))[0]
    parser.add_argument(
        flag,
        type=value_type,
        nargs="+" if get_origin(hint) is Sequence else None,
        **kwargs,
    )


def _build_job_arguments(options: argparse.Namespace) -> dict[str, object]:
    option_values = vars(options)

    def resolve_argument(param: inspect.Parameter, hint: type) -> object:
        if hint is Preset:
            return _PRESETS[options.preset]
        if is_dataclass(hint):
            return hint(
                **{
                    field.name: option_values[_option_name(param, field.name)]
                    for field in fields(hint)
                }
            )
        return option_values[param.name]

    return {
        param.name: resolve_argument(param, hint)
        for param, hint in _get_job_parameters(options.job)
    }
