"""Command-line interface: `python -m drivetrace JOB --data FOLDER --output FOLDER [settings]`."""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from drivetrace.plans import (
    can,
    console,
    coverage,
    driving,
    exports,
    frames,
    fusion,
    health,
    imu,
    lidar,
    units,
)
from drivetrace.session import build_session
from drivetrace.sources.schemas import TABLE_SCHEMAS
from drivetrace.sources.sinks import write_table
from drivetrace.sources.tables import table_path

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (
        fusion,
        frames,
        can,
        imu,
        lidar,
        coverage,
        exports,
        driving,
        health,
        console,
        units,
    )
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}


def _count_or_none(text: str) -> int | None:
    return None if text == "none" else int(text)


def _counts(text: str) -> tuple[int, ...]:
    return tuple(map(int, text.split(",")))


_ARGPARSE_KWARGS_BY_TYPE = {
    bool: {"action": argparse.BooleanOptionalAction},
    int: {"type": int},
    float: {"type": float},
    str: {"type": str},
    int | None: {"type": _count_or_none, "metavar": "N|none"},
    tuple[int, ...]: {"type": _counts, "metavar": "N,N,..."},
}


def _get_default_settings(job: Callable[..., DataFrame]) -> dict[str, object]:
    defaults = {
        name: parameter.default
        for name, parameter in inspect.signature(job).parameters.items()
    }
    return {
        name: default
        for name, default in defaults.items()
        if dataclasses.is_dataclass(default)
    }


def _add_options(parser: argparse.ArgumentParser, settings: object) -> None:
    for field in dataclasses.fields(settings):
        default = getattr(settings, field.name)
        if dataclasses.is_dataclass(default):
            _add_options(parser, default)
        else:
            flag = "--" + field.name.replace("_", "-")
            parser.add_argument(
                flag,
                default=default,
                help="default: %(default)s",
                **_ARGPARSE_KWARGS_BY_TYPE[field.type],
            )


def _apply_cli_overrides(settings: object, args: argparse.Namespace) -> object:
    overrides = {}
    for field in dataclasses.fields(settings):
        default = getattr(settings, field.name)
        is_nested = dataclasses.is_dataclass(default)
        overrides[field.name] = (
            _apply_cli_overrides(default, args)
            if is_nested
            else getattr(args, field.name)
        )
    return dataclasses.replace(settings, **overrides)


def _resolve_table_paths(args: argparse.Namespace) -> dict[str, str]:
    paths = {name: table_path(args.data, name) for name in TABLE_SCHEMAS} | dict(
        args.table
    )
    if unknown_tables := paths.keys() - TABLE_SCHEMAS.keys():
        raise ValueError(f"unknown table: {', '.join(sorted(unknown_tables))}")
    return paths


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="drivetrace", description="Sensor fusion and fleet telemetry jobs."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        summary = inspect.getdoc(job).splitlines()[0]
        subparser = subparsers.add_parser(
            name, help=summary.replace("%", "%%"), description=inspect.getdoc(job)
        )
        if "folder" in inspect.signature(job).parameters:
            subparser.add_argument(
                "--folder",
                required=True,
                help="folder of the units' own files, by run_id=ID",
            )
        else:
            subparser.add_argument(
                "--data",
                default=".",
                help="folder that holds NAME.parquet for each table",
            )
            subparser.add_argument(
                "--table",
                nargs=2,
                action="append",
                default=[],
                metavar=("NAME", "PATH"),
                help="a table kept elsewhere",
            )
        subparser.add_argument(
            "--output", required=True, help="folder for all that the job writes"
        )
        subparser.add_argument(
            "--master",
            help="Spark master; by default the one that Spark is configured with",
        )
        for settings in _get_default_settings(job).values():
            _add_options(subparser, settings)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job. If it does not write its own tables, write its result to OUTPUT/JOB."""
    parser = build_parser()
    args = parser.parse_args(argv)
    job = JOBS[args.job]
    try:
        source = args.folder if "folder" in args else _resolve_table_paths(args)
        settings = {
            name: _apply_cli_overrides(default, args)
            for name, default in _get_default_settings(job).items()
        }
    except ValueError as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("drivetrace").setLevel(logging.INFO)
    spark = build_session(args.master)
    if "output_dir" in inspect.signature(job).parameters:
        job(spark, source, output_dir=args.output, **settings)
    else:
        write_table(job(spark, source, **settings), args.output, args.job)
