"""Run any job from a shell or a scheduler: ``python -m cohortspark JOB INPUT [options]``.

Positional job parameters become CLI arguments and keyword-only parameters become options, so the
command line always matches the Python signature.
"""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from pathlib import Path
from types import ModuleType, UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from cohortspark.operators.preview import preview
from cohortspark.plans import (
    activity,
    downloads,
    extracts,
    kpi_reports,
    logs,
    ltv,
    mau,
    report_batch,
    retention,
    revenue,
)
from cohortspark.session import get_session
from cohortspark.sources.database import Database
from cohortspark.sources.exports import EXPORTED, FAILED, FORMATS, export_formats
from cohortspark.sources.workspace import materialize
from cohortspark.streaming import jobs

Jobs = Mapping[str, Callable[..., DataFrame]]


def discover_jobs(*modules: ModuleType) -> Jobs:
    """Return the modules' public functions that have a ``spark`` parameter, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and "spark" in inspect.signature(function).parameters
    }


JOBS = {
    **discover_jobs(kpi_reports, activity, retention, revenue, ltv, mau),
    **discover_jobs(logs, downloads, extracts, report_batch, jobs),
}


def main(argv: Sequence[str] | None = None, offered: Jobs = JOBS) -> int:
    """Run one job and print a preview of its result. Return 1 if a report or an export failed."""
    options = vars(build_parser(offered).parse_args(argv))
    job_name, output_dir, formats = (
        options.pop(key) for key in ("job", "save_to", "save_as")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cohortspark").setLevel(logging.INFO)

    result_df = offered[job_name](get_session(job_name), **options)
    failed = False
    if output_dir:
        result_df = materialize(result_df)
        export_results = export_formats(result_df, output_dir, job_name, formats)
        failed = any(export.status != EXPORTED for export in export_results)
    print(preview(result_df))
    if {"format", "status"} <= set(result_df.columns):
        failed = failed or not result_df.filter(result_df["status"] == FAILED).isEmpty()
    return int(failed)


def build_parser(offered: Jobs = JOBS) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        prog="cohortspark", description="Run an analytics job."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in offered.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_parameter(subparser, parameter)
        subparser.add_argument(
            "--save-to", metavar="FOLDER", help="export the returned rows here"
        )
        subparser.add_argument("--save-as", nargs="+", choices=FORMATS, default=["csv"])
    return parser


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    param_type = parameter.annotation
    if isinstance(param_type, UnionType):
        param_type = get_args(param_type)[0]
    if param_type is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif get_origin(param_type) is Sequence:
        (item_type,) = get_args(param_type)
        kwargs = {"nargs": "+", "type": _ARGUMENT_PARSERS.get(item_type, item_type)}
    else:
        kwargs = {"type": _ARGUMENT_PARSERS.get(param_type, param_type)}

    flag = "--" + parameter.name.replace("_", "-")
    if parameter.kind is not parameter.KEYWORD_ONLY:
        parser.add_argument(parameter.name, **kwargs)
    elif parameter.default is parameter.empty:
        parser.add_argument(flag, required=True, **kwargs)
    else:
        help_text = None if parameter.default is None else "default: %(default)s"
        parser.add_argument(flag, default=parameter.default, help=help_text, **kwargs)


def _database_file(path: str) -> Database:
    """Load connection settings from a JSON file to keep passwords off the command line."""
    return Database(**json.loads(Path(path).read_text(encoding="utf-8")))


def _databases_file(path: str) -> dict[str, Database]:
    connections = json.loads(Path(path).read_text(encoding="utf-8"))
    return {name: Database(**settings) for name, settings in connections.items()}


# Parsers for parameter types that cannot be constructed directly from a string.
_ARGUMENT_PARSERS = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    Mapping[str, str]: json.loads,
    Database: _database_file,
    Mapping[str, Database]: _databases_file,
}
