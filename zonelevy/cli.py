"""Command-line interface: ``python -m zonelevy <job> [options]``. Options are derived from each job's signature."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import NoneType, UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from zonelevy.config import Season
from zonelevy.functions.shapes import shape_to_wkt
from zonelevy.plans import (
    boundaries,
    changes,
    corrections,
    delays,
    fabric_audit,
    feeds,
    finance,
    history,
    inquiries,
    layers,
    lineage,
    quality,
    repair,
    season,
    serving,
    spatial,
    trace,
    waiting,
)
from zonelevy.session import start_session
from zonelevy.streaming import monitors

JOB_MODULES = (
    season,
    waiting,
    serving,
    inquiries,
    layers,
    corrections,
    repair,
    feeds,
    finance,
    spatial,
    quality,
    changes,
    history,
    boundaries,
    fabric_audit,
    lineage,
    trace,
    delays,
    monitors,
)

SEASON_OPTIONS = {
    "layers": Sequence[str],
    "snapshot_day": date,
    "tax_year": int,
    "run_time": datetime,
    "boundary_day": date,
    "vintage_year": int,
}
HELP = {
    "inputs": "the folder of input tables",
    "output": "the season's folder of stored tables; where it is optional, leaving it out makes a trial run",
    "config": "a TOML file with the season's dates and layers, which the options below override",
    "layers": "the levy layers to work out",
    "snapshot_day": "the day on which the fabric is frozen, as 2026-07-06",
    "tax_year": "the year that the roll bills",
    "run_time": "the time stamped on the roll, as 2026-07-06T12:00",
    "boundary_day": "the day on which zones must be in force",
    "vintage_year": "the year in the description of yearly zones",
    "aans": "only these accounts",
    "pids": "only these parcels",
    "afresh": "replace the recorded copy",
    "link_day": "the day on which the accounts and relations are frozen",
    "fabric_day": "the day on which the fabric is frozen, after waiting",
    "table": "the name under which the catalog serves the roll, as finance.levy_roll",
    "source": "the catalog table that serves the roll now",
    "database": "a database of the catalog",
    "folder": "where the served files go; by default into the database's own folder",
    "every_seconds": "keep running, and look for new edits this often",
    "report": "a new folder to write the job's result to; without it the first rows are printed",
}


def discover_jobs() -> dict[str, Callable]:
    """Return the public functions in ``JOB_MODULES`` whose first parameter is ``spark``, keyed by name."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters)) == "spark"
    }


def _add_option(
    parser: argparse.ArgumentParser,
    name: str,
    option_type: type,
    default: object = None,
) -> None:
    if get_origin(option_type) is UnionType:
        option_type = next(
            member for member in get_args(option_type) if member is not NoneType
        )
    if option_type is bool:
        kwargs = {"action": "store_true"}
    elif get_origin(option_type) is Sequence:
        kwargs = {"nargs": "*"}
    else:
        kwargs = {
            "type": (
                option_type.fromisoformat
                if option_type in (date, datetime)
                else option_type
            )
        }
    required = default is inspect.Parameter.empty
    help_text = HELP.get(name) or (
        None if required or default is None else f"default: {default}"
    )
    parser.add_argument(
        f"--{name.replace('_', '-')}", required=required, help=help_text, **kwargs
    )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. ``@file`` reads arguments from a file, one per line."""
    parser = argparse.ArgumentParser(
        "zonelevy", description="Assign and audit levies.", fromfile_prefix_chars="@"
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in discover_jobs().items():
        doc = inspect.getdoc(job)
        summary = doc.splitlines()[0]
        subparser = subparsers.add_parser(
            name, help=summary, description=doc, argument_default=argparse.SUPPRESS
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            if parameter.annotation is Season:
                for option, option_type in {"config": str, **SEASON_OPTIONS}.items():
                    _add_option(subparser, option, option_type)
            else:
                _add_option(
                    subparser, parameter.name, parameter.annotation, parameter.default
                )
        _add_option(subparser, "report", str)
        subparser.add_argument(
            "--format", choices=("parquet", "csv", "json", "orc"), default="parquet"
        )
    return parser


def write_report(df: DataFrame, output_dir: str, file_format: str) -> None:
    """Write a job's result to ``output_dir``, which must not already exist."""
    if file_format == "csv" and "geom" in df.columns:
        df = df.withColumn("geom", shape_to_wkt("geom"))
    # Preserve whitespace: padding around an account number may be the defect being reported.
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    df.write.format(file_format).options(
        header=True, escape='"', **whitespace_options
    ).save(output_dir)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, then write or print its result."""
    options = vars(build_parser().parse_args(argv))
    job_name = options.pop("job")
    report_dir = options.pop("report", None)
    file_format = options.pop("format")
    job = discover_jobs()[job_name]
    if "season" in inspect.signature(job).parameters:
        overrides = {
            option: options.pop(option)
            for option in SEASON_OPTIONS
            if option in options
        }
        options["season"] = Season.load(options.pop("config", None), **overrides)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    result_df = job(
        start_session(SparkSession.builder.appName(f"zonelevy {job_name}")), **options
    )
    if report_dir:
        write_report(result_df, report_dir, file_format)
    else:
        result_df.show(truncate=40)
