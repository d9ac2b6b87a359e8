"""Command-line interface: ``python -m fleetgauge JOB --data-dir FOLDER [options]``.

Each library entry point is exposed as a job, with its parameters as command-line options.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields, is_dataclass, replace
from datetime import date
from types import ModuleType
from typing import Any, get_args

from pyspark.sql import DataFrame

from fleetgauge.plans.audits import queries as audits
from fleetgauge.plans.detection import queries as detection
from fleetgauge.plans.drift import queries as drift
from fleetgauge.plans.ingest import queries as ingest
from fleetgauge.plans.metrics import queries as metrics
from fleetgauge.plans.reporting import queries as reporting
from fleetgauge.session import build_session
from fleetgauge.streaming import queries as streams

get_jobs = {
    "output_dir": "folder for what the job writes; without it, a new one in shared scratch space",
    "first_day": "first day to read, as YYYY-MM-DD",
    "last_day": "last day to read",
    "day": "the day to rebuild",
    "hot_days": "latest calendar days that stay in the hot tier",
    "rows_per_file": "rows that a compacted file should hold",
    "training_rows": "most labelled traces to fit a challenger on",
    "buckets": "number of tenant buckets of a new store",
    "stage": "run only this stage: land, report or publish",
    "eval_sample": "labelled traces to train and test the detector on",
    "size": "traces to sample",
    "drift_per_day": "responses a day to measure drift on",
    "per_day": "responses to sample from each day",
    "baseline_fraction": "share of the earliest days that form the baseline",
    "test_fraction": "share of the labelled traces to hold out",
    "seed": "seed of all random draws",
    "files_per_batch": "most input files in one batch",
    "interval": "keep running, with a batch this often, such as '5 minutes'",
}


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all trace jobs by name. Each takes a session, a data directory and job-specific parameters."""
    return discover_jobs(ingest, metrics, audits, drift, detection, reporting, streams)


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for the trace jobs."""
    return build_job_parser(
        "fleetgauge", "Analyse the request traces of a model fleet.", jobs(), get_jobs
    )


def build_job_parser(
    program: str,
    description: str,
    jobs_by_name: Mapping[str, Callable[..., DataFrame]],
    option_help: Mapping[str, str],
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(program, description=description)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in jobs_by_name.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__.splitlines()[0], description=inspect.getdoc(job)
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--data-dir", required=True, help="folder of the input tables"
        )
        for parameter in _get_job_parameters(job):
            _add_option(
                subparser,
                parameter.name,
                parameter.annotation,
                parameter.default,
                option_help,
            )
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result into a new Parquet folder",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows to print otherwise",
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
    return parser


def get_job_arguments(options: argparse.Namespace) -> dict[str, Any]:
    """Build the selected job's keyword arguments from the parsed options."""

    def resolve_argument(name: str, default: Any) -> Any:
        if is_dataclass(default):
            return replace(
                default,
                **{
                    field.name: getattr(options, field.name)
                    for field in fields(default)
                },
            )
        return getattr(options, name)

    return {
        param.name: resolve_argument(param.name, param.default)
        for param in _get_job_parameters(options.job)
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected trace job."""
    run(build_parser().parse_args(argv))


def run(options: argparse.Namespace) -> None:
    """Run the selected job and save or print its result."""
    logging.basicConfig()
    logging.getLogger("fleetgauge").setLevel(logging.INFO)

    spark = build_session(
        settings=dict(setting.split("=", 1) for setting in options.conf)
    )
    result = options.job(spark, options.data_dir, **get_job_arguments(options))
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(options.show, truncate=40)


def _get_job_parameters(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    _session, _data_dir, *job_params = inspect.signature(job).parameters.values()
    return job_params


def _add_option(
    parser: argparse.ArgumentParser,
    name: str,
    annotation: Any,
    default: Any,
    option_help: Mapping[str, str],
) -> None:
    """Add an option for a parameter, or one option per field if it is a dataclass."""
    if is_dataclass(default):
        for field in fields(default):
            _add_option(
                parser,
                field.name,
                field.type,
                getattr(default, field.name),
                option_help,
            )
        return
    option_type, *_ = get_args(annotation) or [annotation]
    converter = date.fromisoformat if option_type is date else option_type
    help_text = (
        option_help[name]
        if default is None
        else f"{option_help[name]} (default: {default})"
    )
    parser.add_argument(
        f"--{name.replace('_', '-')}", type=converter, default=default, help=help_text
    )
