"""Command-line interface: one subcommand per job, with the job's keyword-only parameters as options."""

import argparse
import dataclasses
import inspect
import logging
import types
import typing
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from shelfgraph.jobs.registry import Job, discover_jobs
from shelfgraph.plans.scratch import discard_intermediates
from shelfgraph.reporting import logger
from shelfgraph.session import build_session


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: type, default: object
) -> None:
    """Add a CLI option for a parameter, or one option per field if it is a dataclass."""
    if dataclasses.is_dataclass(annotation):
        for field in dataclasses.fields(annotation):
            _add_option(parser, field.name, field.type, getattr(default, field.name))
        return
    if isinstance(annotation, types.UnionType):
        annotation = typing.get_args(annotation)[0]
    is_list = typing.get_origin(annotation) is Sequence
    value_type = typing.get_args(annotation)[0] if is_list else annotation
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        type=date.fromisoformat if value_type is date else value_type,
        nargs="*" if is_list else None,
        default=default,
        help=None if default is None else "default: %(default)s",
    )


def _get_option_value(name: str, annotation: type, args: argparse.Namespace) -> object:
    if dataclasses.is_dataclass(annotation):
        fields = dataclasses.fields(annotation)
        return annotation(
            **{
                field.name: _get_option_value(field.name, field.type, args)
                for field in fields
            }
        )
    return getattr(args, name)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfgraph", description="Book-rating analytics on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir", help="folder of the input tables, each as <name>.parquet"
        )
        subparser.add_argument(
            "--save-to", help="new folder for the result as Parquet; shown if not given"
        )
        for option in _get_job_options(job):
            _add_option(subparser, option.name, option.annotation, option.default)
    return parser


def get_job_kwargs(args: argparse.Namespace) -> dict[str, object]:
    """Build the selected job's keyword arguments from the parsed CLI arguments."""
    return {
        option.name: _get_option_value(option.name, option.annotation, args)
        for option in _get_job_options(args.job)
    }


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    result = args.job(spark, args.data_dir, **get_job_kwargs(args))
    if args.save_to:
        result.write.parquet(args.save_to)
    else:
        result.show(truncate=False)


def main() -> None:
    args = build_parser().parse_args()
    logging.basicConfig(format="%(asctime)s %(message)s")
    logger.setLevel(logging.INFO)
    with build_session() as spark:
        run(spark, args)
        discard_intermediates(spark)
