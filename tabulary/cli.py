"""Command-line interface with one subcommand per job and arguments derived from its signature."""

import argparse
import datetime as dt
import inspect
import types
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tabulary.plans import (
    calendar_reads,
    calendar_writes,
    catalogue,
    discovery,
    enrichment,
    models,
    traffic,
)
from tabulary.session import build_session
from tabulary.sources.store import write_table

Modules = Sequence[types.ModuleType]

JOB_MODULES = (
    catalogue,
    traffic,
    calendar_reads,
    calendar_writes,
    enrichment,
    models,
    discovery,
)


def discover_jobs(
    modules: Modules = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in `modules` whose first parameter is `spark`, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters), None) == "spark"
    }


def build_parser(modules: Modules = JOB_MODULES) -> argparse.ArgumentParser:
    """Build an argument parser with a subcommand generated from each job's signature."""
    parser = argparse.ArgumentParser(prog="tabulary", description="Run one job.")
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for job_name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            job_name, help=summary, description=description
        )
        subparser.add_argument("--output", help="the folder for the job's tables")
        subparser.add_argument(
            "--show", type=int, default=20, help="result rows to print"
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name not in ("spark", "output"):
                _add_argument(subparser, parameter)
    return parser


def _add_argument(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    if parameter.default is parameter.empty:
        subparser.add_argument(parameter.name)
        return
    arg_type = parameter.annotation
    options = {"default": parameter.default, "help": "default: %(default)s"}
    if typing.get_origin(arg_type) is Sequence:
        options["nargs"] = "*"
    if typing.get_origin(arg_type) in (Sequence, types.UnionType):
        arg_type = typing.get_args(arg_type)[0]
    if arg_type is bool:
        options["action"] = argparse.BooleanOptionalAction
    else:
        options["type"] = dt.date.fromisoformat if arg_type is dt.date else arg_type
    subparser.add_argument("--" + parameter.name.replace("_", "-"), **options)


def main(argv: Sequence[str] | None = None, modules: Modules = JOB_MODULES) -> None:
    """Run a job. If it has no `output` parameter, write its result to `--output` when given."""
    args = vars(build_parser(modules).parse_args(argv))
    job_name, output, num_rows = (args.pop(key) for key in ("job", "output", "show"))
    spark_conf = dict(setting.split("=", 1) for setting in args.pop("conf"))
    job = discover_jobs(modules)[job_name]
    spark = build_session(settings=spark_conf)
    if "output" in inspect.signature(job).parameters:
        result_df = job(spark, output=output, **args)
    else:
        result_df = job(spark, **args)
        if output:
            result_df = write_table(result_df, output, job_name)
    result_df.show(num_rows, truncate=40)
