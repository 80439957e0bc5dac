"""Command-line interface with one subcommand per job, plus ``report`` for standard reports.

Options are generated from each job's function signature, so the two stay in sync.
"""

import argparse
import dataclasses
import inspect
import typing
from collections.abc import Callable, Sequence
from enum import Enum
from types import NoneType

from pyspark.sql import DataFrame, SparkSession

from corater.plans import (
    clustering,
    erasure,
    evaluation,
    graphs,
    learning,
    loading,
    maintenance,
    preparation,
    profiling,
    recommending,
    search,
    similarity,
    splitting,
)
from corater.session import get_spark_session
from corater.sources.sinks import RESULT_FORMATS, write_results
from corater.streaming import activity, ingest, serving
from corater.streaming import clustering as moving_clusters
from corater.workspace import pin

MAX_PREVIEW_ROWS = 20

_MODULES = (
    loading,
    preparation,
    profiling,
    splitting,
    similarity,
    recommending,
    evaluation,
    maintenance,
    erasure,
    graphs,
    clustering,
    search,
    learning,
    ingest,
    activity,
    serving,
    moving_clusters,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all job functions, keyed by subcommand name."""
    return {
        _to_kebab_case(name.removesuffix("_job")): function
        for name, function in _public_functions().items()
        if name.endswith("_job")
    }


def discover_reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all functions with the signature ``(spark, data_dir)``, keyed by report name."""
    return {
        _to_kebab_case(name): function
        for name, function in _public_functions().items()
        if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(
        "corater", description="Collaborative filtering on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, if not that of spark-submit"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in discover_jobs().items():
        docstring = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        for parameter in _get_job_parameters(job):
            if dataclasses.is_dataclass(parameter.default):
                for field in dataclasses.fields(parameter.default):
                    default = getattr(parameter.default, field.name)
                    _add_option(job_parser, field.name, field.type, default)
            else:
                _add_option(
                    job_parser, parameter.name, parameter.annotation, parameter.default
                )
    report_summaries = [
        f"{name}: {inspect.getdoc(report).splitlines()[0]}"
        for name, report in discover_reports().items()
    ]
    report_parser = subparsers.add_parser(
        "report",
        help="Compute a standard result from a folder of Parquet tables.",
        epilog="\n".join(report_summaries),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    report_parser.add_argument("name", choices=discover_reports(), metavar="NAME")
    report_parser.add_argument("--data", required=True)
    report_parser.add_argument("--output", required=True)
    report_parser.add_argument("--format", choices=RESULT_FORMATS, default="parquet")
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the parsed command and return its main result."""
    if args.command == "report":
        result = pin(discover_reports()[args.name](spark, args.data))
        write_results(result, args.output, args.format)
        return result
    job, arg_values = discover_jobs()[args.command], vars(args)
    return job(
        spark,
        **{
            parameter.name: _resolve_option_value(parameter, arg_values)
            for parameter in _get_job_parameters(job)
        },
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line, run the command and show the first rows of its result."""
    args = build_parser().parse_args(argv)
    spark_conf = dict(entry.partition("=")[::2] for entry in args.conf)
    if args.master:
        spark_conf["spark.master"] = args.master
    spark = get_spark_session(f"corater {args.command}", spark_conf)
    run(spark, args).show(MAX_PREVIEW_ROWS, truncate=60)


def _public_functions() -> dict[str, Callable]:
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[1:]


def _add_option(
    parser: argparse.ArgumentParser, name: str, option_type: type, default: object
) -> None:
    if default is inspect.Parameter.empty:
        kwargs = {"required": True}
    else:
        kwargs = {"default": default, "help": f"default: {default}"}
    if option_type is bool:
        kwargs["action"] = "store_true"
    elif option_type == Sequence[str]:
        kwargs["nargs"] = "+"
    elif NoneType in typing.get_args(option_type):
        convert = typing.get_args(option_type)[0]
        kwargs["type"] = lambda text: None if text.lower() == "none" else convert(text)
    elif issubclass(option_type, Enum):
        kwargs |= {"type": option_type, "choices": list(option_type)}
    else:
        kwargs["type"] = option_type
    parser.add_argument(f"--{_to_kebab_case(name)}", **kwargs)


def _resolve_option_value(
    parameter: inspect.Parameter, arg_values: dict[str, object]
) -> object:
    if not dataclasses.is_dataclass(parameter.default):
        return arg_values[parameter.name]
    field_names = [field.name for field in dataclasses.fields(parameter.default)]
    return dataclasses.replace(
        parameter.default, **{name: arg_values[name] for name in field_names}
    )


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
