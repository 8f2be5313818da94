"""Command-line interface. Each query and job is a subcommand with its parameters as options."""

import argparse
import inspect
import json
import pkgutil
import types
import typing
from collections.abc import Callable, Iterable, Sequence
from datetime import date, datetime, timedelta
from importlib import import_module

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from spokework.documents.indexing import index_uploads
from spokework.loading.headed_csv import load_reviews
from spokework.loading.trips import load_trips
from spokework.loading.weather import load_weather
from spokework.loading.weather_summary import summarize_files
from spokework.operators.inference import Model
from spokework.plans.session import session_builder
from spokework.sources.files import list_files
from spokework.streaming.ingest import ingest_trips, ingest_weather

PACKAGES = (
    "loading",
    "trips",
    "weather",
    "dashboard",
    "history",
    "streaming",
    "reviews",
    "documents",
    "search",
)

# Jobs that operate on user-supplied folders and catalog tables instead of the input tables.
FOLDER_INPUT_JOBS = (
    list_files,
    load_trips,
    load_weather,
    load_reviews,
    summarize_files,
    ingest_trips,
    ingest_weather,
    index_uploads,
)

# Maps each supported parameter type to its argparse metavar and converter.
_OPTION_TYPES = {
    str: ("TEXT", str),
    int: ("N", int),
    float: ("X", float),
    date: ("YYYY-MM-DD", date.fromisoformat),
    datetime: ("YYYY-MM-DDTHH:MM", datetime.fromisoformat),
    timedelta: (
        "SECONDS",
        lambda text: None if text == "none" else timedelta(seconds=float(text)),
    ),
    Model: ("MODULE:NAME", pkgutil.resolve_name),
    tuple[str, ...]: ("JSON_LIST", lambda text: tuple(json.loads(text))),
}


def get_module_jobs(module: types.ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in a module, keyed by name."""
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function) and function.__module__ == module.__name__
        if not name.startswith("_")
    }


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs from the ``queries`` module of each of the ``PACKAGES``, keyed by name."""
    modules = (import_module(f"spokework.{package}.queries") for package in PACKAGES)
    return {
        name: job for module in modules for name, job in get_module_jobs(module).items()
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job from ``FOLDER_INPUT_JOBS`` or ``get_all_queries``."""
    run("spokework", (*FOLDER_INPUT_JOBS, *get_all_queries().values()), argv)


def run(program: str, jobs: Iterable[Callable], argv: Sequence[str] | None) -> None:
    """Run the job selected by ``argv``, reusing the active Spark session or creating one."""
    options = vars(_build_parser(program, jobs).parse_args(argv))
    job = options.pop("job")
    output = options.pop("output", None)
    spark = session_builder(f"{program} {job.__name__}").getOrCreate()
    result = job(spark, **options)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif output is not None:
        result.write.parquet(output)
    elif isinstance(result, DataFrame):
        result.show(truncate=60)
    elif result is not None:
        print(result)


def _build_parser(program: str, jobs: Iterable[Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=program, description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in jobs:
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            job.__name__, help=summary, description=description
        )
        subparser.set_defaults(job=job)
        signature = inspect.signature(job)
        for parameter in signature.parameters.values():
            _add_option(subparser, parameter)
        if signature.return_annotation is DataFrame:
            subparser.add_argument(
                "--output", help="write the result to this new Parquet folder"
            )
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    param_type = parameter.annotation
    if isinstance(param_type, types.UnionType):
        param_type = typing.get_args(param_type)[0]
    if param_type in _OPTION_TYPES:
        metavar, converter = _OPTION_TYPES[param_type]
        parser.add_argument(
            "--" + parameter.name.replace("_", "-"),
            type=converter,
            metavar=metavar,
            required=parameter.default is parameter.empty,
            default=argparse.SUPPRESS,
        )
