"""Command-line interface: ``python -m tercet JOB DATA_DIR [options]``. Job parameters are exposed as options."""

import argparse
import importlib
import inspect
import logging
import pkgutil
import typing
from collections.abc import Callable, Sequence
from types import ModuleType, UnionType

from pyspark.sql import DataFrame

from tercet import plans, streaming
from tercet.session import build_session
from tercet.sources.tables import publish

OPTION_TYPES = (bool, int, float, str, Sequence[str])

Jobs = dict[str, Callable[..., DataFrame]]


def get_module_jobs(module: ModuleType) -> Jobs:
    """Return a module's jobs by name: public functions requiring only ``(spark, data_dir)``, except ``read_*``."""
    jobs = {}
    for name, function in inspect.getmembers(module, inspect.isfunction):
        parameters = inspect.signature(function).parameters.values()
        required = [
            parameter.name
            for parameter in parameters
            if parameter.default is parameter.empty
        ]
        if required == ["spark", "data_dir"] and not name.startswith(("_", "read_")):
            jobs[name] = function
    return jobs


def discover_jobs() -> Jobs:
    """Return all batch and streaming jobs, sorted by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= get_module_jobs(importlib.import_module(module_info.name))
    return dict(sorted(jobs.items()))


def build_parser(jobs: Jobs | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        prog="tercet", description="Run one job and show or save its result."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (jobs or discover_jobs()).items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder that holds the input feeds")
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="how many result rows to print"
        )
        subparser.add_argument(
            "--save", help="store the whole result as a table at this path"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs | None = None) -> None:
    """Run the job named in ``argv``. ``jobs`` defaults to all batch and streaming jobs."""
    options = vars(build_parser(jobs).parse_args(argv))
    job, master, show_rows, save_path = (
        options.pop(name) for name in ("job", "master", "show", "save")
    )
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tercet").setLevel(logging.INFO)
    result = job(build_session(master), **options)
    (publish(result, save_path) if save_path else result).show(show_rows, truncate=60)


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    """Add an option for a job parameter, skipping types the command line can't express, such as Column."""
    annotation = parameter.annotation
    allowed_types = (
        typing.get_args(annotation)
        if isinstance(annotation, UnionType)
        else (annotation,)
    )
    option_type = next(
        (candidate for candidate in allowed_types if candidate in OPTION_TYPES), None
    )
    flag = f"--{parameter.name.replace('_', '-')}"
    if option_type is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=parameter.default
        )
    elif option_type == Sequence[str]:
        parser.add_argument(flag, nargs="+", default=parameter.default)
    elif float in allowed_types and str in allowed_types:
        parser.add_argument(flag, type=_number_or_text, default=parameter.default)
    elif option_type is not None:
        parser.add_argument(
            flag,
            type=option_type,
            default=parameter.default,
            help="default: %(default)s",
        )


def _number_or_text(argument: str) -> float | str:
    try:
        return float(argument)
    except ValueError:
        return argument
