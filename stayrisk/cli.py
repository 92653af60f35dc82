"""Command-line interface: ``python -m stayrisk <job> <folder> [options]``. Options come from each job's signature."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from stayrisk.plans import (
    cohort,
    evaluation,
    exploration,
    features,
    ingestion,
    linear_models,
    measures,
    profiles,
    resampling,
    stored_models,
    studies,
    tree_models,
    tuning,
)
from stayrisk.session import build_session
from stayrisk.streaming import runs

_JOB_MODULES = (
    ingestion,
    cohort,
    profiles,
    measures,
    exploration,
    features,
    resampling,
    linear_models,
    tree_models,
    tuning,
    studies,
    stored_models,
    evaluation,
    runs,
)

_OPTION_TYPES = {int: int, float: float, str: str, str | None: str}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name. A job is a public function defined in a job module that takes a ``spark`` parameter."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "spark" in inspect.signature(function).parameters
    }


def _add_parameter(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    if parameter.default is parameter.empty:
        subparser.add_argument(parameter.name)
    elif parameter.annotation is bool:
        subparser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=parameter.default
        )
    elif parameter.annotation in _OPTION_TYPES:
        subparser.add_argument(
            flag, type=_OPTION_TYPES[parameter.annotation], default=parameter.default
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="stayrisk", description="Cohort analytics and readmission risk models."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, function in discover_jobs().items():
        description = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            _add_parameter(subparser, parameter)
        subparser.add_argument(
            "--result",
            help="write the returned table to this new Parquet folder; else show its top",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected job."""
    options = vars(_build_parser().parse_args(argv))
    job = discover_jobs()[options.pop("job")]
    result_path = options.pop("result")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("stayrisk").setLevel(logging.INFO)
    result = job(build_session(), **options)
    if result_path:
        result.write.parquet(result_path)
    else:
        result.show()
