"""Run a job from the command line: ``python -m starloom JOB --help`` shows its options."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from starloom.jobs import Jobs, discover_jobs
from starloom.operators.als import Settings
from starloom.operators.rings import RingRules
from starloom.operators.search import grid_of
from starloom.streaming.runner import Pace

# These options are parsed as JSON objects and passed to their builder as keyword arguments.
BUILDERS = {"settings": Settings, "grid": grid_of, "pace": Pace, "rules": RingRules}
MAX_DISPLAY_ROWS = 50


def build_parser(jobs: Jobs | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job parameter."""
    parser = argparse.ArgumentParser(prog="starloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted((jobs or discover_jobs()).items()):
        help_text = inspect.getdoc(job).replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=help_text.splitlines()[0], description=inspect.getdoc(job)
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=_get_arg_converter(parameter),
                required=parameter.default is parameter.empty,
                default=argparse.SUPPRESS,
                help=parameter.annotation,
            )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs | None = None) -> None:
    options = vars(build_parser(jobs).parse_args(argv))
    job = options.pop("job")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("starloom").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"starloom {job.__name__}").getOrCreate()
    job(spark, **options).show(MAX_DISPLAY_ROWS, truncate=False)


def _get_arg_converter(parameter: inspect.Parameter) -> Callable[[str], object]:
    if parameter.name in BUILDERS:
        return lambda value: BUILDERS[parameter.name](**json.loads(value))
    return str if parameter.annotation.startswith(("str", "Literal")) else json.loads


if __name__ == "__main__":
    main()
