"""Run a job from the command line: ``python -m riskfold <job> <data folder> [options]``."""

import argparse
import inspect
import logging
import sys
import typing
from collections.abc import Callable, Mapping, Sequence

from riskfold.jobs import JOBS
from riskfold.runtime import build_session
from riskfold.sources.outputs import OutputFolder

logger = logging.getLogger("riskfold")


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job parameter."""
    parser = argparse.ArgumentParser(prog="riskfold", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument("data_dir", help="folder of the input tables")
        subparser.add_argument(
            "--result-dir",
            help="publish the whole result here instead of showing its first rows",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}", **_argument_options(parameter)
            )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS) -> int:
    """Run the job specified by the command-line arguments and return the exit status."""
    options = vars(build_parser(jobs).parse_args(argv))
    job_name = options.pop("job")
    result_dir = options.pop("result_dir")
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logger.setLevel(logging.INFO)
    spark = build_session()
    try:
        result_df = jobs[job_name](spark, **options)
        if result_dir:
            OutputFolder(spark, result_dir).write_table(job_name, result_df)
        else:
            result_df.show(truncate=False)
    except Exception:
        logger.exception("%s failed", job_name)
        return 1
    return 0


def _argument_options(parameter: inspect.Parameter) -> dict:
    value_type = next(iter(typing.get_args(parameter.annotation)), parameter.annotation)
    options = (
        {"action": argparse.BooleanOptionalAction}
        if value_type is bool
        else {"type": value_type}
    )
    if typing.get_origin(parameter.annotation) is Sequence:
        options["nargs"] = "+"
    if parameter.default is parameter.empty:
        return {**options, "required": True}
    return {**options, "default": parameter.default, "help": "default: %(default)s"}


if __name__ == "__main__":
    sys.exit(main())
