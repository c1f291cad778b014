"""Run one job on a folder of input tables."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from tillroll.jobs import JOBS
from tillroll.session import build_session
from tillroll.sources.workspace import write_table

Job = Callable[..., DataFrame]

_TYPE_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    """Run the selected job, writing its result if the job takes no ``output_dir``."""
    options = vars(build_parser(jobs).parse_args(argv))
    name, input_dir, output_dir, show = map(
        options.pop, ("job", "input_dir", "output_dir", "show")
    )
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillroll").setLevel(logging.INFO)

    job, spark = jobs[name], build_session()
    if "output_dir" in inspect.signature(job).parameters:
        result = job(spark, input_dir, output_dir, **options)
    else:
        result = write_table(job(spark, input_dir, **options), f"{output_dir}/{name}")
    if show:
        result.show(show)


def build_parser(jobs: Mapping[str, Job] = JOBS) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per keyword-only parameter."""
    parser = argparse.ArgumentParser(prog="tillroll", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.partition("\n")[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument("input_dir", help="folder that holds the input tables")
        subparser.add_argument(
            "output_dir", help="folder under which the job's tables are written"
        )
        subparser.add_argument(
            "--show", type=int, metavar="N", help="print N rows of the result"
        )
        _add_job_options(subparser, job)
    return parser


def _add_job_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    for parameter in inspect.signature(job).parameters.values():
        if parameter.kind is not parameter.KEYWORD_ONLY:
            continue
        flag = "--" + parameter.name.replace("_", "-")
        annotation = parameter.annotation
        if annotation is bool:
            subparser.add_argument(flag, action="store_true")
            continue
        value_type = next(iter(get_args(annotation)), annotation)
        is_required = parameter.default is parameter.empty
        subparser.add_argument(
            flag,
            type=_TYPE_PARSERS.get(value_type, value_type),
            nargs="*" if get_origin(annotation) is Sequence else None,
            default=parameter.default,
            required=is_required,
            help="required" if is_required else "default: %(default)s",
        )
