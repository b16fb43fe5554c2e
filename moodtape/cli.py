"""Command-line interface: `python -m moodtape JOB DATA_DIR [options]`.

Options are generated from each job function's keyword parameters, so the two stay in sync.
"""

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence
from dataclasses import fields, is_dataclass
from datetime import date
from typing import get_args

from pyspark.sql import SparkSession

from moodtape.catalog import JOBS, Job
from moodtape.cluster import SESSION_SETTINGS
from moodtape.errors import StudyError
from moodtape.sources.formats import CSV_DIALECT

log = logging.getLogger("moodtape")

SAVE_OPTIONS = {
    "parquet": {},
    "csv": CSV_DIALECT | {"header": "true", "timeZone": "UTC"},
    "json": {"timeZone": "UTC"},
}


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def _add_flag(
    parser: argparse.ArgumentParser, name: str, annotation: type, default: object
) -> None:
    arg_type = (get_args(annotation) or [annotation])[0]
    flag = "--" + name.replace("_", "-")
    help_text = None if default is None else f"default: {default}"
    if default is inspect.Parameter.empty:
        parser.add_argument(flag, type=arg_type, required=True)
    elif arg_type is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default, help=help_text
        )
    else:
        converter = date.fromisoformat if arg_type is date else arg_type
        parser.add_argument(flag, type=converter, default=default, help=help_text)


def build_parser(jobs: Mapping[str, Job] = JOBS) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Dataclass options get one flag per field."""
    parser = argparse.ArgumentParser(
        prog="moodtape", description="Sentiment and price studies."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument("data_dir", help="folder with the input tables")
        subparser.add_argument(
            "--save", metavar="PATH", help="save the result as a new table"
        )
        subparser.add_argument("--save-format", choices=SAVE_OPTIONS, default="parquet")
        for option in _get_job_options(job):
            if is_dataclass(option.default):
                for field in fields(option.default):
                    _add_flag(
                        subparser,
                        field.name,
                        field.type,
                        getattr(option.default, field.name),
                    )
            else:
                _add_flag(subparser, option.name, option.annotation, option.default)
    return parser


def _resolve_option_value(
    option: inspect.Parameter, args: argparse.Namespace
) -> object:
    if not is_dataclass(option.default):
        return getattr(args, option.name)
    return option.annotation(
        **{f.name: getattr(args, f.name) for f in fields(option.default)}
    )


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> int:
    """Run one job, show or save its result, and return the exit status."""
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    job = jobs[args.job]
    builder = SparkSession.builder.appName(f"moodtape {args.job}")
    spark = builder.config(map=SESSION_SETTINGS).getOrCreate()
    try:
        result_df = job(
            spark,
            args.data_dir,
            **{o.name: _resolve_option_value(o, args) for o in _get_job_options(job)},
        )
    except StudyError as error:
        log.error("%s", error)
        return 1
    if args.save:
        result_df.write.save(
            args.save, args.save_format, **SAVE_OPTIONS[args.save_format]
        )
    else:
        result_df.show(truncate=40)
    return 0
