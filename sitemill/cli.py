"""Command-line interface: `python -m sitemill JOB INPUT OUTPUT [options]`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from sitemill.catalog import JOBS
from sitemill.session import build_session
from sitemill.sources.files import Location
from sitemill.sources.formats import TABLE_FORMATS, write_files
from sitemill.sources.store import StoredTable


def export_table(spark: SparkSession, source: str) -> DataFrame:
    """Export a stored table's current rows as plain files for tools that can't read the table format."""
    return StoredTable(spark, source).read()


_COMMANDS = {**JOBS, "export_table": export_table}


def build_parser(
    jobs: Mapping[str, Callable[..., DataFrame]] = _COMMANDS, program: str = "sitemill"
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=program, description="Run a job on Spark.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("input", help="the folder to read from")
        subparser.add_argument("output", help="the folder to write to")
        if not _writes_own_output(job):
            subparser.add_argument(
                "--format", choices=TABLE_FORMATS, default="parquet", dest="file_format"
            )
            subparser.add_argument(
                "--partition-by", nargs="+", default=[], metavar="COLUMN"
            )
        for param in inspect.signature(job).parameters.values():
            if param.kind is param.KEYWORD_ONLY:
                _add_option(subparser, param)
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable[..., DataFrame]] = _COMMANDS,
    program: str = "sitemill",
) -> None:
    options = vars(build_parser(jobs, program).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("sitemill").setLevel(logging.INFO)
    name = options.pop("job")
    source = options.pop("input")
    output = options.pop("output")
    job = jobs[name]
    spark = SparkSession.getActiveSession() or build_session(f"sitemill {name}")
    if _writes_own_output(job):
        job(spark, source, output, **options)
        return
    file_format = options.pop("file_format")
    partition_by = options.pop("partition_by")
    with Location(spark, output).published() as staging:
        write_files(job(spark, source, **options), staging, file_format, partition_by)


def _writes_own_output(job: Callable[..., DataFrame]) -> bool:
    return "output" in inspect.signature(job).parameters


def _add_option(parser: argparse.ArgumentParser, param: inspect.Parameter) -> None:
    flag = "--" + param.name.replace("_", "-")
    param_type = (get_args(param.annotation) or [param.annotation])[0]
    if param_type is bool:
        parser.add_argument(flag, action="store_true")
    else:
        converter = date.fromisoformat if param_type is date else param_type
        parser.add_argument(
            flag, type=converter, default=param.default, help="default: %(default)s"
        )
