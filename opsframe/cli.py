"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import logging
import types
import typing
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from opsframe.functions.times import as_utc
from opsframe.jobs import Job, all_jobs
from opsframe.session import build_session
from opsframe.sinks.keyed import read_current_rows
from opsframe.sinks.table import Table, publish

_INSPECT = "inspect"


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build an argument parser from the signatures of `jobs`, which defaults to all registered jobs."""
    parser = argparse.ArgumentParser(
        prog="opsframe", description="Spark jobs for the data of a cloud estate."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, function in (jobs or all_jobs()).items():
        doc = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}", **_option_kwargs(parameter)
            )
        subparser.set_defaults(function=function)
        subparser.add_argument(
            "--result-table",
            help="also store the job's result as a table in this folder",
        )
        _add_show_option(subparser)

    subparser = subparsers.add_parser(
        _INSPECT, help="Describe a stored table, such as a quarantine or an outbox."
    )
    subparser.add_argument("path", help="the table's folder")
    subparser.add_argument(
        "--unused",
        action="store_true",
        help="list the data folders that the table no longer needs",
    )
    _add_show_option(subparser)
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected subcommand. Results may contain secrets, so rows are printed only with `--show`."""
    options = dict(vars(args))
    name = options.pop("job")
    show_rows = options.pop("show")
    result_df = (
        _inspect_table(spark, **options)
        if name == _INSPECT
        else _execute_job(spark, **options)
    )
    if show_rows:
        result_df.show(show_rows, truncate=False)
    else:
        print(f"{name}: {result_df.count()} rows")


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Parse the command line and run one job. The process exits with an error if the job fails."""
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="[%(levelname)s]\t%(asctime)s\t%(message)s")
    logging.getLogger("opsframe").setLevel(logging.INFO)
    with build_session(f"opsframe {args.job}") as spark:
        run(spark, args)


def _execute_job(
    spark: SparkSession, function: Job, result_table: str | None, **options: object
) -> DataFrame:
    result_df = function(spark, **options)
    return publish(result_df, result_table) if result_table else result_df


def _inspect_table(spark: SparkSession, path: str, unused: bool) -> DataFrame:
    table = Table(spark, path)
    df = read_current_rows(spark, path)
    print(
        f"version {table.version} of {table.committed_at:%Y-%m-%d %H:%M:%S} UTC: {df.schema.simpleString()}"
    )
    for folder in table.unused_folders() if unused else ():
        print(f"unused: {folder}")
    return df


def _add_show_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--show", type=int, metavar="ROWS", help="print the first rows")


def _option_kwargs(parameter: inspect.Parameter) -> dict:
    arg_type, kwargs = parameter.annotation, {}
    if isinstance(arg_type, types.UnionType):
        arg_type = typing.get_args(arg_type)[0]
    if typing.get_origin(arg_type) is Sequence:
        arg_type = typing.get_args(arg_type)[0]
        kwargs = {"nargs": "+"}
    kwargs["type"] = _parse_utc_datetime if arg_type is datetime else arg_type
    # The output directory and timestamp defaults are meant for trial runs; scheduled runs must set them explicitly.
    if (
        parameter.default is parameter.empty
        or parameter.name == "output_dir"
        or arg_type is datetime
    ):
        return {**kwargs, "required": True}
    return {**kwargs, "default": parameter.default, "help": "default: %(default)s"}


def _parse_utc_datetime(text: str) -> datetime:
    return as_utc(datetime.fromisoformat(text))
