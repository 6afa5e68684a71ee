"""Command-line interface. Each command maps to a job function, whose parameters define the command's arguments."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from typing import get_args, get_origin, get_type_hints

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from stratafill.functions.expressions import quote_identifiers
from stratafill.jobs import (
    exports,
    linkage,
    revisions,
    streams,
    studies,
    validation,
    yearly,
)
from stratafill.plans.directory import all_queries
from stratafill.session import build_session
from stratafill.sources import files

_ROWS_SHOWN = 50


def run_query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a built-in query on a data directory. Use the ``list`` command to see the available queries."""
    queries = all_queries()
    if name not in queries:
        raise ValueError(f"There is no query named {name}; see the command 'list'.")
    return queries[name](spark, data_dir)


COMMANDS: dict[str, Callable[..., DataFrame | dict[str, DataFrame]]] = {
    "link": linkage.run_linkage,
    "link-records": linkage.run_record_linkage,
    "report-pairs": linkage.report_saved_pairs,
    "snapshot": linkage.run_snapshot,
    "validate": validation.run_validation,
    "refresh-years": yearly.run_yearly_refresh,
    "profile": studies.run_profile,
    "sensor-intake": studies.run_sensor_intake,
    "imputation-study": studies.run_imputation_study,
    "missingness-study": studies.run_missingness_study,
    "split-sentinel": studies.run_sentinel_split,
    "gap-report": studies.run_gap_report,
    "gap-fills": studies.run_gap_fills,
    "merge": revisions.run_merge,
    "refill": revisions.run_refill,
    "export": exports.run_export,
    "stream": streams.run_stream,
    "query": run_query,
}


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="stratafill")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("list", help="List the ready-made queries.")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_job_arguments(subparser, job)
        subparser.add_argument(
            "--results",
            help="write each result to a folder under this one instead of showing it",
        )
        subparser.add_argument(
            "--results-format", default="parquet", help="default: parquet"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. The master URL and configuration come from ``spark-submit`` or Spark's defaults."""
    parser = build_parser()
    arguments = vars(parser.parse_args(argv))
    command = arguments.pop("command")
    if command == "list":
        for name, query in all_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return
    results_dir = arguments.pop("results")
    results_format = arguments.pop("results_format")
    try:
        job_output = COMMANDS[command](build_session(), **arguments)
        for name, result in (
            job_output if isinstance(job_output, dict) else {"result": job_output}
        ).items():
            if results_dir:
                files.write(result, f"{results_dir}/{name}", results_format)
            else:
                print(name)
                result.orderBy(*quote_identifiers(result.columns)).show(
                    _ROWS_SHOWN, truncate=False
                )
    except (ValueError, FileExistsError, AnalysisException) as error:
        parser.exit(1, f"\nstratafill: {error}\n")


def _add_job_arguments(
    subparser: argparse.ArgumentParser, job: Callable[..., object]
) -> None:
    """Add required job parameters as positional arguments and the rest as options, skipping the first (the session)."""
    hints = get_type_hints(job)
    for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
        arg_type, *_ = get_args(hints[name]) or (hints[name],)
        if parameter.default is parameter.empty:
            subparser.add_argument(
                name,
                type=arg_type,
                nargs="+" if get_origin(hints[name]) is list else None,
            )
        else:
            kwargs = (
                {"type": get_args(arg_type)[0], "nargs": "+"}
                if get_origin(arg_type) is list
                else {"type": arg_type}
            )
            kwargs = (
                {"action": argparse.BooleanOptionalAction}
                if arg_type is bool
                else kwargs
            )
            flag = "--" + name.replace("_", "-")
            subparser.add_argument(
                flag,
                default=parameter.default,
                help=f"default: {parameter.default}",
                **kwargs,
            )
