"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from pathlib import Path
from typing import get_args, get_origin, get_type_hints

from pyspark.sql import SparkSession

from tillhouse.catalog import JOBS, JOBS_BY_TOPIC
from tillhouse.plans.job_config import ConfigError
from tillhouse.quality.check_file import read_checks
from tillhouse.quality.checks import Check, QualityFailure
from tillhouse.session import build_session
from tillhouse.sources.base import Source
from tillhouse.sources.columns import MissingColumns
from tillhouse.sources.landing import StoredTables, open_sources
from tillhouse.storage.scratch import materialize
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming.runner import AVAILABLE_NOW, Pace

log = logging.getLogger("tillhouse")

ARGUMENT_PARSERS = {
    str: str,
    int: int,
    Path: Path,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}

# These jobs return a report even on failure. Any row matching the predicate fails the run.
FAILURE_PREDICATES = {
    "quality_report": "NOT run_passed",
    "bulk_table_migration": "status = 'ERROR'",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. Return 0 on success, 1 on a data failure and 2 on a usage or config error."""
    parser = build_parser()
    options = parser.parse_args(argv)
    if getattr(options, "from_schemas", None) and not options.warehouse:
        parser.error("--from-schemas needs --warehouse")
    if "source" in options and not (
        options.source or getattr(options, "from_schemas", None)
    ):
        parser.error("say where the raw tables are with --source")

    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(options.master)
    try:
        return _run_job(spark, options)
    except (QualityFailure, MissingColumns, ConfigError) as error:
        log.error("%s", error)
        return 2 if isinstance(error, ConfigError) else 1


def _run_job(spark: SparkSession, options: argparse.Namespace) -> int:
    job = JOBS[options.job]
    result = job(spark, **_build_job_arguments(spark, job, options))
    failure_predicate = FAILURE_PREDICATES.get(options.job)
    if failure_predicate:
        result = materialize(result, "report")
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=80)
    return int(
        bool(failure_predicate) and not result.filter(failure_predicate).isEmpty()
    )


def _build_job_arguments(
    spark: SparkSession, job: Callable, options: argparse.Namespace
) -> dict:
    values = dict(vars(options))
    values["warehouse"] = options.warehouse and Warehouse(spark, options.warehouse)
    if values.get("from_schemas"):
        landing_source = options.source and open_sources(spark, options.source)
        values["source"] = StoredTables(
            values["warehouse"], options.from_schemas, landing_source
        )
    if "files_per_batch" in values:
        values["pace"] = Pace(options.files_per_batch, options.every)
    return {
        name: values[name]
        for name in inspect.signature(job).parameters
        if name in values
    }


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per registered job."""
    overview = "\n\n".join(
        "\n".join(
            [
                f"{topic}:",
                *(f"  {job.__name__:34}{_get_job_summary(job)}" for job in jobs),
            ]
        )
        for topic, jobs in JOBS_BY_TOPIC.items()
    )
    formatter = argparse.RawDescriptionHelpFormatter
    parser = argparse.ArgumentParser(
        "tillhouse", epilog=overview, formatter_class=formatter
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        _add_options(
            subparsers.add_parser(
                name, description=description, formatter_class=formatter
            ),
            job,
        )
    return parser


def _get_job_summary(job: Callable) -> str:
    return inspect.getdoc(job).splitlines()[0].replace("``", "")


def _add_options(subparser: argparse.ArgumentParser, job: Callable) -> None:
    add = subparser.add_argument
    hints = get_type_hints(job)
    if "source" in hints:
        add("--source", help="the folder of raw tables")
    if hints.get("source") == Source:
        add(
            "--from-schemas",
            nargs="+",
            help="prefer the warehouse's tables in these schemas",
        )
    if "pace" in hints:
        add("--files-per-batch", type=int, default=AVAILABLE_NOW.files_per_batch)
        add(
            "--every",
            help="keep running, with a batch every so often, such as '5 minutes'",
        )
    add(
        "--warehouse",
        required=hints.get("warehouse") is Warehouse,
        help="the folder of the stored tables; without it a job is a trial in a scratch folder",
    )
    for name, parameter in inspect.signature(job).parameters.items():
        if name not in ("spark", "source", "warehouse", "pace"):
            required = parameter.default is parameter.empty
            flag = "--" + name.replace("_", "-")
            add(
                flag,
                required=required,
                default=argparse.SUPPRESS,
                **_get_argparse_kwargs(hints[name]),
            )
    add(
        "--output",
        help="write the result as Parquet to this new folder instead of showing it",
    )
    add("--rows", type=int, default=40, help="how many rows of the result to show")
    add("--master", help="the Spark master, if spark-submit does not set it")


def _get_argparse_kwargs(hint: object) -> dict:
    """Return the ``add_argument`` keyword arguments for a parameter's type hint."""
    if hint == Sequence[Check]:
        return {"type": read_checks, "metavar": "YAML_FILE"}
    if get_origin(hint) is Mapping:
        return {"nargs": "+", "action": _Pairs, "metavar": "NAME=VALUE"}
    converter = ARGUMENT_PARSERS[(get_args(hint) or [hint])[0]]
    return {"type": converter, "nargs": "*" if get_origin(hint) is Sequence else None}


class _Pairs(argparse.Action):
    def __call__(self, parser, namespace, values, option_string=None) -> None:
        if not all("=" in value for value in values):
            parser.error(f"{option_string} takes NAME=VALUE")
        setattr(namespace, self.dest, dict(value.split("=", 1) for value in values))
