"""The command line: `python -m blotter --help`, or `spark-submit blotter/__main__.py --help`."""

from __future__ import annotations

import argparse
import inspect
import logging
import time
from collections.abc import Sequence
from datetime import date, datetime, timezone
from typing import Any, get_args, get_type_hints

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.catalog import STREAMS, Job, get_all_jobs, get_job_description
from blotter.layers.stored import StoredLayers
from blotter.layers.upkeep import IncrementalRun
from blotter.plans.evolution import run_with_schema_evolution
from blotter.plans.export import export_layers
from blotter.plans.medallion import run_all_layers
from blotter.plans.views import VIEWS, register_views
from blotter.reports.standard import publish_reports
from blotter.session import build_session
from blotter.sources.feeds import FEEDS
from blotter.sources.landing import LandingPaths, get_file_pattern
from blotter.sources.tables import AUDIT_RESULTS, Warehouse
from blotter.streaming.ingest import start_ingest
from blotter.streaming.runner import await_queries


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command, on the active session if there is one."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("blotter").setLevel(logging.INFO)
    options.command(options)


def parse_parameters(job: Job, assignments: Sequence[str]) -> dict[str, Any]:
    """Turn `name=value` texts into a job's keyword arguments. A time without a zone is in UTC."""
    settable = list(inspect.signature(job).parameters)[2:]
    hints = get_type_hints(job)
    readers = {datetime: _read_instant, date: date.fromisoformat}
    parameters = {}
    for assignment in assignments:
        name, _, text = assignment.partition("=")
        if name not in settable:
            raise SystemExit(
                f"{job.__name__} has no parameter {name}; it takes {settable}"
            )
        kind = (get_args(hints[name]) or [hints[name]])[0]
        parameters[name] = readers.get(kind, kind)(text)
    return parameters


def _run(options: argparse.Namespace) -> None:
    """Rebuild all seven tables from a landing folder, or finish a run that stopped."""
    warehouse = run_all_layers(
        _get_spark_session(),
        _resolve_landing_paths(options),
        options.warehouse,
        options.promote,
    )
    warehouse.read(AUDIT_RESULTS).show(truncate=False)


def _update(options: argparse.Namespace) -> None:
    """Keep all seven tables current, loading only the files that are new."""
    run = IncrementalRun(Warehouse(_get_spark_session(), options.warehouse))
    run.update(_resolve_landing_paths(options))
    while options.interval:
        time.sleep(_parse_interval_seconds(options.interval))
        run.update(_resolve_landing_paths(options))
    run.stored.read_finished(AUDIT_RESULTS).show(truncate=False)


def _withdraw(options: argparse.Namespace) -> None:
    """Take one bad load out of all seven tables."""
    IncrementalRun(Warehouse(_get_spark_session(), options.warehouse)).withdraw(
        options.load
    )


def _rollback(options: argparse.Namespace) -> None:
    """Make an earlier version of all seven tables the current one."""
    IncrementalRun(Warehouse(_get_spark_session(), options.warehouse)).rollback(
        options.version
    )


def _history(options: argparse.Namespace) -> None:
    """List the versions of the stored tables, newest first."""
    _deliver(
        StoredLayers(Warehouse(_get_spark_session(), options.warehouse)).log.history(),
        options.output,
    )


def _report(options: argparse.Namespace) -> None:
    """Write the four standard reports from the stored curated and audit tables."""
    publish_reports(
        Warehouse(_get_spark_session(), options.warehouse),
        Warehouse(_get_spark_session(), options.output),
    )


def _evolve(options: argparse.Namespace) -> None:
    """Rebuild the raw tables and refined trades with a typed column for every field sent."""
    run_with_schema_evolution(
        _resolve_landing_paths(options),
        Warehouse(_get_spark_session(), options.warehouse),
    )


def _ingest(options: argparse.Namespace) -> None:
    """Append new files to the two raw tables only, each file exactly once."""
    warehouse = Warehouse(_get_spark_session(), options.warehouse)
    await_queries(
        *(
            start_ingest(warehouse, options.input, feed, options.interval)
            for feed in FEEDS
        )
    )


def _export(options: argparse.Namespace) -> None:
    """Write the curated and audit tables in the shape of the data warehouse's tables."""
    source = Warehouse(_get_spark_session(), options.warehouse)
    export_layers(
        StoredLayers(source).read_finished, Warehouse(source.spark, options.output)
    )


def _sql(options: argparse.Namespace) -> None:
    """Run a Spark SQL query on the seven stored tables."""
    warehouse = Warehouse(_get_spark_session(), options.warehouse)
    register_views(warehouse, options.version, options.as_of)
    _deliver(warehouse.spark.sql(options.query), options.output)


def _stream(options: argparse.Namespace) -> None:
    """Keep a table current from raw Parquet files that arrive in an inbox."""
    job = STREAMS[options.name](Warehouse(_get_spark_session(), options.warehouse))
    if options.interval:
        await_queries(job.start(options.inbox, options.interval))
    _deliver(job.catch_up(options.inbox), options.output)


def _job(options: argparse.Namespace) -> None:
    """Run one job on the tables of a data folder."""
    job = get_all_jobs()[options.name]
    result = job(
        _get_spark_session(), options.data, **parse_parameters(job, options.set)
    )
    _deliver(result, options.output)


def _list(_: argparse.Namespace) -> None:
    """Name every job and say what it is for."""
    for name, job in get_all_jobs().items():
        print(f"{name:<30}{get_job_description(job)}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="blotter", description="Trade and account processing."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    folders = {
        "input": "landing folder with trades/*.json and account_events/*.json",
        "warehouse": "folder of the stored tables",
        "output": "folder to write to",
        "inbox": "folder with one subfolder of Parquet files per raw table",
        "data": "folder with one <table>.parquet per input table",
    }

    def add(command, *needed: str) -> argparse.ArgumentParser:
        name = command.__name__.lstrip("_")
        text = command.__doc__
        sub = commands.add_parser(name, help=text, description=text)
        sub.set_defaults(command=command)
        for folder in needed:
            sub.add_argument(
                f"--{folder}", required=True, metavar="URI", help=folders[folder]
            )
        return sub

    run, update, evolve = (
        add(command, "warehouse") for command in (_run, _update, _evolve)
    )
    for sub in (run, update, evolve):
        sub.add_argument("--input", metavar="URI", help=folders["input"])
        for feed in FEEDS:
            sub.add_argument(
                f"--{feed.label}", metavar="PATTERN", help="its files, if elsewhere"
            )
    run.add_argument(
        "--promote", metavar="COLUMNS", help="extra fields, such as 'urgent boolean'"
    )
    add(_withdraw, "warehouse").add_argument(
        "load", type=int, help="the load's batch_id"
    )
    add(_rollback, "warehouse").add_argument(
        "version", type=int, help="see the history command"
    )
    history = add(_history, "warehouse")
    add(_report, "warehouse", "output")
    ingest = add(_ingest, "input", "warehouse")
    add(_export, "warehouse", "output")
    stream = add(_stream, "inbox", "warehouse")
    stream.add_argument("name", choices=STREAMS)
    for sub in (update, ingest, stream):
        sub.add_argument(
            "--interval", help="keep polling this often, such as '5 minutes'"
        )
    job = add(_job, "data")
    job.add_argument(
        "name", choices=get_all_jobs(), metavar="NAME", help="see the list command"
    )
    job.add_argument("--set", action="append", default=[], metavar="PARAMETER=VALUE")
    sql = add(_sql, "warehouse")
    sql.add_argument("query", help=f"a query on the views {', '.join(VIEWS)}")
    sql.add_argument("--version", type=int, help="read the tables as of this version")
    sql.add_argument(
        "--as-of", type=_read_instant, metavar="TIME", help="or of this commit time"
    )
    for sub in (job, sql, stream, history):
        sub.add_argument(
            "--output", metavar="URI", help="new folder for the result; else show it"
        )
    add(_list)
    return parser


def _resolve_landing_paths(options: argparse.Namespace) -> LandingPaths:
    patterns = {feed: getattr(options, feed.label) for feed in FEEDS}
    if not options.input and not all(patterns.values()):
        raise SystemExit("give --input, or a file pattern for each feed")
    return {
        feed: given or get_file_pattern(options.input, feed)
        for feed, given in patterns.items()
    }


def _parse_interval_seconds(interval: str) -> float:
    after_epoch = F.timestamp_micros(F.lit(0)) + F.lit(interval).cast("interval")
    return _get_spark_session().range(1).select(after_epoch.cast("double")).first()[0]


def _deliver(result: DataFrame, folder: str | None) -> None:
    if folder:
        result.write.parquet(folder)
    else:
        result.show(truncate=False)


def _get_spark_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _read_instant(text: str) -> datetime:
    instant = datetime.fromisoformat(text)
    return instant if instant.tzinfo else instant.replace(tzinfo=timezone.utc)
