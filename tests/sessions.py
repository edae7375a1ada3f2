"""Helpers for creating Spark sessions with custom settings and running small jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from blotter.operators.slices import MIN_SLICE_ROWS_SETTING
from blotter.sources.journal import PREFILTER_BYTES_SETTING

LARGE_DATA_SETTINGS = {
    MIN_SLICE_ROWS_SETTING: "3",
    PREFILTER_BYTES_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
NON_DEFAULT_SETTINGS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    "spark.sql.caseSensitive": "true",
    "spark.sql.session.timeZone": "Pacific/Auckland",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def create_session_with_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Create a session with `settings` on the same SparkContext, leaving `spark` unchanged."""
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


@contextmanager
def started_ahead(
    request: pytest.FixtureRequest, prepare: Callable[..., Callable[[], object]]
) -> Iterator[dict[str, Future]]:
    """Submit a task for each selected test using the requesting fixture; yield futures by test name.

    `prepare` takes a test's parameters and returns the callable to run. On small tables, runtime is
    dominated by single-threaded query planning, so several concurrent jobs take little longer than one.
    """
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    tasks = {test.name: prepare(**test.callspec.params) for test in tests}
    pool = ThreadPoolExecutor(max_workers=6)
    try:
        yield {name: pool.submit(task) for name, task in tasks.items()}
    finally:
        pool.shutdown(cancel_futures=True)
