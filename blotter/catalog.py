"""Registry of the library's jobs and streams, keyed by name.

A job is a public function whose first two parameters are `spark` and `data_dir`. It returns a
DataFrame, and the first line of its docstring is used as its description.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator
from types import ModuleType

from pyspark.sql import DataFrame

from blotter.streaming import bursts, layers, mirror, quality, volume

Job = Callable[..., DataFrame]

JOB_PACKAGES = ("plans", "quality", "reports", "streaming", "models")
STREAMS = {
    stream.name: stream
    for stream in (
        layers.RefinedTradeStream,
        layers.AccountHistoryStream,
        layers.DailySummaryStream,
        layers.PositionStream,
        volume.HourlyVolumeStream,
        quality.QualityMonitorStream,
        mirror.MirrorStream,
        bursts.BurstStream,
    )
}


def get_all_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in package, module and definition order."""
    return {
        name: job
        for module in _iter_job_modules()
        for name, job in get_module_jobs(module).items()
    }


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the jobs defined in `module`, keyed by name."""
    return {
        name: member for name, member in vars(module).items() if _is_job(member, module)
    }


def get_job_description(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).partition("\n")[0]


def _iter_job_modules() -> Iterator[ModuleType]:
    for name in JOB_PACKAGES:
        package = importlib.import_module(f"blotter.{name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            yield importlib.import_module(module_info.name)


def _is_job(member: object, module: ModuleType) -> bool:
    return (
        inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not member.__name__.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    )
