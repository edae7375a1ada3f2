"""Progress markers for detecting incomplete runs that span several writes."""

from __future__ import annotations

from pyspark.sql import SparkSession

from blotter.sources.files import glob, join_path, write_text
from blotter.sources.tables import IncompleteTableError

_BEGUN, _DONE = "begun", "done"


class ProgressTracker:
    """Tracks runs with numbered start and completion markers under `<folder>/_progress`."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder

    def begin(self) -> int:
        """Mark a run as started and return its ID. A retry reuses the unfinished run's ID."""
        run_id, state = self._last()
        if state == _BEGUN:
            return run_id
        self._mark(run_id + 1, _BEGUN)
        return run_id + 1

    def finish(self) -> None:
        """Mark the current run as complete."""
        run_id, state = self._last()
        if state == _BEGUN:
            self._mark(run_id, _DONE)

    def is_unfinished(self) -> bool:
        """Return whether the latest run has started but not completed."""
        return self._last()[1] == _BEGUN

    def require_finished(self) -> None:
        """Raise if the latest run is incomplete, as the folder may mix old and new data."""
        if self.is_unfinished():
            raise IncompleteTableError(f"the last run on {self._folder} did not finish")

    def _last(self) -> tuple[int, str]:
        markers = glob(
            self._spark, join_path(self._folder, "_progress", f"*.{{{_BEGUN},{_DONE}}}")
        )
        run_id, state = (
            markers[-1].rpartition("/")[2].split(".") if markers else (0, _DONE)
        )
        return int(run_id), state

    def _mark(self, run_id: int, state: str) -> None:
        write_text(
            self._spark,
            join_path(self._folder, "_progress", f"{run_id:09d}.{state}"),
            "",
        )
