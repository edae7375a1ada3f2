"""Test that every job that writes to a directory is idempotent when rerun on that directory."""

from __future__ import annotations

import inspect
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from blotter.catalog import get_all_jobs
from tests.builders import list_data_files
from tests.comparing import assert_same_rows, collect_tuples
from tests.sessions import started_ahead

RUN_TIMESTAMP_COLUMNS = (
    "audit_ts",
    "committed_at",
    "ingestion_ts",
    "AUDIT_TS",
    "LOADED_AT",
)
FOLDER_PARAMETERS = {
    name: parameter
    for name, job in get_all_jobs().items()
    for parameter in inspect.signature(job).parameters
    if parameter.endswith("_dir") and parameter != "data_dir"
}
# Rollback is the only exception: each call commits a new version and appends a row to its log.
APPEND_ONLY_OUTPUTS = {"rollback_to_version": "log"}


def read_stored_rows(output_dir: Path, excluded_layer: str | None) -> Counter:
    """Count each (layer, row) pair in non-hidden Parquet files, ignoring run timestamp columns."""
    row_counts = Counter()
    for file in list_data_files(output_dir):
        layer, *subpath = file.relative_to(output_dir).parts
        if layer != excluded_layer and not any(
            part.startswith("_") for part in (layer, *subpath)
        ):
            table = pq.ParquetFile(file).read()
            projected = table.select(
                [
                    name
                    for name in table.column_names
                    if name not in RUN_TIMESTAMP_COLUMNS
                ]
            )
            row_counts.update(
                (layer, repr(_round_if_float(row))) for row in projected.to_pylist()
            )
    return row_counts


def _round_if_float(value: object) -> object:
    if isinstance(value, dict):
        return {key: _round_if_float(item) for key, item in value.items()}
    if isinstance(value, list):
        return list(map(_round_if_float, value))
    return round(value, 6) + 0.0 if isinstance(value, float) else value


@pytest.fixture(scope="module")
def reruns(request, spark, small_data, tmp_path_factory):
    def run_job(job: str, output_dir: Path) -> tuple[list, Counter]:
        result_df = get_all_jobs()[job](
            spark, small_data, **{FOLDER_PARAMETERS[job]: str(output_dir)}
        )
        return collect_tuples(result_df.drop(*RUN_TIMESTAMP_COLUMNS)), read_stored_rows(
            output_dir, APPEND_ONLY_OUTPUTS.get(job)
        )

    def make_rerun_task(job: str):
        output_dir = tmp_path_factory.mktemp(job)
        return lambda: (run_job(job, output_dir), run_job(job, output_dir))

    with started_ahead(request, make_rerun_task) as futures:
        yield futures


@pytest.mark.parametrize("job", FOLDER_PARAMETERS)
def test_rerun_returns_and_stores_same_rows(reruns, request, job):
    (first_result, first_stored), (rerun_result, rerun_stored) = reruns[
        request.node.name
    ].result()
    assert_same_rows(rerun_result, first_result)
    assert not rerun_stored - first_stored and not first_stored - rerun_stored
