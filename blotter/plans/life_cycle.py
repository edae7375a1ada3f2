"""Warehouse lifecycle: a full run, incremental updates, a rollback and per-version time travel."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.layers.stored import StoredLayers
from blotter.layers.upkeep import IncrementalRun
from blotter.plans.medallion import FullRun, compute_control_totals
from blotter.session import run_concurrently
from blotter.sources.landing import restore_landing
from blotter.sources.tables import Warehouse


def totals_by_version(layers: StoredLayers, versions: range) -> DataFrame:
    """Return control totals for all seven tables at each given version, joined to its log entry."""

    def compute_totals(version: int) -> DataFrame:
        totals = compute_control_totals(partial(layers.read, version=version))
        return totals.withColumn("version", F.lit(version).cast("bigint"))

    version_totals = run_concurrently(
        layers.spark, *(partial(compute_totals, version) for version in versions)
    )
    history = layers.log.history().drop("restored_version")
    return history.join(reduce(DataFrame.unionByName, version_totals), "version")


def warehouse_history(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    second_delivery: str = "20260408",
    third_delivery: str = "20260415",
) -> DataFrame:
    """Run a full load and two updates, roll back the last, and return control totals per version.

    `second_delivery` and `third_delivery` are the archived file names at which those deliveries
    start. Steps that are already committed are skipped, so the job can be interrupted and rerun.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    layers = StoredLayers(warehouse)
    source_file = F.col("source_file")
    delivery = (
        F.when(source_file < second_delivery, 1)
        .when(source_file < third_delivery, 2)
        .otherwise(3)
    )
    pending_versions = range(layers.log.latest().version + 1, 4)
    restore_tasks = (
        partial(restore_landing, spark, data_dir, files=delivery == v)
        for v in pending_versions
    )
    for version, landing in zip(
        pending_versions, run_concurrently(spark, *restore_tasks)
    ):
        if version == 1:
            FullRun(landing, warehouse).run()
        else:
            IncrementalRun(warehouse).update(landing, as_one_version=True)
    if layers.log.latest().version == 3:
        IncrementalRun(warehouse).rollback(2)
    elif layers.progress.is_unfinished():
        layers.publish()
    return totals_by_version(layers, range(1, 5))
