"""Exception and incident reports built from the audit history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.layers.inputs import read_committed_table
from blotter.operators.checks import AUDIT_COLUMNS, PASS
from blotter.operators.ordered import OrderedGroups, SumBefore
from blotter.sources.feeds import read_input
from blotter.sources.scratch import materialize
from blotter.sources.tables import AUDIT_RESULTS

_CHECK_KEYS = ("check_name", "source_table", "target_table")


def list_exceptions(audit: DataFrame) -> DataFrame:
    """Return the audit rows that did not pass, newest first."""
    other_columns = [name for name in AUDIT_COLUMNS if name != "audit_ts"]
    exceptions = audit.where(F.col("status") != PASS).select("audit_ts", *other_columns)
    return exceptions.orderBy(F.desc("audit_ts"), *_CHECK_KEYS)


def audit_exceptions(
    spark: SparkSession, data_dir: str, from_warehouse: str | None = None
) -> DataFrame:
    """List the failures and warnings in the audit history, or in a warehouse's audit table."""
    if from_warehouse:
        return list_exceptions(
            read_committed_table(spark, from_warehouse, AUDIT_RESULTS)
        )
    return list_exceptions(read_input(spark, data_dir, "audit_history"))


def find_failure_streaks(audit: DataFrame) -> DataFrame:
    """Return one row per streak of non-passing runs of a check, with its recovery time, if any."""
    all_passed = F.bool_and(F.col("status") == PASS)
    runs = audit.groupBy(*_CHECK_KEYS, "audit_ts").agg(all_passed.alias("_good"))
    passed = F.col("_good")
    # Gaps and islands: a streak and its recovery run share the same count of prior passing runs.
    with_streak_ids = OrderedGroups.of(
        materialize(runs), _CHECK_KEYS, ["audit_ts"]
    ).scan(_stretch=SumBefore(passed.cast("int")))
    failure_ts = F.when(~passed, F.col("audit_ts"))
    return (
        with_streak_ids.rows.groupBy(*_CHECK_KEYS, "_stretch")
        .agg(
            F.min(failure_ts).alias("first_ts"),
            F.max(failure_ts).alias("last_ts"),
            F.count(failure_ts).alias("run_count"),
            F.min(F.when(passed, F.col("audit_ts"))).alias("recovered_at"),
        )
        .where(F.col("run_count") > 0)
        .drop("_stretch")
    )


def audit_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the audit history into incidents: how long each check failed and when it recovered."""
    return find_failure_streaks(read_input(spark, data_dir, "audit_history"))
