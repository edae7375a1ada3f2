"""Account lifecycle reports: daily snapshots, status transitions, ownership and bitemporal state."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.compare import first_matching_label
from blotter.functions.decimals import TOTAL_TYPE
from blotter.functions.times import MICROS_PER_SECOND, micros_between, utc, utc_date
from blotter.layers import accounts, inputs
from blotter.operators.ordered import NextValue, OrderedGroups
from blotter.operators.temporal import (
    as_of,
    filter_effective_versions,
    filter_state_changes,
    to_validity_intervals,
)
from blotter.operators.totals import (
    ROW_COUNT_COLUMN,
    SIGN_COLUMN,
    IncrementalTotals,
    nullable_sum,
    non_null_count,
)
from blotter.sources.scratch import materialize


def count_accounts_by_day(
    history: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Compute account count, total credit and mean risk by region and status at each UTC midnight.

    Each version emits a positive delta on its first day and a negative delta after its last, and a
    running total gives the daily values. This takes two rows per version, regardless of duration.
    """
    keys = ["region", "status"]
    period_end = F.lit(last_day + timedelta(days=1))
    start_date = F.greatest(_next_midnight("valid_from"), F.lit(first_day))
    end_date = F.least(_next_midnight("valid_to"), period_end)
    deltas = F.stack(F.lit(2), start_date, F.lit(1), end_date, F.lit(-1)).alias(
        "_day", SIGN_COLUMN
    )
    sum_columns = {
        "total_credit_limit": F.col("credit_limit").cast(TOTAL_TYPE),
        "_risk": F.col("risk_score").cast("bigint"),
    }
    versions_in_period = history.dropna(subset=["account_id", "valid_from"]).where(
        start_date < end_date
    )
    daily_deltas = IncrementalTotals([*keys, "_day"], sum_columns).of(
        versions_in_period.select("*", deltas)
    )

    # Window partitions are bounded by the number of days in the reporting period.
    running_window = Window.partitionBy(*keys).orderBy("_day")
    measures = [name for name in daily_deltas.columns if name not in (*keys, "_day")]
    running_totals = daily_deltas.withColumns(
        {
            "_until": F.lead("_day").over(running_window),
            **{name: F.sum(name).over(running_window) for name in measures},
        }
    )
    return running_totals.where(F.col(ROW_COUNT_COLUMN) > 0).select(
        F.explode(F.sequence("_day", F.date_sub("_until", 1))).alias("snapshot_date"),
        *keys,
        F.col(ROW_COUNT_COLUMN).alias("accounts"),
        nullable_sum("total_credit_limit"),
        F.try_divide("_risk", non_null_count("_risk")).alias("avg_risk_score"),
    )


def daily_account_census(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2026, 1, 1),
    last_day: date = date(2026, 3, 31),
) -> DataFrame:
    """Count accounts for every day of a period, including days with no events."""
    return count_accounts_by_day(
        inputs.account_history(spark, data_dir), first_day, last_day
    )


def build_status_periods(history: DataFrame) -> DataFrame:
    """Return each contiguous period an account spent in one status, with its next status."""
    versions = filter_effective_versions(history.where(F.isnotnull("account_id")))
    statuses = materialize(versions.select("account_id", "status", "valid_from"))
    timelines = OrderedGroups.of(statuses, ["account_id"], ["valid_from"])
    transition = F.struct(
        F.col("valid_from").alias("valid_to"), F.col("status").alias("next_status")
    )
    periods = filter_state_changes(timelines, F.col("status")).scan(
        _next=NextValue(transition)
    )
    return periods.rows.select(*statuses.columns, "_next.*")


def count_transitions(history: DataFrame) -> DataFrame:
    """Count transitions between each pair of statuses, with the dwell time in the prior status."""
    dwell_seconds = micros_between("valid_from", "valid_to") / MICROS_PER_SECOND
    return (
        build_status_periods(history)
        .where(F.isnotnull("valid_to"))
        .groupBy(
            F.col("status").alias("from_status"),
            F.col("next_status").alias("to_status"),
        )
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct("account_id").alias("accounts"),
            F.avg(dwell_seconds).alias("avg_dwell_seconds"),
            F.max(dwell_seconds).alias("max_dwell_seconds"),
        )
    )


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report transitions between account statuses."""
    return count_transitions(inputs.account_history(spark, data_dir))


def build_ownership_history(events: DataFrame) -> DataFrame:
    """Build SCD Type 2 ownership history, ignoring events with a null account, owner or timestamp."""
    ownership_events = accounts.cast_events(events).dropna(
        subset=["account_id", "customer_id", "event_ts"]
    )
    changes = filter_state_changes(
        accounts.build_event_timelines(ownership_events), F.col("customer_id")
    )
    return to_validity_intervals(changes, "event_ts").select(
        "account_id", "customer_id", "valid_from", "valid_to", "current_flag"
    )


def account_ownership_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report account ownership over time, including transfers the account dimension does not track."""
    return build_ownership_history(inputs.read_raw_account_events(spark, data_dir))


def compare_bitemporal_states(
    events: DataFrame, instant: datetime, known_before: datetime
) -> DataFrame:
    """Compare account states at `instant` using events ingested before `known_before` vs. all events.

    Both histories are built in one pass, with the view as a second key.
    """
    views = ("known", "final")
    was_known = F.col("ingestion_ts") < known_before
    applicable_views = F.when(was_known, F.lit([*views])).otherwise(F.lit(["final"]))
    events_by_view = events.where(F.isnotnull("account_id")).withColumn(
        "_view", F.explode(applicable_views)
    )
    states = as_of(
        accounts.build_history(events_by_view, keys=["account_id", "_view"]), instant
    )
    state = F.struct(*accounts.TRACKED_COLUMNS, "state_hash")
    pivoted_states = states.groupBy("account_id").agg(
        *(F.max(F.when(F.col("_view") == view, state)).alias(view) for view in views)
    )
    findings = {
        "LEARNED_LATE": F.isnull("known"),
        "WITHDRAWN": F.isnull("final"),
        "REVISED": F.col("known.state_hash") != F.col("final.state_hash"),
    }
    return pivoted_states.select(
        "account_id",
        first_matching_label(findings, otherwise="CONFIRMED").alias("finding"),
        *(
            F.col(view)[name].alias(f"{view}_{name}")
            for name in accounts.TRACKED_COLUMNS
            for view in views
        ),
    )


def bitemporal_account_state(
    spark: SparkSession,
    data_dir: str,
    instant: datetime = utc(2026, 2, 15),
    known_before: datetime = utc(2026, 2, 16),
) -> DataFrame:
    """Compare each account's point-in-time state as known at an ingestion cutoff and as known now."""
    return compare_bitemporal_states(
        inputs.read_raw_account_events(spark, data_dir), instant, known_before
    )


def _next_midnight(timestamp_column: str) -> Column:
    """Return the date of the first UTC midnight at or after a timestamp."""
    return F.date_add(
        utc_date(F.timestamp_micros(F.unix_micros(timestamp_column) - 1)), 1
    )
