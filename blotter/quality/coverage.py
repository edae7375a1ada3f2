"""Coverage and consistency checks for the account history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.compare import first_matching_label
from blotter.functions.decimals import null_to_zero, total
from blotter.layers import accounts, inputs, trades
from blotter.operators.joins import lookup, salted_lookup
from blotter.operators.ordered import PreviousNonNull
from blotter.operators.temporal import to_validity_intervals
from blotter.sources.scratch import materialize


def find_orphans(refined: DataFrame, history: DataFrame) -> DataFrame:
    """Return the valid trades with no matching account version, each with a reason.

    An account's dated versions are contiguous and the last is open-ended, so checking the earliest
    `valid_from` is enough and no point-in-time join is needed.
    """
    known_accounts = (
        history.where(F.isnotnull("account_id"))
        .groupBy("account_id")
        .agg(F.min("valid_from").alias("first_valid_from"), F.lit(True).alias("_known"))
    )
    reasons = {
        "NO_ACCOUNT_ID": F.isnull("account_id"),
        "UNKNOWN_ACCOUNT": F.isnull("_known"),
        "NO_TRADE_TIME": F.isnull("trade_ts"),
    }
    is_covered = F.coalesce(
        F.col("first_valid_from") <= F.col("trade_ts"), F.lit(False)
    )
    reason = first_matching_label(reasons, otherwise="BEFORE_FIRST_VERSION").alias(
        "reason"
    )
    trade_columns = ("trade_id", "account_id", "trade_ts", "notional")
    valid_trades = materialize(trades.filter_valid(refined).select(*trade_columns))
    return (
        salted_lookup(valid_trades, known_accounts, ["account_id"], "trade_id")
        .where(~is_covered)
        .select(*trade_columns, reason, "first_valid_from")
    )


def orphan_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the valid trades that are aggregated into positions without an account state."""
    history = inputs.account_history(spark, data_dir)
    return find_orphans(inputs.refined_trades(spark, data_dir), history)


def suggest_account_ids(refined: DataFrame, events: DataFrame) -> DataFrame:
    """Suggest a known account id for each unknown account id in the valid trades.

    Candidates are the known ids that match after normalizing case and trimming spaces. The one
    with the most events is suggested; if there are no candidates, the suggestion is null.
    """
    known_accounts = (
        events.where(F.isnotnull("account_id")).groupBy("account_id").count()
    )
    normalized_id = F.upper(F.trim("account_id")).alias("_spelling")
    suggestions = known_accounts.groupBy(normalized_id).agg(
        F.min_by("account_id", F.struct(-F.col("count"), "account_id")).alias(
            "suggested_id"
        ),
        F.count("*").alias("candidates"),
    )
    unmatched = (
        trades.filter_valid(refined, having=["account_id"])
        .groupBy("account_id")
        .agg(
            F.count("*").alias("trade_count"), total("notional").alias("gross_notional")
        )
        .join(known_accounts, "account_id", "left")
        .where(F.isnull("count"))
        .select("account_id", "trade_count", "gross_notional", normalized_id)
    )
    return (
        lookup(unmatched, suggestions, ["_spelling"])
        .fillna({"candidates": 0})
        .drop("_spelling")
    )


def account_id_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the intended account for trades whose account id was mistyped."""
    events = inputs.read_raw_account_events(spark, data_dir)
    return suggest_account_ids(inputs.refined_trades(spark, data_dir), events)


def audit_histories(events: DataFrame) -> DataFrame:
    """Return the accounts with anomalies in their SCD2 history.

    Flags undated or zero-length versions, a current version count other than one, and owner
    changes that did not create a new version.
    """
    current = F.struct(accounts.serialize_state().alias("state"), "customer_id")
    timelines = (
        accounts.build_event_timelines(events)
        .ignoring_copies()
        .scan(_before=PreviousNonNull(current))
    )
    same_state = current["state"].eqNullSafe(F.col("_before.state"))
    owner_changed = ~F.col("customer_id").eqNullSafe(F.col("_before.customer_id"))

    lost_changes = (
        timelines.rows.where(same_state & owner_changed).groupBy("account_id").count()
    )
    version_counts = (
        to_validity_intervals(timelines.where(~same_state), "event_ts")
        .groupBy("account_id")
        .agg(
            F.count("*").alias("versions"),
            F.count_if(F.isnull("valid_from")).alias("undated_versions"),
            F.count_if(F.col("valid_from") == F.col("valid_to")).alias(
                "zero_length_versions"
            ),
            F.count_if("current_flag").alias("current_versions"),
        )
    )
    max_anomaly_count = F.greatest(
        "undated_versions", "zero_length_versions", "lost_owner_changes"
    )
    return (
        lookup(version_counts, lost_changes, ["account_id"])
        .select(
            *version_counts.columns, null_to_zero("count").alias("lost_owner_changes")
        )
        .where((max_anomaly_count > 0) | (F.col("current_versions") != 1))
    )


def account_history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the raw account events for anomalies in the account history."""
    return audit_histories(inputs.read_raw_account_events(spark, data_dir))
