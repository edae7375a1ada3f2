"""Settlement cash flows and settlement date checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.compare import first_matching_label
from blotter.functions.decimals import total
from blotter.functions.times import is_weekend, weekdays_between
from blotter.layers import inputs
from blotter.layers.trades import (
    BUY,
    SELL,
    filter_bookable,
    amount_for_side,
    trade_date,
    filter_valid,
)
from blotter.operators.joins import lookup
from blotter.operators.ranking import first_per_key
from blotter.sources.feeds import read_input
from blotter.sources.scratch import materialize


def compute_net_settlements(refined: DataFrame) -> DataFrame:
    """Compute payables, receivables and the running net per account, currency and settlement date."""
    keys = ["account_id", "currency"]
    notional = F.col("notional")
    daily_totals = (
        filter_bookable(refined)
        .groupBy(*keys, "settlement_date")
        .agg(
            F.count("*").alias("trade_count"),
            F.count_if(F.col("settlement_date") < trade_date()).alias(
                "backdated_count"
            ),
            total(amount_for_side(BUY, notional)).alias("payable"),
            total(amount_for_side(SELL, notional)).alias("receivable"),
        )
        .withColumn("net_due", F.col("payable") - F.col("receivable"))
    )
    # Window partitions are bounded: aggregation leaves one row per date. The null date sorts first.
    dated_net = F.when(F.isnotnull("settlement_date"), F.col("net_due"))
    running_window = Window.partitionBy(*keys).orderBy("settlement_date")
    return daily_totals.withColumn(
        "cumulative_due", F.sum(dated_net).over(running_window)
    )


def settlement_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report net cash due per settlement date. Missing settlement dates are not imputed."""
    return compute_net_settlements(inputs.refined_trades(spark, data_dir))


def find_off_cycle_settlements(refined: DataFrame) -> DataFrame:
    """Return valid trades that deviate from their currency's usual settlement cycle, with a reason.

    The usual cycle is the most common number of weekdays from trade to settlement, with ties going
    to the shorter cycle. Holidays count as weekdays here; `find_holiday_settlements` checks those.
    """
    cycle_days = F.col("cycle_days")
    settlement_date = F.col("settlement_date")
    dated_trades = materialize(
        filter_valid(refined, having=["trade_ts", "settlement_date"])
        .select(
            "trade_id",
            "account_id",
            "currency",
            "notional",
            trade_date(),
            settlement_date,
        )
        .withColumn(
            "cycle_days", weekdays_between(F.col("trade_date"), settlement_date)
        )
    )
    cycle_counts = dated_trades.groupBy("currency", cycle_days).count()
    most_common = first_per_key(
        cycle_counts, ["currency"], [F.desc("count"), cycle_days]
    )
    usual_cycles = most_common.select("currency", cycle_days.alias("usual_days"))
    reasons = {
        "BEFORE_TRADE": settlement_date < F.col("trade_date"),
        "ON_WEEKEND": is_weekend(settlement_date),
        "EARLY": cycle_days < F.col("usual_days"),
        "LATE": cycle_days > F.col("usual_days"),
    }
    classified = lookup(dated_trades, usual_cycles, ["currency"]).withColumn(
        "reason", first_matching_label(reasons)
    )
    return classified.where(F.isnotnull("reason"))


def settlement_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag likely incorrect settlement dates before they cause failed payments."""
    return find_off_cycle_settlements(inputs.refined_trades(spark, data_dir))


def find_next_business_days(holidays: DataFrame) -> DataFrame:
    """Map each weekday holiday to the next business day for its currency."""
    holiday_date = F.col("holiday_date")
    weekday_holidays = (
        holidays.select("currency", holiday_date)
        .dropna()
        .where(~is_weekend(holiday_date))
        .distinct()
    )
    # Gaps and islands: consecutive holidays share the same weekday_number - row_number.
    # Window partitions are bounded: deduplication leaves one row per date.
    row_number = F.row_number().over(
        Window.partitionBy("currency").orderBy(holiday_date)
    )
    weekday_number = weekdays_between(F.date_from_unix_date(F.lit(0)), holiday_date)
    holiday_runs = weekday_holidays.withColumn("_spell", weekday_number - row_number)
    day_after = F.date_add(
        F.max(holiday_date).over(Window.partitionBy("currency", "_spell")), 1
    )
    next_business_day = F.when(
        is_weekend(day_after), F.next_day(day_after, "Monday")
    ).otherwise(day_after)
    return holiday_runs.select(
        "currency",
        holiday_date.alias("settlement_date"),
        next_business_day.alias("next_open_day"),
    )


def find_holiday_settlements(refined: DataFrame, holidays: DataFrame) -> DataFrame:
    """Return valid trades due to settle on a weekday currency holiday, with the next business day."""
    trade_columns = (
        "trade_id",
        "account_id",
        "currency",
        "signed_notional",
        "settlement_date",
    )
    delayed_trades = filter_valid(refined).join(
        find_next_business_days(holidays), ["currency", "settlement_date"]
    )
    days_delayed = F.datediff("next_open_day", "settlement_date").alias("days_delayed")
    return delayed_trades.select(*trade_columns, "next_open_day", days_delayed)


def holiday_settlements(spark: SparkSession, data_dir: str) -> DataFrame:
    """List payments that will be delayed by a currency holiday, since the gateways ignore holidays."""
    holidays = read_input(spark, data_dir, "settlement_holidays")
    return find_holiday_settlements(inputs.refined_trades(spark, data_dir), holidays)
