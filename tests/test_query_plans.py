"""Tests for the physical plan properties that determine job performance at scale."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from blotter.functions.times import now
from blotter.layers import audit, curated, inputs
from blotter.operators.joins import skew_lookup, salted_lookup
from blotter.operators.ordered import OrderedGroups, SumBefore
from blotter.operators.totals import as_insertions
from blotter.plans.time_travel import read_as_of_version
from blotter.sources.entries import EntryStore
from blotter.sources.journal import JournalTable
from tests.comparing import get_physical_plan, values
from tests.sessions import create_session_with_settings


def steps(df) -> list[str]:
    """Return physical plan operator names bottom-up, with a join's left input before its right."""
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


def test_deduplication_applies_window_group_limit_before_single_shuffle(
    spark, small_data
):
    operators = steps(inputs.refined_trades(spark, small_data))
    assert operators.count("Exchange") == 1
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


def test_daily_summary_prunes_unused_columns(spark, small_data):
    (read_schema,) = re.findall(
        "ReadSchema: .*", get_physical_plan(inputs.daily_summary(spark, small_data))
    )
    assert not re.search(
        "account_id|venue|execution_algo|source_file|settlement_date", read_schema
    )


def test_account_history_without_skew_uses_one_shuffle_and_one_sort(spark, small_data):
    operators = steps(inputs.account_history(spark, small_data))
    assert (operators.count("Exchange"), operators.count("Sort")) == (1, 1)


def test_positions_scan_each_table_once_without_joins(strained, awkward_data):
    operators = steps(
        curated.summarize_positions(
            *inputs.load_trades_and_history(strained, awkward_data)
        )
    )
    assert (operators.count("Scan"), operators.count("Exchange")) == (2, 2)
    assert not [op for op in operators if re.search("Join|Cartesian|Python", op)]


def test_positions_without_skew_do_not_read_or_shuffle_trade_ids(spark, small_data):
    plan = get_physical_plan(
        curated.summarize_positions(*inputs.load_trades_and_history(spark, small_data))
    )
    assert "trade_id" not in plan


def test_time_travel_pushes_down_batch_and_account_filters(spark, awkward_data):
    plan = get_physical_plan(
        read_as_of_version(spark, awkward_data, version=6, account_id="A1")
    )
    pushed_filters = [
        "GreaterThanOrEqual(batch_id,2)",
        "LessThanOrEqual(batch_id,6)",
        "(account_id,A1)",
    ]
    assert all(condition in plan for condition in pushed_filters)


def test_large_journal_is_prefiltered_before_shuffle(strained, tmp_path):
    journal = JournalTable(EntryStore(strained, str(tmp_path)), ["id"])
    journal.insert_new(strained.range(100))
    operators = steps(journal.read(matching=strained.range(5)))
    assert (
        operators.index("BroadcastHashJoin")
        < operators.index("Sort")
        < operators.index("SortMergeJoin")
    )


def test_full_journal_read_does_not_shuffle_unreversed_rows(strained, tmp_path):
    journal = JournalTable(EntryStore(strained, str(tmp_path)), ["id"])
    journal.post(as_insertions(strained.range(100)))
    journal.post(as_insertions(strained.range(100, 200)))
    assert "Exchange" not in steps(journal.read())
    journal.replace(strained.range(5), strained.range(3))
    operators = steps(journal.read())
    assert "Union" in operators and operators.index(
        "BroadcastHashJoin"
    ) < operators.index("Sort")
    assert sorted(values(journal.read(), "id")) == [0, 1, 2, *range(5, 200)]


def test_skewed_account_does_not_change_plan_for_other_accounts(strained, awkward_data):
    history_df = inputs.account_history(strained, awkward_data)
    operators = steps(history_df)
    unskewed_branch = operators[: operators.index("Scan", 1)]
    assert get_physical_plan(history_df).count("account_events.parquet") == 1
    assert (
        unskewed_branch.count("Exchange"),
        unskewed_branch.count("Sort"),
        operators.count("Union"),
    ) == (1, 1, 1)


def test_chained_scans_of_skewed_group_add_no_reads_or_shuffles(strained):
    groups = OrderedGroups.of(
        strained.range(200).withColumn("key", F.lit(1)), ["key"], ["id"]
    )
    operator_counts = set()
    for i in range(3):
        groups = groups.scan(**{f"sum_{i}": SumBefore(F.col("id"))})
        operator_counts.add(
            (steps(groups.rows).count("Scan"), steps(groups.rows).count("Exchange"))
        )
    assert groups.hot is not None and len(operator_counts) == 1


def test_standard_checks_scan_refined_trades_twice(spark, warehouse, small_data):
    refined_df = inputs.refined_trades(spark, small_data)
    stored_df, checksum = audit.store_with_checksum(warehouse, refined_df)
    results_df = audit.standard_checks(spark.range(5), stored_df, checksum, now())
    assert steps(results_df).count("Scan") == 2


def test_salted_lookup_distributes_skewed_key_without_aqe(spark):
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    session = create_session_with_settings(
        spark, {**settings, "spark.sql.shuffle.partitions": "32"}
    )
    df = session.range(9000).withColumn("key", F.when(F.col("id") % 3 > 0, F.col("id")))
    lookup_df = df.select("key", F.lit(True).alias("found")).distinct()
    joined_df = salted_lookup(df, lookup_df, ["key"], "id").where("found")
    partition_sizes = values(joined_df.groupBy(F.spark_partition_id()).count(), "count")
    assert sum(partition_sizes) == 9000 and max(partition_sizes) < 9000 / 10


def test_skew_lookup_distributes_skewed_key_with_one_shuffle_per_side(spark):
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    session = create_session_with_settings(
        spark, {**settings, "spark.sql.shuffle.partitions": "32"}
    )
    df = session.range(9000).withColumn("key", F.when(F.col("id") % 3 > 0, F.col("id")))
    lookup_df = session.range(9000).select(
        F.nullif("id", F.lit(0)).cast("int").alias("key")
    )
    joined_df = skew_lookup(df, lookup_df, ["key"], "id", "inner")
    partition_sizes = values(joined_df.groupBy(F.spark_partition_id()).count(), "count")
    assert sum(partition_sizes) == 9000 and max(partition_sizes) < 9000 / 10
    assert steps(joined_df).count("Exchange") == 2
