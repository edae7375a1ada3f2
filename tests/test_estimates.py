"""Tests that estimates and samples match exact results within their documented error bounds."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from blotter.quality.sampling import audit_sample
from blotter.reports import estimates
from blotter.sources.files import size_of
from tests.comparing import collect_dicts, run_sql, run_reference_query, collect_tuples


@pytest.fixture(params=["awkward_data", "medium_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_accounts_per_period(spark, data_dir):
    exact = defaultdict(list)
    for row in run_reference_query(data_dir, "dated_trades"):
        day = row["trade_date"]
        symbol = row["symbol"]
        account = row["account_id"]
        if None not in (day, symbol, account):
            for period in (("DAY", day), ("MONTH", day.replace(day=1)), ("ALL", None)):
                exact[(*period, symbol)].append(account)

    result_df = estimates.approx_active_accounts(spark, data_dir)
    estimated = {row[:3]: row[3:] for row in collect_tuples(result_df)}
    assert estimated.keys() == exact.keys()
    for key, (trade_count, approx_distinct) in estimated.items():
        exact_distinct = len(set(exact[key]))
        assert trade_count == len(exact[key])
        assert abs(approx_distinct - exact_distinct) <= max(2, 0.05 * exact_distinct)


def assert_quantiles(row: dict, sorted_values: list) -> None:
    size = len(sorted_values)
    assert (row["trade_count"], row["max_notional"]) == (size, sorted_values[-1])
    for name, quantile in {"p50": 0.5, "p95": 0.95, "p99": 0.99}.items():
        min_rank = bisect_left(sorted_values, row[name]) + 1
        max_rank = bisect_right(sorted_values, row[name])
        tolerance = 0.001 * size + 1
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= quantile * size <= max_rank + tolerance
        )


def test_notional_quantiles(spark, data_dir):
    exact = defaultdict(list)
    for row in run_reference_query(data_dir, "valid_trades"):
        if row["notional"] is not None:
            exact[row["symbol"], row["currency"]].append(row["notional"])
    estimated = collect_dicts(estimates.approx_notional_quantiles(spark, data_dir))
    assert len(estimated) == len(exact)
    for row in estimated:
        assert_quantiles(row, sorted(exact[row["symbol"], row["currency"]]))


def test_notional_quantiles_when_group_exceeds_sketch_capacity(spark):
    size = 1_000_000
    refined_df = spark.range(size).selectExpr(
        "'OAK' AS symbol",
        "'EUR' AS currency",
        "'VALID' AS validation_status",
        f"CAST(id * 7919 % {size} AS decimal(18,2)) AS notional",
    )
    (row,) = collect_dicts(estimates.estimate_notional_quantiles(refined_df))
    assert_quantiles(row, range(size))


def test_heavy_hitter_accounts(spark, data_dir):
    pairs = collect_tuples(
        run_sql(data_dir, "SELECT symbol, account_id FROM trade_events")
    )
    exact = Counter(pair for pair in pairs if None not in pair)
    symbol_counts = Counter(symbol for symbol, _ in exact.elements())
    estimated = {
        row[:2]: row[2:]
        for row in collect_tuples(estimates.approx_heavy_accounts(spark, data_dir))
    }
    assert {
        pair for pair, n in exact.items() if n >= 0.02 * symbol_counts[pair[0]]
    } <= estimated.keys()
    for pair, (approx_rows, symbol_rows) in estimated.items():
        assert symbol_rows == symbol_counts[pair[0]]
        assert abs(approx_rows - exact[pair]) <= 0.01 * symbol_rows <= exact[pair]


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 1000
    account = (
        F.when(bucket < 20, "")
        .when(bucket < 29, "light")
        .otherwise(F.col("id").cast("string"))
    )
    raw_df = spark.range(500_000).select(
        F.lit("OAK").alias("symbol"), account.alias("account_id")
    )
    (row,) = collect_dicts(estimates.find_heavy_hitters(raw_df))
    assert row["account_id"] == ""
    assert abs(row["approx_rows"] - 10_000) <= 1_000


def test_replay_screen_has_no_false_negatives(spark, data_dir):
    loaded_ids = {
        row["trade_id"] for row in run_reference_query(data_dir, "stored_raw_trades")
    }
    incoming_counts = Counter(
        row["trade_id"] for row in run_reference_query(data_dir, "ingested_trades")
    )
    del incoming_counts[None]
    rows = collect_tuples(estimates.approx_replay_screen(spark, data_dir))
    flagged_ids = {trade_id for trade_id, _, maybe_loaded in rows if maybe_loaded}
    assert {trade_id: line_count for trade_id, line_count, _ in rows} == incoming_counts
    assert incoming_counts.keys() & loaded_ids <= flagged_ids
    assert (
        len(flagged_ids - loaded_ids)
        <= 0.01 * len(incoming_counts.keys() - loaded_ids) + 5
    )


def test_stored_id_filter_is_much_smaller_than_raw_ids(spark, warehouse, medium_data):
    estimates.approx_replay_screen(spark, medium_data, warehouse.folder)
    size_query = (
        "SELECT sum(strlen(trade_id)) FROM (SELECT DISTINCT trade_id FROM trade_events)"
    )
    ((id_bytes,),) = collect_tuples(run_sql(medium_data, size_query))
    assert size_of(spark, warehouse.path(estimates.LOADED_ID_FILTER)) * 4 < id_bytes


def test_audit_sample_covers_every_stratum_uniformly(spark, data_dir):
    strata = defaultdict(list)
    for row in sorted(
        run_reference_query(data_dir, "refined_trades"),
        key=lambda row: row["source_seq"],
    ):
        month = row["trade_ts"] and row["trade_ts"].date().replace(day=1)
        if row["trade_id"] is not None:
            strata[row["validation_status"], month].append(row["trade_id"])

    sample = {
        row["trade_id"]: row for row in collect_dicts(audit_sample(spark, data_dir))
    }
    for ids in strata.values():
        sample_size = min(len(ids), max(5, math.ceil(len(ids) / 100)))
        reported_sizes = [
            (sample[trade_id]["stratum_rows"], sample[trade_id]["sample_rows"])
            for trade_id in ids
            if trade_id in sample
        ]
        assert reported_sizes == [(len(ids), sample_size)] * sample_size
        first_half_count = len(sample.keys() & ids[: len(ids) // 2])
        assert (
            abs(first_half_count - sample_size / 2) <= 2.5 * math.sqrt(sample_size) + 1
        )
