"""Tests for the ML models, covering holdout accuracy and data leakage."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from blotter.functions.times import utc
from blotter.layers import accounts, inputs, trades
from blotter.models import anomaly, currency, forecast, review_risk, segments
from tests.builders import make_account_event, frame, make_trade
from tests.comparing import (
    assert_same_rows,
    collect_dicts,
    run_reference_query,
    collect_tuples,
)

CUTOFF = utc(2026, 3, 1)


def test_review_model_meets_auc_threshold(spark, medium_data):
    predictions = collect_dicts(review_risk.account_review_model(spark, medium_data))
    positive_scores, negative_scores = (
        np.array([row["score"] for row in predictions if row["flagged"] is label])
        for label in (True, False)
    )
    concordance = (np.sign(positive_scores[:, None] - negative_scores) + 1) / 2
    assert len(positive_scores) >= 50 and concordance.mean() >= 0.72


def test_every_active_account_has_score_and_label(spark, awkward_data):
    history = run_reference_query(awkward_data, "account_history")
    valid_rows = [
        row for row in history if None not in (row["account_id"], row["valid_from"])
    ]
    flagged_ids = {
        row["account_id"]
        for row in valid_rows
        if row["status"] in ("REVIEW", "SUSPENDED")
        and CUTOFF < row["valid_from"] <= CUTOFF + timedelta(days=28)
    }
    expected = [
        (row["account_id"], row["account_id"] in flagged_ids)
        for row in valid_rows
        if row["status"] == "ACTIVE"
        and row["valid_from"] <= CUTOFF < (row["valid_to"] or utc(9999, 1, 1))
    ]
    scored_df = review_risk.account_review_model(spark, awkward_data).where(
        "score BETWEEN 0 AND 1"
    )
    assert_same_rows(scored_df.drop("score"), expected)


def test_account_features_do_not_leak_data_after_cutoff(spark, awkward_data):
    events_df = accounts.cast_events(
        inputs.read_raw_account_events(spark, awkward_data)
    )
    refined_df = inputs.refined_trades(spark, awkward_data)

    def build_features(as_of):
        history_df = accounts.build_history(events_df.where(F.col("event_ts") <= as_of))
        trades_df = refined_df.where(F.col("trade_ts") <= as_of)
        return review_risk.build_account_features(history_df, trades_df, [CUTOFF]).drop(
            "flagged"
        )

    assert_same_rows(build_features(CUTOFF), build_features(utc(2100, 1, 1)))


def test_segments_form_compact_clusters(spark, medium_data):
    segments_pdf = segments.account_segments(spark, medium_data).toPandas()
    features = segments_pdf[list(segments.FEATURES)]
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(segments_pdf.segment).mean()
    distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (distances.argmin(axis=1) == segments_pdf.segment).mean() >= 0.95
    assert (
        distances[segments_pdf.index, segments_pdf.segment].sum()
        <= 0.55 * (scaled**2).to_numpy().sum()
    )


def test_segment_features_match_python_reference(spark, awkward_data):
    trades_by_account = defaultdict(list)
    for row in run_reference_query(awkward_data, "bookable_trades"):
        trades_by_account[row["account_id"]].append(row)
    expected = [
        (
            account_id,
            math.log(len(rows)),
            sum(math.log1p(row["notional"]) for row in rows) / len(rows),
            sum(row["side"] == "BUY" for row in rows) / len(rows),
            math.log(len({row["symbol"] for row in rows})),
        )
        for account_id, rows in trades_by_account.items()
    ]
    segments_df = segments.account_segments(spark, awkward_data).where(
        "segment BETWEEN 0 AND 3"
    )
    assert_same_rows(segments_df.drop("segment"), expected)


def test_forecast_outperforms_mean_baseline(spark, medium_data):
    forecast_pdf = forecast.symbol_volume_forecast(spark, medium_data).toPandas()
    errors = (
        forecast_pdf[["predicted_count", "baseline_count"]]
        .sub(forecast_pdf.actual_count, axis=0)
        .abs()
        .sum()
    )
    assert errors.predicted_count <= 0.7 * errors.baseline_count


def test_forecast_covers_every_symbol_and_day(spark, awkward_data):
    dated_trades = run_reference_query(awkward_data, "dated_trades")
    daily_counts = Counter((row["symbol"], row["trade_date"]) for row in dated_trades)
    days = [date(2026, 1, 1) + timedelta(days=n) for n in range(90)]
    train_counts = Counter(
        row["symbol"] for row in dated_trades if row["trade_date"] in days[:76]
    )
    del train_counts[None]
    expected = [
        (s, day, n / 76, daily_counts[s, day])
        for s, n in train_counts.items()
        for day in days[76:]
    ]
    forecast_df = forecast.symbol_volume_forecast(spark, awkward_data).where(
        "predicted_count >= 0"
    )
    assert_same_rows(forecast_df.drop("predicted_count"), expected)


def test_forecast_does_not_leak_holdout_data(spark, small_data):
    daily_df = forecast.count_daily_trades(inputs.refined_trades(spark, small_data))
    period = (date(2026, 1, 1), date(2026, 3, 17), 14)
    with_holdout_df, without_holdout_df = (
        forecast.forecast_counts(df, *period).drop("actual_count")
        for df in (daily_df, daily_df.where("trade_date <= '2026-03-17'"))
    )
    assert_same_rows(with_holdout_df, without_holdout_df)


def test_currency_imputation_meets_holdout_accuracy_threshold(spark, medium_data):
    holdout_pdf = (
        currency.currency_imputation(spark, medium_data)
        .where("role = 'HOLDOUT'")
        .toPandas()
    )
    assert len(holdout_pdf) >= 200
    assert (holdout_pdf.currency == holdout_pdf.predicted_currency).mean() >= 0.93


def test_currency_is_suggested_for_unseen_symbols(spark):
    rows = [("OAK", "V1", "EUR")] * 3 + [("ELM", None, "")]
    train_df = frame(spark, "symbol string, venue string, currency string", rows)
    unlabelled = [("ELM", "V9"), ("NEW", ""), (None, None)]
    unlabelled_df = frame(spark, "symbol string, venue string", unlabelled)
    predictions_df = currency.suggest_currencies(train_df, unlabelled_df).where(
        "confidence BETWEEN 0 AND 1"
    )
    actual = dict(collect_tuples(predictions_df, ["symbol", "predicted_currency"]))
    assert actual == {"ELM": "", "NEW": "EUR", None: "EUR"}
    untrained_df = currency.suggest_currencies(train_df.limit(0), unlabelled_df)
    assert (
        collect_tuples(untrained_df, ["predicted_currency", "confidence"])
        == [(None, None)] * 3
    )


def test_injected_anomalies_score_highest_with_expected_reason(spark):
    normal_trades = [make_trade(seq, quantity=8 + seq % 5) for seq in range(100)]
    overrides_by_reason = {
        "SIZE": {"quantity": 900},
        "HOUR": {"trade_ts": "2026-01-05T03:00:00Z"},
        "SYMBOL": {"symbol": "ELM"},
        "VENUE": {"venue": None},
        "LIMIT": {"account_id": "A2"},
    }
    anomalies = [
        make_trade(100, trade_id=reason, **overrides)
        for reason, overrides in overrides_by_reason.items()
    ]
    events_df = frame(
        spark,
        "account_events",
        [
            make_account_event(1),
            make_account_event(2, account_id="A2", credit_limit=0.0),
        ],
    )
    refined_df = trades.refine(frame(spark, "trade_events", normal_trades + anomalies))
    scored_df = anomaly.score_trades(refined_df, accounts.build_history(events_df))
    top_rows = collect_tuples(
        scored_df.orderBy(F.desc("anomaly_score")), ["trade_id", "main_reason"]
    )[:5]
    assert dict(top_rows) == {reason: reason for reason in overrides_by_reason}


@pytest.mark.parametrize("data", ["small_data", "awkward_data"])
def test_every_valid_trade_gets_a_finite_score(request, spark, data):
    data_dir = request.getfixturevalue(data)
    scores = collect_tuples(
        anomaly.trade_anomaly_scores(spark, data_dir), ["trade_id", "anomaly_score"]
    )
    valid_ids = [
        row["trade_id"] for row in run_reference_query(data_dir, "valid_trades")
    ]
    assert sorted(trade_id for trade_id, _ in scores) == sorted(valid_ids)
    assert all(0 <= score < math.inf for _, score in scores)
