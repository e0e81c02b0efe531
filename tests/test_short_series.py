"""Symbols with few bars, failing members, and the accuracy of the approximated kernel."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from candela.operators import ensemble, features, indicators, seasonal, sequence
from candela.plans import jobs
from tests.conftest import make_bars


@pytest.fixture(scope="module")
def short_bars(spark):
    wave = lambda n: [100 + 10 * math.sin(k / 5) + k / 10 for k in range(n)]
    return make_bars(spark, {f"S{n}": wave(n) for n in (21, 22, 40, 61)}).cache()


def test_short_symbols_get_seasonal_results(short_bars):
    series = features.forecast_regressors(short_bars)
    rows = {r["symbol"]: r["count"] for r in series.groupBy("symbol").count().collect()}
    assert min(rows.values()) == 1
    fitted = seasonal.fitted_history(series).where("yhat is not null").groupBy("symbol").count().collect()
    assert {r["symbol"]: r["count"] for r in fitted} == rows
    assert {r.symbol for r in seasonal.trend_analysis(series).select("symbol").collect()} == set(rows)
    ahead = seasonal.interval_forecast(series).where("yhat_lower <= yhat and yhat <= yhat_upper").groupBy("symbol").count()
    assert {r["symbol"]: r["count"] for r in ahead.collect()} == dict.fromkeys(rows, 30)


def test_a_symbol_with_one_window_has_null_errors(short_bars):
    windows = features.target_sequences(features.minmax_scale(short_bars))
    rows = sequence.sequence_errors(windows, sequence.fit_sequence_model(windows)).collect()
    assert [tuple(r) for r in rows] == [("S61", 1, None, None, None, None)]


def test_no_symbol_long_enough_for_the_ensemble(short_bars):
    prepared = ensemble.prepare(features.select_features(short_bars))
    fitted = ensemble.fit_members(prepared)
    report = ensemble.train_report(prepared, ensemble.member_predictions(prepared, fitted=fitted), ensemble.MEMBERS)
    assert {r.status for r in report.collect()} == {"too_short"}
    assert ensemble.feature_importance(fitted["forest"]) == []
    assert ensemble.fitted_next_price(short_bars, prepared, fitted).count() == 0


def test_a_failing_forest_leaves_the_other_members(spark, monkeypatch):
    from pyspark.errors import PySparkException

    def fail(prepared):
        raise PySparkException("no memory")

    monkeypatch.setattr(ensemble, "fit_forest", fail)
    bars = make_bars(spark, {"A": [50 + k + 3 * math.sin(k) for k in range(160)]})
    prepared = ensemble.prepare(features.select_features(bars))
    with pytest.warns(UserWarning, match="no memory"):
        fitted = ensemble.fit_members(prepared)
    report = ensemble.train_report(prepared, ensemble.member_predictions(prepared, fitted=fitted), ensemble.MEMBERS)
    assert {r.model: r.status for r in report.collect()} == {"linear": "ok", "kernel": "ok", "forest": "failed"}


def test_next_price_of_a_straight_line(spark):
    bars = make_bars(spark, {"UP": [100.0 + 2 * k for k in range(220)], "SHORT": [5.0] * 30})
    prepared = ensemble.prepare(features.select_features(bars)).cache()
    row, = ensemble.fitted_next_price(bars, prepared, ensemble.fit_members(prepared)).collect()
    assert (row.symbol, row.current_price, row.direction) == ("UP", 538.0, "UP" if row.change > 0 else "DOWN")
    assert row.date == dt.date(2024, 1, 1) + dt.timedelta(days=219)
    assert row.linear == pytest.approx(540.0, abs=1e-6)
    assert sum(row.weights.values()) == pytest.approx(1.0)
    blend = sum(row[m] * w for m, w in row.weights.items())
    assert row.predicted_price == pytest.approx(blend, abs=0.006)
    assert row.weights["linear"] == max(row.weights.values())


def test_kernel_stays_close_to_the_exact_one(spark, mid_dir):
    prepared = ensemble.prepare(features.select_features(jobs.ohlcv(spark, mid_dir))).where("enough").cache()
    got = ensemble.predict_kernel(prepared, ensemble.fit_kernel(prepared)).where("is_test").groupBy("symbol").agg(
        F.avg((F.col("prediction") - F.col("target")) ** 2).alias("mse"))
    errors = {r.symbol: r.mse for r in got.collect()}
    for symbol, rows in prepared.toPandas().groupby("symbol"):
        x, test = np.stack(rows["x"]), rows["is_test"].to_numpy()
        kernel = np.exp(-((x[:, None] - x[None, ~test]) ** 2).sum(axis=2) / x.shape[1])
        weights = np.linalg.solve(kernel[~test] + np.eye((~test).sum()), rows["y_z"].to_numpy()[~test])
        exact = kernel[test] @ weights * rows["y_sd"].iloc[0] + rows["y_mean"].iloc[0]
        assert errors[symbol] <= 1.1 * np.mean((exact - rows["target"].to_numpy()[test]) ** 2), symbol


def test_returns_keep_every_digit(spark):
    bars = make_bars(spark, {"A": [3.0, 3.0000001, 7.7, 1e9, 1e9 + 1]})
    got = [r.price_change for r in jobs.finish(indicators.returns(bars)).orderBy("date").collect()]
    assert got[0] is None
    assert got[1:] == pytest.approx([3.0000001 / 3 - 1, 7.7 / 3.0000001 - 1, 1e9 / 7.7 - 1, 1e-9], rel=1e-6, abs=1e-16)
