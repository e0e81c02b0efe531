"""Forecasts from stored models, chart data, and the comparison of forecasters on unseen bars."""

from __future__ import annotations

import datetime as dt
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from candela.operators import comparison, features, lstsq, seasonal, sequence
from candela.plans import forecasts
from candela.sources.store import load_table, save_table
from tests.conftest import data_root, make_bars


@pytest.fixture(scope="module")
def bars(spark):
    pick = np.random.default_rng(6)
    walk = lambda n, level: list(level + 3 * np.sin(np.arange(n) / 9) + np.cumsum(pick.normal(0, 0.3, n)))
    return make_bars(spark, {"LONG": walk(460, 60), "HALF": walk(230, 20), "NEW": walk(30, 9), "ONE": [5.0]}).cache()


def test_stored_models_forecast_as_before_and_without_fitting(spark, bars, tmp_path, monkeypatch):
    fresh = {"sequence": sequence.fit_models(bars).cache(),
             "seasonal": seasonal.fit_models(features.forecast_regressors(bars)).cache()}
    before = sorted(map(tuple, forecasts.forecast_report(bars, fresh["sequence"], fresh["seasonal"]).collect()), key=str)
    for name, models in fresh.items():
        save_table(models, f"{tmp_path}/{name}")

    def no_fit(*_args, **_kwargs):
        raise AssertionError("a stored model was fitted again")

    monkeypatch.setattr(lstsq, "fit_ridge", no_fit)
    monkeypatch.setattr(forecasts, "ohlcv", lambda *_: bars)
    rows = forecasts.seven_day_report(spark, "", str(tmp_path)).collect()
    assert sorted(map(tuple, rows), key=str) == before
    ends = {"LONG": dt.date(2024, 1, 1) + dt.timedelta(days=459)}
    long = sorted((r for r in rows if r.symbol == "LONG"), key=lambda r: (r.model, r.step))
    assert [(r.model, r.step) for r in long] == [(m, s) for m in ("seasonal", "sequence") for s in range(1, 8)]
    assert [r.ds for r in long] == [ends["LONG"] + dt.timedelta(days=s) for s in range(1, 8)] + [None] * 7
    assert {r.model for r in rows if r.symbol == "NEW"} == {"seasonal"} and not [r for r in rows if r.symbol == "ONE"]
    for r in rows:
        assert r.lower_bound is None or r.lower_bound <= r.predicted_price <= r.upper_bound
        assert r.change_pct == pytest.approx(100 * (r.predicted_price / r.current_price - 1), abs=0.1)


def test_a_model_table_still_being_written_is_not_read(spark, tmp_path):
    (tmp_path / "half").mkdir()
    assert load_table(spark, f"{tmp_path}/half") is None and load_table(spark, f"{tmp_path}/none") is None


def test_chart_dates_follow_the_frequency_and_share_their_forecasts(spark, bars):
    series = features.forecast_regressors(bars)
    models = seasonal.fit_models(series).cache()
    last = {r.symbol: r.ds for r in series.groupBy("symbol").agg(F.max("ds").alias("ds")).collect()}
    daily = {(r.symbol, r.ds): r for r in seasonal.forecast_chart(series, models, 120, "D", False).collect()}
    for freq, fits in (("W", lambda d: d.weekday() == 6), ("M", lambda d: (d + dt.timedelta(days=1)).day == 1)):
        rows = seasonal.forecast_chart(series, models, 3, freq, False).collect()
        for symbol, end in last.items():
            following = [end + dt.timedelta(days=k) for k in range(1, 121)]
            assert sorted(r.ds for r in rows if r.symbol == symbol) == [d for d in following if fits(d)][:3]
        assert all(r.yhat == daily[r.symbol, r.ds].yhat and not r.is_history and r.y is None for r in rows)
    ahead = {(r.symbol, r.ds): tuple(r)[2:] for r in seasonal.interval_forecast(series).collect()}
    assert ahead == {(s, d): tuple(r)[4:] for (s, d), r in daily.items() if (d - last[s]).days <= 30}
    with pytest.raises(ValueError, match="freq"):
        seasonal.forecast_chart(series, models, 3, "Q")


def test_chart_history_is_the_fit_with_bounds_around_most_closes(bars):
    series = features.forecast_regressors(bars)
    chart = seasonal.forecast_chart(series, seasonal.fit_models(series), 1, "D").where("is_history").collect()
    fitted = {(r.symbol, r.ds): (r.y, r.yhat) for r in seasonal.fitted_history(series).collect()}
    assert {(r.symbol, r.ds): (r.y, pytest.approx(r.yhat, rel=1e-9)) for r in chart} == fitted
    inside = [r.yhat_lower <= r.y <= r.yhat_upper for r in chart]
    assert 0.72 < sum(inside) / len(inside) < 0.88


def test_a_changed_bar_changes_no_forecast_up_to_it(spark, bars):
    day = dt.date(2024, 1, 1) + dt.timedelta(days=430)  # among the unseen bars of LONG
    hit = (F.col("symbol") == "LONG") & (F.col("date") == day)
    moved = bars.withColumns({c: F.when(hit, F.col(c) * 1.5).otherwise(F.col(c)) for c in ("open", "high", "low", "close")})
    before, after = ({(r.symbol, r.date, r.model): r.prediction for r in comparison.forecasts(b).collect()} for b in (bars, moved))
    assert before.keys() == after.keys()
    changed = {k for k in before if not math.isclose(before[k], after[k], rel_tol=1e-9)}
    assert {k[0] for k in changed} == {"LONG"} and min(k[1] for k in changed) == day + dt.timedelta(days=1)
    assert {k[2] for k in changed} >= {"last", "ensemble", "sequence"}


def test_forecasters_are_scored_on_the_same_bars(spark):
    day = lambda k: dt.date(2025, 3, k)
    rows = [("A", day(k), "last", 10.0 + k, 12.0) for k in (1, 2, 3)] + [("A", day(k), "seasonal", 12.0, 12.0 + k) for k in (2, 3)]
    rows += [("B", day(1), "last", 1.0, 3.0)]
    got = {(r.symbol, r.model): r for r in comparison.compare(spark.createDataFrame(
        rows, "symbol string, date date, model string, prediction double, actual double")).collect()}
    assert {k: r.rows for k, r in got.items()} == {("A", "last"): 2, ("A", "seasonal"): 2, ("B", "last"): 1}
    assert got["A", "last"].mae == 0.5 and got["A", "seasonal"].rmse == pytest.approx(math.sqrt(6.5)) and got["B", "last"].r2 is None


@pytest.mark.parametrize("job", [forecasts.seven_day_report, forecasts.forecast_chart, forecasts.forecaster_comparison])
def test_forecast_jobs_run_on_odd_tables(spark, job):
    result = job(spark, os.path.join(data_root(), "odd"))
    keys = [c for c in result.columns if c in ("symbol", "model", "step", "ds")][:3]
    rows = result.collect()
    assert rows and len({tuple(r[c] for c in keys) for r in rows}) == len(rows)
