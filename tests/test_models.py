"""Model arithmetic: grouped least squares, ensemble weights and blending, forecasters."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from candela.operators import blend, forecast, lstsq, seasonal
from candela.operators.features import forecast_regressors
from tests.conftest import make_bars


def _design_frame(spark, per_symbol):
    rows = []
    for symbol, (xs, ys) in per_symbol.items():
        rows += [(symbol, [float(v) for v in x], float(y)) for x, y in zip(xs, ys)]
    return spark.createDataFrame(rows, "symbol string, x array<double>, y double").repartition(3)


def test_grouped_least_squares_recovers_planted_coefficients(spark):
    rng = np.random.default_rng(0)
    xa = rng.normal(size=(200, 3))
    xb = rng.normal(size=(150, 3))
    ya = 2.0 + xa @ np.array([3.0, -1.0, 0.5])
    yb = -1.0 + xb @ np.array([0.0, 4.0, -2.0])
    df = _design_frame(spark, {"A": (xa, ya), "B": (xb, yb)})
    fits = {r["symbol"]: r for r in lstsq.fit_ridge(lstsq.gram_partials(df, ["symbol"], "x", "y"),
                                                     ["symbol"]).collect()}
    assert fits["A"]["intercept"] == pytest.approx(2.0, abs=1e-9)
    assert fits["A"]["coef"] == pytest.approx([3.0, -1.0, 0.5], abs=1e-9)
    assert fits["B"]["coef"] == pytest.approx([0.0, 4.0, -2.0], abs=1e-9)
    assert fits["A"]["train_mse"] == pytest.approx(0.0, abs=1e-12)


def test_rank_deficient_design_gives_minimum_norm_solution(spark):
    rng = np.random.default_rng(1)
    x1 = rng.normal(size=100)
    xs = np.column_stack([x1, x1, np.ones(100)])
    ys = 1.0 + 3.0 * x1
    df = _design_frame(spark, {"A": (xs, ys)})
    fit = lstsq.fit_ridge(lstsq.gram_partials(df, ["symbol"], "x", "y"), ["symbol"]).collect()[0]
    assert fit["coef"][0] == pytest.approx(1.5, abs=1e-9)
    assert fit["coef"][1] == pytest.approx(1.5, abs=1e-9)
    assert fit["coef"][2] == pytest.approx(0.0, abs=1e-12)
    assert fit["intercept"] == pytest.approx(1.0, abs=1e-9)


@pytest.mark.parametrize("seed", range(20))
def test_sparse_minimum_meets_its_optimality_conditions(seed):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(40, 12)).cumsum(axis=1)
    a, b, weight = x.T @ x / 40, x.T @ rng.normal(size=40) / 40, np.full(12, 0.1)
    found = lstsq.sparse_minimum(a, b, weight)
    slope = a @ found - b
    assert np.all(np.abs(slope) <= weight + 1e-8)
    assert slope[found != 0] == pytest.approx(-0.1 * np.sign(found[found != 0]), abs=1e-8)
    assert np.any(found == 0)


def test_weights_confidence_and_blend(spark):
    metrics = spark.createDataFrame(
        [("A", "m1", 10, 0.5), ("A", "m2", 10, 0.5), ("A", "m3", 10, 0.5),
         ("B", "m1", 10, -3.0), ("B", "m2", 10, 0.98), ("C", "m1", 10, 0.7)],
        "symbol string, model string, rows bigint, r2 double")
    weights = blend.ensemble_weights(metrics)
    w = {(r["symbol"], r["model"]): r["weight"] for r in weights.collect()}
    assert w[("B", "m1")] == pytest.approx(0.01 / 0.99)
    assert sum(v for (s, _), v in w.items() if s == "A") == pytest.approx(1.0)
    conf = {r["symbol"]: r["confidence"] for r in blend.ensemble_confidence(weights).collect()}
    assert conf["A"] == 1.0 and conf["C"] == 0.5
    assert conf["B"] == pytest.approx(round(blend.entropy_confidence_value([0.01 / 0.99, 0.98 / 0.99]), 3))
    day = dt.date(2025, 1, 2)
    preds = spark.createDataFrame(
        [("B", day, "m1", 10.0), ("B", day, "m2", 20.0), ("B", day + dt.timedelta(1), "m1", None),
         ("B", day + dt.timedelta(1), "m2", 30.0), ("B", day + dt.timedelta(2), "m1", None)],
        "symbol string, date date, model string, prediction double")
    out = {r["date"]: r["prediction"] for r in blend.blend(preds, weights).collect()}
    assert out[day] == pytest.approx((0.01 * 10 + 0.98 * 20) / 0.99)
    assert out[day + dt.timedelta(1)] == pytest.approx(30.0)
    assert day + dt.timedelta(2) not in out


def _planted_series(spark, days=700):
    start = dt.date(2022, 1, 3)
    rng = np.random.default_rng(5)
    rows = []
    for k in range(days):
        d = start + dt.timedelta(days=k)
        y = 50.0 + 0.02 * k + 2.0 * math.sin(2 * math.pi * d.toordinal() / 7.0)
        rows.append(("P", d, y, float(1000 + rng.integers(0, 50)), float(0.01 + 0.001 * rng.random())))
    return spark.createDataFrame(rows, "symbol string, ds date, y double, volume double, volatility double")


def test_seasonal_trend_recovers_planted_trend_and_week(spark):
    series = _planted_series(spark)
    fitted = seasonal.fitted_history(series).toPandas()
    resid = fitted["y"] - fitted["yhat"]
    assert abs(resid.mean()) < 0.05
    assert float(np.sqrt((resid ** 2).mean())) < 0.2
    bands = seasonal.interval_forecast(series, periods=10).orderBy("ds").collect()
    assert len(bands) == 10
    assert all(r["yhat_lower"] < r["yhat"] < r["yhat_upper"] for r in bands)
    last = 50.0 + 0.02 * 709
    assert bands[-1]["yhat"] == pytest.approx(last, abs=3.0)


def test_one_planted_bend_gives_few_slope_changes(spark):
    start, rng = dt.date(2021, 1, 4), np.random.default_rng(3)
    rows = [("B", start + dt.timedelta(days=k), 40.0 + 0.02 * k + 0.08 * max(k - 400, 0) + rng.normal(0.0, 0.2),
             1000.0 + k % 7, 0.01 + 0.001 * (k % 11)) for k in range(1000)]
    series = spark.createDataFrame(rows, "symbol string, ds date, y double, volume double, volatility double")
    model = seasonal.fit_models(series).first()
    changes = np.array(model["coef"][1:1 + seasonal.CHANGEPOINTS]) * model["y_scale"] / 999
    assert 1 <= np.count_nonzero(changes) <= 8
    near = [k for k in range(seasonal.CHANGEPOINTS) if abs(round((k + 1) * 799 / 25) - 400) <= 70]
    assert changes[near].sum() == pytest.approx(0.08, abs=0.01)
    found = seasonal.trend_analysis(series).first()
    assert found["changepoints"][11] == start + dt.timedelta(days=round(12 * 799 / 25))
    assert found["mean_slope_change"] == pytest.approx(0.08 / seasonal.CHANGEPOINTS, abs=0.0005)
    assert len(found["yearly"]) == 20 and len(found["weekly"]) == 6


def test_rolling_origin_cutoffs_and_metrics(spark):
    series = _planted_series(spark, days=800)
    cv = seasonal.rolling_origin_cv(series)
    cut = cv.groupBy("cutoff").agg(F.min("ds").alias("first"), F.max("ds").alias("last")).collect()
    end = dt.date(2022, 1, 3) + dt.timedelta(days=799)
    cutoffs = sorted(r["cutoff"] for r in cut)
    assert cutoffs[-1] == end - dt.timedelta(days=30)
    assert all((b - a).days == 180 for a, b in zip(cutoffs, cutoffs[1:]))
    assert all(r["first"] > r["cutoff"] and (r["last"] - r["cutoff"]).days <= 30 for r in cut)
    metrics = forecast.cv_metrics(cv).collect()[0]
    assert metrics["mape"] < 0.05 and metrics["accuracy"] > 95.0


def test_each_refit_equals_a_model_of_the_rows_before_its_cutoff(spark):
    series = _planted_series(spark, days=800).where("dayofweek(ds) between 2 and 6").persist()
    cv = seasonal.rolling_origin_cv(series).orderBy("ds").collect()
    assert len({r["cutoff"] for r in cv}) == 3
    for cutoff in {r["cutoff"] for r in cv}:
        models = seasonal.fit_models(series.where(F.col("ds") <= F.lit(cutoff)))
        ahead = series.where((F.col("ds") > F.lit(cutoff)) & (F.col("ds") <= F.date_add(F.lit(cutoff), 30)))
        carried = ahead.withColumns({c: F.lit(None).cast("double") for c in ("volume", "volatility")})
        expected = [r["yhat"] for r in seasonal.score(carried, models).orderBy("ds").collect()]
        assert [r["yhat"] for r in cv if r["cutoff"] == cutoff] == pytest.approx(expected, abs=1e-6)


def test_refits_leave_out_incomplete_rows_and_short_symbols(spark):
    series = _planted_series(spark, days=500)
    gap = series.withColumn("volume", F.when(F.dayofmonth("ds") != 1, F.col("volume")))
    short = series.where("ds < '2022-12-01'").withColumn("symbol", F.lit("S"))
    cv = seasonal.rolling_origin_cv(gap.unionByName(short)).collect()
    assert {r["symbol"] for r in cv} == {"P"} and all(r["ds"].day != 1 for r in cv)
    assert all(r["yhat"] == pytest.approx(r["y"], abs=3.0) for r in cv)
    assert seasonal.rolling_origin_cv(series.limit(0)).count() == 0


def test_future_dates_include_weekends(spark):
    bars = make_bars(spark, {"A": [1.0, 2.0, 3.0]}, start="2025-01-01")
    days = [r["ds"] for r in forecast.future_dates(bars, periods=7).orderBy("ds").collect()]
    assert days == [dt.date(2025, 1, 4) + dt.timedelta(days=k) for k in range(7)]


def test_forecast_regressors_drop_warm_up(spark):
    bars = make_bars(spark, {"A": [10.0 + (k % 5) for k in range(40)]})
    assert forecast_regressors(bars).count() == 40 - 20


def test_sequence_forecast_continues_a_linear_series(spark):
    from candela.operators import features, sequence

    bars = make_bars(spark, {"L": [100.0 + 0.5 * k for k in range(300)]})
    scaled = features.minmax_scale(bars)
    params = sequence.fit_sequence_model(features.target_sequences(scaled), penalties=(1e-9,))
    out = sequence.sequence_forecast(scaled, params, steps=5).orderBy("step").collect()
    assert [r["step"] for r in out] == [1, 2, 3, 4, 5]
    for r in out:
        assert r["price"] == pytest.approx(100.0 + 0.5 * (299 + r["step"]), abs=0.05)


def test_sequence_model_learns_a_non_linear_series(spark):
    """The logistic map has no linear correlation with its past, but follows from its last value."""
    from candela.operators import features, sequence

    closes = [0.3]
    while len(closes) < 900:
        closes.append(3.9 * closes[-1] * (1.0 - closes[-1]))
    bars = make_bars(spark, {"N": [10.0 + c for c in closes], "L": [50.0 + 0.1 * k for k in range(900)]})
    scaled = features.minmax_scale(bars).persist()
    windows = features.target_sequences(scaled).persist()
    models = sequence.fit_sequence_model(windows).persist()
    found = {r["symbol"]: r for r in models.collect()}
    linear = lstsq.fit_ridge(lstsq.gram_partials(sequence.with_validation(windows), ["symbol"], "x", "y", part="_part"),
                             ["symbol"], penalties=sequence.PENALTIES, part="_part")
    plain = {r["symbol"]: r["val_mse"] for r in linear.collect()}
    assert found["N"]["val_mse"] < 0.1 * plain["N"]
    assert found["L"]["val_mse"] <= plain["L"] * (1 + 1e-6)
    following = sequence.sequence_forecast(scaled, models, steps=1).where("symbol = 'N'").first()["price"]
    assert following == pytest.approx(10.0 + 3.9 * closes[-1] * (1.0 - closes[-1]), abs=0.2)
    metrics = sequence.evaluate_sequence_model(windows, models, scaled.select("symbol", "lo", "hi").distinct())
    of_n = {r["split"]: r for r in metrics.where("symbol = 'N'").collect()}
    assert of_n["train"]["rows"] == 672 and of_n["validation"]["rows"] == 168
    lo, hi = scaled.where("symbol = 'N'").select("lo", "hi").first()
    assert of_n["validation"]["mse"] == pytest.approx(found["N"]["val_mse"] * (hi - lo) ** 2, rel=1e-6)


class _FailsOnLevel:
    """A per-symbol member that cannot fit series above a price level (made up for the test)."""

    def fit(self, xs, ys):
        if float(np.mean(ys)) > 500.0:
            raise ValueError("cannot fit")
        self.mean = float(np.mean(ys))
        return self

    def predict(self, xs):
        return np.full(len(xs), self.mean)


def test_failing_custom_member_is_isolated(spark):
    from candela.operators import ensemble, features

    rng = np.random.default_rng(4)
    low = list(50 + np.cumsum(rng.normal(0, 0.5, 140)))
    high = list(900 + np.cumsum(rng.normal(0, 0.5, 140)))
    short = list(30 + np.cumsum(rng.normal(0, 0.5, 60)))
    bars = make_bars(spark, {"LOW": low, "HIGH": high, "SHORT": short})
    prepared = ensemble.prepare(features.select_features(bars))
    preds = ensemble.member_predictions(prepared, members=("linear",), custom={"odd": _FailsOnLevel()})
    report = {(r["symbol"], r["model"]): r for r in
              ensemble.train_report(prepared, preds, ("linear", "odd")).collect()}
    assert report[("LOW", "odd")]["status"] == "ok"
    assert report[("HIGH", "odd")]["status"] == "failed" and report[("HIGH", "odd")]["mse"] is None
    assert report[("HIGH", "linear")]["status"] == "ok"
    assert report[("SHORT", "linear")]["status"] == "too_short"


@pytest.mark.parametrize("network", [False, True])
def test_validation_windows_do_not_move_the_fit(spark, network):
    from candela.operators import features, sequence

    rng = np.random.default_rng(8)
    closes = list(40 + np.cumsum(rng.normal(0, 0.4, 200)))
    windows = features.target_sequences(features.minmax_scale(make_bars(spark, {"Q": closes})))
    flagged = sequence.with_validation(windows)
    disturbed = flagged.withColumn("y", F.when(F.col("_part") == "validation", F.col("y") + 5.0)
                                   .otherwise(F.col("y"))).drop("_part", "_rn", "_nw")
    fit_a = sequence.fit_sequence_model(windows, penalties=(1e-3,), network=(network,)).collect()[0]
    fit_b = sequence.fit_sequence_model(disturbed, penalties=(1e-3,), network=(network,)).collect()[0]
    assert fit_a["coef"] == pytest.approx(fit_b["coef"], abs=1e-12)
    assert fit_a["intercept"] == pytest.approx(fit_b["intercept"], abs=1e-12)
    assert fit_b["val_mse"] > fit_a["val_mse"]
    errors = sequence.sequence_errors(windows, sequence.fit_sequence_model(windows)).collect()[0]
    assert errors["windows"] == 200 - 60
    assert errors["val_mse"] is not None and errors["train_mse"] is not None


def test_pooled_forest_never_trains_on_held_out_dates(spark):
    from candela.operators import ensemble, features

    rng = np.random.default_rng(12)
    bars = make_bars(spark, {"A": list(30 + np.cumsum(rng.normal(0, 0.3, 160))),
                             "B": list(60 + np.cumsum(rng.normal(0, 0.3, 120)))})
    prepared = ensemble.prepare(features.select_features(bars))
    first_test = prepared.where(F.col("is_test") & F.col("enough")).agg(F.min("date")).first()[0]
    last_train = ensemble.forest_training_rows(prepared).agg(F.max("date")).first()[0]
    assert last_train < first_test
