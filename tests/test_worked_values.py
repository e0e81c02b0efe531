"""Results worked out by hand on small series."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from candela.operators import blend, ensemble, features, forecast
from tests.conftest import make_bars

DAY = dt.date(2025, 3, 3)


def _days(n: int) -> list[dt.date]:
    return [DAY + dt.timedelta(days=k) for k in range(n)]


def test_recursive_forecast_feeds_each_mean_back_into_its_window(spark):
    rows = [("A", d, v, 10.0, 20.0) for d, v in zip(_days(4), (0.9, 0.1, 0.2, 0.6))] + [("S", DAY, 0.5, 0.0, 1.0)]
    scaled = spark.createDataFrame(rows, "symbol string, date date, scaled_close double, lo double, hi double")
    out = forecast.recursive_forecast(scaled, steps=3, lookback=3).orderBy("step").collect()
    first = (0.1 + 0.2 + 0.6) / 3
    second = (0.2 + 0.6 + first) / 3
    third = (0.6 + first + second) / 3
    assert [(r["symbol"], r["step"]) for r in out] == [("A", 1), ("A", 2), ("A", 3)]
    assert [r["scaled"] for r in out] == pytest.approx([first, second, third])
    assert [r["price"] for r in out] == pytest.approx([10 + 10 * v for v in (first, second, third)])


def test_feature_windows_hold_complete_rows_and_the_return_after_them(spark):
    rows = list(zip(["A"] * 6, _days(6), (1.0, 2.0, None, 4.0, 5.0, 6.0), (10, 20, 30, 40, 50, 60),
                    (0.1, 0.2, 0.3, 0.4, 0.5, None)))
    table = spark.createDataFrame(rows, "symbol string, date date, a double, b int, price_change_next double")
    out = features.feature_sequences(table, lookback=2, features=["a", "b"]).orderBy("date").collect()
    assert [(r["date"], r["x"], r["y"]) for r in out] == [
        (_days(6)[1], [[1.0, 10.0], [2.0, 20.0]], 0.2), (_days(6)[4], [[4.0, 40.0], [5.0, 50.0]], 0.5)]


def test_blend_is_scored_on_every_row_it_covers(spark):
    weights = spark.createDataFrame([("A", "m1", 0.25), ("A", "m2", 0.75)], "symbol string, model string, weight double")
    rows = [("A", _days(3)[k], model, value, actual, k == 2) for k, actual, values in
            ((0, 10.0, (14.0, 10.0)), (1, 20.0, (20.0, 16.0)), (2, 30.0, (30.0, 30.0)))
            for model, value in zip(("m1", "m2"), values)]
    predictions = spark.createDataFrame(
        rows, "symbol string, date date, model string, prediction double, actual double, is_test boolean")
    found = blend.evaluate_blend(predictions, weights).collect()
    assert len(found) == 1 and found[0]["rows"] == 3 and found[0]["weights"] == {"m1": 0.25, "m2": 0.75}
    # The blends are 11, 17 and 30.
    assert found[0]["mae"] == pytest.approx(4 / 3)
    assert found[0]["mse"] == pytest.approx(10 / 3)
    assert found[0]["r2"] == pytest.approx(1 - 10 / 200)


def test_importances_sum_to_one_and_a_constant_feature_has_none(spark):
    closes = list(50 + np.cumsum(np.random.default_rng(4).normal(0, 0.5, 260)))
    bars = make_bars(spark, {"A": closes}).withColumn("volume", F.lit(1000).cast("bigint"))
    prepared = ensemble.prepare(features.select_features(bars)).persist()
    found = dict(ensemble.feature_importance(ensemble.fit_members(prepared, members=("forest",))["forest"]))
    assert list(found) == features.ENSEMBLE_FEATURES
    assert sum(found.values()) == pytest.approx(1.0) and min(found.values()) >= 0.0
    assert found["volume"] == 0.0
