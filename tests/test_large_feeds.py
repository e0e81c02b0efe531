"""What must not grow with the feed: the bars one task holds, and the work repeated per task or row."""

from __future__ import annotations

import datetime as dt
import re

import numpy as np
import pytest
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from candela.operators import ensemble, features, seasonal, sequence
from candela.plans import common, forecasts, jobs, signals, upkeep
from candela.sources import export
from candela.sources.feeds import SCHEMAS
from tests.conftest import make_bars


@pytest.fixture(scope="module")
def prepared(spark):
    bars = make_bars(spark, {s: [50 + k % 7 + 3 * np.sin(k / i) for k in range(150)] for i, s in enumerate("ABCD", 2)})
    return ensemble.prepare(features.select_features(bars)).repartition(40, "symbol").cache()


@pytest.fixture(scope="module")
def feed(spark, tmp_path_factory) -> str:
    """A data folder with made-up fetches of four symbols and the small tables beside them."""
    folder = str(tmp_path_factory.mktemp("feed"))
    bars = make_bars(spark, {s: [50 + k % 7 + 3 * np.sin(k / i) for k in range(190)] for i, s in enumerate("ABCD", 2)})
    texts = [F.col(c).cast("string").alias(c) for c in ("open", "high", "low", "close", "volume")]
    bars.select(F.lit(1).cast("bigint").alias("fetch_id"), "symbol", F.col("date").cast("timestamp").alias("time"), *texts,
                F.lit("primary").alias("source"), F.lit(dt.datetime(2025, 1, 1)).alias("fetched_at")).write.parquet(
        f"{folder}/domestic_quotes.parquet")
    for name in ("global_quotes", "index_quotes", "markets"):
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_the_forest_learns_in_tasks_of_many_rows(prepared, monkeypatch):
    monkeypatch.setattr(RandomForestRegressor, "fit", lambda self, rows: rows)
    rows = ensemble.fit_forest(prepared)
    assert rows.rdd.getNumPartitions() == 1
    assert rows.count() == ensemble.forest_training_rows(prepared).count() > 0


def test_the_next_price_scores_held_out_rows_and_last_bars_once(spark, prepared):
    bars = make_bars(spark, {s: [50 + k % 7 + 3 * np.sin(k / i) for k in range(150)] for i, s in enumerate("ABCD", 2)})
    fitted, kept = ensemble.fit_members(prepared), {}

    def keep(table, name):
        kept[name] = table.collect()
        return spark.createDataFrame(kept[name], table.schema)

    rows = ensemble.fitted_next_price(bars, prepared, fitted, keep).collect()
    assert len(rows) == 4 and {k: len(v) for k, v in kept.items()} == {"weights": 12, "ahead": 12}
    assert {r.date for r in kept["ahead"]} == {dt.date(2024, 1, 1) + dt.timedelta(days=149)}


@pytest.mark.parametrize("job", [jobs.fit_kernel, jobs.train_ensemble, jobs.model_store, forecasts.forecaster_comparison])
def test_members_score_held_out_rows_only(spark, feed, monkeypatch, job):
    seen, predict = [], ensemble.predict_kernel

    def spy(rows, coefs):
        seen.append(rows.groupBy("is_test").count().collect())
        return predict(rows, coefs)

    monkeypatch.setattr(ensemble, "predict_kernel", spy)
    assert job(spark, feed).count() > 0
    assert seen and all(flag for rows in seen for flag, _ in rows)


@pytest.mark.parametrize("job", [
    jobs.basic_indicators, jobs.feature_sequences, jobs.full_indicators, upkeep.backfill_requests,
    jobs.select_features, jobs.stock_analysis, jobs.prediction_features, jobs.standard_scale, jobs.time_split,
    signals.signal_backtest, jobs.target_correlation, jobs.top_features, jobs.macd, jobs.ema])
def test_tasks_follow_the_size_of_the_feed(spark, feed, monkeypatch, job):
    monkeypatch.setattr(common, "SERIES_TASK_BYTES", 500)
    tasks = common.stored_bytes(common.read_table(spark, feed, "domestic_quotes")) // 500
    dealt = re.findall(r"symbol#\d+, (\d+)\), REPARTITION_BY_NUM", job(spark, feed)._jdf.queryExecution().executedPlan().toString())
    assert dealt and all(int(n) >= tasks > spark.sparkContext.defaultParallelism for n in dealt)


def test_rows_dealt_by_symbol_are_exported_as_they_lie(spark, tmp_path):
    bars = make_bars(spark, {s: [10.0 + k for k in range(5)] for s in "ABCDEFGH"}).repartition(3, "symbol")
    rows = export.export_csv(bars, str(tmp_path), dt.date(2025, 12, 31), dealt=True).collect()
    assert {(r.symbol, r.rows) for r in rows} == {(s, 5) for s in "ABCDEFGH"}
    files = list(tmp_path.glob("*/symbol=*/*.csv"))
    assert len(files) == 8 and len({f.name.split("-")[1] for f in files}) <= 3


def exchanges(rows) -> int:
    return len(re.findall(r"\bExchange ", rows._jdf.queryExecution().executedPlan().toString()))


@pytest.fixture(scope="module")
def dealt_bars(spark):
    return make_bars(spark, {s: [50 + k % 7 + 3 * np.sin(k / i) for k in range(190)] for i, s in enumerate("ABCD", 2)}).repartition(3, "symbol")


def test_a_sequence_model_is_fitted_and_applied_where_its_windows_lie(dealt_bars):
    windows = features.target_sequences(features.minmax_scale(dealt_bars))
    models = sequence.fit_sequence_model(windows)
    assert exchanges(models) == 1
    assert exchanges(sequence.predict_windows(windows, models.localCheckpoint())) == 2  # the windows' and the models'


def test_windows_are_not_kept_beside_the_closes(spark, feed):
    scaled, windows = jobs._windows(spark, feed)
    assert scaled.is_cached and not windows.is_cached
    scaled.unpersist()


def test_a_seasonal_model_is_fitted_where_its_series_lies(dealt_bars):
    assert exchanges(seasonal.fit_models(features.forecast_regressors(dealt_bars))) == 1


def test_an_interval_forecast_reads_its_series_only_to_fit(dealt_bars, monkeypatch):
    seen, chart = [], seasonal.forecast_chart
    monkeypatch.setattr(seasonal, "forecast_chart", lambda series, models, *a, **b: (
        seen.append((series.columns, models.is_cached)), chart(series, models, *a, **b))[1])
    assert seasonal.interval_forecast(features.forecast_regressors(dealt_bars)).count() == 4 * 30
    assert seen == [(["symbol", "ds"], True)]


def test_the_seven_day_report_lands_its_bars_once(spark, feed, monkeypatch):
    seen, store = [], forecasts.store_forecasters
    monkeypatch.setattr(forecasts, "store_forecasters", lambda bars, folder: (seen.append(bars.is_cached), store(bars, folder)))
    assert forecasts.seven_day_report(spark, feed).count() == 4 * 14
    assert seen == [True]


def test_alerts_leave_what_only_the_next_bar_needs_unread(spark, feed):
    plan = signals.signal_alerts(spark, feed)._jdf.queryExecution().executedPlan().toString()
    assert "macd_signal" in plan and "sums" not in plan and "changes" not in plan
