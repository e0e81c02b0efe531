"""Forecast jobs: reports from stored models, chart data, and a comparison of the forecasters."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.operators import comparison, features, seasonal, sequence
from candela.operators.blend import round_money
from candela.operators.forecast import FORECAST_STEPS
from candela.plans.common import ohlcv
from candela.sources.store import load_table, save_table, store_folder


def store_forecasters(bars: DataFrame, folder: str) -> None:
    """Fit the sequence and the seasonal model of every symbol and store both under ``folder``."""
    save_table(sequence.fit_models(bars), f"{folder}/sequence")
    save_table(seasonal.fit_models(features.forecast_regressors(bars)), f"{folder}/seasonal")


def forecast_report(bars: DataFrame, sequence_models: DataFrame, seasonal_models: DataFrame,
                    steps: int = FORECAST_STEPS) -> DataFrame:
    """The next ``steps`` prices of every symbol under both fitted models, beside its last close.

    The sequence model steps by trading bar, so its rows have no date and no bounds; the
    seasonal model steps by calendar day. Symbols without a model of a kind have no rows of it.
    """
    last = bars.groupBy("symbol").agg(F.max("date").alias("_end"), F.max_by("close", "date").alias("current_price"))
    none = F.lit(None).cast("double")
    by_bar = sequence.forecast_from_models(bars, sequence_models, steps).select(
        "symbol", F.lit("sequence").alias("model"), "step", F.lit(None).cast("date").alias("ds"),
        F.col("price").alias("_price"), none.alias("lower_bound"), none.alias("upper_bound"))
    days = last.select("symbol", F.explode(F.sequence(F.lit(1), F.lit(steps))).alias("step"), "_end").select(
        "symbol", "step", F.date_add("_end", F.col("step")).alias("ds"), none.alias("volume"), none.alias("volatility"))
    by_day = seasonal.score(days, seasonal_models).select(
        "symbol", F.lit("seasonal").alias("model"), "step", "ds", F.col("yhat").alias("_price"),
        F.col("yhat_lower").alias("lower_bound"), F.col("yhat_upper").alias("upper_bound"))
    change = 100.0 * (F.try_divide(F.col("_price"), F.col("current_price")) - 1.0)
    return by_bar.unionByName(by_day).join(last, "symbol").select(
        "symbol", "model", "step", "ds", round_money(F.col("current_price")).alias("current_price"),
        round_money(F.col("_price")).alias("predicted_price"), round_money(F.col("lower_bound")).alias("lower_bound"),
        round_money(F.col("upper_bound")).alias("upper_bound"), round_money(change).alias("change_pct"))


def seven_day_report(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Each symbol's next seven prices from the sequence and seasonal models stored in ``store``.

    Models found there are only applied, however old they are. Where none are stored yet, as in
    the default fresh folder, they are fitted and stored first; the report reads them from there.
    """
    folder = store_folder(spark, "forecasters", store)
    bars = ohlcv(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)  # landed once for both models and the report
    kinds = [f"{folder}/sequence", f"{folder}/seasonal"]
    if any(load_table(spark, path) is None for path in kinds):
        store_forecasters(bars, folder)
    return forecast_report(bars, *(load_table(spark, path) for path in kinds))


def forecast_chart(spark: SparkSession, data_dir: str, periods: int = 30, freq: str = "W",
                   include_history: bool = True) -> DataFrame:
    """Data of each symbol's forecast chart: the seasonal model over its history and 30 Sundays ahead."""
    series = features.forecast_regressors(ohlcv(spark, data_dir))
    models = save_table(seasonal.fit_models(series), f"{store_folder(spark, 'chart-models')}/params")
    return seasonal.forecast_chart(series, models, periods, freq, include_history)


def forecaster_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the ensemble, sequence and seasonal forecasters, and of the last close, on the same unseen bars.

    Bars and fitted models are stored as the job goes, so that each is computed once.
    """
    folder = store_folder(spark, "comparison")

    def keep(table: DataFrame, name: str) -> DataFrame:
        return save_table(table, f"{folder}/{name}")

    return comparison.compare(keep(comparison.forecasts(keep(ohlcv(spark, data_dir), "bars"), keep), "forecasts"))
