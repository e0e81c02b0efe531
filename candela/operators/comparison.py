"""Comparing the forecasters of a symbol on bars that none of them has seen.

The latest fifth of a symbol's bars is set aside. Every forecaster is fitted once on
the bars before, with whatever splits and settings it chooses among those, and then
forecasts each bar set aside from the bars before it. Only bars that all of a symbol's
forecasters could forecast are scored, so their errors compare like with like.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.operators import blend, ensemble, features, seasonal, sequence
from candela.operators.windows import series_window

# Keeps a fitted table, so that scoring does not repeat the fit; a plain job stores it.
Keep = Callable[[DataFrame, str], DataFrame]


def set_aside(bars: DataFrame, fraction: float = features.TEST_FRACTION) -> DataFrame:
    """``bars`` with ``unseen``, true for the latest ceil(fraction * n) of each symbol."""
    flagged = features.with_split(bars, fraction)
    return flagged.select(*bars.columns, F.col("is_test").alias("unseen"))


def last_close(bars: DataFrame) -> DataFrame:
    """The baseline: each bar's close is forecast to be the one before."""
    return bars.withColumn("prediction", F.lag("close").over(series_window())).where("unseen").select(
        "symbol", "date", "prediction")


def by_ensemble(bars: DataFrame, keep: Keep) -> DataFrame:
    """The blend of the linear, forest and kernel members, weighted by their errors before the unseen bars."""
    prepared = keep(ensemble.prepare(features.select_features(bars.where("not unseen").drop("unseen"))), "prepared")
    fitted = {name: fit if name == "forest" or fit is None else keep(fit, name)
              for name, fit in ensemble.fit_members(prepared).items()}
    held_out = ensemble.member_predictions(prepared.where("is_test"), fitted=fitted)
    weights = keep(blend.ensemble_weights(blend.regression_metrics(held_out)), "weights")
    ahead = series_window()
    rows = ensemble.ensemble_features(bars, features.ENSEMBLE_FEATURES).withColumns({
        "_next": F.lead("date").over(ahead), "target": F.lead("close").over(ahead), "_unseen": F.lead("unseen").over(ahead)})
    inputs = ensemble.member_inputs(rows.where("_unseen").withColumn("date", F.col("_next")), prepared)
    return blend.blend(ensemble.member_predictions(inputs, fitted=fitted), weights).select("symbol", "date", "prediction")


def by_sequence(bars: DataFrame, keep: Keep) -> DataFrame:
    """The sequence model on the previous 60 closes."""
    models = keep(sequence.fit_models(bars.where("not unseen").drop("unseen")), "sequence")
    scaled = sequence.scaled_closes(bars, models).withColumn("is_test", F.col("unseen"))
    windows = features.target_sequences(scaled).where("is_test")
    span = F.when(F.col("hi") == F.col("lo"), F.lit(1.0)).otherwise(F.col("hi") - F.col("lo"))
    return sequence.predict(windows, models).join(models.select("symbol", "lo", "hi"), "symbol").select(
        "symbol", "date", (F.col("prediction") * span + F.col("lo")).alias("prediction"))


def by_season(bars: DataFrame, keep: Keep) -> DataFrame:
    """Trend and seasonality on the bar's date, with the regressors of the bar before."""
    models = keep(seasonal.fit_models(features.forecast_regressors(bars.where("not unseen").drop("unseen"))), "seasonal")
    before = Window.partitionBy("symbol").orderBy("ds")
    known = features.forecast_regressors(bars).join(
        bars.where("unseen").select("symbol", F.col("date").alias("ds"), "unseen"), ["symbol", "ds"], "left")
    rows = known.withColumns({c: F.lag(c).over(before) for c in ("volume", "volatility")}).where(
        "unseen and volatility is not null").drop("unseen")
    return seasonal.score(rows, models).select("symbol", F.col("ds").alias("date"), F.col("yhat").alias("prediction"))


def forecasts(bars: DataFrame, keep: Keep = lambda fitted, name: fitted) -> DataFrame:
    """Every forecaster's forecasts of the unseen bars: symbol, date, model, prediction and actual."""
    bars = set_aside(bars)
    found = None
    for model, rows in (("last", last_close(bars)), ("ensemble", by_ensemble(bars, keep)),
                        ("sequence", by_sequence(bars, keep)), ("seasonal", by_season(bars, keep))):
        rows = rows.where("prediction is not null").withColumn("model", F.lit(model))
        found = rows if found is None else found.unionByName(rows)
    return found.join(bars.select("symbol", "date", F.col("close").alias("actual")), ["symbol", "date"])


def compare(forecast: DataFrame) -> DataFrame:
    """Errors per symbol and model over the bars that all of the symbol's models forecast."""
    symbol = Window.partitionBy("symbol")
    common = forecast.withColumns({"_models": F.size(F.collect_set("model").over(symbol)),
                                   "_here": F.count(F.lit(1)).over(Window.partitionBy("symbol", "date"))})
    metrics = blend.regression_metrics(common.where("_models = _here"))
    return metrics.select("symbol", "model", "rows", "mae", "rmse", "r2")
