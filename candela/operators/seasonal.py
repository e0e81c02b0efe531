"""Trend-and-seasonality forecaster, after Taylor and Letham, "Forecasting at Scale".

Per symbol: a piecewise-linear trend whose slope may change at 25 changepoints
spread over the first 80% of the training rows, yearly Fourier terms of order
10, weekly of order 3, and the standardised volume and 20-bar volatility as
regressors. Slope changes have a Laplace prior (scale 0.05), which sets most of
them to exactly zero; seasonal and regressor terms get a weak penalty.

Only narrow daily rows move: one task holds one symbol's rows, whose number is
bounded by its trading days, and builds their design there. What scoring needs of
it (time span, changepoint dates, scales, last regressor values) is part of the model.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candela.operators import lstsq
from candela.operators.forecast import CUTOFF_SPACING_DAYS, HORIZON_DAYS, MIN_HISTORY_DAYS, future_dates
from candela.session import ship_package

CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
YEARLY_ORDER, YEARLY_PERIOD = 10, 365.25
WEEKLY_ORDER, WEEKLY_PERIOD = 3, 7.0
CHANGEPOINT_PRIOR = 0.05
SEASONAL_PENALTY = 1e-3
REGRESSOR_PENALTY = 1e-3
# Weight of a slope change's size against half the squared error: the Laplace
# prior at a noise level of about 2% of the series' maximum.
CHANGEPOINT_WEIGHT = 0.02 ** 2 / CHANGEPOINT_PRIOR
INTERVAL_Z = 1.2815515655446004  # standard normal quantile of 0.9: an 80% interval
N_FEATURES = 1 + CHANGEPOINTS + 2 * YEARLY_ORDER + 2 * WEEKLY_ORDER + 2


def penalty_scale() -> list[float]:
    """Per-feature penalties in design order: slope, changepoints, yearly, weekly, regressors."""
    return ([0.0] * (1 + CHANGEPOINTS)
            + [SEASONAL_PENALTY] * (2 * (YEARLY_ORDER + WEEKLY_ORDER)) + [REGRESSOR_PENALTY] * 2)


def slope_change_weights() -> list[float]:
    """Per-feature weights on absolute size, in design order: only slope changes have one."""
    return [0.0] + [CHANGEPOINT_WEIGHT] * CHANGEPOINTS + [0.0] * (N_FEATURES - 1 - CHANGEPOINTS)


def _fourier(day_number, period: float, order: int):
    terms = []
    for k in range(1, order + 1):
        angle = day_number * (2.0 * math.pi * k / period)
        terms += [F.sin(angle), F.cos(angle)]
    return terms


def _design_vector(volume, volatility):
    """The features of a row on day ``ds``, from its regressors and its key's constants."""
    t = F.datediff("ds", "_first") / F.col("_span")
    hinges = [F.greatest(t - F.col("_cp_t")[k], F.lit(0.0)) for k in range(CHANGEPOINTS)]
    vz = (volume - F.col("_vm")) / F.when(F.col("_vs") > 0, F.col("_vs")).otherwise(F.lit(1.0))
    oz = (volatility - F.col("_om")) / F.when(F.col("_os") > 0, F.col("_os")).otherwise(F.lit(1.0))
    day = F.datediff("ds", F.lit("1970-01-01")).cast("double")
    return F.array(t, *hinges, *_fourier(day, YEARLY_PERIOD, YEARLY_ORDER),
                   *_fourier(day, WEEKLY_PERIOD, WEEKLY_ORDER), vz, oz)


def _changepoint_rows(n: int) -> np.ndarray:
    """0-based positions of the changepoints among ``n`` training rows; short series share rows."""
    steps = np.arange(1, CHANGEPOINTS + 1) * (math.floor(n * CHANGEPOINT_RANGE) - 1) / CHANGEPOINTS
    return np.maximum(np.floor(steps + 0.5), 0).astype(int)


def _solve(x: np.ndarray, y: np.ndarray) -> tuple[float, np.ndarray, float]:
    """Intercept, coefficients and mean squared error of the scaled target ``y`` on the design ``x``."""
    return lstsq.solve_centered(*lstsq.statistics(x, y), np.asarray(penalty_scale()), np.asarray(slope_change_weights()))


def _narrow(series: DataFrame) -> DataFrame:
    """The complete rows of ``series``, with days as numbers: all that a fit reads."""
    return series.select("symbol", F.unix_date("ds").alias("day"), "y", "volume", "volatility").dropna()


MODEL = ("symbol string, intercept double, coef array<double>, n_train bigint, train_mse double, status string, "
         "day_variance double, first_date int, last_date int, y_scale double, changepoints array<int>, volume_mean double, volume_sd double, "
         "volatility_mean double, volatility_sd double, volume_last double, volatility_last double")


def _model(rows: pd.DataFrame) -> pd.DataFrame:
    """One symbol's model in the columns of ``MODEL``; dates are day numbers."""
    rows = rows.sort_values("day")
    day, y = rows["day"].to_numpy(), rows["y"].to_numpy(dtype=float)
    regressors, scale = rows[["volume", "volatility"]].to_numpy(dtype=float), np.abs(y).max() or 1.0
    try:
        intercept, coef, mse = _solve(_features(day, _waves(day), regressors, len(day)), y / scale)
        fitted = {"intercept": intercept, "coef": coef, "train_mse": mse, "status": "ok"}
    except np.linalg.LinAlgError:
        fitted = {"intercept": None, "coef": None, "train_mse": None, "status": "failed"}
    gaps = np.diff(day)
    changes = np.diff(y)[gaps > 0] ** 2 / gaps[gaps > 0]
    (volume, volatility), (volume_sd, volatility_sd) = regressors.mean(axis=0), regressors.std(axis=0)
    return pd.DataFrame([{
        "symbol": rows["symbol"].iloc[0], **fitted, "n_train": len(day), "day_variance": changes.mean() if len(changes) else 0.0,
        "first_date": day[0], "last_date": day[-1], "y_scale": scale, "changepoints": day[_changepoint_rows(len(day))],
        "volume_mean": volume, "volume_sd": volume_sd, "volatility_mean": volatility, "volatility_sd": volatility_sd,
        "volume_last": regressors[-1, 0], "volatility_last": regressors[-1, 1]}])


def fit_models(series: DataFrame) -> DataFrame:
    """One model per symbol, fitted on all its rows, with everything that :func:`score` needs.

    Besides the coefficients: the first and last date, the scale of the target, the changepoint
    dates, the regressors' means, deviations and last values, and the mean squared one-day
    change of the target. Rows without a price or regressor are left out.
    """
    ship_package(series.sparkSession)
    models = _narrow(series).groupBy("symbol").applyInPandas(_model, MODEL)
    return models.withColumns({
        "first_date": F.date_from_unix_date("first_date"), "last_date": F.date_from_unix_date("last_date"),
        "changepoints": F.transform("changepoints", F.date_from_unix_date)})


def fitted_history(series: DataFrame, models: DataFrame | None = None) -> DataFrame:
    """Fitted values on the history, by ``models`` if given: ``symbol, ds, y, yhat``."""
    return score(series, fit_models(series) if models is None else models).select("symbol", "ds", "y", "yhat")


def score(rows: DataFrame, models: DataFrame, z: float = INTERVAL_Z) -> DataFrame:
    """Add ``yhat``, ``yhat_lower`` and ``yhat_upper`` to rows of symbol, ds, volume and volatility.

    Uses only what ``models`` (see :func:`fit_models`) holds, so models may have been
    stored long ago. Missing regressors take the last values known when the model was
    fitted. The half-width of the bounds grows with the days h since then:
    z * sqrt(s^2 + h * d^2), with s the residual deviation and d^2 the mean squared
    one-day change of the series, since prices wander like a random walk around the
    fitted trend. Symbols without a fitted model give no rows.
    """
    span = F.greatest(F.datediff("last_date", "first_date"), F.lit(1)).cast("double")
    ready = models.where(F.col("status") == "ok").select(
        "symbol", "coef", "intercept", "train_mse", "day_variance", "y_scale", F.col("last_date").alias("_lastd"),
        F.col("first_date").alias("_first"), span.alias("_span"),
        F.transform("changepoints", lambda c: F.datediff(c, F.col("first_date")) / span).alias("_cp_t"),
        F.col("volume_mean").alias("_vm"), F.col("volume_sd").alias("_vs"), F.col("volume_last").alias("_vlast"),
        F.col("volatility_mean").alias("_om"), F.col("volatility_sd").alias("_os"), F.col("volatility_last").alias("_olast"))
    df = rows.join(ready, "symbol")
    x = _design_vector(F.coalesce("volume", "_vlast"), F.coalesce("volatility", "_olast"))
    dot = F.aggregate(F.zip_with(x, F.col("coef"), lambda a, b: a * b), F.lit(0.0), lambda total, v: total + v)
    days = F.greatest(F.datediff("ds", "_lastd"), F.lit(0))
    df = df.withColumns({"yhat": (F.col("intercept") + dot) * F.col("y_scale"),
                         "_sd": F.sqrt(F.col("train_mse") * F.col("y_scale") ** 2 + days * F.col("day_variance"))})
    return df.select(*rows.columns, "yhat", (F.col("yhat") - z * F.col("_sd")).alias("yhat_lower"),
                     (F.col("yhat") + z * F.col("_sd")).alias("yhat_upper"))


def forecast_chart(series: DataFrame, models: DataFrame, periods: int = HORIZON_DAYS, freq: str = "D",
                   include_history: bool = True, z: float = INTERVAL_Z) -> DataFrame:
    """What a forecast chart shows: the fit over the history, then ``periods`` future dates, with bounds.

    Future dates follow ``freq`` (see :func:`forecast.future_dates`) and carry the last
    regressors forward. One row per (symbol, ds): is_history, y (null in the future), yhat
    and its bounds.
    """
    empty = [F.lit(None).cast("double").alias(c) for c in ("y", "volume", "volatility")]
    rows = future_dates(series, periods, date_col="ds", freq=freq).select("symbol", "ds", "is_history", *empty)
    if include_history:
        rows = rows.unionByName(series.withColumn("is_history", F.lit(True)))
    return score(rows, models, z).select("symbol", "ds", "is_history", "y", "yhat", "yhat_lower", "yhat_upper")


def interval_forecast(series: DataFrame, periods: int = HORIZON_DAYS, z: float = INTERVAL_Z) -> DataFrame:
    """Point forecasts with lower and upper bounds for the next ``periods`` calendar days."""
    models = fit_models(series).persist(StorageLevel.MEMORY_AND_DISK)
    ends = models.select("symbol", F.col("last_date").alias("ds"))  # all that the future dates take from the series
    chart = forecast_chart(ends, models, periods, include_history=False, z=z)
    return chart.select("symbol", "ds", "yhat", "yhat_lower", "yhat_upper")


def _features(day: np.ndarray, waves: np.ndarray, regressors: np.ndarray, n: int) -> np.ndarray:
    """The design of one series in date order, with constants from its first ``n`` rows.

    Later rows carry the last known regressors forward. ``waves`` holds the Fourier terms of each day.
    """
    t = (day - day[0]) / max(day[n - 1] - day[0], 1)
    bends = t[_changepoint_rows(n)]
    known, spread = regressors[:n], regressors[:n].std(axis=0)
    carried = np.vstack([known, np.repeat(known[-1:], len(day) - n, axis=0)])
    scaled = (carried - known.mean(axis=0)) / np.where(spread > 0, spread, 1.0)
    return np.column_stack([t, np.maximum(t[:, None] - bends, 0.0), waves, scaled])


def _waves(day: np.ndarray) -> np.ndarray:
    """Yearly and weekly Fourier terms of day numbers, in design order."""
    angles = [day * (2.0 * math.pi * k / period) for period, order in
              ((YEARLY_PERIOD, YEARLY_ORDER), (WEEKLY_PERIOD, WEEKLY_ORDER)) for k in range(1, order + 1)]
    return np.column_stack([wave(angle) for angle in angles for wave in (np.sin, np.cos)])


def rolling_origin_cv(series: DataFrame, horizon: int = HORIZON_DAYS,
                      spacing: int = CUTOFF_SPACING_DAYS) -> DataFrame:
    """Refit at every cutoff and forecast the ``horizon`` days after it.

    Cutoffs run back from ``horizon`` days before a symbol's last date, every ``spacing``
    days, while a year of history precedes them. Only the narrow daily rows are shuffled:
    one task holds one symbol's rows, whose number is bounded by its trading days, and
    builds the design of each cutoff from them. Rows without a price or regressor are
    left out. A symbol without a cutoff gives no rows.
    """
    ship_package(series.sparkSession)
    schema = T.StructType([series.schema["symbol"]] + [T.StructField(c, T.IntegerType()) for c in ("cutoff", "day")]
                          + [T.StructField(c, T.DoubleType()) for c in ("y", "yhat")])

    def refit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("day")
        day, y = rows["day"].to_numpy(), rows["y"].to_numpy(dtype=float)
        regressors, waves = rows[["volume", "volatility"]].to_numpy(dtype=float), _waves(day)
        parts = []
        for cutoff in range(day[-1] - horizon, day[0] + MIN_HISTORY_DAYS - 1, -spacing):
            n, end = np.searchsorted(day, [cutoff, cutoff + horizon], side="right")
            if n == end:
                continue
            x = _features(day[:end], waves[:end], regressors[:end], n)
            scale = np.abs(y[:n]).max() or 1.0
            intercept, coef, _ = _solve(x[:n], y[:n] / scale)
            parts.append(pd.DataFrame({"symbol": rows["symbol"].iloc[0], "cutoff": cutoff, "day": day[n:end],
                                       "y": y[n:end], "yhat": (intercept + x[n:] @ coef) * scale}))
        return pd.concat(parts) if parts else pd.DataFrame(columns=schema.fieldNames())

    fitted = _narrow(series).groupBy("symbol").applyInPandas(refit, schema)
    return fitted.select("symbol", F.date_from_unix_date("cutoff").alias("cutoff"),
                         F.date_from_unix_date("day").alias("ds"), "y", "yhat")


def trend_analysis(series: DataFrame) -> DataFrame:
    """Changepoint dates, mean slope change (in y per day) and seasonal coefficients."""
    models = fit_models(series).where(F.col("status") == "ok")
    coef = F.col("coef")
    cps = F.slice(coef, 2, CHANGEPOINTS)
    per_day = F.col("y_scale") / F.greatest(F.datediff("last_date", "first_date"), F.lit(1))
    mean_change = F.aggregate(cps, F.lit(0.0), lambda s, v: s + v) / float(CHANGEPOINTS) * per_day
    yearly = F.transform(F.slice(coef, 2 + CHANGEPOINTS, 2 * YEARLY_ORDER), lambda v: v * F.col("y_scale"))
    weekly = F.transform(F.slice(coef, 2 + CHANGEPOINTS + 2 * YEARLY_ORDER, 2 * WEEKLY_ORDER),
                         lambda v: v * F.col("y_scale"))
    return models.select("symbol", "changepoints", mean_change.alias("mean_slope_change"),
                         yearly.alias("yearly"), weekly.alias("weekly"))
