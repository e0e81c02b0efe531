"""Sequence forecaster: the next scaled close from the previous 60.

Per symbol a ridge regression on the 60 lagged scaled closes, alone or together
with the last state of a small recurrent network that reads the window from its
oldest value to its newest (an echo state network, after Jaeger, 2001). The
network's weights are fixed, so only a least-squares problem is left to solve,
grouped over all symbols. Whether the network takes part, and the penalty, are
chosen by validation error, which the sufficient statistics of the validation
windows give exactly without another pass over the data; validation windows never
enter the fitted coefficients.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candela.operators import blend, lstsq
from candela.operators.features import TARGET_LOOKBACK, TEST_FRACTION, minmax_scale, target_sequences
from candela.operators.forecast import FORECAST_STEPS, recursive_forecast
from candela.operators.windows import ROW, series_window, whole
from candela.session import ship_package

PENALTIES = (1e-6, 1e-4, 1e-3, 1e-2, 1e-1, 1.0)
MIN_VALIDATION_WINDOWS = 2
UNITS = 32
MEMORY = 0.8  # how much of a state is left one step later, at most
DOUBLES = T.ArrayType(T.DoubleType())


@lru_cache
def _network() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Input weights, recurrent weights and offsets; this generator's stream never changes, so stored models stay valid."""
    draws = np.random.RandomState(7)
    inner = draws.normal(size=(UNITS, UNITS))
    return draws.normal(size=UNITS), inner * MEMORY / np.abs(np.linalg.eigvals(inner)).max(), draws.normal(size=UNITS)


def inputs(windows: np.ndarray) -> np.ndarray:
    """Each window followed by the network's last state, which has the window's spread as its unit.

    The network reads the window's shape alone (mean 0, deviation 1), so a series at another
    level or scale has the same states.
    """
    weights, inner, offsets = _network()
    spread = windows.std(axis=1, keepdims=True)
    shape = (windows - windows.mean(axis=1, keepdims=True)) / np.where(spread > 0, spread, 1.0)
    state = np.zeros((len(windows), UNITS))
    for value in shape.T:
        state = np.tanh(value[:, None] * weights + state @ inner + offsets)
    return np.hstack([windows, spread * state])


def with_validation(windows: DataFrame, fraction: float = TEST_FRACTION) -> DataFrame:
    """Flag the last ``ceil(fraction * n)`` windows of each symbol as validation."""
    df = windows.withColumn(ROW, F.row_number().over(series_window()))
    df = df.withColumn("_nw", F.count(F.lit(1)).over(whole()))
    is_val = (F.col("_nw") - F.col(ROW) + 1) <= F.ceil(F.col("_nw") * fraction)
    return df.withColumn("_part", F.when(is_val, F.lit("validation")).otherwise(F.lit("train")))


def fit_sequence_model(windows: DataFrame, penalties=PENALTIES, network=(False, True)) -> DataFrame:
    """Per-symbol ridge coefficients, the chosen penalty and its errors on scaled values.

    Candidates are all ``penalties``, without and with the network as ``network`` says;
    without it, the coefficients of its states are zero.
    """
    sizes = [TARGET_LOOKBACK, UNITS]
    candidates = [np.repeat([p, p if states else np.inf], sizes) for states in network for p in penalties]
    return lstsq.fit_ridge_rows(with_validation(windows), ["symbol"], "x", "y", inputs, penalties=candidates, part="_part")


def predict(windows: DataFrame, params: DataFrame) -> DataFrame:
    """``windows`` with the one-step ``prediction`` of their symbol's model in place of ``x``.

    Each symbol's windows meet its model in one task, so windows that already lie by symbol are
    not shuffled. The network is only run for symbols whose model reads its states.
    """
    ship_package(windows.sparkSession)
    models = params.where(F.col("status") == "ok").select("symbol", "intercept", "coef")
    schema = T.StructType([f for f in windows.schema if f.name != "x"] + [T.StructField("prediction", T.DoubleType())])

    def score(rows: pd.DataFrame, model: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or model.empty:
            return pd.DataFrame(columns=schema.fieldNames())
        x, coef = np.stack(rows["x"]), np.asarray(model["coef"].iloc[0])
        known = x.shape[1]
        predicted = inputs(x) @ coef if coef[known:].any() else x @ coef[:known]
        return rows.drop(columns="x").assign(prediction=model["intercept"].iloc[0] + predicted)

    return windows.groupBy("symbol").cogroup(models.groupBy("symbol")).applyInPandas(score, schema)


def predict_windows(windows: DataFrame, params: DataFrame) -> DataFrame:
    """One-step predictions of every window with its symbol's coefficients."""
    return predict(with_validation(windows).select("symbol", "date", "x", "y", "_part"), params)


def sequence_errors(windows: DataFrame, params: DataFrame) -> DataFrame:
    """Training and validation MSE and MAE per symbol on the scaled values.

    Symbols with fewer than two validation windows, or too few to fit, get NULL errors.
    """
    counted = windows.groupBy("symbol").agg(F.count(F.lit(1)).alias("windows"))
    pred = predict_windows(windows, params)
    e = F.col("prediction") - F.col("y")
    tr = F.col("_part") == "train"
    agg = pred.groupBy("symbol").agg(
        F.avg(F.when(tr, e * e)).alias("train_mse"),
        F.avg(F.when(tr, F.abs(e))).alias("train_mae"),
        F.avg(F.when(~tr, e * e)).alias("val_mse"),
        F.avg(F.when(~tr, F.abs(e))).alias("val_mae"),
        F.sum((~tr).cast("int")).alias("_nval"))
    enough = F.col("_nval") >= MIN_VALIDATION_WINDOWS
    return counted.join(agg, "symbol", "left").select("symbol", "windows", *[F.when(enough, F.col(c)).alias(c) for c in
                                             ("train_mse", "train_mae", "val_mse", "val_mae")])


def evaluate_sequence_model(windows: DataFrame, params: DataFrame, scaler: DataFrame) -> DataFrame:
    """Error metrics per (symbol, split) of the unscaled one-step predictions.

    ``scaler`` holds ``symbol, lo, hi`` of the training-only min-max scaler.
    """
    pred = predict_windows(windows, params).join(scaler, "symbol")
    span = F.when(F.col("hi") == F.col("lo"), F.lit(1.0)).otherwise(F.col("hi") - F.col("lo"))
    priced = pred.select("symbol", F.col("_part").alias("split"),
                         (F.col("prediction") * span + F.col("lo")).alias("prediction"),
                         (F.col("y") * span + F.col("lo")).alias("actual"))
    return priced.groupBy("symbol", "split").agg(*blend.metric_columns(F.col("prediction"), F.col("actual")))


def _fitted_path(window: Column, steps: int) -> Column:
    """The next ``steps`` values by the row's ``intercept`` and ``coef``, each one read as the next window's newest."""
    @F.pandas_udf(DOUBLES)
    def path(values: pd.Series, intercept: pd.Series, coef: pd.Series) -> pd.Series:
        known, weights, start = np.stack(values), np.stack(coef), intercept.to_numpy()
        size = known.shape[1]
        for _ in range(steps):
            following = start + (inputs(known[:, -size:]) * weights).sum(axis=1)
            known = np.column_stack([known, following])
        return pd.Series(list(known[:, size:]))

    return path(window, F.col("intercept"), F.col("coef"))


def fit_models(bars: DataFrame) -> DataFrame:
    """One model per symbol with the scaler of its closes: all that :func:`forecast_from_models` needs."""
    scaled = minmax_scale(bars)
    scaler = scaled.groupBy("symbol").agg(F.first("lo").alias("lo"), F.first("hi").alias("hi"))
    return fit_sequence_model(target_sequences(scaled)).join(scaler, "symbol")


def scaled_closes(bars: DataFrame, models: DataFrame) -> DataFrame:
    """Closes on the scale of their symbol's fitted model, with that scaler; other columns stay."""
    span = F.when(F.col("hi") == F.col("lo"), F.lit(1.0)).otherwise(F.col("hi") - F.col("lo"))
    return bars.join(models.select("symbol", "lo", "hi"), "symbol").withColumn(
        "scaled_close", (F.col("close") - F.col("lo")) / span)


def forecast_from_models(bars: DataFrame, models: DataFrame, steps: int = FORECAST_STEPS) -> DataFrame:
    """Forecast the next ``steps`` closes from each symbol's last bars with stored ``models``; nothing is fitted."""
    return sequence_forecast(scaled_closes(bars, models), models, steps)


def sequence_forecast(scaled: DataFrame, params: DataFrame, steps: int = FORECAST_STEPS) -> DataFrame:
    """Recursive multi-step forecast with each symbol's fitted sequence model.

    Starts from the symbol's last 60 scaled closes; every step predicts with the
    symbol's model, slides the window and appends the prediction, and
    prices are unscaled with the training-range scaler. Symbols without a
    fitted model or with fewer than 60 bars give no rows.
    """
    ship_package(scaled.sparkSession)
    coefs = params.where(F.col("status") == "ok").select("symbol", "intercept", "coef")
    return recursive_forecast(scaled.join(coefs, "symbol"), steps, path=_fitted_path)
