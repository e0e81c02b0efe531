"""Ensemble arithmetic: error metrics, member weights, blending and confidence.

Everything works on a long table of member predictions
``(symbol, date, model, prediction, actual[, is_test])`` so any set of members,
fitted or fixed, plugs in. All aggregations group by ``symbol`` (plus the
model), which the per-symbol windows upstream already partition by.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.functions.scalars import forecast_direction
from candela.operators import indicators as ind
from candela.operators.features import TEST_FRACTION
from candela.operators.windows import ROW, series_window, whole, with_row_number

WEIGHT_FLOOR = 0.01
LOG_EPS = 1e-10
SINGLE_MEMBER_CONFIDENCE = 0.5


def metric_columns(pred: Column, actual: Column) -> list[Column]:
    """rows, mse, mae, rmse, r2 = 1 - mse / var_pop(actual), accuracy = max(0, 100 r2)."""
    e = pred - actual
    mse = F.avg(e * e)
    var = F.var_pop(actual)
    r2 = F.when(var != 0, 1.0 - mse / var)
    return [F.count(e).alias("rows"), mse.alias("mse"), F.avg(F.abs(e)).alias("mae"),
            F.sqrt(mse).alias("rmse"), r2.alias("r2"),
            F.when(r2.isNotNull(), F.greatest(F.lit(0.0), 100.0 * r2)).alias("accuracy")]


def regression_metrics(predictions: DataFrame, by: tuple[str, ...] = ("symbol", "model")) -> DataFrame:
    """Error metrics per group over the rows that have a prediction."""
    rows = predictions.where(F.col("prediction").isNotNull() & F.col("actual").isNotNull())
    return rows.groupBy(*by).agg(*metric_columns(F.col("prediction"), F.col("actual")))


def baseline_members(bars: DataFrame, fraction: float = TEST_FRACTION) -> DataFrame:
    """Fixed stand-in members predicting each bar's close from the previous bar.

    'last' = previous close, 'ma5' / 'ma20' = the previous bar's 5- / 20-bar
    mean. They need no fitting, which makes the ensemble arithmetic exactly
    checkable, and they are the natural baselines any fitted member must beat.
    """
    df = ind.sma(bars, (5, 20))
    df = df.withColumn("_n", F.count(F.lit(1)).over(whole()))
    back = F.col("_n") - F.col(ROW) + 1
    w = series_window()
    df = df.select("symbol", "date", F.col("close").alias("actual"),
                   (back <= F.ceil(F.col("_n") * fraction)).alias("is_test"),
                   F.lag("close").over(w).alias("last"),
                   F.lag("ma_5").over(w).alias("ma5"),
                   F.lag("ma_20").over(w).alias("ma20"), F.col(ROW))
    df = df.where(F.col(ROW) >= 2).drop(ROW)
    return df.unpivot(["symbol", "date", "actual", "is_test"], ["last", "ma5", "ma20"], "model", "prediction")


def ensemble_weights(test_metrics: DataFrame) -> DataFrame:
    """Weights from held-out R2: max(0.01, r2), normalised to sum to one per symbol.

    Members without a held-out prediction (no metrics row) are left out.
    """
    s = F.greatest(F.col("r2"), F.lit(WEIGHT_FLOOR))
    df = test_metrics.where(F.col("rows") > 0).withColumn("_s", s)
    total = F.sum("_s").over(Window.partitionBy("symbol"))
    return df.select("symbol", "model", "r2", (F.col("_s") / total).alias("weight"))


def blend(predictions: DataFrame, weights: DataFrame) -> DataFrame:
    """Weighted mean of member predictions per (symbol, date).

    Renormalised over the members with a prediction on that row; rows without
    any are omitted. Weights hold a few rows per symbol; the join is on symbol
    and model.
    """
    rows = predictions.where(F.col("prediction").isNotNull()).join(
        weights.select("symbol", "model", "weight"), ["symbol", "model"])
    cols = [c for c in ("actual",) if c in predictions.columns]
    out = rows.groupBy("symbol", "date").agg(
        (F.sum(F.col("weight") * F.col("prediction")) / F.sum("weight")).alias("prediction"),
        F.count("*").cast("int").alias("members"),
        *[F.first(c).alias(c) for c in cols],
    )
    return out


def ensemble_confidence(weights: DataFrame) -> DataFrame:
    """Evenness of the weights: -sum(w ln(w + 1e-10)) / ln(m), to 3 places; 0.5 if m <= 1.

    It measures how evenly the members share the weight, not a probability.
    """
    agg = weights.groupBy("symbol").agg(
        F.count("*").cast("int").alias("members"),
        F.sum(F.col("weight") * F.log(F.col("weight") + LOG_EPS)).alias("_h"))
    raw = -F.col("_h") / F.log(F.col("members").cast("double"))
    conf = F.when(F.col("members") <= 1, F.lit(SINGLE_MEMBER_CONFIDENCE)).otherwise(
        F.floor(raw * 1000.0 + 0.5) / 1000.0)
    return agg.select("symbol", "members", conf.alias("confidence"))


def round_money(c: Column, places: int = 2) -> Column:
    """Round half away from zero to ``places`` decimals with plain double arithmetic."""
    scale = float(10 ** places)
    return F.signum(c) * F.floor(F.abs(c) * scale + 0.5) / scale


def next_price(bars: DataFrame, weights: DataFrame, confidence: DataFrame) -> DataFrame:
    """The blended prediction for the bar after each symbol's last bar.

    Stand-in members read the last bar: 'last' = its close, 'ma5' and 'ma20' its
    5- and 20-bar means. The direction is decided before rounding.
    """
    df = with_row_number(ind.sma(bars, (5, 20)))
    df = df.withColumn("_n", F.count(F.lit(1)).over(whole())).where(F.col(ROW) == F.col("_n"))
    members = df.select("symbol", "date", F.col("close").alias("current_price"),
                        F.col("close").alias("last"), F.col("ma_5").alias("ma5"), F.col("ma_20").alias("ma20"))
    long = members.unpivot(["symbol", "date", "current_price"], ["last", "ma5", "ma20"], "model", "prediction")
    return next_price_report(blend(long, weights), members.select("symbol", "current_price"), confidence)


def next_price_report(blended: DataFrame, current: DataFrame, confidence: DataFrame) -> DataFrame:
    """A blend of the next price beside the current one: change, direction and confidence.

    ``blended`` has symbol, date and prediction. The direction is decided before rounding.
    """
    change = F.col("prediction") - F.col("current_price")
    out = blended.join(current, "symbol").select(
        "symbol", "date", "current_price", F.col("prediction").alias("predicted_price"),
        change.alias("change"), (100.0 * F.try_divide(change, F.col("current_price"))).alias("change_pct"),
        forecast_direction(change).alias("direction"))
    out = out.join(confidence.select("symbol", "confidence"), "symbol", "left")
    return out.select("symbol", "date", round_money(F.col("current_price")).alias("current_price"),
                      round_money(F.col("predicted_price")).alias("predicted_price"),
                      round_money(F.col("change")).alias("change"),
                      round_money(F.col("change_pct")).alias("change_pct"), "direction", "confidence")


def evaluate_blend(predictions: DataFrame, weights: DataFrame) -> DataFrame:
    """Error metrics of the blend on every row it covers, with the weights used."""
    blended = blend(predictions, weights)
    metrics = blended.groupBy("symbol").agg(*metric_columns(F.col("prediction"), F.col("actual")))
    wmap = weights.groupBy("symbol").agg(F.map_from_entries(F.array_sort(F.collect_list(
        F.struct(F.col("model"), F.col("weight"))))).alias("weights"))
    return metrics.join(wmap, "symbol")


def entropy_confidence_value(weights: list[float]) -> float:
    """The confidence formula on plain Python numbers, for callers outside Spark."""
    m = len(weights)
    if m <= 1:
        return SINGLE_MEMBER_CONFIDENCE
    h = -sum(w * math.log(w + LOG_EPS) for w in weights) / math.log(m)
    return math.floor(h * 1000.0 + 0.5) / 1000.0
