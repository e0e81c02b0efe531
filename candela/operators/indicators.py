"""Technical indicators over per-symbol daily bars.

Each function takes bars (``symbol, date, open, high, low, close, volume`` with
``(symbol, date)`` unique and no NULL prices) and returns them with indicator
columns added. Functions compose with ``DataFrame.transform``; columns another
indicator needs are computed once and reused. Every window is partitioned by
``symbol`` and ordered by ``date``, so Spark plans one shuffle of the bars for
the whole chain and keeps every expression JVM-side.

Warm-up rows are NULL: a k-row statistic starts on row k. Division by zero gives
NULL (``try_divide``), never infinity or an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.functions.scalars import calendar_columns
from candela.operators.windows import (
    ROW,
    rolling,
    rolling_complete,
    series_window,
    trailing,
    whole,
    running,
    with_adjusted_ema,
    with_row_number,
)

SMA_WINDOWS = (5, 10, 20, 50, 100, 200)
EMA_SPANS = (5, 10, 12, 20, 26, 50, 100, 200)
MACD_FAST, MACD_SLOW, MACD_SIGNAL = 12, 26, 9
RSI_WINDOW = 14
BAND_WINDOW, BAND_WIDTH = 20, 2.0
VOLATILITY_WINDOW = 20
ROC_WINDOWS = (10, 20)
ATR_WINDOW = 14
VOLUME_WINDOW = 20
RANGE_WINDOW = 20
LAGS = (1, 2, 3, 5)
TREND_WARMUP = 50
# Scale used to compare moving averages exactly: prices are decimals with few
# places, so their sums in DECIMAL are exact and equal means never compare greater.
EXACT = "decimal(24,8)"

PREV = "_prev_close"


def _has(df: DataFrame, *cols: str) -> bool:
    return all(c in df.columns for c in cols)


def _with_prev(df: DataFrame) -> DataFrame:
    df = with_row_number(df)
    if PREV in df.columns:
        return df
    return df.withColumn(PREV, F.lag("close").over(series_window()))


def price_ratios(df: DataFrame) -> DataFrame:
    """``high_low_ratio`` = high / low and ``close_open_ratio`` = close / open."""
    return df.withColumns({
        "high_low_ratio": F.try_divide("high", "low"),
        "close_open_ratio": F.try_divide("close", "open"),
    })


def sma(df: DataFrame, windows=SMA_WINDOWS) -> DataFrame:
    """``ma_k``: mean close of the last k rows, from row k."""
    df = with_row_number(df)
    return df.withColumns({f"ma_{k}": rolling(F.avg("close"), k) for k in windows
                           if f"ma_{k}" not in df.columns})


def ema(df: DataFrame, spans=EMA_SPANS) -> DataFrame:
    """``ema_s``: adjusted exponential mean of close, defined from row 1."""
    wanted = {f"ema_{s}": s for s in spans if f"ema_{s}" not in df.columns}
    if not wanted:
        return df
    return with_adjusted_ema(df, "close", wanted)


def macd(df: DataFrame, histogram: bool = True) -> DataFrame:
    """MACD line (EMA 12 - EMA 26), its adjusted EMA-9 signal, and the histogram."""
    df = ema(df, (MACD_FAST, MACD_SLOW))
    df = df.withColumn("macd", F.col(f"ema_{MACD_FAST}") - F.col(f"ema_{MACD_SLOW}"))
    df = with_adjusted_ema(df, "macd", {"macd_signal": MACD_SIGNAL})
    if histogram:
        df = df.withColumn("macd_hist", F.col("macd") - F.col("macd_signal"))
    return df


def rsi(df: DataFrame, window: int = RSI_WINDOW) -> DataFrame:
    """Relative strength index with simple means of gains and losses.

    ``100 * G / (G + L)`` over the last ``window`` changes, row 1 counting as no
    change; 100 when only gains, NULL when neither; NULL before row ``window``.
    """
    df = _with_prev(df)
    d = F.coalesce(F.col("close") - F.col(PREV), F.lit(0.0))
    gain = F.avg(F.greatest(d, F.lit(0.0))).over(trailing(window))
    loss = F.avg(F.greatest(-d, F.lit(0.0))).over(trailing(window))
    value = F.try_divide(gain * 100.0, gain + loss)
    return df.withColumn("rsi", F.when(F.col(ROW) >= window, value))


def bollinger(df: DataFrame, window: int = BAND_WINDOW, width: float = BAND_WIDTH) -> DataFrame:
    """Bands: 20-row mean of close plus and minus two sample deviations."""
    df = with_row_number(df)
    df = df.withColumns({
        "bb_middle": rolling(F.avg("close"), window),
        "_bb_sd": rolling(F.stddev_samp("close"), window),
    })
    return df.withColumns({
        "bb_upper": F.col("bb_middle") + width * F.col("_bb_sd"),
        "bb_lower": F.col("bb_middle") - width * F.col("_bb_sd"),
    }).drop("_bb_sd")


def returns(df: DataFrame) -> DataFrame:
    """``price_change``: one-bar return of close, NULL on row 1 or after a zero close."""
    if "price_change" in df.columns:
        return df
    df = _with_prev(df)
    return df.withColumn("price_change", F.try_divide("close", PREV) - 1.0)


def next_return(df: DataFrame) -> DataFrame:
    """``price_change_next``: the following bar's return; NULL on the last row."""
    if "price_change_next" in df.columns:
        return df
    nxt = F.lead("close").over(series_window())
    return df.withColumn("price_change_next", F.try_divide(nxt, F.col("close")) - 1.0)


def rolling_volatility(df: DataFrame, window: int = VOLATILITY_WINDOW) -> DataFrame:
    """``volatility``: sample deviation of the last 20 returns, from row 21."""
    df = returns(df)
    return df.withColumn("volatility",
                         rolling_complete(F.stddev_samp("price_change"), "price_change", window))


def rate_of_change(df: DataFrame, windows=ROC_WINDOWS) -> DataFrame:
    """``roc_k``: percent change of close over k bars, from row k + 1."""
    w = series_window()
    return df.withColumns({
        f"roc_{k}": 100.0 * (F.try_divide(F.col("close"), F.lag("close", k).over(w)) - 1.0)
        for k in windows})


def atr(df: DataFrame, window: int = ATR_WINDOW) -> DataFrame:
    """Average true range: simple mean of the last 14 true ranges, from row 14."""
    df = _with_prev(df)
    hl = F.col("high") - F.col("low")
    tr = F.when(F.col(PREV).isNull(), hl).otherwise(
        F.greatest(hl, F.abs(F.col("high") - F.col(PREV)), F.abs(F.col("low") - F.col(PREV))))
    return df.withColumn("atr", rolling(F.avg(tr), window))


def obv(df: DataFrame) -> DataFrame:
    """On-balance volume: running sum of volume signed by the close's direction."""
    df = _with_prev(df)
    signed = (F.when(F.col("close") > F.col(PREV), F.col("volume"))
              .when(F.col("close") < F.col(PREV), -F.col("volume"))
              .otherwise(F.lit(0).cast("bigint")))
    return df.withColumn("obv", F.sum(signed).over(running()).cast("bigint"))


def volume_ratio(df: DataFrame, window: int = VOLUME_WINDOW) -> DataFrame:
    """``volume_ma`` (20-row mean volume) and ``volume_ratio`` = volume / volume_ma."""
    df = with_row_number(df)
    df = df.withColumn("volume_ma", rolling(F.avg("volume"), window))
    return df.withColumn("volume_ratio", F.try_divide(F.col("volume").cast("double"), F.col("volume_ma")))


def support_resistance(df: DataFrame, window: int = RANGE_WINDOW) -> DataFrame:
    """Lowest low and highest high of the last 20 rows, current bar included."""
    df = with_row_number(df)
    return df.withColumns({
        "support": rolling(F.min("low"), window),
        "resistance": rolling(F.max("high"), window),
    })


def price_vs_ma(df: DataFrame) -> DataFrame:
    """Close relative to its 20- and 50-row means."""
    df = sma(df, (20, 50))
    return df.withColumns({
        "price_vs_ma20": F.try_divide("close", "ma_20"),
        "price_vs_ma50": F.try_divide("close", "ma_50"),
    })


def _exact_sums(df: DataFrame, windows) -> DataFrame:
    """Exact DECIMAL sums of close over each window, NULL during warm-up."""
    df = with_row_number(df)
    c = F.col("close").cast(EXACT)
    return df.withColumns({f"_xs_{k}": rolling(F.sum(c), k) for k in windows})


def trend_regime(df: DataFrame) -> DataFrame:
    """+1 when close > MA20 > MA50, -1 when close < MA20 < MA50, else 0.

    Compared on exact sums (20 * close vs sum20, 5 * sum20 vs 2 * sum50), so
    equal means never count as greater; warm-up rows are 0.
    """
    df = _exact_sums(df, (20, 50))
    close, s20, s50 = F.col("close").cast(EXACT), F.col("_xs_20"), F.col("_xs_50")
    up = (close * 20 > s20) & (s20 * 5 > s50 * 2)
    down = (close * 20 < s20) & (s20 * 5 < s50 * 2)
    regime = F.when(up, 1).when(down, -1).otherwise(0).cast("int")
    return df.withColumn("regime", regime).drop("_xs_20", "_xs_50")


def trend_strength(df: DataFrame, warmup: int = TREND_WARMUP) -> DataFrame:
    """Score from how many of MA5>MA10, MA10>MA20, MA20>MA50 hold (strictly).

    ``u / 4`` when at least two hold, else ``-(3 - u) / 4``; 0 on the first 50
    rows. Comparisons use exact sums.
    """
    df = _exact_sums(df, (5, 10, 20, 50))
    s5, s10, s20, s50 = (F.col(f"_xs_{k}") for k in (5, 10, 20, 50))
    u = ((s5 * 2 > s10).cast("int") + (s10 * 2 > s20).cast("int") + (s20 * 5 > s50 * 2).cast("int"))
    score = F.when(u >= 2, u / 4.0).otherwise(-(3 - u) / 4.0)
    value = F.when(F.col(ROW) <= warmup, F.lit(0.0)).otherwise(score)
    return df.withColumn("trend_strength", value.cast("double")).drop(*[f"_xs_{k}" for k in (5, 10, 20, 50)])


def relative_strength(df: DataFrame, window: int = VOLATILITY_WINDOW) -> DataFrame:
    """Mean of the last 20 returns, from row 21; no benchmark is involved."""
    df = returns(df)
    return df.withColumn("relative_strength",
                         rolling_complete(F.avg("price_change"), "price_change", window))


def market_cap_proxy(df: DataFrame) -> DataFrame:
    """Placeholder market cap: the symbol's final close times one million, on every row."""
    return df.withColumn("market_cap_estimate", F.last("close").over(whole()) * 1e6)


def lag_features(df: DataFrame, lags=LAGS) -> DataFrame:
    """Close and volume k bars back."""
    w = series_window()
    cols = {}
    for k in lags:
        cols[f"close_lag_{k}"] = F.lag("close", k).over(w)
        cols[f"volume_lag_{k}"] = F.lag("volume", k).over(w)
    return df.withColumns(cols)


def calendar_features(df: DataFrame) -> DataFrame:
    """Weekday (Monday 0), month, and a flag for days after the 25th."""
    return df.withColumns(calendar_columns("date"))


BAR_FIELDS = ["symbol", "date", "open", "high", "low", "close", "volume"]

BASIC_COLUMNS = ["ma_5", "ma_10", "ma_20", "ma_50", "ema_12", "ema_26", "macd", "macd_signal",
                 "rsi", "bb_middle", "bb_upper", "bb_lower", "price_change", "price_change_next",
                 "volatility"]


def basic_indicators(df: DataFrame) -> DataFrame:
    """Bars with the fifteen basic indicator columns."""
    out = (df.transform(lambda d: sma(d, (5, 10, 20, 50)))
           .transform(lambda d: macd(d, histogram=False))
           .transform(rsi).transform(bollinger).transform(rolling_volatility)
           .transform(next_return))
    return out.select(*BAR_FIELDS, *BASIC_COLUMNS)


FULL_COLUMNS = (
    ["high_low_ratio", "close_open_ratio"]
    + [f"ma_{k}" for k in SMA_WINDOWS]
    + [f"ema_{s}" for s in EMA_SPANS]
    + ["macd", "macd_signal", "rsi", "bb_middle", "bb_upper", "bb_lower",
       "price_change", "price_change_next", "volatility", "volatility_20",
       "roc_10", "roc_20", "atr", "obv", "volume_ma", "volume_ratio", "volume_sma", "volume_trend",
       "support", "resistance", "price_vs_ma20", "price_vs_ma50", "regime", "trend_strength",
       "relative_strength", "market_cap_estimate", "day_of_week", "month", "end_of_month"]
)


def full_indicators(df: DataFrame) -> DataFrame:
    """Bars with all 45 enriched columns.

    ``volatility_20``, ``volume_sma`` and ``volume_trend`` are aliases of
    ``volatility``, ``volume_ma`` and ``volume_ratio``, kept for callers that use
    those names.
    """
    out = (df.transform(price_ratios).transform(sma).transform(ema)
           .transform(lambda d: macd(d, histogram=False)).transform(rsi).transform(bollinger)
           .transform(rolling_volatility).transform(next_return).transform(rate_of_change)
           .transform(atr).transform(obv).transform(volume_ratio).transform(support_resistance)
           .transform(price_vs_ma).transform(trend_regime).transform(trend_strength)
           .transform(relative_strength).transform(market_cap_proxy).transform(calendar_features))
    out = out.withColumns({
        "volatility_20": F.col("volatility"),
        "volume_sma": F.col("volume_ma"),
        "volume_trend": F.col("volume_ratio"),
    })
    return out.select(*BAR_FIELDS, *FULL_COLUMNS)


PREDICTION_COLUMNS = [
    "close", "volume", "ma_5", "ma_10", "ma_20", "ma_50", "ema_12", "ema_26", "macd", "rsi",
    "bb_upper", "bb_lower", "price_vs_ma20", "price_vs_ma50", "roc_10", "roc_20", "atr",
    "volume_trend", "trend_strength", "volatility", "day_of_week", "month", "end_of_month",
    "close_lag_1", "close_lag_2", "close_lag_3", "close_lag_5",
    "volume_lag_1", "volume_lag_2", "volume_lag_3", "volume_lag_5",
]


def prediction_features(df: DataFrame) -> DataFrame:
    """The 31 prediction features plus ``target`` (next-bar return), complete rows only."""
    out = (df.transform(lambda d: sma(d, (5, 10, 20, 50))).transform(lambda d: macd(d, histogram=False))
           .transform(rsi).transform(bollinger).transform(price_vs_ma).transform(rate_of_change)
           .transform(atr).transform(volume_ratio).transform(trend_strength)
           .transform(rolling_volatility).transform(calendar_features).transform(lag_features)
           .transform(next_return))
    out = out.withColumn("volume_trend", F.col("volume_ratio"))
    out = out.select("symbol", "date", *PREDICTION_COLUMNS,
                     F.col("price_change_next").alias("target"))
    return out.dropna()
