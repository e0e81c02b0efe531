"""Machine-learning datasets built from bars and indicators.

Splits, scalers and sequence windows are per-symbol window expressions over the
same ``symbol`` partitioning as the indicators, so building a dataset adds no
shuffle. Scalers are fitted on training rows only, so no held-out value leaks
into the features.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.operators import indicators as ind
from candela.operators.windows import ROW, series_window, whole, with_row_number

TEST_FRACTION = 0.2
MIN_TRAIN_ROWS = 50
TARGET_LOOKBACK = 60
FEATURE_LOOKBACK = 30

ENSEMBLE_FEATURES = ["open", "high", "low", "volume", "ma_5", "ma_10", "ma_20", "ma_50", "rsi", "macd",
                     "price_change", "volatility"]
SEQUENCE_FEATURES = ["open", "high", "low", "close", "volume", "ma_5", "ma_10", "ma_20", "ma_50",
                     "ema_12", "ema_26", "macd", "macd_signal", "rsi", "bb_middle", "bb_upper",
                     "bb_lower", "price_change", "volatility"]


def with_split(df: DataFrame, fraction: float = TEST_FRACTION, min_rows: int = MIN_TRAIN_ROWS) -> DataFrame:
    """Add ``is_test`` (the latest ceil(fraction * n) rows) and ``enough`` (n >= min_rows).

    Rows are numbered afresh, so the split applies to the rows present (for
    example the complete rows of a feature table).
    """
    w = series_window()
    df = df.drop(ROW, "_n").withColumn(ROW, F.row_number().over(w))
    df = df.withColumn("_n", F.count(F.lit(1)).over(whole()))
    back = F.col("_n") - F.col(ROW) + 1
    return df.withColumns({
        "is_test": back <= F.ceil(F.col("_n") * fraction),
        "enough": F.col("_n") >= min_rows,
    })


def time_split(features: DataFrame) -> DataFrame:
    """The train/test flag of every feature row, and whether the symbol is long enough."""
    return with_split(features).select("symbol", "date", "is_test", "enough")


def standard_scale(features: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Z-score each feature per symbol from training rows (population deviation).

    A zero deviation scales by 1. Output is long: one row per (symbol, date, feature).
    """
    columns = columns or [c for c in ind.PREDICTION_COLUMNS]
    df = with_split(features)
    sym = Window.partitionBy("symbol")
    stats = {}
    for c in columns:
        x = F.when(~F.col("is_test"), F.col(c).cast("double"))
        stats[f"_m_{c}"] = F.avg(x).over(sym)
        stats[f"_s_{c}"] = F.stddev_pop(x).over(sym)
    df = df.withColumns(stats)
    scaled = {}
    for c in columns:
        s = F.col(f"_s_{c}")
        scaled[c] = (F.col(c).cast("double") - F.col(f"_m_{c}")) / F.when(s == 0, F.lit(1.0)).otherwise(s)
    df = df.select("symbol", "date", "is_test", *[e.alias(c) for c, e in scaled.items()])
    long = df.unpivot(["symbol", "date", "is_test"], columns, "feature", "scaled")
    return long.select("symbol", "date", "feature", "scaled", "is_test")


def minmax_scale(bars: DataFrame, fraction: float = TEST_FRACTION) -> DataFrame:
    """Scale close to [0, 1] by its training min and max; ``lo`` and ``hi`` invert it."""
    df = with_split(bars.select("symbol", "date", "close"), fraction)
    train = F.when(~F.col("is_test"), F.col("close"))
    df = df.withColumns({"lo": F.min(train).over(whole()), "hi": F.max(train).over(whole())})
    span = F.when(F.col("hi") == F.col("lo"), F.lit(1.0)).otherwise(F.col("hi") - F.col("lo"))
    return df.select("symbol", "date", ((F.col("close") - F.col("lo")) / span).alias("scaled_close"),
                     "lo", "hi", "is_test", ROW)


def target_sequences(scaled: DataFrame, lookback: int = TARGET_LOOKBACK, keep: tuple[str, ...] = ()) -> DataFrame:
    """Windows of the previous ``lookback`` scaled closes labelled with the current one, and the columns ``keep``."""
    w = series_window().rowsBetween(-lookback, -1)
    df = with_row_number(scaled)
    return (df.withColumn("x", F.collect_list("scaled_close").over(w))
            .where(F.col(ROW) > lookback)
            .select("symbol", "date", "x", F.col("scaled_close").alias("y"), "is_test", *keep))


def feature_sequences(basic: DataFrame, lookback: int = FEATURE_LOOKBACK,
                      features: list[str] = SEQUENCE_FEATURES) -> DataFrame:
    """Windows of ``lookback`` complete bars by 19 features, labelled with the next return.

    A window ends on row t when rows t-lookback+1..t are all complete and row t
    has a next-bar return, so the label is the return right after the window.
    """
    df = with_row_number(basic)
    complete = F.lit(True)
    for c in features:
        complete = complete & F.col(c).isNotNull()
    row_vec = F.array(*[F.col(c).cast("double") for c in features])
    w = series_window().rowsBetween(1 - lookback, 0)
    df = df.withColumns({
        "_complete": F.sum(complete.cast("int")).over(w),
        "x": F.collect_list(row_vec).over(w),
    })
    return (df.where((F.col("_complete") == lookback) & F.col("price_change_next").isNotNull())
            .select("symbol", "date", "x", F.col("price_change_next").alias("y")))


def ensemble_features(bars: DataFrame, features: list[str]) -> DataFrame:
    """``bars`` with the columns ``features`` may name; an unknown name raises."""
    df = (bars.transform(lambda d: ind.sma(d, (5, 10, 20, 50))).transform(lambda d: ind.macd(d, False))
          .transform(ind.rsi).transform(ind.rolling_volatility))
    missing = [c for c in features if c not in df.columns]
    if missing:
        raise ValueError(f"unknown features: {missing}")
    return df


def select_features(bars: DataFrame, horizon: int = 1, features: list[str] | None = None) -> DataFrame:
    """The ensemble's features and ``target`` = close ``horizon`` bars ahead; complete rows.

    ``horizon=0`` predicts the same bar's close. Unknown feature names raise.
    """
    features = list(features or ENSEMBLE_FEATURES)
    df = ensemble_features(bars, features)
    target = F.col("close") if horizon == 0 else F.lead("close", horizon).over(series_window())
    return df.select("symbol", "date", *features, target.alias("target")).dropna()


def target_series(bars: DataFrame, target: str = "close") -> DataFrame:
    """Each symbol's series as ``ds`` and ``y`` for forecasting, NULL values dropped."""
    return bars.select("symbol", F.col("date").alias("ds"), F.col(target).cast("double").alias("y")).dropna(
        subset=["y"])


def forecast_regressors(bars: DataFrame) -> DataFrame:
    """Forecast input with volume and 20-bar volatility; warm-up rows removed."""
    df = ind.rolling_volatility(bars)
    return (df.where(F.col("volatility").isNotNull())
            .select("symbol", F.col("date").alias("ds"), F.col("close").alias("y"),
                    F.col("volume").cast("double").alias("volume"), "volatility"))


def target_correlation(features: DataFrame, columns: list[str] | None = None,
                       target: str = "target") -> DataFrame:
    """|corr(feature, target)| per symbol, NULL for a constant column or < 2 rows.

    Computed as covariance over the product of deviations with a zero guard,
    because a plain correlation fails on a constant column.
    """
    columns = columns or list(ind.PREDICTION_COLUMNS)
    t = F.col(target).cast("double")
    aggs = []
    sd_t = F.stddev_samp(t)
    for c in columns:
        x = F.col(c).cast("double")
        denom = F.stddev_samp(x) * sd_t
        aggs.append(F.when(denom != 0, F.abs(F.covar_samp(x, t) / denom)).alias(c))
    aggs.append(F.when(sd_t != 0, F.lit(1.0)).alias(target))
    wide = features.groupBy("symbol").agg(*aggs)
    return wide.unpivot(["symbol"], columns + [target], "feature", "abs_corr")


def top_features(correlations: DataFrame, k: int = 9, target: str = "target") -> DataFrame:
    """The k features most correlated with the target per symbol (ties by name)."""
    rank = F.row_number().over(Window.partitionBy("symbol").orderBy(
        F.col("abs_corr").desc_nulls_last(), F.col("feature")))
    return (correlations.where(F.col("feature") != target).withColumn("rank", rank)
            .where(F.col("rank") <= k).select("symbol", F.col("rank").cast("int"), "feature", "abs_corr"))
