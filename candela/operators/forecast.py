"""Forecast scaffolding: future dates, recursive multi-step forecasts, and
rolling-origin evaluation windows.

The rolling-origin layout never pairs rows with cutoffs: with cutoffs 180 days
apart and a 30-day horizon, each row belongs to at most one cutoff, which is
computed arithmetically; the value known at each cutoff is carried forward by a
running window over the rows and cutoff markers of a symbol. Everything stays
inside the symbol partitioning.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.operators.windows import ROW, series_window, whole, with_row_number

HORIZON_DAYS = 30
CUTOFF_SPACING_DAYS = 180
MIN_HISTORY_DAYS = 365
FORECAST_STEPS = 7


def _dates_after(last: Column, periods: int, freq: str) -> Column:
    """The ``periods`` dates after ``last``: every day, every Sunday or every last day of a month."""
    if freq not in ("D", "W", "M"):
        raise ValueError(f"freq must be 'D', 'W' or 'M', not {freq!r}")
    steps = F.sequence(F.lit(0), F.lit(periods - 1))
    if freq == "M":
        return F.transform(steps, lambda k: F.last_day(F.add_months(F.trunc(F.date_add(last, 1), "month"), k)))
    first, days = (F.date_add(last, 1), 1) if freq == "D" else (F.next_day(last, "Sunday"), 7)
    return F.transform(steps, lambda k: F.date_add(first, k * days))


def future_dates(series: DataFrame, periods: int = HORIZON_DAYS, include_history: bool = False,
                 date_col: str = "date", freq: str = "D") -> DataFrame:
    """The next ``periods`` dates after each symbol's last one, at frequency ``freq``.

    'D' gives every calendar day, weekends included, 'W' every Sunday and 'M' the last
    day of every month. With ``include_history`` the symbol's own dates come first,
    flagged ``is_history``.
    """
    last = series.groupBy("symbol").agg(F.max(date_col).alias("_last"))
    future = last.select("symbol", F.explode(_dates_after(F.col("_last"), periods, freq)).alias("ds"))
    future = future.withColumn("is_history", F.lit(False))
    if include_history:
        hist = series.select("symbol", F.col(date_col).alias("ds")).withColumn("is_history", F.lit(True))
        future = hist.unionByName(future)
    return future


def mean_path(window: Column, steps: int) -> Column:
    """Each next value is the mean of the window, which then drops its oldest value and takes in the new one."""
    def step(acc, _h):
        value = F.aggregate(acc["w"], F.lit(0.0), lambda total, v: total + v) / F.size(acc["w"])
        return F.struct(F.concat(F.slice(acc["w"], F.lit(2), F.size(acc["w"]) - 1), F.array(value)).alias("w"),
                        F.concat(acc["out"], F.array(value)).alias("out"))

    init = F.struct(window.alias("w"), F.array().cast("array<double>").alias("out"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), init, step)["out"]


def recursive_forecast(scaled: DataFrame, steps: int = FORECAST_STEPS, lookback: int = 60,
                       path: Callable[[Column, int], Column] = mean_path) -> DataFrame:
    """Forecast ``steps`` values by feeding each prediction back into the window.

    ``scaled`` holds ``symbol, date, scaled_close, lo, hi``. The last ``lookback``
    scaled closes form the window, from which ``path`` gives the next ``steps``
    values as an array. Prices are unscaled with the
    symbol's ``lo`` and ``hi``. Symbols with fewer than ``lookback`` bars give no rows.
    """
    df = with_row_number(scaled)
    w = series_window().rowsBetween(1 - lookback, 0)
    df = df.withColumns({"_win": F.collect_list("scaled_close").over(w),
                         "_n": F.count(F.lit(1)).over(whole())})
    last = df.where((F.col(ROW) == F.col("_n")) & (F.size("_win") == lookback))
    out = last.withColumn("_path", path(F.col("_win"), steps)).select(
        "symbol", "lo", "hi", F.posexplode("_path").alias("_pos", "scaled"))
    span = F.when(F.col("hi") == F.col("lo"), F.lit(1.0)).otherwise(F.col("hi") - F.col("lo"))
    return out.select("symbol", (F.col("_pos") + 1).cast("int").alias("step"), "scaled",
                      (F.col("scaled") * span + F.col("lo")).alias("price"))


def with_cutoffs(series: DataFrame, horizon: int = HORIZON_DAYS, spacing: int = CUTOFF_SPACING_DAYS,
                 min_history: int = MIN_HISTORY_DAYS) -> DataFrame:
    """Tag each row of a ``(symbol, ds, ...)`` series with the cutoff it is forecast from.

    Cutoffs run back from ``last - horizon`` every ``spacing`` days while at
    least ``min_history`` days follow the first date. A row gets ``cutoff`` when
    ``cutoff < ds <= cutoff + horizon``, else NULL. ``_k`` numbers the cutoffs
    (0 is the latest) and ``_kmax`` is the last valid one per symbol.
    """
    sym = Window.partitionBy("symbol")
    df = series.withColumns({"_first": F.min("ds").over(sym), "_last": F.max("ds").over(sym)})
    latest_cut = F.date_sub("_last", horizon)
    span = F.datediff(latest_cut, F.date_add("_first", min_history))
    df = df.withColumn("_kmax", F.when(span >= 0, F.floor(span / spacing)).cast("int"))
    d = F.datediff(latest_cut, F.col("ds"))
    k = (F.floor(d / spacing) + 1).cast("int")
    ok = (F.col("_kmax").isNotNull() & (k * spacing - d <= horizon) & (k <= F.col("_kmax")))
    return df.withColumns({
        "_k": F.when(ok, k),
        "cutoff": F.when(ok, F.date_sub(latest_cut, k * spacing)),
    })


def cutoff_markers(tagged: DataFrame, spacing: int = CUTOFF_SPACING_DAYS, horizon: int = HORIZON_DAYS) -> DataFrame:
    """One row per (symbol, cutoff): every valid cutoff of each symbol."""
    per_symbol = tagged.groupBy("symbol").agg(F.max("_last").alias("_last"), F.max("_kmax").alias("_kmax"))
    per_symbol = per_symbol.where(F.col("_kmax").isNotNull())
    ks = per_symbol.select("symbol", "_last", F.explode(F.sequence(F.lit(0), F.col("_kmax"))).alias("_k"))
    return ks.select("symbol", "_k", F.date_sub(F.date_sub("_last", horizon), F.col("_k") * spacing).alias("cutoff"))


def last_value_forecast(series: DataFrame, value: str = "y", horizon: int = HORIZON_DAYS) -> DataFrame:
    """A fixed forecast: each (cutoff, ds) row predicts the last value known at the cutoff.

    Cutoff marker rows are unioned into the series; one running window gives
    each marker the value at or before it, and carries it to the rows after it.
    """
    tagged = with_cutoffs(series.select("symbol", "ds", value), horizon=horizon)
    markers = cutoff_markers(tagged, horizon=horizon)
    rows = tagged.select("symbol", "ds", F.col(value).alias("y"), "cutoff", F.lit(0).alias("_mark"))
    marks = markers.select("symbol", F.col("cutoff").alias("ds"), F.lit(None).cast("double").alias("y"),
                           F.col("cutoff"), F.lit(1).alias("_mark"))
    both = rows.unionByName(marks)
    w = Window.partitionBy("symbol").orderBy("ds", "_mark").rowsBetween(Window.unboundedPreceding, 0)
    both = both.withColumn("_known", F.last("y", ignorenulls=True).over(w))
    both = both.withColumn("_anchor", F.last(F.when(F.col("_mark") == 1, F.col("_known")),
                                             ignorenulls=True).over(w))
    return (both.where((F.col("_mark") == 0) & F.col("cutoff").isNotNull())
            .select("symbol", "cutoff", "ds", "y", F.col("_anchor").alias("yhat")))


def cv_metrics(cv_rows: DataFrame) -> DataFrame:
    """Mean over horizons of MAE, MAPE (zero actuals left out) and RMSE per symbol."""
    e = F.col("y") - F.col("yhat")
    per_h = cv_rows.withColumn("horizon", F.datediff("ds", "cutoff")).groupBy("symbol", "horizon").agg(
        F.avg(F.abs(e)).alias("mae"),
        F.avg(F.when(F.col("y") != 0, F.abs(e) / F.abs(F.col("y")))).alias("mape"),
        F.sqrt(F.avg(e * e)).alias("rmse"))
    out = per_h.groupBy("symbol").agg(F.avg("mae").alias("mae"), F.avg("mape").alias("mape"),
                                      F.avg("rmse").alias("rmse"))
    accuracy = F.when(F.col("mape").isNotNull(), F.greatest(F.lit(0.0), 100.0 * (1.0 - F.col("mape"))))
    return out.withColumn("accuracy", accuracy)
