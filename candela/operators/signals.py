"""Trading signals over time: changes of a symbol's labels, what acting on them earned, and market breadth."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.functions.scalars import macd_action, rsi_zone
from candela.operators import indicators as ind
from candela.operators.risk import sharpe_col
from candela.operators.windows import running, series_window

# Indicators this close to a threshold count as on it, so rounding errors flip no label.
TOLERANCE = 1e-9
YEAR_DAYS = 365


def _settled(value: Column, threshold: Column) -> Column:
    return F.when(F.abs(value - threshold) <= TOLERANCE, threshold).otherwise(value)


def signal_labels(rows: DataFrame) -> DataFrame:
    """The MACD action and RSI zone of every bar: symbol, date, close, signal and label (may be null)."""
    rsi = _settled(_settled(F.col("rsi"), F.lit(30.0)), F.lit(70.0))
    labels = rows.select("symbol", "date", "close", macd_action(_settled(F.col("macd"), F.col("macd_signal")), "macd_signal").alias("macd"),
                         rsi_zone(rsi).alias("rsi"))
    return labels.unpivot(["symbol", "date", "close"], ["macd", "rsi"], "signal", "label")


def label_changes(rows: DataFrame) -> DataFrame:
    """Bars whose label differs from the symbol's latest earlier one; a first label is no change."""
    earlier = Window.partitionBy("symbol", "signal").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    found = signal_labels(rows).withColumn("old_label", F.last("label", ignorenulls=True).over(earlier))
    return found.where("label != old_label").select(
        "symbol", "date", "signal", "old_label", F.col("label").alias("new_label"), "close")


def backtest(bars: DataFrame) -> DataFrame:
    """What holding each symbol only while MACD is above its signal line earned, beside always holding it.

    A bar's signal decides about the step to the next bar; cash earns nothing and trades cost
    nothing. A trade is an unbroken run of held steps, won if it ends above the close it began
    at. A symbol with one bar has no steps: returns and drawdown are 0, the Sharpe ratio is null.
    """
    order = series_window()
    buy = F.col("macd") - F.col("macd_signal") > TOLERANCE
    steps = ind.macd(bars).withColumn("_prev", F.lag("close").over(order)).withColumn(
        "_held", F.coalesce(F.lag(buy).over(order), F.lit(False)))
    change = F.coalesce(F.try_divide(F.col("close"), F.col("_prev")) - 1.0, F.lit(0.0))
    steps = steps.withColumns({
        "_hold": change, "_r": F.when(F.col("_prev").isNotNull(), F.when(F.col("_held"), change).otherwise(F.lit(0.0))),
        "_enters": F.col("_held") & ~F.lag("_held", 1, False).over(order),
        "_leaves": F.col("_held") & ~F.lead("_held", 1, False).over(order)})
    steps = steps.withColumns({"_value": F.product(1.0 + F.coalesce("_r", F.lit(0.0))).over(running()),
                               "_entry": F.last(F.when(F.col("_enters"), F.col("_prev")), ignorenulls=True).over(running())})
    steps = steps.withColumn("_peak", F.max("_value").over(running()))  # the first bar's value is what the strategy starts with
    return steps.groupBy("symbol").agg(
        F.count_if("_enters").alias("trades"), F.count_if(F.col("_leaves") & (F.col("close") > F.col("_entry"))).alias("won"),
        (F.max_by("_value", "date") - 1.0).alias("strategy_return"), (F.product(1.0 + F.col("_hold")) - 1.0).alias("hold_return"),
        sharpe_col(F.col("_r")).alias("sharpe_ratio"), F.min(F.col("_value") / F.col("_peak") - 1.0).alias("max_drawdown"))


def market_breadth(bars: DataFrame, index: DataFrame) -> DataFrame:
    """The state of the whole market per day: rises, falls and yearly extremes over all symbols, beside an index.

    Closes are compared with the symbol's previous bar, however old, and with every close of
    the 365 days before. ``index`` has date and close; days it lacks get null.
    """
    year = Window.partitionBy("symbol").orderBy(F.unix_date("date")).rangeBetween(-YEAR_DAYS, -1)
    close = F.col("close")
    moved = bars.select("date", "close", "volume", F.lag("close").over(series_window()).alias("_prev"),
                        F.max("close").over(year).alias("_high"), F.min("close").over(year).alias("_low"))
    days = moved.groupBy("date").agg(
        F.count(F.lit(1)).alias("traded"), F.count_if(close > F.col("_prev")).alias("advancing"),
        F.count_if(close < F.col("_prev")).alias("declining"), F.count_if(close == F.col("_prev")).alias("unchanged"),
        F.count_if(close > F.col("_high")).alias("new_highs"), F.count_if(close < F.col("_low")).alias("new_lows"),
        F.sum("volume").alias("volume"), F.sum(close * F.col("volume")).alias("turnover"))
    before = F.lag("close").over(Window.orderBy("date"))  # one row per day: a single series
    changes = index.select("date", F.col("close").alias("index_close"),
                           (100.0 * (F.try_divide(F.col("close"), before) - 1.0)).alias("index_change_pct"))
    return days.join(changes, "date", "left")
