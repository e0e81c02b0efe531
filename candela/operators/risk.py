"""Per-symbol risk measures from daily returns.

All measures come out of one ``groupBy("symbol")`` over the bars after the
return windows. The windows already partition the bars by symbol, so the
aggregation and the value-at-risk window reuse that partitioning: the whole risk
report costs one shuffle of the bars.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from candela.functions.scalars import risk_class
from candela.operators.indicators import returns
from candela.operators.joins import join_dimension
from candela.operators.windows import ROW, running, with_row_number

TRADING_DAYS = 252
VAR_LEVEL = 0.05
BETA_PROXY_OFFSET = 0.001

SQRT_DAYS = math.sqrt(TRADING_DAYS)


def _returns(df: DataFrame) -> DataFrame:
    return returns(df).withColumnRenamed("price_change", "_r") if "_r" not in df.columns else df


def annual_volatility_col(r: Column) -> Column:
    """Sample deviation of returns times sqrt(252)."""
    return F.stddev_samp(r) * SQRT_DAYS


def sharpe_col(r: Column) -> Column:
    """Mean over sample deviation of returns, annualised; NULL for zero deviation."""
    return F.try_divide(F.avg(r), F.stddev_samp(r)) * SQRT_DAYS


def beta_proxy_col(r: Column) -> Column:
    """Population variance of returns squashed into [0, 1): v / (v + 0.001)."""
    v = F.var_pop(r)
    return v / (v + BETA_PROXY_OFFSET)


def with_drawdown_inputs(df: DataFrame) -> DataFrame:
    """Per row, the fall from the running peak with and without the first close."""
    df = with_row_number(df)
    peak_after_first = F.max(F.when(F.col(ROW) >= 2, F.col("close"))).over(running())
    peak_all = F.max("close").over(running())
    return df.withColumns({
        "_dd": F.when(F.col(ROW) >= 2, F.try_divide(F.col("close"), peak_after_first) - 1.0),
        "_dd_all": F.when(F.col(ROW) >= 2, F.try_divide(F.col("close"), peak_all) - 1.0),
    })


def with_value_at_risk(df: DataFrame, level: float = VAR_LEVEL) -> DataFrame:
    """Attach the exact linearly interpolated ``level`` quantile of each symbol's returns."""
    df = _returns(df)
    return df.withColumn("_var", F.percentile(F.col("_r"), level).over(Window.partitionBy("symbol")))


def risk_metrics(bars: DataFrame, level: float = VAR_LEVEL) -> DataFrame:
    """One row per symbol with every risk measure and the risk class.

    volatility_annual, sharpe_ratio, var_95 (exact 5th percentile of returns),
    cvar_95 (mean of returns at or below it), beta_proxy, max_drawdown (the first
    close is never a peak), max_drawdown_incl_first and risk_level.
    """
    df = with_value_at_risk(with_drawdown_inputs(_returns(bars)), level)
    r = F.col("_r")
    out = df.groupBy("symbol").agg(
        annual_volatility_col(r).alias("volatility_annual"),
        sharpe_col(r).alias("sharpe_ratio"),
        F.first("_var").alias("var_95"),
        F.avg(F.when(r <= F.col("_var"), r)).alias("cvar_95"),
        beta_proxy_col(r).alias("beta_proxy"),
        F.min("_dd").alias("max_drawdown"),
        F.min("_dd_all").alias("max_drawdown_incl_first"),
    )
    return out.withColumn("risk_level", risk_class("volatility_annual"))


RISK_REPORT_COLUMNS = ["symbol", "volatility_annual", "sharpe_ratio", "var_95", "cvar_95",
                       "beta_proxy", "max_drawdown", "risk_level"]


def risk_report(bars: DataFrame) -> DataFrame:
    """The risk record per symbol, as reported to users."""
    return risk_metrics(bars).select(*RISK_REPORT_COLUMNS)


def index_returns(index_quotes: DataFrame, index_symbol: str) -> DataFrame:
    """Daily returns of one market index: close over the index's previous row's close."""
    w = Window.partitionBy("index_symbol").orderBy("date")
    one = index_quotes.where(F.col("index_symbol") == index_symbol)
    return one.select("date", (F.try_divide(F.col("close"), F.lag("close").over(w)) - 1.0).alias("_ir"))


def market_beta(bars: DataFrame, index_quotes: DataFrame, index_symbol: str) -> DataFrame:
    """Beta of each symbol's daily returns against an index's daily returns.

    Pairs are the dates where both returns exist; beta = sample covariance over
    the sample variance of the index returns, NULL with fewer than 2 pairs or zero
    index variance. The index series has one row per calendar date, so it is
    broadcast to the bars (after a size check) instead of shuffling them again.
    """
    r = _returns(bars).select("symbol", "date", "_r")
    ir = index_returns(index_quotes, index_symbol).where(F.col("_ir").isNotNull())
    joined = join_dimension(r, ir, "date", "left")
    both = F.col("_r").isNotNull() & F.col("_ir").isNotNull()
    x, y = F.when(both, F.col("_r")), F.when(both, F.col("_ir"))
    n = F.count(F.when(both, F.lit(1)))
    return joined.groupBy("symbol").agg(
        F.when(n >= 2, F.try_divide(F.covar_samp(x, y), F.var_samp(y))).alias("beta"),
        n.alias("pairs"),
    )
