"""Splitting money over the symbols of a list for the lowest risk, or for the best return per risk.

A list's members are companies somebody chose and the period is a year of daily closes,
so one list is a small matrix. Lists are worked on in parallel.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.operators.risk import TRADING_DAYS
from candela.operators.universe import RECENT_DAYS

YEAR_DAYS = 365
WEIGHTS = "market string, objective string, symbol string, weight double, volatility_annual double, sharpe_ratio double"


def best_mix(covariance: np.ndarray, gain: np.ndarray) -> np.ndarray:
    """Weights, none negative and summing to 1, with the highest gain per deviation; some gain must be positive.

    Gain per deviation does not change when all weights grow alike, so it is highest along the
    x >= 0 that maximises gain'x - x'Cx / 2. That is solved exactly by growing the set of symbols
    held and dropping those whose weight would fall below zero. A tiny variance added to every
    symbol makes the answer unique where symbols move alike.
    """
    size = np.trace(covariance) / len(gain)
    scaled = covariance / (size or 1.0) + 1e-11 * np.eye(len(gain))
    gain = gain / gain.max()
    x, best, barred = np.zeros(len(gain)), 0.0, np.zeros(len(gain), bool)
    while True:
        slope = np.where((x > 0) | barred, 0.0, gain - scaled @ x)
        new = int(np.argmax(slope))
        if slope[new] <= 1e-13:
            return x / x.sum()
        found = _settle(scaled, gain, x, new)
        # Where only rounding made a symbol look useful, nothing is won; it waits until the weights move.
        if gain @ found > best:
            x, best, barred = found, gain @ found, np.zeros(len(gain), bool)
        else:
            barred[new] = True


def _settle(covariance: np.ndarray, gain: np.ndarray, x: np.ndarray, new: int) -> np.ndarray:
    """The best weights among the symbols held and ``new``, leaving out those that would fall below zero."""
    held = x > 0
    held[new] = True
    while True:
        wanted = np.zeros(len(gain))
        wanted[held] = np.linalg.solve(covariance[np.ix_(held, held)], gain[held])
        falling = np.flatnonzero(held & (wanted <= 0))
        if not len(falling):
            return wanted
        way = x[falling] / np.maximum(x[falling] - wanted[falling], 1e-300)
        x = np.maximum(x + way.min() * (wanted - x), 0.0)
        held[falling[way.argmin()]] = False
        x[~held] = 0.0


def member_closes(members: DataFrame, bars: DataFrame, as_of) -> DataFrame:
    """A year's closes of the members that still trade and did a year ago; ``members`` and ``bars`` have market and symbol."""
    end = F.lit(as_of).cast("date")
    start = F.date_sub(end, YEAR_DAYS)
    listed = bars.where(F.col("date") <= end).join(members.select("market", "symbol").distinct(), ["market", "symbol"], "left_semi")
    trading = listed.groupBy("market", "symbol").agg(F.min("date").alias("first"), F.max("date").alias("last")).where(
        (F.col("first") <= start) & (F.col("last") >= F.date_sub(end, RECENT_DAYS)))
    return listed.where(F.col("date") >= start).join(trading, ["market", "symbol"], "left_semi").select(
        "market", "symbol", "date", "close")


def _weigh(rows: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame(columns=["market", "objective", "symbol", "weight", "volatility_annual", "sharpe_ratio"])
    closes = rows.pivot(index="date", columns="symbol", values="close").sort_index()
    closes = closes[(closes > 0).all(axis=1)]
    returns = closes.to_numpy(float)
    returns = returns[1:] / returns[:-1] - 1.0
    if len(returns) < 2:
        return out
    covariance, mean = np.atleast_2d(np.cov(returns, rowvar=False)), returns.mean(axis=0)
    found = []
    for objective, gain in (("risk", np.ones(len(mean))), ("sharpe", mean)):
        if gain.max() > 0:
            weights = best_mix(covariance, gain)
            earned = returns @ weights
            deviation = earned.std(ddof=1)
            ratio = earned.mean() / deviation * math.sqrt(TRADING_DAYS) if deviation > 0 else None
            found.append(pd.DataFrame({"market": rows["market"].iloc[0], "objective": objective, "symbol": closes.columns,
                                       "weight": weights, "volatility_annual": deviation * math.sqrt(TRADING_DAYS),
                                       "sharpe_ratio": ratio}))
    return pd.concat(found, ignore_index=True)


def list_portfolios(members: DataFrame, bars: DataFrame, as_of) -> DataFrame:
    """Per list (``market``) the weights of lowest variance and of highest mean return per deviation.

    Returns run between days of the past year on which every member has a close above 0. Members
    are listed symbols with a bar in the last 7 days and one at least a year old. Weights are
    never negative; zero weights are listed too. A list with fewer than two returns has no
    rows, and 'sharpe' has none if no member gained on average. volatility_annual and
    sharpe_ratio are the portfolio's; the ratio is null for a portfolio that never moves.
    """
    return member_closes(members, bars, as_of).groupBy("market").applyInPandas(_weigh, WEIGHTS)
