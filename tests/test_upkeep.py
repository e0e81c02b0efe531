"""Ranges to fetch again, and portfolios of lists. Bars and prices are made up for the test."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest

from candela.operators.missing import missing_ranges, trading_end
from candela.operators.portfolio import best_mix, list_portfolios
from candela.plans import upkeep
from pyspark.sql import functions as F
from tests.conftest import data_root

MONDAY = dt.date(2025, 3, 3)
LATER = dt.datetime(2025, 6, 1)


def _day(k: int) -> dt.date:
    return MONDAY + dt.timedelta(days=k)


def _ranges(spark, bars, open_days=(0, 1, 2, 3, 4, 7, 8), as_of=8):
    rows = spark.createDataFrame([("home", s, _day(k), at) for s, k, at in bars],
                                 "market string, symbol string, date date, fetched_at timestamp")
    days = spark.createDataFrame([(_day(k),) for k in (*open_days, 20)], "date date")
    markets = spark.createDataFrame([("home", "Asia/Ho_Chi_Minh", "9:00-15:00")], "market string, timezone string, trading_hours string")
    found = missing_ranges(rows, days, markets, _day(as_of)).collect()
    return sorted((r.symbol, (r.start_date - MONDAY).days, (r.end_date - MONDAY).days, r.days, r.provisional, r.open_end) for r in found)


def test_ranges_join_over_closed_days_and_count_provisional_bars(spark):
    midday = dt.datetime(2025, 3, 7, 7, 59)  # UTC, a minute before trading ends on day 4
    bars = [("GAP", 0, LATER), ("GAP", 3, LATER), ("GAP", 4, midday), ("GAP", 8, LATER),
            ("FULL", 7, LATER), ("FULL", 8, LATER), ("GONE", 1, LATER), ("GONE", 5, LATER),
            ("EARLY", -3, LATER), ("NEW", 9, LATER), ("WEEKEND", 5, LATER), ("WEEKEND", 8, LATER)]
    assert _ranges(spark, bars) == [
        ("EARLY", 0, 8, 7, 0, True), ("GAP", 1, 2, 2, 0, False), ("GAP", 4, 7, 2, 1, False),
        ("GONE", 2, 8, 5, 0, True), ("WEEKEND", 7, 7, 1, 0, False)]
    at_the_end = dt.datetime(2025, 3, 7, 8, 0)
    assert _ranges(spark, [("S", k, at_the_end if k == 4 else LATER) for k in range(9)]) == []


def test_trading_ends_by_the_clock_of_its_market(spark):
    rows = spark.createDataFrame([(dt.date(2025, 1, 6), "9:30-16:00"), (dt.date(2025, 7, 7), "9:30-16:00"),
                                  (dt.date(2025, 7, 7), "closed"), (dt.date(2025, 7, 7), None)], "d date, h string")
    ends = rows.select(F.unix_seconds(trading_end(F.col("d"), F.col("h"), F.lit("America/New_York"))).alias("t")).collect()
    assert [r.t and r.t % 86400 // 3600 for r in ends] == [21, 20, None, None]  # winter and summer time, in UTC


@pytest.mark.parametrize("symbols, days", [(1, 5), (3, 40), (12, 60), (30, 250), (40, 12)])
def test_no_shift_of_money_improves_a_mix(symbols, days):
    made = np.random.default_rng(symbols)
    returns = made.normal(0.0005, 0.01, (days, 1)) + made.normal(0, 0.01, (days, symbols)) * made.uniform(0.3, 2, symbols)
    returns[:, 0] += 0.002
    covariance = np.atleast_2d(np.cov(returns, rowvar=False))
    for gain in (np.ones(symbols), returns.mean(axis=0)):
        weights = best_mix(covariance, gain)
        ratio = lambda w: gain @ w / np.sqrt(w @ covariance @ w)
        assert weights.min() >= 0 and weights.sum() == pytest.approx(1)
        if days <= symbols:
            continue  # such prices allow a mix that hardly moves, whose ratio is beyond measuring
        for k in range(symbols):
            for part in (1e-4, 1e-2, 0.5):
                assert ratio((1 - part) * weights + part * np.eye(symbols)[k]) <= ratio(weights) * (1 + 1e-9)


def test_portfolios_of_lists(spark):
    as_of, days = dt.date(2025, 12, 31), 366
    wave = [(-1) ** k for k in range(days)]
    closes = {("a", "STEADY"): [100 + k * 0.1 + w for k, w in enumerate(wave)],
              ("a", "MIRROR"): [100 + k * 0.1 - w for k, w in enumerate(wave)],
              ("a", "FALLS"): [500 - k + 9 * (k % 3) for k in range(days)],
              ("a", "UNLISTED"): [5.0 + k for k in range(days)], ("a", "YOUNG"): [5.0 + k for k in range(20)],
              ("b", "DOWN"): [400.0 - k - k % 2 for k in range(days)], ("c", "ZERO"): [0.0] * days}
    bars = spark.createDataFrame([(m, s, as_of - dt.timedelta(days=len(c) - 1 - k), float(x)) for (m, s), c in closes.items()
                                  for k, x in enumerate(c)], "market string, symbol string, date date, close double")
    members = spark.createDataFrame([(m, s) for m, s in closes if s != "UNLISTED"] * 2 + [("b", "STEADY")], "market string, symbol string")
    found = {(r.market, r.objective, r.symbol): r for r in list_portfolios(members, bars, as_of).collect()}
    assert set(found) == {("a", o, s) for o in ("risk", "sharpe") for s in ("STEADY", "MIRROR", "FALLS")} | {("b", "risk", "DOWN")}
    assert found["a", "sharpe", "STEADY"].weight == pytest.approx(0.5, abs=0.01)  # the two cancel each other's swings
    assert found["a", "sharpe", "FALLS"].weight == pytest.approx(0, abs=1e-3)
    assert found["b", "risk", "DOWN"].weight == 1 and found["b", "risk", "DOWN"].sharpe_ratio < 0
    assert found["a", "sharpe", "STEADY"].sharpe_ratio >= found["a", "risk", "STEADY"].sharpe_ratio


@pytest.mark.parametrize("job, key", [(upkeep.backfill_requests, 3), (upkeep.watchlist_portfolio, 3)])
def test_upkeep_jobs_run_on_odd_tables(spark, job, key):
    rows = job(spark, os.path.join(data_root(), "odd")).collect()
    assert len({tuple(r)[:key] for r in rows}) == len(rows) and rows
