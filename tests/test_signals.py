"""Signal alerts kept current by a stream, the backtest, and market breadth. Fetch rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from candela.operators import indicators as ind
from candela.operators import signals
from candela.plans import signals as jobs
from candela.sources.feeds import DOMESTIC_QUOTES
from candela.sources.landing import land_domestic_bars
from candela.streaming.signals import current_indicators, follow_feed
from tests.conftest import data_root, make_bars

DAY = dt.datetime(2025, 1, 6)


def _fetches(spark, rows):
    return spark.createDataFrame([(fetch, symbol, DAY + dt.timedelta(days=day), *[str(close)] * 4, "100", "primary",
                                   DAY + dt.timedelta(days=400, hours=fetch)) for fetch, symbol, day, close in rows], DOMESTIC_QUOTES)


def test_streamed_alerts_equal_a_full_run_whatever_the_batches(spark, tmp_path):
    pick, inbox, folder = random.Random(4), str(tmp_path / "inbox"), str(tmp_path / "signals")
    prices = {s: [50 + pick.uniform(-3, 3) for _ in range(80)] for s in ("AAA", "BBB", "CCC")}
    bar = lambda fetch, s, day: (fetch, s, day, round(prices[s][day], 2))
    files = [[bar(1, s, d) for s in prices for d in range(40)], [bar(2, "AAA", d) for d in range(40, 60)],
             [(3, "BBB", 12, 70.0), (3, "AAA", 60, "bad"), bar(3, "AAA", 61)],  # a late correction and a faulty fetch
             [bar(4, s, d) for s in ("BBB", "CCC") for d in range(45, 80)] + [bar(4, "CCC", 40)], [bar(1, "AAA", 5)]]
    seen = None
    for k, rows in enumerate(files):
        frame = _fetches(spark, rows)
        frame.write.parquet(os.path.join(inbox, f"fetch-{k}"))
        seen = frame if seen is None else seen.unionByName(frame)
        got = signals.label_changes(follow_feed(spark, os.path.join(inbox, "*"), folder, inbox)).collect()
        bars = land_domestic_bars(seen)
        want = signals.label_changes(ind.rsi(ind.macd(bars))).collect()
        assert sorted(map(tuple, got)) == sorted(map(tuple, want)) and got
    batches = {r.symbol: r.batch for r in current_indicators(spark, folder).groupBy("symbol").agg({"batch": "max"})
               .withColumnRenamed("max(batch)", "batch").collect()}
    assert batches == {"AAA": 4, "BBB": 3, "CCC": 3}  # symbols without new fetches were left alone


def test_backtest_counts_trades_and_compounds_steps(spark):
    bars = make_bars(spark, {"T": [100, 110, 99, 120, 120, 108, 130], "ONE": [5.0]})
    rows = {r.symbol: r for r in signals.backtest(bars).collect()}
    row = rows["T"]
    assert (row.trades, row.won) == (2, 1)
    assert (row.strategy_return, row.hold_return, row.max_drawdown) == pytest.approx((-0.025, 0.3, -0.19))
    assert tuple(rows["ONE"])[1:] == (0, 0, 0.0, 0.0, None, 0.0)


def test_breadth_of_a_small_market(spark):
    bars = make_bars(spark, {"UP": [1, 2, 3], "DOWN": [3, 2, 2.5], "FLAT": [4, 4, 4]}, volume=10)
    index = spark.createDataFrame([(dt.date(2024, 1, 1), 100.0), (dt.date(2024, 1, 3), 110.0)], "date date, close double")
    rows = sorted(signals.market_breadth(bars, index).collect())
    assert [tuple(r)[1:7] for r in rows] == [(3, 0, 0, 0, 0, 0), (3, 1, 1, 1, 1, 1), (3, 2, 0, 1, 1, 0)]
    assert rows[2].turnover == 12 * (3 + 2.5 + 4) and rows[1].index_close is None
    assert [r.index_change_pct for r in rows] == [None, None, pytest.approx(10.0)]


@pytest.mark.parametrize("job", [jobs.signal_alerts, jobs.signal_backtest, jobs.market_breadth])
def test_signal_jobs_run_on_odd_tables(spark, job):
    result = job(spark, os.path.join(data_root(), "odd"))
    keys = [c for c in result.columns if c in ("symbol", "signal", "date")]
    rows = result.collect()
    assert rows and len({tuple(r[c] for c in keys) for r in rows}) == len(rows)
