"""Indicators on small hand-built series: warm-up rows, ties, flat and long series."""

from __future__ import annotations

import math

import numpy as np
import pytest

from candela.operators import indicators as ind
from candela.operators import risk
from tests.conftest import make_bars

CLOSES = [100, 80, 88, 88, 66, 99]


def _by_date(df, col):
    return [r[col] for r in df.orderBy("date").collect()]


def test_risk_report_hand_example(spark):
    row = risk.risk_metrics(make_bars(spark, {"A": CLOSES})).collect()[0]
    assert row["volatility_annual"] == pytest.approx(4.749105, abs=1e-6)
    assert row["sharpe_ratio"] == pytest.approx(1.591879, abs=1e-6)
    assert row["var_95"] == pytest.approx(-0.24, abs=1e-9)
    assert row["cvar_95"] == pytest.approx(-0.25, abs=1e-9)
    assert row["beta_proxy"] == pytest.approx(0.986226, abs=1e-6)
    assert row["max_drawdown"] == pytest.approx(-0.25, abs=1e-12)
    assert row["max_drawdown_incl_first"] == pytest.approx(-0.34, abs=1e-12)
    assert row["risk_level"] == "HIGH"


def test_single_bar_has_null_risk(spark):
    row = risk.risk_metrics(make_bars(spark, {"A": [10.0]})).collect()[0]
    assert row["volatility_annual"] is None
    assert row["max_drawdown"] is None
    assert row["risk_level"] is None


def test_rsi_warm_up_and_bounds(spark):
    rising = list(range(1, 31))
    flat = [5.0] * 30
    zigzag = [10 + (k % 3) - (k % 2) for k in range(30)]
    out = ind.rsi(make_bars(spark, {"UP": rising, "FLAT": flat, "ZZ": zigzag}))
    up = _by_date(out.where("symbol = 'UP'"), "rsi")
    assert all(v is None for v in up[:13])
    assert all(v == 100.0 for v in up[13:])
    assert all(v is None for v in _by_date(out.where("symbol = 'FLAT'"), "rsi"))
    zz = [v for v in _by_date(out.where("symbol = 'ZZ'"), "rsi") if v is not None]
    assert zz and all(0.0 <= v <= 100.0 for v in zz)


def _ema_reference(xs, span):
    q = 1.0 - 2.0 / (span + 1.0)
    num = den = 0.0
    out = []
    for x in xs:
        num = x + q * num
        den = 1.0 + q * den
        out.append(num / den)
    return out


def test_ema_matches_recurrence_on_long_series(spark):
    rng = np.random.default_rng(3)
    xs = list(100.0 * np.exp(np.cumsum(rng.normal(0, 0.02, 2500))))
    out = ind.ema(make_bars(spark, {"A": xs}), spans=(5, 26, 200))
    for span in (5, 26, 200):
        got = _by_date(out, f"ema_{span}")
        want = _ema_reference(xs, span)
        assert max(abs(g - w) / w for g, w in zip(got, want)) < 1e-10


def test_ema_of_flat_series_is_exactly_flat(spark):
    out = ind.macd(make_bars(spark, {"A": [7.25] * 300}))
    rows = out.collect()
    assert all(r["macd"] == 0.0 and r["macd_signal"] == 0.0 for r in rows)


def test_trend_strength_flat_series(spark):
    out = ind.trend_strength(make_bars(spark, {"A": [3.0] * 60}))
    values = _by_date(out, "trend_strength")
    assert values[:50] == [0.0] * 50
    assert values[50:] == [-0.75] * 10


def test_trend_strength_rising_series(spark):
    out = ind.trend_strength(make_bars(spark, {"A": list(range(1, 61))}))
    assert _by_date(out, "trend_strength")[50:] == [0.75] * 10


def test_obv_and_true_range(spark):
    bars = make_bars(spark, {"A": [10, 11, 11, 9, 12]})
    obv = _by_date(ind.obv(bars), "obv")
    # volumes are 1000..1004: rise, tie, fall, rise
    assert obv == [0, 1001, 1001, 1001 - 1003, 1001 - 1003 + 1004]


def test_indicators_do_not_depend_on_other_symbols(spark):
    rng = np.random.default_rng(9)
    a = list(50 + np.cumsum(rng.normal(0, 1, 260)))
    b = list(80 + np.cumsum(rng.normal(0, 1, 200)))
    both = ind.full_indicators(make_bars(spark, {"A": a, "B": b})).where("symbol = 'A'")
    alone = ind.full_indicators(make_bars(spark, {"A": a}))
    cols = [c for c in alone.columns if c not in ("symbol", "date")]
    got = both.orderBy("date").collect()
    want = alone.orderBy("date").collect()
    for g, w in zip(got, want):
        for c in cols:
            if w[c] is None:
                assert g[c] is None, c
            else:
                assert g[c] == pytest.approx(w[c], rel=1e-12, abs=1e-12), c


def test_prediction_features_are_complete_rows(spark):
    rng = np.random.default_rng(1)
    xs = list(20 + np.cumsum(rng.normal(0, 0.3, 120)))
    out = ind.prediction_features(make_bars(spark, {"A": xs})).collect()
    assert len(out) == 120 - 50
    assert all(all(v is not None and not (isinstance(v, float) and math.isnan(v)) for v in r) for r in out)


def test_market_beta_recovers_planted_beta(spark):
    import datetime as dt

    rng = np.random.default_rng(11)
    index_returns = rng.normal(0, 0.01, 150)
    index_close = list(1000.0 * np.cumprod(1 + np.concatenate([[0.0], index_returns])))
    stock_close = list(50.0 * np.cumprod(1 + np.concatenate([[0.0], 1.5 * index_returns])))
    flat_close = [20.0] * 151
    bars = make_bars(spark, {"S": stock_close, "F": flat_close})
    start = dt.date(2024, 1, 1)
    index = spark.createDataFrame(
        [("IDX", start + dt.timedelta(days=k), float(c), 1) for k, c in enumerate(index_close)]
        + [("OTHER", start + dt.timedelta(days=k), 1.0 + k, 1) for k in range(151)],
        "index_symbol string, date date, close double, volume bigint")
    out = {r["symbol"]: r for r in risk.market_beta(bars, index, "IDX").collect()}
    assert out["S"]["beta"] == pytest.approx(1.5, rel=1e-9)
    assert out["S"]["pairs"] == 150
    assert out["F"]["beta"] == pytest.approx(0.0, abs=1e-15)


def test_appending_bars_leaves_earlier_indicators_unchanged(spark):
    rng = np.random.default_rng(21)
    xs = list(70 + np.cumsum(rng.normal(0, 0.8, 260)))
    short = {r["date"]: r for r in ind.full_indicators(make_bars(spark, {"A": xs[:220]})).collect()}
    longer = {r["date"]: r for r in ind.full_indicators(make_bars(spark, {"A": xs})).collect()}
    last = max(short)
    for day, row in short.items():
        for col in row.asDict():
            if col == "market_cap_estimate" or (col == "price_change_next" and day == last):
                continue
            want, got = row[col], longer[day][col]
            if want is None:
                assert got is None, (day, col)
            elif isinstance(want, float):
                assert got == pytest.approx(want, rel=1e-12, abs=1e-12), (day, col)
            else:
                assert got == want, (day, col)
    assert longer[last]["price_change_next"] is not None and short[last]["price_change_next"] is None


def test_indicators_ignore_row_order_and_partitioning(spark):
    from pyspark.sql import functions as F

    rng = np.random.default_rng(5)
    bars = make_bars(spark, {"A": list(40 + np.cumsum(rng.normal(0, 0.5, 230))),
                             "B": list(90 + np.cumsum(rng.normal(0, 0.5, 180)))})
    shuffled = bars.orderBy(F.rand(seed=3)).repartition(7)
    key = ["symbol", "date"]
    a = {tuple(r[k] for k in key): r for r in ind.full_indicators(bars).collect()}
    b = {tuple(r[k] for k in key): r for r in ind.full_indicators(shuffled).collect()}
    assert a.keys() == b.keys()
    for k, row in a.items():
        for col, want in row.asDict().items():
            got = b[k][col]
            if isinstance(want, float):
                assert got == pytest.approx(want, rel=1e-12, abs=1e-12), (k, col)
            else:
                assert got == want, (k, col)


def test_sector_performance_hand_case(spark):
    from candela.operators import reports

    up = [100.0 + k for k in range(30)]          # last 20 bars: 110 -> 129
    down = [200.0 - k for k in range(30)]        # 190 -> 171
    short = [50.0] * 20                          # only 20 bars: skipped
    bars = make_bars(spark, {"UP": up, "DOWN": down, "SHORT": short, "FOURTH": up})
    # Made-up sector lists: FOURTH is the fourth member of TECH, so it is not sampled.
    sectors = spark.createDataFrame(
        [("TECH", "UP", 1), ("TECH", "SHORT", 2), ("TECH", "DOWN", 3), ("TECH", "FOURTH", 4),
         ("BANK", "DOWN", 1), ("EMPTY", "SHORT", 1), ("EMPTY", "NOBARS", 2)],
        "sector string, symbol string, position int")
    out = {r["sector"]: r for r in reports.sector_performance(bars, sectors).collect()}
    tech = (100 * (129 / 110 - 1) + 100 * (171 / 190 - 1)) / 2
    assert set(out) == {"TECH", "BANK"}
    assert out["TECH"]["performance"] == pytest.approx(tech)
    assert out["TECH"]["members_used"] == 2
    assert out["BANK"]["performance"] == pytest.approx(100 * (171 / 190 - 1))
