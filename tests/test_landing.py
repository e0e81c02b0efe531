"""Landing raw feed fetches: parsing, latest-fetch rule, quarantine and upserts.

All raw rows below are made up for the test: tickers, prices and fetch times
are invented to hit each parsing and tie-breaking rule.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from candela.sources import landing
from candela.sources.feeds import DOMESTIC_QUOTES, GLOBAL_QUOTES

T0 = dt.datetime(2025, 3, 3, 0, 0)
LATE = dt.datetime(2025, 3, 3, 10, 0)
LATER = dt.datetime(2025, 3, 4, 10, 0)


def _domestic(spark, rows):
    return spark.createDataFrame(rows, DOMESTIC_QUOTES)


def _row(fetch_id, symbol, close, volume="100", source="primary", fetched_at=LATE, day=T0):
    return (fetch_id, symbol, day, close, close, close, close, volume, source, fetched_at)


def test_symbol_and_number_parsing(spark):
    raw = _domestic(spark, [
        _row(1, "  abc\t", "12.5"),
        _row(2, "XYZ", "-3", volume="12300.0"),
        _row(3, "BAD1", "1,000"),
        _row(4, "BAD2", "NaN"),
        _row(5, "BAD3", "--"),
        _row(6, "BAD4", "abc"),
        _row(7, "BAD5", ""),
        _row(8, "BAD6", None),
        _row(9, "BAD7", "5", volume="12,300"),
        _row(10, "BAD8", "5", volume="1.5"),
        _row(11, " \t ", "5"),
        _row(12, "ZERO", "0"),
        _row(13, "EXP", "1e3"),
    ])
    bars = {r["symbol"]: r for r in landing.land_domestic_bars(raw).collect()}
    assert set(bars) == {"ABC", "XYZ", "ZERO"}
    assert bars["ABC"]["close"] == 12.5
    assert bars["XYZ"]["close"] == -3.0 and bars["XYZ"]["volume"] == 12300
    assert bars["ZERO"]["close"] == 0.0
    rejected = {r["fetch_id"]: r["reject_reason"] for r in landing.quarantine_domestic(raw).collect()}
    assert rejected[3] == "bad_open" and rejected[9] == "bad_volume" and rejected[11] == "blank_symbol"
    assert set(rejected) == {3, 4, 5, 6, 7, 8, 9, 10, 11, 13}


def test_latest_fetch_wins_with_ties(spark):
    raw = _domestic(spark, [
        _row(1, "AAA", "10", fetched_at=LATE),
        _row(2, "AAA", "11", fetched_at=LATER),
        _row(3, "BBB", "20", source="backup", fetched_at=LATE),
        _row(4, "BBB", "21", source="primary", fetched_at=LATE),
        _row(5, "CCC", "30", fetched_at=LATE),
        _row(6, "CCC", "31", fetched_at=LATE),
        _row(6, "CCC", "31", fetched_at=LATE),
        _row(7, "DDD", "40", fetched_at=LATER),
        _row(8, "DDD", "junk", fetched_at=dt.datetime(2025, 3, 5)),
    ])
    bars = {r["symbol"]: (r["close"], r["fetch_id"]) for r in landing.land_domestic_bars(raw).collect()}
    assert bars == {"AAA": (11.0, 2), "BBB": (21.0, 4), "CCC": (31.0, 6), "DDD": (40.0, 7)}


def test_global_feed_dates_and_filters(spark):
    rows = [
        # exchange-local midnight written in UTC, in winter (05:00) and summer (04:00)
        (1, "gl", dt.datetime(2025, 1, 6, 5, 0), 10.0, 11.0, 9.0, 10.5, 100, 0.0, 0.0, "1d", LATE),
        (2, "GL", dt.datetime(2025, 7, 7, 4, 0), 10.0, 11.0, 9.0, 10.5, 0, 0.0, 0.0, "1d", LATE),
        (3, "GL", dt.datetime(2025, 7, 8, 4, 0), float("nan"), 11.0, 9.0, 10.5, 100, 0.0, 0.0, "1d", LATE),
        (4, "GL", dt.datetime(2025, 7, 9, 14, 0), 10.0, 11.0, 9.0, 10.5, 100, 0.0, 0.0, "1h", LATE),
        (5, "GL", dt.datetime(2025, 7, 10, 4, 0), 10.0, 11.0, 9.0, 10.5, None, 0.0, 0.0, "1d", LATE),
    ]
    raw = spark.createDataFrame(rows, GLOBAL_QUOTES)
    got = sorted((r["symbol"], r["date"], r["volume"]) for r in landing.land_global_bars(raw).collect())
    assert got == [("GL", dt.date(2025, 1, 6), 100), ("GL", dt.date(2025, 7, 7), 0)]
    assert sorted(r["fetch_id"] for r in landing.quarantine_global(raw).collect()) == [3, 5]


def _table(spark, path):
    return sorted(tuple(r) for r in landing.read_bars_table(spark, path).collect())


def test_upsert_is_idempotent_and_survives_a_stop(spark):
    base = tempfile.mkdtemp(prefix="bars-test-")
    first = _domestic(spark, [_row(1, "AAA", "10"), _row(2, "BBB", "20")])
    second = _domestic(spark, [_row(3, "AAA", "12", fetched_at=LATER), _row(4, "CCC", "30")])
    everything = first.unionByName(second)

    once = os.path.join(base, "once")
    landing.land_into_table(spark, everything, once)
    steps = os.path.join(base, "steps")
    landing.land_into_table(spark, first, steps)
    landing.land_into_table(spark, second, steps)
    landing.land_into_table(spark, second, steps)
    assert _table(spark, once) == _table(spark, steps)

    # A run that stopped mid-write leaves a version without its _SUCCESS marker:
    # it does not count, and the rerun replaces it.
    stopped = os.path.join(base, "stopped")
    landing.land_into_table(spark, first, stopped)
    partial = os.path.join(stopped, "version=00000001")
    os.makedirs(partial)
    with open(os.path.join(partial, "part-00000.parquet"), "wb") as fh:
        fh.write(b"not a finished file")
    assert landing.latest_snapshot_path(spark, stopped).endswith("version=00000000")
    landing.land_into_table(spark, second, stopped)
    assert _table(spark, stopped) == _table(spark, once)
    quarantine = os.path.join(stopped, "quarantine")
    assert sorted(os.listdir(quarantine))[:2] == ["version=00000000", "version=00000001"]


def test_upsert_rewrites_only_touched_years(spark):
    base = tempfile.mkdtemp(prefix="years-test-")
    old_year = dt.datetime(2023, 6, 1)
    first = _domestic(spark, [_row(1, "AAA", "10", day=old_year), _row(2, "AAA", "20")])
    later = _domestic(spark, [_row(3, "AAA", "21", fetched_at=LATER)])
    landing.land_into_table(spark, first, base)
    landing.land_into_table(spark, later, base)
    paths = landing.year_paths(spark, base)
    assert paths[2023].endswith("version=00000000/year=2023")
    assert paths[2025].endswith("version=00000001/year=2025")
    written = [n for n in os.listdir(os.path.join(base, "version=00000001")) if n.startswith("year=")]
    assert written == ["year=2025"]
    closes = {r["date"].year: r["close"] for r in landing.read_bars_table(spark, base).collect()}
    assert closes == {2023: 10.0, 2025: 21.0}


def test_fill_gaps_forward_then_backward(spark):
    d = [T0 + dt.timedelta(days=k) for k in range(4)]
    raw = _domestic(spark, [
        (1, "AAA", d[0], None, "1", "1", "1", "5", "primary", LATE),
        (2, "AAA", d[1], "2", "2", "2", "2", "abc", "primary", LATE),
        (3, "AAA", d[2], "3", "3", "3", "3", "7", "primary", LATE),
        (4, "AAA", d[3], None, "4", "4", "4", None, "primary", LATE),
    ])
    rows = landing.fill_gap_bars(raw).orderBy("date").collect()
    assert [r["open"] for r in rows] == [2.0, 2.0, 3.0, 3.0]
    assert [r["volume"] for r in rows] == [5, 5, 7, 7]


def test_utc_date_ignores_the_session_time_zone(spark):
    raw = _domestic(spark, [_row(1, "AAA", "10", day=dt.datetime(2025, 3, 3, 0, 0))])
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        dates = [r["date"] for r in landing.land_domestic_bars(raw).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert dates == [dt.date(2025, 3, 3)]


def test_period_prefilter_lands_the_same_bars(spark):
    days = [T0 + dt.timedelta(days=k) for k in range(-3, 4)]
    raw = _domestic(spark, [_row(k, "AAA", str(10 + k), day=d) for k, d in enumerate(days)])
    start, end = dt.date(2025, 3, 2), dt.date(2025, 3, 4)
    window = landing.land_domestic_bars(landing.fetched_between(raw, start, end)).collect()
    full = [r for r in landing.land_domestic_bars(raw).collect() if start <= r["date"] <= end]
    assert sorted(map(tuple, window)) == sorted(map(tuple, full))
    assert len(window) == 3


def test_international_date_ignores_the_session_time_zone(spark):
    stamp = dt.datetime(2025, 7, 7, 4, 0)
    row = (1, "GL", stamp, 10.0, 11.0, 9.0, 10.5, 100, 0.0, 0.0, "1d", LATE)
    raw = spark.createDataFrame([row], GLOBAL_QUOTES)
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        dates = [r["date"] for r in landing.land_global_bars(raw).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert dates == [dt.date(2025, 7, 7)]


def test_bars_stamped_an_hour_off_keep_their_trading_day(spark):
    stamps = [dt.datetime(2025, 3, 3, 4, 0), dt.datetime(2025, 3, 4, 5, 0), dt.datetime(2025, 11, 4, 4, 0)]
    rows = [(1, "GL", stamp, 10.0, 11.0, 9.0, 10.5, 100, 0.0, 0.0, "1d", LATE) for stamp in stamps]
    bars = landing.land_global_bars(spark.createDataFrame(rows, GLOBAL_QUOTES)).collect()
    assert sorted(r["date"] for r in bars) == [s.date() for s in stamps]
