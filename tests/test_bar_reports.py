"""Longer intervals, data coverage, rejected rows and stored bars, by hand-worked cases."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from candela.operators import reports, universe
from candela.plans import jobs
from candela.sources.cache import count_in_periods
from candela.sources.landing import fault_counts
from tests.conftest import make_bars


def test_interval_bars_of_a_month_that_ends_inside_a_week(spark):
    bars = make_bars(spark, {"A": [10, 12, 9, 11, 13]}, start="2024-03-29", volume=100)  # Friday to Tuesday
    got = {(r.bar_interval, str(r.date)): (r.open, r.close, r.volume) for r in reports.interval_bars(bars).collect()}
    assert got == {("1wk", "2024-03-25"): (10, 9, 303), ("1wk", "2024-04-01"): (11, 13, 207),
                   ("1mo", "2024-03-01"): (10, 9, 303), ("1mo", "2024-04-01"): (11, 13, 207),
                   ("3mo", "2024-01-01"): (10, 9, 303), ("3mo", "2024-04-01"): (11, 13, 207)}


def test_every_sector_entry_is_reported(spark):
    sectors = spark.createDataFrame([("X", "A", 1), ("X", "NONE", 2), ("Y", "A", 1)], "sector string, symbol string, position int")
    rows = universe.sector_coverage(sectors, make_bars(spark, {"A": [1, 2, 3], "B": [1]})).collect()
    days = (dt.date(2024, 1, 1), dt.date(2024, 1, 3))
    assert sorted(map(tuple, rows)) == [("X", 1, "A", 3, *days), ("X", 2, "NONE", 0, None, None), ("Y", 1, "A", 3, *days)]


def test_a_row_with_two_faults_counts_under_both(spark):
    at = dt.datetime(2024, 5, 1, 9)
    rows = [("A", "1", "2", "1", "1", "5"), ("A", "abc", "2", "1", "1", "--"), (" ", "1", "2", "1", "1", "5")]
    raw = spark.createDataFrame([(1, s, at, o, h, lo, c, v, "primary", at) for s, o, h, lo, c, v in rows],
                                "fetch_id long, symbol string, time timestamp, open string, high string, low string, "
                                "close string, volume string, source string, fetched_at timestamp")
    got = {r.reason: (str(r.day), r.feed, r.rejected, r.received) for r in fault_counts(raw, "domestic").collect()}
    assert got == {name: ("2024-05-01", "domestic", 1, 3) for name in ("open", "volume", "symbol")}


def test_stored_bars_are_served_without_the_feed(spark, mid_dir, tmp_path):
    folder = str(tmp_path / "bars")
    first = jobs.load_bars(spark, mid_dir, table_dir=folder)
    again = jobs.load_bars(spark, mid_dir, table_dir=folder)
    assert first.count() == again.count() > 0
    assert not [f for f in again.inputFiles() if "domestic_quotes" in f]
    assert again.agg(F.min("date")).first()[0] >= dt.date(2023, 1, 1)


def test_bars_of_given_symbols_come_however_they_are_typed(spark, mid_dir, tmp_path):
    folder = str(tmp_path / "bars")
    every = jobs.land_domestic_bars(spark, mid_dir, folder)
    one, two = sorted(r.symbol for r in every.select("symbol").distinct().collect())[:2]
    start, end = dt.date(2024, 1, 1), dt.date(2024, 6, 30)
    got = jobs.load_bars(spark, mid_dir, [f" {one.lower()}", one, two, "NOSUCH", ""], start, end, folder)
    want = every.where(F.col("symbol").isin(one, two) & F.col("date").between(start, end)).select(*got.columns)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_bars_are_counted_in_overlapping_periods(spark):
    pick, day = random.Random(2), lambda k: dt.date(2025, 1, 1) + dt.timedelta(days=k)
    bars = {s: sorted(pick.sample(range(60), 25)) for s in ("A", "B")}
    keys = [(k, pick.choice(["A", "B", "C"]), "domestic", day(pick.randrange(60)), day(pick.randrange(60))) for k in range(80)]
    keys += [(100, "A", "domestic", None, day(3)), (101, "A", "global", day(0), day(59))]
    got = count_in_periods(spark.createDataFrame(keys, "entry_id int, symbol string, _feed string, start_date date, end_date date"),
                           spark.createDataFrame([(s, "domestic", day(d)) for s in bars for d in bars[s]], "symbol string, _feed string, date date"))
    want = {}
    for k, symbol, feed, start, end in keys:
        inside = [day(d) for d in bars.get(symbol, []) if feed == "domestic" and start and start <= day(d) <= end]
        want[k] = (len(inside), min(inside, default=None), max(inside, default=None))
    assert {r.entry_id: (r.rows, r.first_date, r.last_date) for r in got.collect()} == want


def test_company_report_on_a_leap_day(spark, small_dir):
    rows = jobs.company_report(spark, small_dir, dt.date(2024, 2, 29)).collect()
    assert rows and max(r.date for r in rows) <= dt.date(2024, 2, 29)


def test_company_report_covers_the_last_year_of_both_markets(spark, mid_dir):
    rows = jobs.company_report(spark, mid_dir).collect()
    assert {r.market for r in rows} == {"domestic", "international"}
    assert len({r.symbol for r in rows}) == len(rows)
    assert all(r.low_52w <= r.close <= r.high_52w and r.currency for r in rows)
