"""Incremental landing: new feed files are landed once, and the result equals a batch landing.

The fetch rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from candela.sources import landing
from candela.sources.feeds import DOMESTIC_QUOTES
from candela.streaming.landing import catch_up

DAY = dt.datetime(2025, 3, 3)


def _fetches(spark, rows):
    return spark.createDataFrame(
        [(fid, sym, DAY + dt.timedelta(days=d), c, c, c, c, "100", "primary", DAY + dt.timedelta(days=d, hours=fid))
         for fid, sym, d, c in rows], DOMESTIC_QUOTES)


def test_catch_up_lands_each_file_once(spark):
    base = tempfile.mkdtemp(prefix="stream-test-")
    inbox, table, progress = (os.path.join(base, p) for p in ("inbox", "bars", "progress"))
    first = _fetches(spark, [(1, "AAA", 0, "10"), (2, "BBB", 0, "20"), (3, "AAA", 1, "bad")])
    second = _fetches(spark, [(4, "AAA", 1, "11"), (5, "AAA", 0, "10.5"), (6, "CCC", 2, "30")])
    first.write.parquet(os.path.join(inbox, "fetch-1"))
    assert catch_up(spark, os.path.join(inbox, "*"), table, progress, base_path=inbox).count() == 2
    version = landing.latest_snapshot_path(spark, table)

    catch_up(spark, os.path.join(inbox, "*"), table, progress, base_path=inbox)
    assert landing.latest_snapshot_path(spark, table) == version

    second.write.parquet(os.path.join(inbox, "fetch-2"))
    table_now = catch_up(spark, os.path.join(inbox, "*"), table, progress, base_path=inbox)
    streamed = sorted(tuple(r) for r in table_now.collect())
    batch = sorted(tuple(r) for r in landing.land_domestic_bars(first.unionByName(second)).collect())
    assert streamed == batch
    closes = {(r[0], r[1].day): r[5] for r in streamed}
    assert closes[("AAA", 3)] == 10.5 and closes[("AAA", 4)] == 11.0
