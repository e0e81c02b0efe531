"""Symbol universe: validation, suggestions and feed routing on made-up tickers."""

from __future__ import annotations

import datetime as dt

from candela.operators import universe
from tests.conftest import make_bars

AS_OF = dt.date(2025, 12, 31)


def test_validate_and_suggest(spark):
    # Made-up tickers and user queries.
    recent = make_bars(spark, {"VNA": [1.0, 2.0]}, start="2025-12-28")
    stale = make_bars(spark, {"VNB": [1.0, 2.0]}, start="2025-11-01")
    domestic = recent.unionByName(stale)
    international = make_bars(spark, {"AAPL": [1.0], "VNB": [3.0]}, start="2025-06-02")
    lookups = spark.createDataFrame(
        [(1, " vna "), (2, "VNB"), (3, "aapl\t"), (4, "VNX"), (5, ""), (6, None), (7, "ＶＮＡ"), (8, "N")],
        "lookup_id bigint, raw_query string")
    lookups = lookups.selectExpr("lookup_id", "raw_query", "timestamp'2025-06-01 00:00:00' AS asked_at")
    checked = {r["lookup_id"]: r for r in
               universe.validate_symbols(lookups, domestic, international, AS_OF).collect()}
    assert (checked[1]["symbol"], checked[1]["market"], checked[1]["valid"]) == ("VNA", "domestic", True)
    assert checked[2]["market"] == "international"
    assert checked[3]["market"] == "international"
    assert checked[4]["valid"] is False and checked[4]["market"] is None
    assert checked[5]["symbol"] is None and checked[5]["valid"] is False
    assert checked[6]["symbol"] is None and checked[6]["valid"] is False
    assert checked[7]["valid"] is False
    watchlist = spark.createDataFrame(
        [("domestic", t, i + 1) for i, t in enumerate(["VIC", "VNM", "HPG", "VCB", "VHM", "VPB", "VJC", "NVL"])]
        + [("international", "VOO", 1)],
        "market string, symbol string, position int")
    invalid = universe.validate_symbols(lookups, domestic, international, AS_OF)
    got = {}
    for r in universe.suggest_symbols(invalid, watchlist).collect():
        got.setdefault(r["lookup_id"], []).append((r["rank"], r["suggestion"]))
    assert sorted(got[4]) == [(1, "VIC"), (2, "VNM"), (3, "VCB"), (4, "VHM"), (5, "VPB")]
    assert sorted(got[8]) == [(1, "VNM"), (2, "NVL")]
    assert 7 not in got and 5 not in got


def test_route_feeds_prefers_domestic(spark):
    domestic = make_bars(spark, {"VNA": [1.0, 2.0], "OLD": [5.0]}, start="2025-12-29")
    domestic = domestic.unionByName(make_bars(spark, {"LISTED": [7.0]}, start="2024-01-02"))
    international = make_bars(spark, {"VNA": [9.0], "AAPL": [3.0], "LISTED": [8.0]}, start="2025-12-30")
    watchlist = spark.createDataFrame([("domestic", "LISTED", 1)], "market string, symbol string, position int")
    rows = universe.route_feeds(domestic, international, watchlist, AS_OF).collect()
    markets = {(r["symbol"], r["market"]) for r in rows}
    assert markets == {("VNA", "domestic"), ("OLD", "domestic"), ("LISTED", "domestic"), ("AAPL", "international")}
    assert len([r for r in rows if r["symbol"] == "VNA"]) == 2
