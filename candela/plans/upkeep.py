"""Jobs around the lists and feeds a data team looks after: what to fetch again, and how lists could be invested."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.operators.missing import missing_ranges
from candela.operators.portfolio import list_portfolios
from candela.operators.universe import DOMESTIC, INTERNATIONAL
from candela.plans.common import AS_OF, dealt, domestic_bars, global_bars, member_bars
from candela.sources.feeds import read_table


def backfill_requests(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Date ranges to fetch again per symbol and feed: the market traded, but there is no final bar."""
    bars = [land(spark, data_dir).select(F.lit(market).alias("market"), "symbol", "date", "fetched_at")
            for market, land in ((DOMESTIC, domestic_bars), (INTERNATIONAL, global_bars))]
    both = dealt(bars[0].unionByName(bars[1]), data_dir, ["domestic_quotes", "global_quotes"], "market", "symbol")
    return missing_ranges(both, read_table(spark, data_dir, "index_quotes"),
                          read_table(spark, data_dir, "markets"), as_of)


def watchlist_portfolio(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Per watchlist, the split over its symbols with the lowest risk and the one with the best return per risk."""
    members = read_table(spark, data_dir, "watchlist")
    bars = [member_bars(spark, data_dir, members.where(F.col("market") == market), feed).withColumn("market", F.lit(market))
            for market, feed in ((DOMESTIC, "domestic"), (INTERNATIONAL, "global"))]
    return list_portfolios(members, bars[0].unionByName(bars[1]), as_of)
