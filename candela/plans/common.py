"""Shared pieces of the named jobs: loading landed bars and shaping results."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.sources.feeds import read_table, stored_bytes
from candela.functions.scalars import normalize_symbol
from candela.sources.landing import fetched_between, land_domestic_bars, land_global_bars, parse_domestic, parse_global

# The as-of date of the standard daily run; jobs take it as a parameter.
AS_OF = dt.date(2025, 12, 31)

# Bars of about so many bytes of feed files go to one task of a series job: some 170,000 bars.
SERIES_TASK_BYTES = 4 << 20


def domestic_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean domestic bars landed from the raw feed of a data folder."""
    return land_domestic_bars(read_table(spark, data_dir, "domestic_quotes"))


def ohlcv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Domestic bars reduced to the canonical seven columns, each symbol's in one task for the windows over its series.

    See :func:`dealt`.
    """
    bars = domestic_bars(spark, data_dir).select("symbol", "date", "open", "high", "low", "close", "volume")
    return dealt(bars, data_dir, ["domestic_quotes"], "symbol")


def dealt(bars: DataFrame, data_dir: str, feeds: list[str], *keys: str) -> DataFrame:
    """``bars`` landed from ``feeds``, dealt to tasks by ``keys``.

    The number of tasks follows the size of the feeds, so what one task sorts stays the same
    however large they are. Small feeds are left to Spark's own choice.
    """
    spark = bars.sparkSession
    tasks = sum(stored_bytes(read_table(spark, data_dir, feed)) for feed in feeds) // SERIES_TASK_BYTES
    return bars.repartition(tasks, *keys) if tasks > spark.sparkContext.defaultParallelism else bars


def global_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean international daily bars landed from the raw feed of a data folder."""
    return land_global_bars(read_table(spark, data_dir, "global_quotes"))


def member_bars(spark: SparkSession, data_dir: str, members: DataFrame, feed: str = "domestic") -> DataFrame:
    """Canonical bars of the symbols in ``members`` from one feed; other symbols' fetches are dropped before landing."""
    table, land = {"domestic": ("domestic_quotes", land_domestic_bars), "global": ("global_quotes", land_global_bars)}[feed]
    wanted = members.select(F.col("symbol").alias("_wanted")).distinct()
    raw = read_table(spark, data_dir, table)
    raw = raw.join(wanted, normalize_symbol("symbol") == F.col("_wanted"), "left_semi")
    return land(raw).select("symbol", "date", "open", "high", "low", "close", "volume")


def traded_domestic(spark: SparkSession, data_dir: str, since: dt.date | None = None,
                    until: dt.date | None = None) -> DataFrame:
    """The (symbol, date) pairs that have a domestic bar, from complete fetch rows without landing them."""
    raw = read_table(spark, data_dir, "domestic_quotes")
    raw = fetched_between(raw, since, until) if since else raw
    return parse_domestic(raw).where("reject_reason is null").select("symbol", "date").distinct()


def traded_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """The symbols that have an international bar, from complete fetch rows without landing them."""
    return parse_global(read_table(spark, data_dir, "global_quotes")).where("reject_reason is null").select("symbol").distinct()


def finish(df: DataFrame) -> DataFrame:
    """The reported columns: all but the helpers, whose names start with an underscore."""
    return df.select(*[c for c in df.columns if not c.startswith("_")])
